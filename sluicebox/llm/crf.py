"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF).

Sequences are concatenated: ``scores`` has one row per item and one column per label, and
``lengths`` gives each sequence's length. ``transitions[a, b]`` scores label b directly after label a.
"""

import numpy as np

from sluicebox.llm.arrays import lengths_to_offsets, parent_indices_and_positions

# Clip log potentials so that single-precision products do not underflow to zero.
_MIN_LOG_POTENTIAL = -30.0
# Splitting into blocks costs a matrix multiplication per item, which only pays off with few labels.
_MAX_LABELS_FOR_BLOCKING = 24


def compute_marginals(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, block: int = 256
) -> np.ndarray:
    """Compute the marginal probability of each label for each item, given its full sequence.

    Long sequences are processed as a batch of blocks of ``block`` items, with the same result.
    """
    potentials = _compute_potentials(scores)
    transition_weights = np.exp(transitions)
    if len(transition_weights) <= _MAX_LABELS_FOR_BLOCKING:
        potentials, lengths = _split_into_blocks(
            potentials, lengths, transition_weights, block
        )
    forward, backward = _forward_backward(potentials, lengths, transition_weights)
    return _normalize_rows(forward * backward)


def gradients(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute gradients of the true labels' log-likelihood with respect to scores and transitions."""
    potentials = _compute_potentials(scores)
    transition_weights = np.exp(transitions)
    forward, backward = _forward_backward(potentials, lengths, transition_weights)
    one_hot_labels = np.eye(len(transitions))[labels]
    successors = np.flatnonzero(parent_indices_and_positions(lengths)[1] > 0)
    incoming = forward[successors - 1]
    outgoing = potentials[successors] * backward[successors]
    normalizer = (incoming @ transition_weights * outgoing).sum(axis=1, keepdims=True)
    expected_transitions = transition_weights * ((incoming / normalizer).T @ outgoing)
    return (
        one_hot_labels - _normalize_rows(forward * backward),
        one_hot_labels[successors - 1].T @ one_hot_labels[successors]
        - expected_transitions,
    )


def _compute_potentials(scores: np.ndarray) -> np.ndarray:
    max_scores = np.maximum.reduce(np.ascontiguousarray(scores.T))
    return np.exp(np.maximum(scores - max_scores[:, None], _MIN_LOG_POTENTIAL))


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((rows.shape[1], 1), rows.dtype))


def _split_into_blocks(
    potentials: np.ndarray,
    lengths: np.ndarray,
    transition_weights: np.ndarray,
    block: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Split sequences into blocks, preserving marginals by folding messages into boundary items."""
    sequence_ids, block_positions = parent_indices_and_positions(-(-lengths // block))
    block_sizes = np.minimum(lengths[sequence_ids] - block_positions * block, block)
    split_blocks = np.flatnonzero(lengths[sequence_ids] > block)
    block_starts = lengths_to_offsets(block_sizes)[split_blocks]
    transfer_matrices = _compute_transfer_matrices(
        potentials, block_starts, block_sizes[split_blocks], transition_weights
    )
    forward, backward = np.ones((2, len(split_blocks), len(transition_weights)))
    blocks_by_position = np.split(
        np.argsort(block_positions[split_blocks]),
        np.cumsum(np.bincount(block_positions[split_blocks])),
    )[1:-1]
    for current in blocks_by_position:
        forward_message = np.einsum(
            "ba,baz->bz", forward[current - 1], transfer_matrices[current - 1]
        )
        forward[current] = _normalize_rows(forward_message @ transition_weights)
    for current in reversed(blocks_by_position):
        backward_message = np.einsum(
            "baz,bz->ba", transfer_matrices[current], backward[current]
        )
        backward[current - 1] = _normalize_rows(backward_message @ transition_weights.T)
    block_potentials = potentials.copy()
    block_potentials[block_starts] *= forward
    block_potentials[block_starts + block_sizes[split_blocks] - 1] *= backward
    return block_potentials, block_sizes


def _compute_transfer_matrices(
    potentials: np.ndarray,
    block_starts: np.ndarray,
    block_sizes: np.ndarray,
    transition_weights: np.ndarray,
) -> np.ndarray:
    """Return scaled weights where ``[b, a, z]`` sums all paths through block b from label a to z."""
    n_labels = len(transition_weights)
    transfer_matrices = np.eye(n_labels) * potentials[block_starts, None]
    for position in range(1, block_sizes.max(initial=0)):
        active_blocks = np.flatnonzero(block_sizes > position)
        propagated = (
            transfer_matrices[active_blocks].reshape(-1, n_labels) @ transition_weights
        ).reshape(len(active_blocks), -1)
        weighted = propagated * np.tile(
            potentials[block_starts[active_blocks] + position], n_labels
        )
        transfer_matrices[active_blocks] = _normalize_rows(weighted).reshape(
            -1, n_labels, n_labels
        )
    return transfer_matrices


def _forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, transition_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute scaled forward and backward messages.

    Items are packed in time-major order, longest sequence first. Each time step then takes a single
    matrix multiplication across all active sequences, with no padding.
    """
    sequence_ids, positions = parent_indices_and_positions(lengths)
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    step_offsets = lengths_to_offsets(np.bincount(positions))
    packed_indices = step_offsets[positions] + length_rank[sequence_ids]
    original_indices = np.empty_like(packed_indices)
    original_indices[packed_indices] = np.arange(len(packed_indices))
    potentials = potentials.take(original_indices, axis=0)
    bounds = step_offsets.tolist()
    step_slices = [
        (slice(previous_start, previous_start + end - start), slice(start, end))
        for previous_start, start, end in zip(bounds, bounds[1:], bounds[2:])
    ]
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    for previous, current in step_slices:
        forward[current] = _normalize_rows(
            forward[previous] @ transition_weights * potentials[current]
        )
    for previous, current in reversed(step_slices):
        backward[previous] = _normalize_rows(
            (backward[current] * potentials[current]) @ transition_weights.T
        )
    return forward.take(packed_indices, axis=0), backward.take(packed_indices, axis=0)
