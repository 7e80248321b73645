"""A character-level convolutional network (CNN) that classifies a string in context."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Characters per window for the left context, the string itself and the right context.
BEFORE, INSIDE, AFTER = 28, 40, 8

_POOLING_REGIONS = (
    slice(0, BEFORE),
    slice(BEFORE, BEFORE + INSIDE),
    slice(BEFORE + INSIDE, None),
)
_WINDOW_WIDTH = BEFORE + INSIDE + AFTER
_CHARACTERS = 128
_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 40
_HIDDEN = 32
_BATCH_SIZE = 128


class Passage(NamedTuple):
    """A string with its left and right context."""

    before: str
    value: str
    after: str


class CharNetwork(NamedTuple):
    """Embedding, convolution, per-region max and mean pooling, a hidden layer and one output."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "CharNetwork":
        """Initialize a network with small random weights."""

        def init_layer(fan_in: int, fan_out: int) -> tuple[np.ndarray, np.ndarray]:
            weights = rng.normal(0, np.sqrt(1 / fan_in), (fan_in, fan_out))
            return weights.astype(np.float32), np.zeros(fan_out, np.float32)

        return cls(
            rng.normal(0, 0.5, (_CHARACTERS, _EMBEDDING)).astype(np.float32),
            *init_layer(_KERNEL * _EMBEDDING, _FILTERS),
            *init_layer(2 * len(_POOLING_REGIONS) * _FILTERS, _HIDDEN),
            *init_layer(_HIDDEN, 1),
        )

    def logits(self, passages: Sequence[Passage]) -> np.ndarray:
        """Return each passage's maximum logit over the windows that together cover its string."""
        passage_indices, codes = encode_windows(passages)
        scores = np.full(len(passages), -np.inf)
        for batch in _iter_batches(np.arange(len(codes))):
            np.maximum.at(
                scores, passage_indices[batch], self._forward(codes[batch])[-1]
            )
        return scores

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> "CharNetwork":
        """Compute gradients of the mean cross-entropy over a batch of windows by backpropagation."""
        patches, activations, pooled, hidden, logits = self._forward(codes)
        grad_logits = ((sigmoid(logits) - labels) / len(labels))[:, None].astype(
            logits.dtype
        )
        grad_hidden = grad_logits @ self.output.T * (hidden > 0)
        grad_pooled = (grad_hidden @ self.hidden.T).reshape(
            len(codes), len(_POOLING_REGIONS), 2, 1, _FILTERS
        )
        grad_activations = np.empty_like(activations)
        for region_index, region in enumerate(_POOLING_REGIONS):
            grad_max = grad_pooled[:, region_index, 0]
            grad_mean = grad_pooled[:, region_index, 1]
            grad_per_position = grad_mean / activations[:, region].shape[1]
            grad_activations[:, region] = grad_per_position
            max_indices = activations[:, region].argmax(axis=1, keepdims=True)
            np.put_along_axis(
                grad_activations[:, region],
                max_indices,
                grad_per_position + grad_max,
                axis=1,
            )
        grad_conv = (grad_activations * (activations > 0)).reshape(-1, _FILTERS)
        grad_patches = (grad_conv @ self.filters.T).reshape(-1, _EMBEDDING)
        patch_codes = _convolution_patches(codes).ravel()
        return CharNetwork(
            np.column_stack(
                [
                    np.bincount(patch_codes, column, _CHARACTERS)
                    for column in grad_patches.T
                ]
            ),
            patches.T @ grad_conv,
            grad_conv.sum(axis=0),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        patches = self.embedding.take(_convolution_patches(codes), axis=0).reshape(
            -1, len(self.filters)
        )
        conv_output = patches @ self.filters + self.filter_bias
        activations = np.maximum(conv_output, 0).reshape(
            len(codes), _WINDOW_WIDTH, _FILTERS
        )
        pooled = np.hstack(
            [
                pool(activations[:, region], axis=1)
                for region in _POOLING_REGIONS
                for pool in (np.max, np.mean)
            ]
        )
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return (
            patches,
            activations,
            pooled,
            hidden,
            (hidden @ self.output + self.output_bias)[:, 0],
        )


def fit_network(
    passages: Sequence[Passage], labels: np.ndarray, steps: int, seed: int = 0
) -> CharNetwork:
    """Train with Adam and linear learning rate decay. Each window inherits its passage's label."""
    rng = np.random.default_rng(seed)
    passage_indices, codes = encode_windows(passages)
    network = CharNetwork.untrained(rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(codes), size=_BATCH_SIZE // 2)
        learning_rate = (
            0.02 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        grads = network.gradients(codes[batch], labels[passage_indices[batch]])
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def encode_windows(passages: Iterable[Passage]) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's passage index and ASCII codes. Non-ASCII characters become ``?``."""
    passage_indices, windows = [], []
    for passage_index, (before, value, after) in enumerate(passages):
        left = before[-BEFORE:].rjust(BEFORE, "\0")
        right = after[:AFTER].ljust(AFTER, "\0")
        last_start = max(len(value) - INSIDE, 0)
        for start in [*range(0, last_start, INSIDE), last_start]:
            passage_indices.append(passage_index)
            windows.append(
                left + value[start : start + INSIDE].ljust(INSIDE, "\0") + right
            )
    codes = np.frombuffer("".join(windows).encode("ascii", "replace"), np.uint8)
    return np.array(passage_indices, np.int64), codes.reshape(-1, _WINDOW_WIDTH)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def _convolution_patches(codes: np.ndarray) -> np.ndarray:
    padded = np.pad(codes, ((0, 0), (_KERNEL // 2, _KERNEL // 2)))
    return np.lib.stride_tricks.sliding_window_view(padded, _KERNEL, axis=1).astype(
        np.intp
    )


def _iter_batches(indices: np.ndarray) -> Iterator[np.ndarray]:
    return (
        indices[start : start + _BATCH_SIZE]
        for start in range(0, len(indices), _BATCH_SIZE)
    )
