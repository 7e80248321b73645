"""Segment words into subword pieces using a vectorized Viterbi search."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

from sluicebox.llm.arrays import lengths_to_offsets

#: Sentinel piece id for an out-of-vocabulary character.
UNKNOWN_PIECE = -2
#: Sentinel piece id for a position with no piece.
NO_PIECE = -1

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SLOT_BITS = 19
_CELLS_PER_BATCH = 1 << 16
_UNKNOWN_PENALTY = 10.0


class ViterbiSegmenter:
    """Finds the highest-scoring segmentation of each word.

    In a unigram vocabulary, scores are log probabilities and every path is valid. In a ``merged``
    (BPE) vocabulary, scores only define merge priority. Two pieces may then be adjacent only if
    BPE would not merge across their boundary, which leaves exactly one path: the BPE segmentation.
    """

    def __init__(
        self, pieces: Mapping[str, int], scores: Sequence[float], merged: bool
    ):
        keys = np.array([_hash_piece(piece) for piece in pieces], np.uint64)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._ids = np.array(list(pieces.values()), np.int32)[order]
        self._occupied = np.zeros(1 << _SLOT_BITS, bool)
        self._occupied[_hash_slots(keys)] = True
        self._longest = max(map(len, pieces))
        # `UNKNOWN_PIECE` and `NO_PIECE` are negative, so they index the last two entries.
        self._scores = np.array([*scores, min(scores) - _UNKNOWN_PENALTY, -np.inf])
        self._merges = _MergeOrder(pieces, scores) if merged else None

    def piece_ends(self, characters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the piece id ending at each character of the concatenated words, or `NO_PIECE`."""
        starts = lengths_to_offsets(lengths)[:-1]
        ends = np.full(len(characters), NO_PIECE, np.int32)
        for length in np.unique(lengths[lengths > 0]).tolist():
            bucket_starts = starts[lengths == length]
            batch_size = max(1, _CELLS_PER_BATCH // length)
            for offset in range(0, len(bucket_starts), batch_size):
                positions = (
                    np.arange(length)[:, None]
                    + bucket_starts[offset : offset + batch_size]
                )
                ends[positions] = self._best_paths(self._lattice(characters[positions]))
        return ends

    def _lattice(self, words: np.ndarray) -> np.ndarray:
        """Build the lattice: ``[i, k, w]`` is the piece of length k + 1 ending at i in word w."""
        max_piece_length = min(len(words), self._longest)
        lattice = np.full(
            (len(words), max_piece_length, words.shape[1]), NO_PIECE, np.int32
        )
        hashes = np.zeros(words.shape, np.uint64)
        for k in range(max_piece_length):
            hashes = _extend_hashes(
                hashes[: len(words) - k], words[k:].astype(np.uint64)
            )
            is_candidate = self._occupied[_hash_slots(hashes)]
            probes = hashes[is_candidate]
            indices = np.searchsorted(self._keys, probes) % len(self._keys)
            ids = np.where(self._keys[indices] == probes, self._ids[indices], NO_PIECE)
            lattice[k:, k][is_candidate] = ids
        lattice[:, 0][lattice[:, 0] == NO_PIECE] = UNKNOWN_PIECE
        return lattice

    def _best_paths(self, lattice: np.ndarray) -> np.ndarray:
        length, max_piece_length, n_words = lattice.shape
        word_ids = np.arange(n_words)
        # Row i describes the best path through the first i characters.
        best_scores = np.zeros((length + 1, n_words))
        last_piece = np.full((length + 1, n_words), UNKNOWN_PIECE, np.int32)
        backpointer = np.zeros((length + 1, n_words), np.int32)
        for end in range(1, length + 1):
            starts = slice(max(0, end - max_piece_length), end)
            pieces = lattice[end - 1, :end]
            scores = best_scores[starts][::-1] + self._scores[pieces]
            if self._merges:
                in_vocab = np.nonzero(pieces >= 0)
                is_valid = self._merges.stay_apart(
                    last_piece[starts][::-1][in_vocab], pieces[in_vocab]
                )
                scores[in_vocab] = np.where(is_valid, scores[in_vocab], -np.inf)
            best_k = scores.argmax(axis=0)
            best_scores[end], last_piece[end] = (
                scores[best_k, word_ids],
                pieces[best_k, word_ids],
            )
            backpointer[end] = end - 1 - best_k
        on_path = np.zeros((length + 1, n_words), bool)
        positions = np.full(n_words, length)
        while positions.any():
            on_path[positions, word_ids] = True
            positions = backpointer[positions, word_ids]
        return np.where(on_path, last_piece, NO_PIECE)[1:]


class _MergeOrder:
    """Checks whether BPE (highest score first, leftmost on ties) keeps two pieces separate."""

    def __init__(self, pieces: Mapping[str, int], scores: Sequence[float]):
        # Reserve two extra entries for `UNKNOWN_PIECE` and `NO_PIECE`.
        self._size = len(scores) + 2
        self._made_at = np.full(self._size, -np.inf)
        self._halves = np.zeros((2, self._size), np.int64)
        self._reachable = np.ones(self._size, bool)
        ranks = {piece: -scores[piece_id] for piece, piece_id in pieces.items()}
        pair_ranks = {self._size**2: np.inf}
        for piece, piece_id in pieces.items():
            for split in range(1, len(piece)):
                if piece[:split] in pieces and piece[split:] in pieces:
                    pair_ranks[
                        pieces[piece[:split]] * self._size + pieces[piece[split:]]
                    ] = ranks[piece]
            parts = _split_at_last_merge(piece, ranks)
            self._reachable[piece_id] = len(parts) <= 2
            if len(parts) == 2:
                self._made_at[piece_id] = ranks[piece]
                self._halves[:, piece_id] = [pieces[part] for part in parts]
        self._join_keys, self._join_times = map(
            np.array, zip(*sorted(pair_ranks.items()))
        )
        self._seen = np.full(1 << _SLOT_BITS, -1, np.int64)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair stays separate.

        Recent pairs are cached, with the result stored in the lowest bit of each entry.
        """
        pairs = left.astype(np.int64) % self._size * self._size + right
        slots = _hash_slots(pairs.view(np.uint64) * np.uint64(_HASH_MULTIPLIER))
        entries = self._seen[slots]
        if (is_miss := entries >> 1 != pairs).any():
            distinct, inverse = np.unique(pairs[is_miss], return_inverse=True)
            entries[is_miss] = (
                2 * distinct + self._undo(*np.divmod(distinct, self._size))
            )[inverse]
            self._seen[slots[is_miss]] = entries[is_miss]
        return (entries & 1).astype(bool)

    def _undo(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Undo merges next to the boundary, latest first, checking that no earlier one crosses it."""
        is_separate = self._reachable[right]
        rows = np.arange(len(left))
        rank_limit = np.full(len(left), np.inf)
        while len(rows):
            pairs = left * self._size + right
            indices = np.searchsorted(self._join_keys, pairs)
            is_merged = (self._join_keys[indices] == pairs) & (
                self._join_times[indices] < rank_limit
            )
            is_separate[rows[is_merged]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            is_active = ~is_merged & (np.maximum(left_rank, right_rank) > -np.inf)
            undo_left = left_rank > right_rank
            # On a score tie, a merge across the boundary takes priority over one to its right.
            rank_limit = np.where(
                undo_left, left_rank, np.nextafter(right_rank, np.inf)
            )[is_active]
            left = np.where(undo_left, self._halves[1, left], left)[is_active]
            right = np.where(undo_left, right, self._halves[0, right])[is_active]
            rows = rows[is_active]
        return is_separate


def _split_at_last_merge(piece: str, ranks: Mapping[str, float]) -> list[str]:
    """Return the two parts of a piece's final merge, or more parts if BPE cannot produce it."""
    parts = list(piece)
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(a + b, np.inf), i) for i, (a, b) in enumerate(pairwise(parts))
        )
        if rank == np.inf:
            break
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


def _extend_hashes(hashes, characters):
    """Update each string hash with one more character. Accepts Python ints or uint64 arrays."""
    return ((hashes ^ (hashes >> 29)) + characters + 1) * _HASH_MULTIPLIER & (2**64 - 1)


def _hash_piece(piece: str) -> int:
    value = 0
    for character in piece:
        value = _extend_hashes(value, ord(character))
    return value


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)
