"""Extract affix, n-gram and lexicon features for word-level language identification."""

import sys
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sluicebox.llm.arrays import (
    lengths_to_offsets,
    code_points,
    parent_indices_and_positions,
)

FEATURE_HASH_BITS = 18
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4

_NGRAM, _PREFIX, _SUFFIX, _LISTED_WORD = range(1, 5)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Spelling(NamedTuple):
    """The concatenated lowercase letters of a batch of words, with each word's letter count."""

    letters: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Spelling":
        """Lowercase the words and drop digits, punctuation and all other non-letters."""
        characters, lengths = code_points(pc.utf8_lower(words))
        is_letter = _letter_table()[characters]
        letter_counts = np.diff(
            lengths_to_offsets(is_letter)[lengths_to_offsets(lengths)]
        )
        return cls(characters[is_letter].astype(np.uint64), letter_counts)

    def hashes(self) -> np.ndarray:
        """Return one hash per word."""
        positions = parent_indices_and_positions(self.lengths)[1].astype(np.uint64)
        prefix_sums = np.insert(
            np.cumsum(_mix_hash(_mix_hash(self.letters + (positions << 21)))), 0, 0
        )
        return np.diff(prefix_sums[lengths_to_offsets(self.lengths)])


def feature_count(lexicons: Sequence[np.ndarray]) -> int:
    """Return the feature count: the hash buckets, then one membership feature per lexicon."""
    return 2**FEATURE_HASH_BITS + len(lexicons)


def extract_features(
    spelling: Spelling, lexicons: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (word index, feature id) pairs as two parallel arrays."""
    letters, lengths = spelling
    parent_indices, positions = parent_indices_and_positions(lengths)
    is_last = positions == lengths[parent_indices] - 1
    features = []
    # After each iteration, this holds the hash of the `size` letters ending at each position.
    ngram_hashes = np.zeros(len(letters), np.uint64)
    for size in range(1, MAX_AFFIX_LENGTH + 1):
        ngram_hashes = _mix_hash(np.roll(ngram_hashes, 1) + letters)
        within_word = positions >= size - 1
        masks = {_PREFIX: positions == size - 1, _SUFFIX: within_word & is_last}
        if size <= MAX_NGRAM_LENGTH:
            masks[_NGRAM] = within_word
        features += [
            (parent_indices[mask], _hash_features(ngram_hashes[mask], kind))
            for kind, mask in masks.items()
        ]
    word_hashes = spelling.hashes()
    for lexicon_index, lexicon in enumerate(lexicons):
        matches = np.flatnonzero(np.isin(word_hashes, lexicon))
        features.append(
            (matches, np.full(len(matches), 2**FEATURE_HASH_BITS + lexicon_index))
        )
        features.append((matches, _hash_features(word_hashes[matches], _LISTED_WORD)))
    word_indices, feature_ids = zip(*features)
    return np.concatenate(word_indices), np.concatenate(feature_ids)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> 31)) * _HASH_MULTIPLIER


def _hash_features(values: np.ndarray, kind: int) -> np.ndarray:
    return (_mix_hash(values + kind) >> (64 - FEATURE_HASH_BITS)).view(np.int64)


@cache
def _letter_table() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
