"""Texts and words as flat arrays, for the work that is done inside tasks."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The working arrays for a slice are up to a hundred times its size.
DEFAULT_SLICE_SIZE = 1 << 20
MAX_CACHE_BYTES = 12 << 20


class WordBatch(NamedTuple):
    """The words of several texts, in order."""

    values: pa.Array
    #: Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``.
    bounds: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices_and_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of consecutive runs, the number of its run and its place in it."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return owners, np.arange(len(owners)) - lengths_to_offsets(lengths)[owners]


def iter_slices(values: pa.Array, size: int = DEFAULT_SLICE_SIZE) -> Iterator[slice]:
    """Cut texts or lists into stretches of about ``size`` bytes or items, between values."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(measure(values).fill_null(0).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(starts // size, prepend=-1)).tolist()
    return map(slice, cuts, [*cuts[1:], len(values)])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and each text's bounds in them. NULL is empty."""
    plain = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = plain.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        plain.offset : plain.offset + len(plain) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts end to end, and each text's length in them."""
    joined = utf8_bytes(texts)[0].tobytes().decode()
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths


def strings_from_utf8(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of `utf8_bytes`."""
    offsets = pa.py_buffer(bounds.astype(np.int32))
    return pa.StringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(data))


def lists_from(items, bounds: np.ndarray) -> pa.Array:
    """Flat items as one list between each two bounds."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), items)


def concatenate_lists(lists: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Join the lists between each two bounds into one."""
    return lists_from(lists.values, lists.offsets.to_numpy()[bounds])


def split_words(texts: pa.Array) -> WordBatch:
    """The runs between ASCII white space."""
    data, text_bounds = utf8_bytes(texts)
    inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    may_start = np.concatenate([[True], ~inside])
    may_start[text_bounds] = True
    starts = inside & may_start[:-1]
    packed = data[inside]
    values = strings_from_utf8(
        packed, np.append(np.flatnonzero(starts[inside]), len(packed))
    )
    return WordBatch(values, np.searchsorted(np.flatnonzero(starts), text_bounds))


class WordCache:
    """Applies a function of words, computing each distinct word once while memory allows.

    When the memory is full its later half goes. The words that were met first are the common ones.
    The function is passed to each call: keeping a method of the memo's owner would make a cycle,
    and a worker would hold on to the memory of every model that it has finished with.
    """

    def __init__(self, capacity: int = MAX_CACHE_BYTES):
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._results: pa.Array | None = None

    def apply(
        self, compute: Callable[[pa.Array], pa.Array], words: pa.Array
    ) -> pa.Array:
        """The result for each word. ``compute`` must always be the same function."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        matches = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        places = np.full(len(distinct), -1, np.int32)
        places[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new = np.flatnonzero(places < 0)
        places[new] = len(self._words) + np.arange(len(new))
        unseen = distinct.take(new)
        self._words = pa.concat_arrays([self._words, unseen])
        fresh = compute(unseen)
        self._results = (
            fresh if self._results is None else pa.concat_arrays([self._results, fresh])
        )
        results = self._results.take(places).take(encoded.indices)
        while (
            len(self._words)
            and self._words.nbytes + self._results.nbytes > self._capacity
        ):
            kept = len(self._words) // 2
            self._words, self._results = self._words[:kept], self._results[:kept]
        return results
