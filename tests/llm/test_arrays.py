import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st

from sluicebox.llm import arrays
from tests.llm.corpus import DETERMINISTIC_SETTINGS

TEXTS = st.lists(st.none() | st.text("ab é😀\t\n\x0b\x00 ", max_size=12), max_size=8)


@given(TEXTS, st.integers(0, 2))
@DETERMINISTIC_SETTINGS
def test_split_words_matches_python_bytes_split(texts, slice_start):
    values, offsets = arrays.split_words(pa.array(texts, pa.string())[slice_start:])
    actual = [values[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    expected = [(text or "").encode().split() for text in texts[slice_start:]]
    assert actual == [[word.decode() for word in words] for words in expected]


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["abcdef", None, "abcdef", "x" * 50, "", "y"])
    assert list(arrays.iter_slices(texts, 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(arrays.iter_slices(texts[:0])) == []


def test_word_cache_computes_each_word_once_and_is_correct_after_eviction():
    computed_words = []

    def compute_lengths(words):
        computed_words.extend(words.to_pylist())
        return pc.utf8_length(words)

    batches = [["a", "bb", "a"], ["ccc", "bb"], [], ["dddd", "a", "ccc"]]
    for capacity, max_misses in ((1000, 4), (20, 7)):
        cache = arrays.WordCache(capacity)
        computed_words.clear()
        for words in batches:
            actual = cache.apply(compute_lengths, pa.array(words, pa.string()))
            assert actual.to_pylist() == list(map(len, words))
        assert 4 <= len(computed_words) <= max_misses
