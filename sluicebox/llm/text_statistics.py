"""Counts that describe a text's words, symbols and repetitions, using built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    char_length,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sluicebox.llm.columns import WORD_PATTERN, let, text_or_empty, with_struct_fields

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 8


def with_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add these counts over each whole text. All are 0 for a NULL or blank one.

    - ``n_words``, ``n_distinct_words``: runs between ASCII white space.
    - ``word_chars``: the code points in them.
    - ``n_symbols``: characters that match `SYMBOL`. ``n_capitals``: letters from A to Z.
    - ``n_lines``: lines that have a word. ``n_dup_lines``: those of them equal to an earlier one.
    - ``n_repeat_words``: words in a window of eight that occurs more than once in the text.
    """
    whole = text_or_empty(text)

    def counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "word_chars": char_length(array_join(words, "")),
            "n_symbols": regexp_count(whole, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(whole, lit("[A-Z]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                _has_duplicate_window_hash(words), _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    all_words = regexp_extract_all(whole, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(whole, "\n"), lambda line: line.rlike(WORD_PATTERN))
    measured = let(
        all_words, lambda words: let(all_lines, lambda lines: counts(words, lines))
    )
    return with_struct_fields(docs, measured)


def _window_starts(words: Column) -> Column:
    return sequence(lit(1), size(words) - (WINDOW_WORDS - 1))


def _has_duplicate_window_hash(words: Column) -> Column:
    """Whether two windows have the same hash. Most texts are spared the sort by this."""
    starts = _window_starts(words)
    hashes = transform(starts, lambda at: xxhash64(F.slice(words, at, WINDOW_WORDS)))
    has_twins = size(array_distinct(hashes)) < size(words) - (WINDOW_WORDS - 1)
    return when(size(words) > WINDOW_WORDS, has_twins)


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows, so that equal ones are neighbours, and measure what those cover."""

    def window(at: Column) -> Column:
        content = array_join(F.slice(words, at, WINDOW_WORDS), " ")
        return struct(content.alias("content"), at.alias("start"))

    def repeated_starts(in_order: Column) -> Column:
        def has_twin(own: Column, at: Column) -> Column:
            return own["content"].isin(
                *(get(in_order, at + side)["content"] for side in (-1, 1))
            )

        return sort_array(F.filter(in_order, has_twin)["start"])

    def covered(starts: Column) -> Column:
        fresh = transform(
            starts,
            lambda start, at: least(start - get(starts, at - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(fresh, lit(0), lambda total, count: total + count)

    windows = sort_array(transform(_window_starts(words), window))
    return let(let(windows, repeated_starts), covered)
