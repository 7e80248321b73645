"""Row selection by file position (late materialization), so that only keys are shuffled.

Joins and stateful operators work on keys and positions alone. The selected positions are encoded
as bitmaps, at about one bit per stored row, and a second scan reads the full rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    collect_list,
    expr,
    map_from_entries,
    struct,
    try_element_at,
)

from sluicebox.operators.joins import fits_broadcast, lookup_join
from sluicebox.sources.scratch import materialize

#: Numeric columns that locate a stored row: write ID, file ID in that write and row index in file.
POSITION_COLUMNS = AT_WRITE, AT_FILE, AT_ROW = "_at_write", "_at_file", "_at_row"

_BLOCK, _WORDS = "_at_block", "_words"
_BLOCK_KEY = [AT_WRITE, AT_FILE, _BLOCK]
_WORD_ROWS, _BLOCK_ROWS = 64, 4096


def build_position_bitmaps(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Encode row positions as bitmaps and materialize them, with one row per file block.

    ``extra_cols`` are passed through and must be constant within each file.
    """
    blocks = df.withColumns(
        {_BLOCK: _row_bucket_index(_BLOCK_ROWS), "_word": _row_bucket_index(_WORD_ROWS)}
    )
    words = blocks.groupBy(*_BLOCK_KEY, *extra_cols, "_word").agg(
        bit_or(_row_bit_mask()).alias("_bits")
    )
    words_by_index = map_from_entries(collect_list(struct("_word", "_bits")))
    return materialize(
        words.groupBy(*_BLOCK_KEY, *extra_cols).agg(words_by_index.alias(_WORDS))
    )


def filter_by_bitmaps(
    scan: DataFrame, bitmaps: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows set in bitmaps from `build_position_bitmaps`, or drop them with ``left_anti``."""
    word = try_element_at(_WORDS, _row_bucket_index(_WORD_ROWS))
    blocks = scan.withColumn(_BLOCK, _row_bucket_index(_BLOCK_ROWS))
    lookup = bitmaps.select(*_BLOCK_KEY, _WORDS)
    filtered = lookup_join(
        blocks, lookup, _BLOCK_KEY, how, word.bitwiseAND(_row_bit_mask()) != 0
    )
    return filtered.drop(*POSITION_COLUMNS, _BLOCK)


def locate_keys(scan: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return position bitmaps for the rows that match ``keys_df`` on all of its columns."""
    key_positions = scan.select(*keys_df.columns, *POSITION_COLUMNS)
    return build_position_bitmaps(
        lookup_join(key_positions, keys_df, keys_df.columns, "left_semi")
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows that match ``keys_df``, or drop them with ``left_anti``.

    Key matching is null-safe. If ``df`` has `POSITION_COLUMNS`, they are dropped from the result
    and full rows are not shuffled, even when ``keys_df`` is too large to broadcast.
    """
    if AT_ROW in df.columns and not fits_broadcast(keys_df):
        keys_df = materialize(keys_df)
        if not fits_broadcast(keys_df):
            return filter_by_bitmaps(df, locate_keys(df, keys_df), how)
    return lookup_join(df.drop(*POSITION_COLUMNS), keys_df, keys_df.columns, how)


def _row_bucket_index(bucket_size: int) -> Column:
    return expr(f"{AT_ROW} DIV {bucket_size}")


def _row_bit_mask() -> Column:
    return expr(f"shiftleft(1L, int({AT_ROW} % {_WORD_ROWS}))")
