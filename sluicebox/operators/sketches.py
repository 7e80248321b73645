"""Data sketches for approximate distinct counts, frequent items and set membership."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from sluicebox.functions.columns import ColumnOrName, all_of, as_column
from sluicebox.operators.joins import lookup_join

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
_HLL_BITS = 14

# Merge sketches in two stages, so that no single task merges a sketch from every input split.
_MERGE_GROUPS = 256

# A split-block Bloom filter: a key sets two bits in each word of one 256-bit block.
# At 12 bits per key, the false positive rate is about 0.5%.
_BLOOM_WORDS = ("word_0", "word_1", "word_2", "word_3")
_BLOOM_BITS_PER_KEY = 12


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate non-NULL values into a HyperLogLog sketch that can be stored and merged."""
    # Hash first, because the sketch ignores empty strings.
    return hll_sketch_agg(when(isnotnull(value), xxhash64(value)), _HLL_BITS)


def estimate_distinct(sketch: ColumnOrName) -> Column:
    """Merge sketches from `distinct_sketch` and estimate the overall distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch))


def frequent_items(df: DataFrame, item: ColumnOrName, one_in: int) -> DataFrame:
    """Return each ``item`` with a frequency of at least ``1 / one_in`` and its estimated ``count``.

    Regardless of row order, estimates never undercount, and overcount by less than half the
    threshold. Each task keeps about ``10 * one_in`` counters, independent of cardinality.
    """
    num_counters = 10 * one_in
    sketches = (
        df.select(
            as_column(item).alias("item"),
            (spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .dropna()
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(item, {num_counters})").alias("sketch"),
            count("*").alias("rows"),
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {2 * one_in})"
    # Group by a constant, because combining sketches over empty input raises an error.
    merged_df = sketches.groupBy(lit("all")).agg(
        expr(top_k_expr).alias("top"), F.sum("rows").alias("rows")
    )
    counts = merged_df.select(inline("top"), "rows")
    return counts.filter(col("count") * one_in >= col("rows")).drop("rows")


def bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of the non-NULL keys as a table of blocks, so it scales to any size."""
    keys = df.select(key).dropna()
    estimated_key_count = keys.agg(approx_count_distinct(key)).first()[0]
    num_blocks = max(
        1,
        math.ceil(estimated_key_count * _BLOOM_BITS_PER_KEY / (64 * len(_BLOOM_WORDS))),
    )
    return (
        keys.groupBy(_bloom_block(key, num_blocks).alias("block"))
        .agg(*(bit_or(mask).alias(word) for word, mask in _bloom_bits(key).items()))
        .withColumn("blocks", lit(num_blocks).cast("bigint"))
    )


def might_contain(df: DataFrame, key: str, bloom_df: DataFrame, name: str) -> DataFrame:
    """Flag rows whose key may be in a `bloom_filter`. Never yields a false negative or NULL."""
    first_block = bloom_df.select("blocks").first()
    probe_df = df.withColumn(
        "block", _bloom_block(key, first_block[0] if first_block else 1)
    )
    masks = _bloom_bits(key)
    all_bits_set = all_of(
        col(word).bitwiseAND(mask) == mask for word, mask in masks.items()
    )
    maybe_present = isnotnull(key) & coalesce(all_bits_set, lit(False))
    return lookup_join(probe_df, bloom_df, ["block"]).select(
        *df.columns, maybe_present.alias(name)
    )


def _bloom_block(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks))


def _bloom_bits(key: str) -> dict[str, Column]:
    """Return the key's bitmask for each word. Each bit position uses six bits of a second hash."""
    key_hash = xxhash64(lit("bits"), key)

    def build_mask(index: int) -> Column:
        position = shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), position)

    return {
        word: build_mask(2 * index).bitwiseOR(build_mask(2 * index + 1))
        for index, word in enumerate(_BLOOM_WORDS)
    }
