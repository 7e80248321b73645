"""Exact order statistics for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, shiftright, try_divide, when

from sluicebox.functions.columns import any_of
from sluicebox.operators.joins import lookup_join

_BLOCK_BITS = 14


def exact_summary(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``count``, ``min``, ``mean``, named percentiles and ``max`` of integers per group.

    Percentiles are linearly interpolated and NULLs are ignored. Spark's ``percentile`` holds all of
    a group's values in one task's memory. To avoid that, a first pass counts values in blocks of
    16,384 consecutive integers, and a second ranks only the blocks that contain a required rank.
    """
    values = df.select(
        *keys, value_col, shiftright(value_col, _BLOCK_BITS).alias("_block")
    )
    block_filters = [col("count") == 0]
    for fraction in percentiles.values():
        for round_func in (floor, ceil):
            offset = round_func(_percentile_rank(fraction)) - col("_below")
            block_filters.append((offset >= 0) & (offset < col("_size")))
    blocks = _compute_block_ranks(values, keys, value_col).filter(any_of(block_filters))
    stat_cols = ["count", "min", "mean", "max"]
    running_count = F.sum("_times").over(
        Window.partitionBy(*keys, "_below").orderBy(value_col)
    )
    ranked = (
        lookup_join(values, blocks, [*keys, "_block"], "inner")
        .groupBy(*keys, *stat_cols, "_below", value_col)
        .agg(F.count(value_col).alias("_times"))
        .withColumn("_first_rank", col("_below") + running_count - col("_times"))
    )

    def value_at_rank(rank: Column) -> Column:
        return F.max(when(col("_first_rank") <= rank, col(value_col))).cast("double")

    def interpolate(rank: Column) -> Column:
        lower = value_at_rank(floor(rank))
        upper = value_at_rank(ceil(rank))
        return lower + (rank - floor(rank)) * (upper - lower)

    aggs = (
        interpolate(_percentile_rank(fraction)).alias(name)
        for name, fraction in percentiles.items()
    )
    summary = ranked.groupBy(*keys, *stat_cols).agg(*aggs)
    return summary.select(*keys, "count", "min", "mean", *percentiles, "max")


def _percentile_rank(fraction: float) -> Column:
    return fraction * (col("count") - 1)


def _compute_block_ranks(
    values: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each block's size, its starting rank and the summary statistics of its group."""
    blocks = values.groupBy(*keys, "_block").agg(
        F.count(value_col).alias("_size"),
        F.sum(col(value_col).cast("decimal(38,0)")).alias("total"),
        F.min(value_col).alias("min"),
        F.max(value_col).alias("max"),
    )
    group_window = Window.partitionBy(*keys)
    count = F.sum("_size").over(group_window)
    return blocks.select(
        *keys,
        "_block",
        "_size",
        (F.sum("_size").over(group_window.orderBy("_block")) - col("_size")).alias(
            "_below"
        ),
        count.alias("count"),
        F.min("min").over(group_window).alias("min"),
        try_divide(F.sum("total").over(group_window).cast("double"), count).alias(
            "mean"
        ),
        F.max("max").over(group_window).alias("max"),
    )
