"""Batch deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    col,
    isnull,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sluicebox.functions.columns import ColumnOrName, null_safe_hash

UNRESOLVED_TIE = "_undecided"


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key, numbered from 1 in ``rank_col``.

    For limits up to 1,000, Spark plans a partial ``WindowGroupLimit`` before the shuffle. Each
    input partition then emits at most ``limit`` rows per key, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given sort order."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")


def first_per_key_unless(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], is_exempt: Column
) -> DataFrame:
    """Deduplicate like `first_per_key`, but keep all rows matching ``is_exempt``, in one pass.

    An exempt row is grouped only with its exact duplicates in the same input partition, which all
    tie at rank 1. Shuffle partitioning never depends on row order, so task retries are safe.
    """
    salt = when(is_exempt, xxhash64(null_safe_hash(df.columns), spark_partition_id()))
    temp_cols = {
        "_apart": salt,
        "_tie": when(~is_exempt, monotonically_increasing_id()),
    }
    rank = F.rank().over(Window.partitionBy(*keys, "_apart").orderBy(*order, "_tie"))
    ranked = df.withColumns(temp_cols).withColumn("_rank", rank)
    return ranked.filter(col("_rank") == 1).drop("_rank", *temp_cols)


def deterministic_order(
    df: DataFrame, keys: Sequence[str], first: Sequence[str]
) -> list[Column]:
    """Return an ascending sort order on ``first``, with other non-key columns as tiebreakers."""
    tiebreakers = [name for name in df.columns if name not in (*keys, *first)]
    return [asc_nulls_last(name) for name in (*first, *tiebreakers)]


def min_by_rank(
    df: DataFrame, keys: Sequence[str], ranks: Sequence[Column], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the row with the lowest integer ``ranks`` per key, NULLs last.

    `UNRESOLVED_TIE` flags keys where rows tie for first but differ in those columns, detected by
    comparing their minimum and maximum hashes. The maximum is found using bitwise-inverted ranks,
    so the column values are shuffled only once.
    """
    order = [
        expr for rank in ranks for expr in (isnull(rank).cast("int"), zeroifnull(rank))
    ]
    digest = null_safe_hash(columns).alias("digest")
    min_row = F.min(struct(*order, digest, struct(*columns).alias("values")))
    max_row = F.max(struct(*map(bitwise_not, order), digest))
    aggregated = df.groupBy(*keys).agg(
        min_row["values"].alias("_values"),
        (min_row["digest"] != max_row["digest"]).alias(UNRESOLVED_TIE),
    )
    return aggregated.select(*keys, "_values.*", UNRESOLVED_TIE)
