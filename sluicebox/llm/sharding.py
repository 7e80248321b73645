"""Range-partition records into key-ordered shards of similar size using sampled splitters."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)

from sluicebox.functions.columns import ColumnOrName, as_column, unique_column_names
from sluicebox.llm.arrays import lengths_to_offsets
from sluicebox.llm.columns import constant_array
from sluicebox.llm.splitters import KeyRanges, sample_ranges, with_range_id
from sluicebox.sources.scratch import materialize


def assign_shards(
    records: DataFrame,
    n_shards: int,
    keys: Sequence[ColumnOrName],
    size: ColumnOrName,
    ranges_per_shard: int = 64,
) -> DataFrame:
    """Add a ``shard`` id and a consecutive ``slot`` within it, both zero-based and in key order.

    Each shard spans about ``ranges_per_shard`` sampled key ranges whose rows are numbered in
    parallel, so no task sorts an entire shard. Shard size deviates from the mean by at most ``2 /
    ranges_per_shard`` of the mean plus one record. The sample has 16 keys per range regardless of
    input size. The input is materialized once, so select only the required columns first.

    NULL keys sort first. A NULL, zero or negative size counts as 1. Records with equal keys,
    including duplicate rows, are adjacent in arbitrary order and may span a shard boundary. If
    keys are unique, the result is independent of input partitioning. Shards can be empty when there
    are too few records or an adjacent record exceeds the shard size. Empty input produces empty
    output. Existing ``shard`` and ``slot`` columns are overwritten; all others are preserved.
    """
    if n_shards < 1 or ranges_per_shard < 1:
        raise ValueError("shards and ranges_per_shard must be positive")
    key_col, size_col, range_col = unique_column_names(
        records.columns, "key", "size", "range"
    )
    sort_key = struct(
        *(as_column(part).alias(f"part{i}") for i, part in enumerate(keys))
    )
    temp_columns = {
        key_col: struct(
            sort_key.alias("given"), monotonically_increasing_id().alias("tie")
        ),
        size_col: greatest(as_column(size).cast("long"), lit(1)),
    }
    materialized_df = materialize(records.withColumns(temp_columns))
    keyed_df = materialized_df.select(
        col(key_col).alias("key"), col(size_col).alias("size")
    )
    is_unique = keyed_df.groupBy("key.given").count().filter(col("count") > 1).isEmpty()
    ranges = sample_ranges(
        keyed_df, n_shards * ranges_per_shard, "key.given" if is_unique else "key"
    )
    shard, first_slot = (
        constant_array(records.sparkSession, values)[col(range_col)]
        for values in _assign_ranges_to_shards(ranges, n_shards)
    )
    index_in_range = (
        row_number().over(Window.partitionBy(range_col).orderBy(key_col)) - 1
    )
    return (
        with_range_id(materialized_df, key_col, ranges.splitters, range_col)
        .withColumn("slot", index_in_range)
        .withColumns({"shard": shard, "slot": first_slot + col("slot")})
        .drop(key_col, size_col, range_col)
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with file names sorting in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _assign_ranges_to_shards(
    ranges: KeyRanges, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each range's shard, chosen by its midpoint, and the slot of its first record."""
    midpoints = np.cumsum(ranges.sizes) - ranges.sizes / 2
    shard_ids = np.minimum(
        midpoints * n_shards // max(ranges.sizes.sum(), 1), n_shards - 1
    ).astype(np.int32)
    row_offsets = lengths_to_offsets(ranges.rows)[:-1]
    return shard_ids, row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]
