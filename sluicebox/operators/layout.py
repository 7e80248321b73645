"""Parquet file sizing, compaction and clustering for fast reads. Output paths must not exist."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, least, pmod, xxhash64

from sluicebox.operators.joins import lookup_join
from sluicebox.sources.scratch import estimated_bytes, materialize

TARGET_FILE_BYTES = 128 * 1024 * 1024
TARGET_FILE_ROWS = 500_000
MIN_CLUSTERED_FILES = 12


def file_path() -> Column:
    """Return the path of each row's source file."""
    return col("_metadata.file_path")


def write_sized_files(
    df: DataFrame,
    path: str,
    partition_by: str,
    spread_by: str,
    file_rows: int = TARGET_FILE_ROWS,
) -> None:
    """Write Parquet partitioned by ``partition_by``, in the fewest files of about ``file_rows``.

    No file exceeds twice that row count. Large partitions are distributed across tasks by the hash
    of ``spread_by``, which should therefore be a key column.
    """
    file_counts = df.groupBy(partition_by).agg(
        ceil(count("*") / file_rows).alias("_files")
    )
    shuffled = _repartition_by_output_file(
        df, partition_by, xxhash64(spread_by), file_counts
    )
    shuffled.write.option("maxRecordsPerFile", 2 * file_rows).partitionBy(
        partition_by
    ).parquet(path)


def compact_files(
    source: DataFrame, path: str, partition_by: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact a file scan into files of about ``file_bytes``, partitioned by ``partition_by``."""
    source_files = source.select(
        partition_by, file_path(), "_metadata.file_size"
    ).distinct()
    file_counts = source_files.groupBy(partition_by).agg(
        least(ceil(F.sum("file_size") / file_bytes), count("*")).alias("_files")
    )
    position_hash = xxhash64(file_path(), "_metadata.row_index")
    shuffled = _repartition_by_output_file(
        source, partition_by, position_hash, file_counts
    )
    shuffled.write.partitionBy(partition_by).parquet(path)


def cluster_files(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    file_bytes: int = TARGET_FILE_BYTES,
    min_files: int = MIN_CLUSTERED_FILES,
) -> None:
    """Write files with disjoint, sorted ranges of ``columns`` to enable data skipping.

    Ranges are balanced by row count: a skewed value in one column is split by the next column.
    """
    num_files = max(min_files, math.ceil(estimated_bytes(df) / file_bytes))
    df.repartitionByRange(num_files, *columns).sortWithinPartitions(
        *columns
    ).write.parquet(path)


def _repartition_by_output_file(
    df: DataFrame, partition_by: str, row_hash: Column, file_counts: DataFrame
) -> DataFrame:
    """Repartition so each output partition gets one dedicated task per file in ``file_counts``."""
    # There is one row per output partition, so an unpartitioned window is safe.
    cumulative_files = F.sum("_files").over(Window.orderBy(partition_by))
    plan = materialize(
        file_counts.withColumn("_first_task", cumulative_files - col("_files"))
    )
    num_tasks = plan.agg(F.sum("_files")).first()[0] or 1
    task_id = col("_first_task") + pmod("_spread", "_files")
    return (
        lookup_join(df.withColumn("_spread", row_hash), plan, [partition_by], "inner")
        .repartitionById(num_tasks, task_id.cast("int"))
        .select(*df.columns)
    )
