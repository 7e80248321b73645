"""Jobs that optimize the file layout of events. Each reads its output back to report file stats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, equal_null, expr, lit

from sluicebox.operators.layout import (
    cluster_files,
    compact_files,
    file_path,
    write_sized_files,
)
from sluicebox.plans.schemas import EVENT_ID, LANDING
from sluicebox.sources.landing import scan_partitioned


def write_by_date(valid: DataFrame, target: str) -> DataFrame:
    """Write materialized valid events partitioned by date, with a few large files per partition."""
    write_sized_files(valid, target, "dt", spread_by=EVENT_ID)
    output_df = _with_file_path(
        scan_partitioned(valid.sparkSession, target, valid.schema)
    )
    per_wiki_df = output_df.groupBy("dt", "file", "wiki").agg(
        count("*").alias("rows"), F.sum("length_new").alias("length_new")
    )
    # Each window partition covers a single file and holds only one row per wiki.
    file_row_count = expr("sum(rows) OVER (PARTITION BY file)")
    file_stats_df = per_wiki_df.withColumn("file_rows", file_row_count)
    return file_stats_df.groupBy("dt").agg(
        F.sum("rows").alias("row_count"),
        count_distinct("wiki").alias("wiki_count"),
        F.sum("length_new").alias("total_length_new"),
        count_distinct("file").alias("file_count"),
        F.max("file_rows").alias("largest_file_rows"),
    )


def compact_landing(spark: SparkSession, landing_path: str, target: str) -> DataFrame:
    """Compact hourly landing files into a few files per date, leaving the source unchanged."""
    source_df = scan_partitioned(spark, landing_path, LANDING)
    compact_files(source_df, target, "dt")
    source_stats_df = (
        _with_file_path(source_df)
        .groupBy("dt")
        .agg(count_distinct("file").alias("files_before"))
    )
    output_df = _with_file_path(scan_partitioned(spark, target, LANDING))
    output_stats_df = output_df.groupBy("dt").agg(
        count("*").alias("row_count"),
        count_distinct("hour").alias("hour_count"),
        count_distinct(EVENT_ID).alias("distinct_events"),
        count_distinct("file").alias("files_after"),
    )
    joined_df = output_stats_df.join(
        source_stats_df.withColumnRenamed("dt", "old_dt"), equal_null("dt", "old_dt")
    )
    return joined_df.select(
        *output_stats_df.columns[:-1], "files_before", "files_after"
    )


def cluster_by_wiki(valid: DataFrame, target: str) -> DataFrame:
    """Write valid events clustered by wiki and time, and return file stats per wiki."""
    cluster_files(valid, target, ["wiki", "meta_dt", EVENT_ID])
    output_df = _with_file_path(
        scan_partitioned(valid.sparkSession, target, valid.schema)
    )
    return output_df.groupBy("wiki").agg(
        count("*").alias("row_count"),
        F.min("meta_dt").alias("first_meta_dt"),
        F.max("meta_dt").alias("last_meta_dt"),
        count_distinct("file").alias("files_touched"),
        lit(len(output_df.inputFiles())).cast("bigint").alias("table_files"),
    )


def _with_file_path(scan_df: DataFrame) -> DataFrame:
    return scan_df.withColumn("file", file_path())
