"""Stream health reports built from `progress.ProgressLog` records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    expr,
    inline,
    isnotnull,
    last,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
    unix_millis,
    unix_seconds,
    zeroifnull,
)

from sluicebox.operators.sequences import with_sequence_columns
from sluicebox.operators.shape import union_by_name


def watermark_lag(progress_df: DataFrame) -> DataFrame:
    """Report dropped row counts and watermark lag for each run of a deduplicating stream.

    The lag is the latest ingestion time minus the watermark. It turns negative when a future-dated
    event has advanced the watermark, after which on-time rows are dropped as late.
    """
    count_cols = ("input_rows", "accepted_rows", "late_dropped", "written_rows")
    runs_df = progress_df.groupBy("stream", "query_id", "run_id").agg(
        F.min("recorded_ms").alias("recorded_ms"),
        *(zeroifnull(F.sum(name)).alias(name) for name in count_cols),
        F.max("watermark").alias("watermark"),
        F.max("newest_ingested_seconds").alias("newest_ingested_seconds"),
        max_by("remembered_ids", "batch_id").alias("remembered_ids"),
    )
    query_window = Window.partitionBy("stream", "query_id").orderBy("recorded_ms")
    watermark = F.max("watermark").over(query_window)
    lag = F.max("newest_ingested_seconds").over(query_window) - unix_seconds(watermark)
    return runs_df.select(
        row_number()
        .over(Window.partitionBy("stream").orderBy("recorded_ms"))
        .alias("run"),
        *count_cols,
        _duplicates_dropped(),
        watermark.alias("watermark_after"),
        lag.alias("lag_seconds"),
        zeroifnull(last("remembered_ids", True).over(query_window)).alias(
            "remembered_ids"
        ),
    )


def reconcile_batches(progress_df: DataFrame) -> DataFrame:
    """Count rejected, late, duplicate and written rows for each batch of a deduplicating stream."""
    batches_df = progress_df.filter(isnotnull("batch_id")).fillna(
        0, ["input_rows", "accepted_rows"]
    )
    return batches_df.select(
        "batch_id",
        "input_rows",
        expr("input_rows - accepted_rows").alias("rejected_rows"),
        "late_dropped",
        _duplicates_dropped(),
        "written_rows",
        "watermark",
        "remembered_ids",
    )


def batch_metrics(
    progress_df: DataFrame, source_files: Mapping[str, DataFrame]
) -> DataFrame:
    """Report the duration, throughput, backlog, state size and wall-clock latency of each batch.

    ``source_files`` lists each stream's input files. The backlog is the number of files pending
    when a batch ended. Latency is measured from its oldest file's modification time to its end.
    """
    batches_df = progress_df.filter(isnotnull("batch_id")).withColumn(
        "ended_ms", unix_millis("started_at") + col("duration_ms")
    )
    backlog_df = _file_backlog(batches_df, source_files)
    return batches_df.join(backlog_df, ["stream", "run_id", "batch_id"]).select(
        "stream",
        "run_id",
        "batch_id",
        "started_at",
        (col("duration_ms") / 1000).alias("duration_seconds"),
        zeroifnull("input_rows").alias("input_rows"),
        try_divide(zeroifnull("input_rows") * 1000, "duration_ms").alias(
            "rows_per_second"
        ),
        "backlog_files",
        zeroifnull("remembered_ids").alias("remembered_ids"),
        "state_bytes",
        ((col("ended_ms") - col("oldest_file_ms")) / 1000).alias(
            "processing_latency_seconds"
        ),
        "watermark",
    )


def _duplicates_dropped() -> Column:
    return expr("accepted_rows - late_dropped - written_rows").alias(
        "duplicate_dropped"
    )


def _file_backlog(
    batches_df: DataFrame, source_files: Mapping[str, DataFrame]
) -> DataFrame:
    """Count files written by the end of each batch, minus those up to the latest one processed."""
    processed_ms = F.max("newest_file_ms").over(
        Window.partitionBy("query_id").orderBy("batch_id")
    )
    boundaries = array(
        struct(col("ended_ms").alias("at_ms"), lit(1).alias("sign")),
        struct(zeroifnull("taken_ms").alias("at_ms"), lit(-1).alias("sign")),
    )
    boundaries_df = batches_df.withColumn("taken_ms", processed_ms).select(
        "stream", "run_id", "batch_id", inline(boundaries)
    )
    file_count_dfs = [
        files_df.groupBy(unix_millis("modificationTime").alias("at_ms")).agg(
            lit(stream_name).alias("stream"), count("*").alias("files")
        )
        for stream_name, files_df in source_files.items()
    ]
    timeline_df = union_by_name([boundaries_df, *file_count_dfs])
    order_by = ["at_ms", asc_nulls_first("run_id"), "batch_id", "sign"]
    cumulative_df = with_sequence_columns(
        timeline_df, ["stream"], order_by, total_before={"so_far": col("files")}
    )
    return cumulative_df.groupBy("stream", "run_id", "batch_id").agg(
        F.sum(col("sign") * col("so_far")).alias("backlog_files")
    )
