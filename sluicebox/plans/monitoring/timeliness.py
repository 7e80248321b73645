"""Timeliness metrics: late arrivals, latency and producer clock skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, isnull, median

from sluicebox.functions.columns import percent
from sluicebox.functions.times import seconds_between
from sluicebox.operators.percentiles import exact_summary
from sluicebox.plans.schemas import LATENCY, PRODUCER


def late_arrival_rate(
    valid: DataFrame, group_by: Sequence[str] = ("dt", PRODUCER)
) -> DataFrame:
    """Compute the percentage of late events. Events with unknown latency count as on time."""
    counts = valid.groupBy(*group_by).agg(
        count("*").alias("event_count"),
        count_if("_is_late_arrival").alias("late_count"),
        count_if(isnull(LATENCY)).alias("unknown_count"),
    )
    return counts.withColumn("late_pct", percent("late_count", "event_count"))


def latency_summary(valid: DataFrame, group_by: Sequence[str] = ("wiki",)) -> DataFrame:
    """Compute exact statistics for publication-to-producer and publication-to-silver latency."""
    measures = [
        col(LATENCY).alias("ingestion"),
        seconds_between("meta_dt", "_silver_loaded_at").alias("end_to_end"),
    ]
    latencies = valid.unpivot(list(group_by), measures, "measure", "seconds")
    summary = exact_summary(
        latencies, [*group_by, "measure"], "seconds", {"p50": 0.5, "p95": 0.95}
    )
    renames = {name: f"{name}_seconds" for name in ("min", "mean", "p50", "p95", "max")}
    return summary.withColumnsRenamed(renames | {"count": "value_count"})


def clock_offsets(valid: DataFrame) -> DataFrame:
    """Compute each producer's daily median latency and its offset from the median across producers.

    Producers read the same source, so a persistent offset indicates clock skew. A negative median
    latency means the producer's clock is behind. Each window partition has one row per producer.
    """
    latencies = valid.select(PRODUCER, "dt", LATENCY).dropna()
    medians = exact_summary(
        latencies, [PRODUCER, "dt"], LATENCY, {"median_seconds": 0.5}
    )
    producer_median = col("median_seconds")
    return medians.select(
        PRODUCER,
        "dt",
        col("count").alias("event_count"),
        producer_median,
        (
            producer_median - median(producer_median).over(Window.partitionBy("dt"))
        ).alias("offset_seconds"),
        (producer_median < 0).alias("clock_behind"),
    )
