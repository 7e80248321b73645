"""Rejection metrics by failure reason and producer, and rejection rate alerts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from sluicebox.functions.columns import percent
from sluicebox.functions.times import utc_date
from sluicebox.operators.quality import (
    DIMENSIONS,
    FAILURE_REASONS,
    Rule,
    is_rejected,
    format_reasons,
)
from sluicebox.operators.sampling import stratified_sample
from sluicebox.plans.schemas import EVENT_ID, PRODUCER
from sluicebox.plans.settings import Settings
from sluicebox.plans.silver.rules import event_rules
from sluicebox.plans.silver.staging import prepare

_REVIEW_COLUMNS = (EVENT_ID, "type", "title", "wiki", "meta_dt", PRODUCER, "dt")


def failures_by_combination(rejected: DataFrame) -> DataFrame:
    """Count rejected rows per combination of failure reasons."""
    return rejected.groupBy(format_reasons().alias(FAILURE_REASONS)).agg(
        count("*").alias("failure_count")
    )


def rank_failures(counts: DataFrame) -> DataFrame:
    """Rank the output of `failures_by_combination` by descending count.

    The unpartitioned window is safe because four dimensions give at most 15 combinations.
    """
    position = row_number().over(Window.orderBy(desc("failure_count"), FAILURE_REASONS))
    return counts.withColumn("position", position).orderBy("position")


def failures_by_dimension(staged: DataFrame) -> DataFrame:
    """Compute each dimension's failure count and rate, and count rows that fail only that one."""

    def build_metrics(dimension: str) -> Column:
        has_failed = array_contains(FAILURE_REASONS, dimension)
        return struct(
            lit(dimension).alias("dimension"),
            count_if(has_failed).alias("failure_count"),
            count_if(has_failed & (F.size(FAILURE_REASONS) == 1)).alias("sole_count"),
            percent(count_if(has_failed), count("*")).alias("failure_pct"),
        )

    return staged.agg(array(*map(build_metrics, DIMENSIONS)).alias("rows")).select(
        inline("rows")
    )


def failures_by_rule(bronze: DataFrame, settings: Settings) -> DataFrame:
    """Count failures per rule, producer and schema version in a single pass over bronze."""

    def build_metrics(rule: Rule) -> Column:
        failed_at = when(col(rule.name), col("_ingested_at"))
        return struct(
            lit(rule.name).alias("rule"),
            count_if(rule.name).alias("failed_rows"),
            count("*").alias("group_rows"),
            percent(count_if(rule.name), count("*")).alias("failed_pct"),
            F.min(failed_at).alias("first_seen"),
            F.max(failed_at).alias("last_seen"),
        )

    rules = event_rules(settings)
    return (
        prepare(bronze)
        .withColumns({rule.name: rule.broken for rule in rules})
        .groupBy(PRODUCER, "_schema_version")
        .agg(array(*map(build_metrics, rules)).alias("rows"))
        .select(PRODUCER, "_schema_version", inline("rows"))
        .filter(col("failed_rows") > 0)
    )


def rejection_alerts(
    staged: DataFrame, factor: int = 3, baseline_days: int = 7
) -> DataFrame:
    """Flag days when a producer's rejection rate exceeds ``factor`` times its trailing baseline.

    The window runs over daily aggregates, so each producer's partition has one row per day.
    """
    daily_counts = (
        staged.dropna(subset=["_ingested_at"])
        .groupBy(PRODUCER, utc_date("_ingested_at").alias("ingest_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(is_rejected()).alias("rejected_count"),
        )
    )
    producer_window = Window.partitionBy(PRODUCER).orderBy(unix_date("ingest_date"))
    baseline_window = producer_window.rangeBetween(-baseline_days, -1)
    baseline_rejected = F.sum("rejected_count").over(baseline_window)
    baseline_rows = F.sum("row_count").over(baseline_window)
    # Cross-multiply as decimals so that rounding and overflow cannot affect the comparison.
    scaled_current = col("rejected_count") * baseline_rows.cast("decimal(19,0)")
    scaled_baseline = col("row_count") * baseline_rejected.cast("decimal(19,0)")
    return daily_counts.withColumns(
        {
            "rejected_pct": percent("rejected_count", "row_count"),
            "baseline_pct": percent(baseline_rejected, baseline_rows),
            "alert": coalesce(scaled_current > factor * scaled_baseline, lit(False)),
        }
    )


def review_sample(rejected: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Take a deterministic sample, stratified by failure reasons to include rare combinations."""
    review_rows = rejected.select(
        format_reasons().alias(FAILURE_REASONS), *_REVIEW_COLUMNS
    )
    return stratified_sample(review_rows, [FAILURE_REASONS], size, seed)
