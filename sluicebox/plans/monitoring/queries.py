"""Monitoring reports on an extract or a warehouse."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from sluicebox.functions.times import to_utc
from sluicebox.operators.profiles import profile_columns, find_unicode_variants
from sluicebox.plans.events import PAGE_KEY, PUBLICATION_ORDER, SIZE_COLUMNS, is_type
from sluicebox.plans.feeds import Extract, open_feed
from sluicebox.plans.monitoring import deliveries, rejections, timeliness, watermarks
from sluicebox.plans.schemas import LATENCY, PRODUCER
from sluicebox.plans.silver.extra_fields import key_profile


def failures_by_combination(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Rank recent rejection causes by frequency, to help prioritize fixes.

    Returns one row per combination of failure reasons. Only rows dated on or after ``days`` days
    before the ``as_of`` date are counted.
    """
    feed = open_feed(spark, data_dir)
    start_date = to_utc(feed.settings.as_of).date() - timedelta(days=days)
    return rejections.rank_failures(
        rejections.failures_by_combination(feed.rejected(start_date))
    )


def failures_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each quality dimension rejects, and those that would pass without it.

    Always returns four rows. A delivery is counted under every dimension it fails.
    """
    return rejections.failures_by_dimension(open_feed(spark, data_dir).staged())


def rule_failures_by_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute quality rule failures to producers.

    Returns one row per producer, schema version and failed rule, with the failure count and the
    first and last occurrence.
    """
    feed = open_feed(spark, data_dir)
    return rejections.failures_by_rule(feed.changes(), feed.settings)


def rejection_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each producer's rejection rate.

    Returns one row per producer and day. ``alert`` is true if the rejection rate is more than
    three times that of the previous seven days.
    """
    return rejections.rejection_alerts(open_feed(spark, data_dir).staged())


def rejected_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 rejected rows per combination of failure reasons for manual review.

    Sampling is uniform within each combination and deterministic for a given input.
    """
    return rejections.review_sample(open_feed(spark, data_dir).rejected())


def late_arrival_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of valid events that arrived late, per producer and day."""
    feed = open_feed(spark, data_dir)
    return timeliness.late_arrival_rate(
        feed.valid("dt", PRODUCER, LATENCY, "_is_late_arrival")
    )


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency statistics per wiki, suitable for SLA checks.

    Returns two rows per wiki: publication to producer, and publication to silver.
    """
    feed = open_feed(spark, data_dir)
    return timeliness.latency_summary(
        feed.valid("wiki", LATENCY, "meta_dt", "_silver_loaded_at")
    )


def producer_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate producer clock skew, which distorts latencies and late-arrival flags.

    Returns one row per producer and day, with the offset of its median latency from the median
    across producers.
    """
    return timeliness.clock_offsets(
        open_feed(spark, data_dir).valid(PRODUCER, "dt", LATENCY)
    )


def watermark_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted rows that arrive behind the watermark and so reach neither silver table.

    Assumes hourly runs with the configured delay. ``event_lost`` is true if every delivery of the
    event is dropped.
    """
    feed = open_feed(spark, data_dir)
    return watermarks.dropped_by_watermark(
        feed.staged(), feed.settings.watermark_seconds
    )


def watermark_delay_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped rows and lost events for each candidate watermark delay."""
    return watermarks.compare_delays(open_feed(spark, data_dir).staged())


def watermark_state_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of event ids in state for each candidate watermark delay."""
    return watermarks.peak_state_size(open_feed(spark, data_dir).staged())


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between bronze and silver.

    Returns one row per date, where input rows equal the sum of rejected, duplicate and valid rows.
    For a warehouse, also counts rows that were dropped as late, corrected, or added by a backfill.
    """
    feed = open_feed(spark, data_dir)
    if isinstance(feed, Extract):
        return deliveries.row_counts(feed.changes(), feed.settings)
    return deliveries.stored_row_counts(feed.staged(), feed.valid(), feed.corrections())


def duplicate_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate deliveries that deduplication silently removes.

    Returns one row per event accepted more than once, flagged if its duplicates conflict or are
    too far apart for streaming deduplication to detect.
    """
    feed = open_feed(spark, data_dir)
    return deliveries.duplicate_deliveries(
        feed.staged(), feed.settings.watermark_seconds
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offsets to replay from the source, one row per contiguous range."""
    return deliveries.offset_gaps(open_feed(spark, data_dir).changes())


def producer_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely producer outages, one row per delivery gap longer than the lateness threshold."""
    feed = open_feed(spark, data_dir)
    return deliveries.find_producer_outages(
        feed.changes(), feed.settings.late_threshold_seconds
    )


def page_length_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits whose old length differs from the page's last length, suggesting a missed event."""
    feed = open_feed(spark, data_dir)
    columns = ("type", *PAGE_KEY, *PUBLICATION_ORDER, *SIZE_COLUMNS)
    return deliveries.find_length_mismatches(
        feed.valid(*columns, where=is_type("edit", "new"))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed as a basis for quality rules.

    Returns one row per column or struct field, with its NULL, distinct and empty string counts
    and its maximum string length.
    """
    return profile_columns(open_feed(spark, data_dir).changes())


def unicode_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit Unicode normalization, with one row per title or user name that has a non-NFC variant."""
    return find_unicode_variants(
        open_feed(spark, data_dir).changes(), ["title", "user"]
    )


def extra_fields_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the extra fields as candidates for new columns, one row per schema version and key."""
    return key_profile(open_feed(spark, data_dir).changes())
