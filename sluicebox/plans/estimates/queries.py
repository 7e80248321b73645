"""Approximate queries on an extract or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.plans.estimates import summaries
from sluicebox.plans.feeds import Extract, open_feed, valid_events_of_type
from sluicebox.plans.schemas import LATENCY, PRODUCER
from sluicebox.sources.tables import Warehouse


def approx_unique_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct editors per period without rescanning the events.

    Stores a sketch per wiki and day, and merges them into one row per day, week and wiki.
    """
    sketch_table = Warehouse.scratch(spark).table(summaries.EDITOR_SKETCHES)
    edits = valid_events_of_type(
        open_feed(spark, data_dir), "edit", "wiki", "dt", "user"
    )
    sketch_table.replace(summaries.daily_editor_sketches(edits))
    return summaries.editors_by_period(sketch_table.read())


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency per producer and day for dashboards, without a sort."""
    return summaries.latency_percentiles(
        open_feed(spark, data_dir).valid(PRODUCER, "dt", LATENCY)
    )


def approx_hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages that skew the feed (at least 1 in 2,000 raw rows) in a single pass."""
    return summaries.frequent_pages(open_feed(spark, data_dir).changes())


def approx_seen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify replayed events that are definitely new, checking against the full landed history.

    Stores a Bloom filter of an extract's landed IDs, and probes it once per replayed ID.
    """
    extract = Extract(spark, data_dir)
    bloom_table = Warehouse.scratch(spark).table(summaries.SEEN_EVENTS)
    bloom_table.replace(summaries.build_seen_events_filter(extract.changes()))
    return summaries.flag_seen_events(extract.replay(), bloom_table.read())
