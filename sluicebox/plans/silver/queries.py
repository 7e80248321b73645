"""Silver jobs that run on an extract in a scratch warehouse, and quality rule reports."""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.operators.quality import rejected_rows
from sluicebox.plans.feeds import Extract, open_feed
from sluicebox.plans.schemas import (
    EVENT_ID,
    VALIDATED_EVENT,
    SILVER_REJECTED,
    SILVER_VALID,
)
from sluicebox.plans.settings import FUTURE_TOLERANCE, LATE_THRESHOLD, Settings
from sluicebox.plans.silver.extra_fields import with_extra_columns
from sluicebox.plans.silver.refresh import rebuild_silver
from sluicebox.plans.silver.staging import (
    compare_settings,
    strict_profile,
    with_reasons_text,
)
from sluicebox.plans.silver.streams import valid_stream
from sluicebox.session import overriding
from sluicebox.sources.tables import TableSpec, Warehouse
from sluicebox.streaming.sinks import resume_incremental

SILVER_STAGED = TableSpec(
    "silver_staged",
    "silver",
    "Every delivery with its verdict, for inspection.",
    VALIDATED_EVENT,
    rebalance=False,
)

TRIAL_SETTINGS = {FUTURE_TOLERANCE: "299", LATE_THRESHOLD: "3600"}


def silver_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row, flattened and typed, with its validation result.

    The rows are streamed through the same staging step that feeds both silver tables.
    """
    staged = Warehouse.scratch(spark).table(SILVER_STAGED)
    resume_incremental(Extract(spark, data_dir).staged_stream(), staged)
    return with_reasons_text(staged.read())


def silver_valid_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream accepted rows, deduplicated by event id, into the valid table and return its rows.

    Ids are kept in state only until the watermark expires them, which bounds the state size.
    """
    extract = Extract(spark, data_dir)
    valid = Warehouse.scratch(spark).table(SILVER_VALID)
    resume_incremental(valid_stream(extract.staged_stream(), extract.settings), valid)
    return valid.read()


def silver_rejected_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream failed deliveries into the rejected (quarantine) table and return its rows.

    Each row includes its failure reasons. Duplicates are kept.
    """
    rejected = Warehouse.scratch(spark).table(SILVER_REJECTED)
    resume_incremental(
        rejected_rows(Extract(spark, data_dir).staged_stream()), rejected
    )
    return with_reasons_text(rejected.read())


def silver_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of silver, for use after a rule change or state loss.

    Overwrites both tables in batch and returns the valid rows: each event's first accepted delivery.
    """
    return rebuild_silver(
        Warehouse.scratch(spark), Extract(spark, data_dir).staged()
    ).read()


def silver_settings_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the effect of different thresholds before applying them.

    Counts rows by validation result and late-arrival flag under the defaults and `TRIAL_SETTINGS`.
    """
    feed = open_feed(spark, data_dir)
    default_settings = Settings(feed.settings.as_of)
    with overriding(spark, TRIAL_SETTINGS):
        custom_settings = Settings.from_session(spark, default_settings.as_of)
    return compare_settings(feed.changes(), default_settings, custom_settings)


def strict_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery that strict mode rejects, with its strict and non-strict results."""
    feed = open_feed(spark, data_dir)
    return strict_profile(feed.changes(), feed.settings)


def extra_fields_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ``_extra_fields`` JSON into typed columns, one row per valid event."""
    events = open_feed(spark, data_dir).valid(EVENT_ID, "_extra_fields")
    return with_extra_columns(events).drop("_extra_fields")
