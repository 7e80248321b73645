"""Correction and backfill jobs, run on an extract in a scratch warehouse."""

from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit

from sluicebox.operators.changes import (
    CHANGE_OP,
    CHANGE_SEQ,
    INSERT,
    UPDATE,
    old_and_new_columns,
)
from sluicebox.operators.quality import FAILURE_REASONS
from sluicebox.operators.shape import flatten_structs
from sluicebox.plans.corrections import history
from sluicebox.plans.corrections.mend import REPAIRED_COLUMNS, get_repaired_events
from sluicebox.plans.corrections.readmit import reprocess_rejected
from sluicebox.plans.feeds import Extract, open_feed
from sluicebox.plans.schemas import (
    CORRECTION_LOG,
    EVENT_ID,
    PRODUCER,
    SILVER_REJECTED,
    SILVER_VALID,
)
from sluicebox.plans.silver.refresh import rebuild_silver, valid_events
from sluicebox.plans.silver.staging import stage, with_reasons_text
from sluicebox.sources.tables import Warehouse

AUDIT_TIMESTAMP = datetime(2024, 1, 20, tzinfo=timezone.utc)
REPLAYED_DAYS = (date(2024, 1, 17), date(2024, 1, 18))

_EVENT_COLUMNS = ("type", "title", "user", "bot", "wiki", "timestamp", "meta_dt")
_LENGTH_COLUMNS = ("length_old", "length_new")
_RAW_COLUMNS = (
    EVENT_ID,
    "id",
    *_EVENT_COLUMNS,
    "meta_offset",
    *_LENGTH_COLUMNS,
    "_ingested_at",
    "dt",
    "hour",
)


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change feed needed to apply the corrections to a replica of the valid table.

    Returns one row per inserted, updated or deleted event. The stored feed has full row images.
    """
    extract = Extract(spark, data_dir)
    corrections = extract.corrections()
    affected_df = history.filter_corrected_events(extract.changes(), corrections)
    before_df = valid_events(stage(affected_df, extract.settings))
    feed_table = Warehouse.scratch(spark).table(history.VALID_FEED)
    feed_table.append(
        history.valid_change_feed(before_df, corrections, extract.settings)
    )
    return feed_table.read().select(
        EVENT_ID,
        CHANGE_OP,
        CHANGE_SEQ,
        array_join("changed_columns", ",").alias("changed_columns"),
        *old_and_new_columns(["wiki", "title", "user", "length_new"]),
    )


def bronze_state_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AUDIT_TIMESTAMP
) -> DataFrame:
    """Return the bronze rows ingested by ``moment``, applying the corrections committed by then."""
    feed = open_feed(spark, data_dir)
    snapshot_df = history.bronze_as_of(feed.changes(), feed.corrections(), moment)
    return _flatten_raw(snapshot_df).select(*_RAW_COLUMNS, CHANGE_SEQ)


def correction_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per version of each corrected event, with its validity period and changes."""
    return history.build_correction_history(open_feed(spark, data_dir).corrections())


def silver_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of the valid table, with one row per event version.

    A version is valid from ``valid_from`` to ``valid_to`` (exclusive), when it was updated, rejected
    or deleted. The history is derived solely from the stored bronze rows and correction log.
    """
    feed = open_feed(spark, data_dir).in_bronze()
    versions = history.valid_versions(feed.changes(), feed.corrections(), feed.settings)
    row_fields = (f"row.{name}" for name in (*_EVENT_COLUMNS, *_LENGTH_COLUMNS, "dt"))
    return versions.select("*", *row_fields).drop("row")


def rejected_readmit(
    spark: SparkSession, data_dir: str, new_type: str = "external"
) -> DataFrame:
    """Reprocess rejected rows with ``new_type`` allowed, without a full refresh.

    Returns one row per event released from quarantine, showing whether it was inserted into the
    valid table.
    """
    extract = Extract(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    rebuild_silver(warehouse, extract.staged())
    relaxed_settings = replace(
        extract.settings, allowed_types=(*extract.settings.allowed_types, new_type)
    )
    return reprocess_rejected(warehouse, relaxed_settings).select(
        EVENT_ID,
        "released_rows",
        "outcome",
        "wiki",
        "title",
        "user",
        "meta_dt",
        "_ingested_at",
    )


def rejected_auto_mend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected events that do not need a correction from the source.

    Returns the repaired values of each event that exists only in quarantine but passes validation
    after fixing an unambiguous error, such as an epoch in milliseconds.
    """
    feed = open_feed(spark, data_dir)
    repaired_df = get_repaired_events(feed.changes(), feed.settings)
    return repaired_df.select(
        EVENT_ID, REPAIRED_COLUMNS, "wiki", "type", "title", "timestamp", "dt"
    )


def silver_destinations(warehouse: Warehouse) -> DataFrame:
    """Union the valid and rejected silver tables, recording each row's table as ``destination``."""
    valid_df = warehouse.table(SILVER_VALID).read().withColumn(FAILURE_REASONS, lit(""))
    rejected_df = with_reasons_text(warehouse.table(SILVER_REJECTED).read())
    output_columns = (
        EVENT_ID,
        "id",
        *_EVENT_COLUMNS,
        "_ingested_at",
        *_LENGTH_COLUMNS,
        "_is_late_arrival",
        "dt",
        FAILURE_REASONS,
    )
    return valid_df.select(lit("valid").alias("destination"), *output_columns).union(
        rejected_df.select(lit("rejected"), *output_columns)
    )


def _flatten_raw(raw_df: DataFrame) -> DataFrame:
    return flatten_structs(raw_df, ["meta", "length"])
