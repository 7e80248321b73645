"""Change feeds, time travel and audit trails derived from the correction log."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    equal_null,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from sluicebox.functions.times import to_utc, parse_iso
from sluicebox.operators.changes import (
    CHANGE_OP,
    CHANGE_SEQ,
    DELETE,
    INSERT,
    build_audit_trail,
    derive_changes,
    get_latest_changes,
    state_as_of,
    filter_valid_changes,
    drop_deletes,
)
from sluicebox.operators.dedup import first_per_key
from sluicebox.operators.joins import lookup_join
from sluicebox.operators.quality import accepted_rows, is_rejected
from sluicebox.plans.schemas import EVENT_ID, LONG, SILVER_EVENT, TEXT, build_schema
from sluicebox.plans.settings import Settings
from sluicebox.plans.silver.refresh import valid_events
from sluicebox.plans.silver.staging import stage
from sluicebox.sources.scratch import materialize
from sluicebox.sources.tables import TableSpec

VALID_FEED = TableSpec(
    "silver_valid_feed",
    "silver",
    "What corrections did to the valid table: each event's whole row before and after.",
    build_schema(
        _event_id=TEXT,
        change_op=TEXT,
        change_seq=LONG,
        changed_columns=ArrayType(TEXT),
        before=SILVER_EVENT,
        after=SILVER_EVENT,
    ),
)

AUDITED_FIELDS = (
    "bot",
    "dt",
    "length.new",
    "length.old",
    "timestamp",
    "title",
    "type",
    "user",
    "wiki",
)


def filter_corrected_events(df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the rows whose event ID appears in the correction log."""
    corrected_ids = corrections.select(EVENT_ID).dropna().distinct()
    return lookup_join(df, corrected_ids, [EVENT_ID], "left_semi")


def valid_change_feed(
    valid_df: DataFrame, corrections: DataFrame, settings: Settings
) -> DataFrame:
    """Derive the valid table's change feed from corrections, comparing only corrected events."""
    latest_changes = materialize(get_latest_changes(corrections, [EVENT_ID]))
    after_df = accepted_rows(stage(drop_deletes(latest_changes), settings))
    change_feed = derive_changes(
        filter_corrected_events(valid_df, latest_changes), after_df, [EVENT_ID]
    )
    return change_feed.join(latest_changes.select(EVENT_ID, CHANGE_SEQ), EVENT_ID)


def row_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Diff two snapshots into ``delete`` and ``insert`` rows, preserving duplicates."""
    deleted_df = before_df.exceptAll(after_df).select(lit(DELETE).alias(CHANGE_OP), "*")
    return deleted_df.union(after_df.exceptAll(before_df).select(lit(INSERT), "*"))


def bronze_as_of(
    bronze_df: DataFrame, corrections: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the bronze rows ingested by ``as_of``, applying the corrections committed by then."""
    as_of = to_utc(as_of)
    ingested_df = bronze_df.filter(parse_iso("_ingested_at") <= lit(as_of))
    return state_as_of(ingested_df, corrections, [EVENT_ID], as_of, by="committed_at")


def build_correction_history(corrections: DataFrame) -> DataFrame:
    """Return each corrected event's numbered versions, with validity periods and changed fields."""
    return build_audit_trail(corrections, [EVENT_ID], "committed_at", AUDITED_FIELDS)


def valid_versions(
    bronze_df: DataFrame, corrections: DataFrame, settings: Settings
) -> DataFrame:
    """Build an SCD Type 2 history of each event's valid ``row``, including why each version ended.

    An event's first accepted delivery is valid from ingestion until a correction is committed.
    Rows are deduplicated first, so each event's window contains at most one row per commit.
    """
    row = struct(*SILVER_EVENT.names)
    initial_versions = valid_events(
        stage(bronze_df, settings).dropna(subset=["_ingested_at"])
    ).select(EVENT_ID, col("_ingested_at").alias("valid_from"), row.alias("row"))
    valid_changes = filter_valid_changes(corrections, [EVENT_ID])
    latest_per_commit = first_per_key(
        valid_changes, [EVENT_ID, "committed_at"], [desc(CHANGE_SEQ)]
    )
    removal_reason = when(col(CHANGE_OP) == DELETE, "deleted").when(
        is_rejected(), "rejected"
    )
    corrected_versions = stage(
        latest_per_commit, settings, keep=[CHANGE_SEQ, CHANGE_OP, "committed_at"]
    ).select(
        EVENT_ID,
        col("committed_at").alias("valid_from"),
        when(isnull(removal_reason), row).alias("row"),
        CHANGE_SEQ,
        removal_reason.otherwise("updated").alias("effect"),
    )
    event_window = Window.partitionBy(EVENT_ID).orderBy(
        "valid_from", desc_nulls_last(CHANGE_SEQ)
    )
    max_prior_seq = F.max(CHANGE_SEQ).over(
        event_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        initial_versions.unionByName(corrected_versions, allowMissingColumns=True)
        .withColumn("wins", isnull(max_prior_seq) | (col(CHANGE_SEQ) > max_prior_seq))
        .filter("wins")
        .withColumn("differs", ~equal_null("row", lag("row").over(event_window)))
        .filter("differs")
        .withColumn("valid_to", lead("valid_from").over(event_window))
        .withColumn("ended_by", lead("effect").over(event_window))
        .filter(isnotnull("row"))
        .withColumn("version", row_number().over(event_window))
        .select(
            EVENT_ID, "version", "valid_from", "valid_to", CHANGE_SEQ, "ended_by", "row"
        )
    )
