"""Delivery audits: row count reconciliation, duplicate detection and gap detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    least,
    lit,
    struct,
    try_add,
    try_subtract,
    when,
    zeroifnull,
)

from sluicebox.functions.columns import null_safe_hash, alias_columns
from sluicebox.functions.times import (
    parse_iso,
    seconds_between,
    time_bucket_start,
    within_seconds,
)
from sluicebox.operators.changes import CHANGE_SEQ, filter_valid_changes
from sluicebox.operators.gaps import missing_ranges, silences
from sluicebox.operators.joins import lookup_join
from sluicebox.operators.quality import accepted_rows, is_rejected
from sluicebox.operators.sequences import with_sequence_columns
from sluicebox.operators.shape import flatten_structs, union_by_name
from sluicebox.plans.events import (
    CONTENT_COLUMNS,
    PAGE_KEY,
    PUBLICATION_ORDER,
    filter_page_writes,
)
from sluicebox.plans.schemas import EVENT_ID, LOADED_AT, PRODUCER
from sluicebox.plans.settings import Settings
from sluicebox.plans.silver.refresh import first_deliveries
from sluicebox.plans.silver.staging import stage
from sluicebox.sources.scratch import materialize


def row_counts(bronze: DataFrame, settings: Settings) -> DataFrame:
    """Count the input, rejected, duplicate and valid rows for each date.

    If all accepted deliveries of an event share a date, the counts do not depend on which one is
    kept. Only the few events that span multiple dates are re-read and deduplicated.
    """
    totals = materialize(_counts_by_date(stage(bronze, settings)))
    partial_counts = [totals.filter(isnull("scattered"))]
    multi_date_ids = totals.select(col("scattered").alias(EVENT_ID)).dropna()
    if not multi_date_ids.isEmpty():
        multi_date_rows = lookup_join(bronze, multi_date_ids, [EVENT_ID], "left_semi")
        accepted = materialize(accepted_rows(stage(multi_date_rows, settings)))
        partial_counts.append(accepted.select("dt", lit(1).alias("input_rows")))
        partial_counts.append(
            first_deliveries(accepted).select("dt", lit(1).alias("valid_rows"))
        )
    count_columns = ("input_rows", "rejected_rows", "valid_rows")
    duplicate_count = expr("input_rows - rejected_rows - valid_rows").alias(
        "duplicate_rows"
    )
    return (
        union_by_name(partial_counts)
        .groupBy("dt")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_columns))
        .select("dt", "input_rows", "rejected_rows", duplicate_count, "valid_rows")
    )


def _counts_by_date(staged: DataFrame) -> DataFrame:
    """Count rows per date.

    An event accepted on multiple dates gets a separate row, with its id in ``scattered``.
    """
    event_id = col(EVENT_ID)
    date_hash = null_safe_hash(["dt"])
    # Group accepted rows by event id (never NULL for them) and rejected rows by date.
    keys = [
        when(~is_rejected(), event_id).alias(EVENT_ID),
        when(is_rejected(), col("dt")),
    ]
    groups = staged.groupBy(*keys).agg(
        F.min("dt").alias("dt"),
        count("*").alias("copies"),
        (F.min(date_hash) != F.max(date_hash)).alias("days_differ"),
    )
    return groups.groupBy(
        "dt", when(col("days_differ"), event_id).alias("scattered")
    ).agg(
        F.sum("copies").alias("input_rows"),
        F.sum(when(isnull(event_id), col("copies"))).alias("rejected_rows"),
        count(event_id).alias("valid_rows"),
    )


def stored_row_counts(
    staged: DataFrame, valid: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Compute `row_counts` for a valid table populated by streams, corrections and backfills.

    An accepted row missing from the table counts as ``corrected`` if a correction overrode it, as
    a duplicate if its event is in the table, and otherwise as ``dropped`` (late). ``added`` rows
    are valid rows from a correction or backfill. Input plus added rows equal the sum of the rest.
    """
    flagged_sources = [
        staged.select(EVENT_ID, "dt", is_rejected().alias("failed")),
        valid.select(EVENT_ID, "dt", lit(True).alias("stored")),
        filter_valid_changes(corrections, [EVENT_ID]).select(
            EVENT_ID, lit(True).alias("corrected")
        ),
    ]
    by_event_date = union_by_name(flagged_sources).groupBy(EVENT_ID, "dt")
    event_date_counts = by_event_date.agg(
        count_if("failed").alias("failed"),
        count_if(~col("failed")).alias("accepted"),
        count("stored").alias("stored"),
        count("corrected").alias("corrected"),
    )
    # Each window partition has only one row per date of the event.
    is_stored, is_corrected = (
        F.sum(name).over(Window.partitionBy(EVENT_ID)) > 0
        for name in ("stored", "corrected")
    )
    matched_count = when(is_corrected, 0).otherwise(least("accepted", "stored"))
    unmatched_count = col("accepted") - matched_count
    counts = {
        "input_rows": col("failed") + col("accepted"),
        "rejected_rows": col("failed"),
        "duplicate_rows": when(is_stored & ~is_corrected, unmatched_count),
        "valid_rows": col("stored"),
        "dropped_rows": when(~is_stored & ~is_corrected, unmatched_count),
        "corrected_rows": when(is_corrected, unmatched_count),
        "added_rows": col("stored") - matched_count,
    }
    return (
        event_date_counts.select("dt", *alias_columns(counts))
        .filter(col("input_rows") + col("valid_rows") > 0)
        .groupBy("dt")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in counts))
    )


def rows_per_load(bronze: DataFrame) -> DataFrame:
    """Count rows and events per ingestion batch and date, showing how far back each batch wrote."""
    return bronze.groupBy(LOADED_AT, "dt").agg(
        count("*").alias("row_count"), count_distinct(EVENT_ID).alias("distinct_events")
    )


def rows_per_event(valid: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count rows per event id in both silver tables, for post-incident checks."""
    valid_ids = valid.select(EVENT_ID, lit(True).alias("is_valid"))
    all_ids = valid_ids.union(rejected.select(EVENT_ID, lit(False)))
    return all_ids.groupBy(EVENT_ID).agg(
        count_if("is_valid").alias("valid_rows"),
        count_if(~col("is_valid")).alias("rejected_rows"),
    )


def reconcile_corrections(
    valid: DataFrame, rejected: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Extend `rows_per_event` with each corrected event's latest correction and current values."""
    report_columns = ("wiki", "title", "user", "length_new")
    latest_changes = (
        filter_valid_changes(corrections, [EVENT_ID])
        .groupBy(EVENT_ID)
        .agg(F.max(CHANGE_SEQ))
    )
    silver_rows = union_by_name(
        table.select(EVENT_ID, *report_columns) for table in (valid, rejected)
    )
    corrected = lookup_join(
        silver_rows, latest_changes.toDF(EVENT_ID, CHANGE_SEQ), [EVENT_ID], "inner"
    )
    reconciled = rows_per_event(valid, rejected).join(corrected, EVENT_ID, "left")
    in_valid = (col("valid_rows") > 0).alias("in_valid")
    return reconciled.select(
        EVENT_ID, in_valid, "valid_rows", "rejected_rows", CHANGE_SEQ, *report_columns
    )


def duplicate_deliveries(staged: DataFrame, watermark_seconds: int) -> DataFrame:
    """Find events accepted more than once.

    Flags duplicates whose content conflicts or whose event times span more than the watermark delay.
    """
    content = struct(*CONTENT_COLUMNS)
    within_watermark = within_seconds(
        F.min("meta_dt"), F.max("meta_dt"), watermark_seconds
    )
    return (
        accepted_rows(staged)
        .groupBy(EVENT_ID)
        .agg(
            count("*").alias("copies"),
            count_distinct(PRODUCER).alias("producer_count"),
            F.min("_ingested_at").alias("first_ingested_at"),
            F.max("_ingested_at").alias("last_ingested_at"),
            (~within_watermark).alias("beyond_watermark"),
            (F.min(content) != F.max(content)).alias("conflicting"),
        )
        .filter(col("copies") > 1)
    )


def offset_gaps(bronze: DataFrame) -> DataFrame:
    """Find ranges of source offsets missing from bronze, per topic and partition."""
    partition_keys = ["meta_topic", "meta_partition"]
    offsets = (
        flatten_structs(bronze, ["meta"])
        .select(*partition_keys, "meta_offset")
        .dropna()
    )
    missing_count = try_add(try_subtract("gap_end", "gap_start"), lit(1))
    return missing_ranges(offsets, partition_keys, "meta_offset").withColumn(
        "missing_count", missing_count
    )


def find_producer_outages(bronze: DataFrame, threshold_seconds: int) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between a producer's consecutive deliveries."""
    handled_at = time_bucket_start(parse_iso("_ingested_at"), 1).alias("handled_at")
    deliveries = bronze.dropna(subset=[PRODUCER]).select(PRODUCER, handled_at)
    outages = silences(deliveries, [PRODUCER], "handled_at", threshold_seconds)
    return outages.withColumn(
        "silent_seconds", seconds_between("silent_from", "silent_until")
    )


def find_length_mismatches(valid: DataFrame) -> DataFrame:
    """Find edits whose old length differs from the page's last length, suggesting a missed event."""
    length_columns = ("length_old", "length_new")
    writes = filter_page_writes(valid).select(
        *PAGE_KEY, *PUBLICATION_ORDER, "type", *length_columns
    )
    with_previous = with_sequence_columns(
        writes,
        PAGE_KEY,
        PUBLICATION_ORDER,
        previous={"before": struct(EVENT_ID, "length_new")},
    )
    is_mismatch = (col("type") == "edit") & (
        col("length_old") != col("before.length_new")
    )
    return with_previous.filter(is_mismatch).select(
        EVENT_ID,
        *PAGE_KEY,
        "meta_dt",
        "length_old",
        col(f"before.{EVENT_ID}").alias("previous_event_id"),
        col("before.length_new").alias("previous_length_new"),
        (col("length_old") - col("before.length_new")).alias("unexplained_change"),
    )
