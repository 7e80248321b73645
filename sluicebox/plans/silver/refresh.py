"""Full refresh of the silver tables from bronze."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, unix_micros, when

from sluicebox.operators.changes import apply_changes
from sluicebox.operators.dedup import (
    UNRESOLVED_TIE,
    first_per_key,
    first_per_key_unless,
    min_by_rank,
    deterministic_order,
)
from sluicebox.operators.joins import counted_broadcasts, lookup_join
from sluicebox.operators.positions import locate_keys, filter_by_bitmaps
from sluicebox.operators.quality import accepted_rows, is_rejected
from sluicebox.operators.shape import union_by_name
from sluicebox.plans.schemas import (
    BRONZE_CHANGES,
    BRONZE_CORRECTIONS,
    EVENT_ID,
    LANDING,
    SILVER_VALID,
)
from sluicebox.plans.settings import Settings
from sluicebox.plans.silver.staging import stage
from sluicebox.plans.silver.store import plan_routed_write
from sluicebox.sources.scratch import materialize, step_folder, temporary_steps
from sluicebox.sources.tables import Table, Warehouse, transform_preserving_bulk

#: Metadata key on the valid table that records the last bronze write included in its rebuild.
COVERS_BRONZE_UNTIL = "covers bronze until"


def first_deliveries(df: DataFrame) -> DataFrame:
    """Keep each event's earliest delivery, breaking ties by lowest offset, then by other columns."""
    return first_per_key(df, [EVENT_ID], _delivery_order(df))


def valid_events(staged: DataFrame) -> DataFrame:
    """Deduplicate accepted rows by event id. Unlike the stream, this does not drop late rows."""
    return first_deliveries(accepted_rows(staged))


def select_valid_columns(
    bronze: DataFrame,
    settings: Settings,
    columns: Sequence[str],
    condition: Column,
    as_stream: bool = False,
) -> DataFrame:
    """Select ``columns`` from the `valid_events` that match ``condition``.

    Only the selected columns are materialized, and ``condition`` may reference only those. The
    other columns just break ties between duplicates with the same ingestion time and offset. They
    are read in a second pass, and only if such a tie affects the result.
    """
    spark = bronze.sparkSession
    scratch_dir = step_folder(bronze.sparkSession)
    rank_columns = [unix_micros("_ingested_at"), col("meta_offset")]
    value_columns = [name for name in columns if name != EVENT_ID]
    candidates = (
        min_by_rank(
            accepted_rows(stage(bronze, settings)),
            [EVENT_ID],
            rank_columns,
            value_columns,
        )
        .filter(condition | col(UNRESOLVED_TIE))
        .select(
            *columns, when(col(UNRESOLVED_TIE), col(EVENT_ID)).alias(UNRESOLVED_TIE)
        )
    )
    tied_ids = (
        materialize(candidates, scratch_dir)
        .filter(isnotnull(UNRESOLVED_TIE))
        .select(UNRESOLVED_TIE)
    )
    if not tied_ids.isEmpty():
        duplicates = lookup_join(
            bronze, tied_ids.toDF(EVENT_ID), [EVENT_ID], "left_semi"
        )
        resolved = (
            valid_events(stage(duplicates, settings)).filter(condition).select(*columns)
        )
        resolved.write.mode("append").parquet(scratch_dir)
    materialized = (
        (spark.readStream if as_stream else spark.read)
        .schema(candidates.schema)
        .parquet(scratch_dir)
    )
    return materialized.filter(isnull(UNRESOLVED_TIE)).drop(UNRESOLVED_TIE)


def rebuild_silver(
    warehouse: Warehouse,
    staged: DataFrame,
    bronze_until: int = 0,
    unique_rows: DataFrame | None = None,
) -> Table:
    """Overwrite both silver tables with the staged rows in one pass and return the valid table.

    Both tables are reset to their declared schemas. The silver stream's progress and deduplication
    state are discarded, and it resumes with bronze writes after ``bronze_until``. ``unique_rows``
    holds additional staged rows whose ids are known to be unique, so they skip deduplication.
    """
    output_rows = first_per_key_unless(
        staged, [EVENT_ID], _delivery_order(staged), is_rejected()
    )
    if unique_rows is not None:
        output_rows = union_by_name([output_rows, unique_rows])
    write = plan_routed_write(warehouse, output_rows, replacing=True)
    warehouse.commit([write], {COVERS_BRONZE_UNTIL: bronze_until})
    return warehouse.table(SILVER_VALID)


def full_refresh(warehouse: Warehouse, settings: Settings) -> Table:
    """Rebuild both silver tables from bronze and its corrections, after a change or state loss.

    Event ids are counted first, so full rows are compared only for duplicated or corrected events.
    """
    bronze = warehouse.table(BRONZE_CHANGES)
    corrections = warehouse.table(BRONZE_CORRECTIONS)
    with warehouse.writing(), temporary_steps(warehouse.spark):
        stage_rows = partial(stage, settings=settings.pinned())
        scan = bronze.read(positions=True)
        ids = scan.select(EVENT_ID).union(corrections.read().select(EVENT_ID))
        duplicate_ids = (
            ids.groupBy(EVENT_ID).count().filter(col("count") > 1).drop("count")
        )
        with counted_broadcasts():
            duplicate_bitmaps = locate_keys(scan, materialize(duplicate_ids))
        candidates = filter_by_bitmaps(scan, duplicate_bitmaps).select(*LANDING.names)
        if corrections.written_at():
            candidates = apply_changes(candidates, corrections.read(), [EVENT_ID])
        unique_rows = transform_preserving_bulk(
            filter_by_bitmaps(bronze.mark_bulk(scan), duplicate_bitmaps, "left_anti"),
            stage_rows,
        )
        return rebuild_silver(
            warehouse, stage_rows(candidates), bronze.written_at(), unique_rows
        )


def _delivery_order(df: DataFrame) -> list[Column]:
    return deterministic_order(df, [EVENT_ID], first=["_ingested_at", "meta_offset"])
