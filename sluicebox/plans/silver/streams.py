"""Stream staged events into the silver tables."""

from dataclasses import replace
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    lit,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from sluicebox.operators.positions import (
    AT_ROW,
    AT_WRITE,
    POSITION_COLUMNS,
    build_position_bitmaps,
    filter_by_bitmaps,
)
from sluicebox.operators.quality import accepted_rows, is_rejected
from sluicebox.plans.schemas import BRONZE_CHANGES, EVENT_ID, SILVER_VALID
from sluicebox.plans.settings import Settings
from sluicebox.plans.silver.refresh import COVERS_BRONZE_UNTIL
from sluicebox.plans.silver.staging import stage
from sluicebox.plans.silver.store import plan_routed_write, exclude_corrected_events
from sluicebox.session import short_lived_state, state_per_core
from sluicebox.sources.tables import Warehouse, Write, transform_preserving_bulk
from sluicebox.streaming.dedup import dedup_events, with_event_watermark
from sluicebox.streaming.progress import observe_input
from sluicebox.streaming.sinks import nullify_if_committed, start_stream

_STREAM = "route"
_VALIDATED_AT = "_silver_loaded_at"
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def valid_stream(staged_df: DataFrame, settings: Settings) -> DataFrame:
    """Return a staged stream's accepted rows, deduplicated by event id within the watermark.

    Validation runs first, so a rejected duplicate cannot displace a valid row or advance the
    watermark.
    """
    watermarked_df = with_event_watermark(
        accepted_rows(staged_df), "meta_dt", settings.watermark_duration
    )
    return dedup_events(watermarked_df, [EVENT_ID])


def route_stream(
    warehouse: Warehouse,
    staged_df: DataFrame,
    settings: Settings,
    interval: str | None = None,
) -> StreamingQuery:
    """Write the valid and rejected tables in one pass, selecting valid rows as in `valid_stream`.

    Each delivery gets one validation result. The whole batch is persisted before it is committed
    to either table, so the results survive a crash between the two commits, even if the clock or
    the rules have changed by the restart.

    If the rows include their bronze `POSITION_COLUMNS`, deduplication shuffles only the position,
    event id and validation time. The remaining rows are then read in full from their files.
    """
    observed_df = staged_df.observe(
        "verdicts",
        count_if(~is_rejected()).alias("accepted_rows"),
        F.max(unix_seconds("_ingested_at")).alias("newest_ingested_seconds"),
    )
    watermarked_df = with_event_watermark(
        observed_df, "meta_dt", settings.watermark_duration, is_rejected()
    )
    valid_table = warehouse.table(SILVER_VALID)
    payload_columns = [name for name in staged_df.columns if name != EVENT_ID]
    if has_positions := AT_ROW in payload_columns:
        watermarked_df = watermarked_df.drop(
            *set(payload_columns) - {*POSITION_COLUMNS, _VALIDATED_AT}
        )
        payload_columns = [*POSITION_COLUMNS, _VALIDATED_AT]

    def plan_batch_writes(batch_df: DataFrame) -> list[Write]:
        uncorrected_df = exclude_corrected_events(warehouse, batch_df)
        validated_df = (
            _fetch_staged_rows(warehouse, uncorrected_df, settings)
            if has_positions
            else uncorrected_df
        )
        return [
            (
                valid_table.adding()
                if validated_df is None
                else plan_routed_write(warehouse, validated_df)
            )
        ]

    dedup_input_df = nullify_if_committed(
        watermarked_df, payload_columns, valid_table, _STREAM
    )
    return start_stream(
        dedup_events(dedup_input_df, [EVENT_ID]),
        plan_batch_writes,
        valid_table,
        _STREAM,
        interval,
    )


def start_silver(
    warehouse: Warehouse, settings: Settings, interval: str | None = None
) -> StreamingQuery:
    """Stream the stored bronze table into the valid and rejected tables.

    Each micro-batch reads all new data. Splitting a backlog into batches by file would deliver it
    out of order, and the watermark would drop most of it.
    """
    spark = warehouse.spark
    with warehouse.writing(), state_per_core(spark), short_lived_state(
        spark, bool(interval)
    ):
        processed_until = warehouse.table(SILVER_VALID).note(COVERS_BRONZE_UNTIL)
        bronze_df = warehouse.table(BRONZE_CHANGES).read_stream(
            after=processed_until, positions=True
        )
        observed_df = observe_input(
            bronze_df, lit(1), col("_metadata.file_modification_time")
        )
        return route_stream(
            warehouse,
            stage(observed_df, settings, POSITION_COLUMNS),
            settings,
            interval,
        )


def silver_checkpoint(warehouse: Warehouse) -> str:
    """Return the checkpoint location for the silver stream's offsets and deduplication state."""
    return warehouse.table(SILVER_VALID).checkpoint(_STREAM)


def _fetch_staged_rows(
    warehouse: Warehouse, positions_df: DataFrame, settings: Settings
) -> DataFrame | None:
    """Read and stage the full bronze rows at a batch's positions. Return None for an empty batch.

    Rows are staged as of the batch's validation time, so the results match those of the stream.
    """
    bronze_table = warehouse.table(BRONZE_CHANGES)
    bitmaps_df = build_position_bitmaps(positions_df, _VALIDATED_AT)
    write_ids, validated_at_micros = bitmaps_df.agg(
        collect_set(AT_WRITE), unix_micros(F.max(_VALIDATED_AT))
    ).first()
    if not write_ids:
        return None
    batch_settings = replace(
        settings, as_of=_EPOCH + timedelta(microseconds=validated_at_micros)
    )
    bronze_df = filter_by_bitmaps(
        bronze_table.mark_bulk(bronze_table.read_streamed(write_ids)), bitmaps_df
    )
    return transform_preserving_bulk(bronze_df, partial(stage, settings=batch_settings))
