"""Staging: flatten, cast and validate bronze rows without filtering or shuffling them."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from sluicebox.operators import shape
from sluicebox.operators.quality import (
    FAILURE_REASONS,
    format_reasons,
    tag_failures,
    failure_reasons,
)
from sluicebox.plans.schemas import EVENT_ID, VALIDATED_EVENT
from sluicebox.plans.settings import Settings
from sluicebox.plans.silver.rules import default_rules, event_rules


def prepare(bronze: DataFrame) -> DataFrame:
    """Flatten, parse and normalize bronze rows. ``timestamp`` stays a raw epoch for validation."""
    return (
        bronze.transform(
            shape.drop_working_columns, ["_rescued_data", "_bronze_loaded_at"]
        )
        .transform(shape.flatten_structs, ["meta", "length"])
        .transform(shape.parse_timestamps, ["meta_dt", "_ingested_at"])
        .transform(shape.normalize_text, ["title", "user"])
        .transform(shape.ingestion_latency, "meta_dt", "_ingested_at")
    )


def stage(bronze: DataFrame, settings: Settings, keep: Sequence[str] = ()) -> DataFrame:
    """Convert batch or streaming bronze rows to the silver schema and add failure reasons.

    Columns outside the silver schema are dropped unless listed in ``keep``.
    """
    return (
        prepare(bronze)
        .transform(tag_failures, event_rules(settings))
        .transform(shape.epoch_to_timestamp, "timestamp")
        .transform(shape.flag_late, settings.late_threshold_seconds)
        .transform(shape.stamp_load_time, "_silver_loaded_at", settings.as_of)
        .selectExpr(*VALIDATED_EVENT.names, *keep)
    )


def with_reasons_text(staged_df: DataFrame) -> DataFrame:
    """Format the failure reasons array as a string."""
    return staged_df.withColumn(FAILURE_REASONS, format_reasons())


def compare_settings(
    bronze: DataFrame, default: Settings, custom: Settings
) -> DataFrame:
    """Count rows by failure reasons and late flag under two configurations, in a single pass."""
    df = prepare(bronze)
    for name, settings in (("default", default), ("custom", custom)):
        df = df.withColumn(
            f"{name}_reasons", format_reasons(failure_reasons(event_rules(settings)))
        )
        df = shape.flag_late(df, settings.late_threshold_seconds, name=f"{name}_late")
    grouped = df.groupBy(
        "default_reasons", "custom_reasons", "default_late", "custom_late"
    )
    return grouped.agg(count("*").alias("row_count"))


def strict_profile(bronze: DataFrame, settings: Settings) -> DataFrame:
    """Return the rows rejected in strict mode, with their default and strict failure reasons."""
    validated_df = prepare(bronze).select(
        EVENT_ID,
        "wiki",
        "meta_offset",
        format_reasons(failure_reasons(default_rules(settings))).alias(
            "default_reasons"
        ),
        format_reasons(
            failure_reasons(event_rules(replace(settings, strict=True)))
        ).alias("strict_reasons"),
    )
    return validated_df.filter(col("strict_reasons") != "")
