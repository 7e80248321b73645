"""Automatic repair of malformed records whose intended values are unambiguous."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    isnotnull,
    lower,
    regexp_replace,
    trim,
    when,
)

from sluicebox.functions.columns import matching_condition_names
from sluicebox.functions.text import CONTROL_CHARACTERS
from sluicebox.functions.times import from_epoch, parse_iso, utc_date
from sluicebox.operators.joins import lookup_join
from sluicebox.operators.quality import accepted_rows
from sluicebox.plans.schemas import EVENT_ID
from sluicebox.plans.settings import Settings
from sluicebox.plans.silver.refresh import valid_events
from sluicebox.plans.silver.staging import stage
from sluicebox.sources.scratch import materialize

REPAIRED_COLUMNS = "mended_columns"


def repair_rows(bronze_df: DataFrame, settings: Settings) -> DataFrame:
    """Repair raw rows and return those changed, listing the changed columns in `REPAIRED_COLUMNS`.

    - Trim and lowercase ``type`` if the result is an allowed type.
    - Strip disallowed control characters from ``title``.
    - Truncate a ``timestamp`` in milliseconds or microseconds to seconds.
    - Replace an incorrect ``dt`` with the date of the timestamp.

    The last two apply only if the resulting timestamp falls on the publication date.
    """
    published_date = utc_date(parse_iso("meta.dt"))

    def keep_if_date_matches(epoch: Column) -> Column:
        return when(utc_date(from_epoch(epoch)) == col("_published"), epoch)

    epoch_candidates = (
        expr(f"`timestamp` DIV {divisor}") for divisor in (1, 1000, 1_000_000)
    )
    parsed_df = bronze_df.withColumn("_published", published_date).withColumn(
        "_seconds", coalesce(*map(keep_if_date_matches, epoch_candidates))
    )
    normalized_type = lower(trim("type"))
    repairs = {
        "type": when(normalized_type.isin(*settings.allowed_types), normalized_type),
        "title": regexp_replace("title", CONTROL_CHARACTERS, ""),
        "timestamp": col("_seconds"),
        "dt": when(isnotnull("_seconds") & isnotnull("dt"), col("_published")),
    }
    changed_columns = matching_condition_names(
        {name: value != col(name) for name, value in repairs.items()}
    )
    repaired_values = {name: coalesce(value, name) for name, value in repairs.items()}
    return (
        parsed_df.withColumns(
            repaired_values | {REPAIRED_COLUMNS: array_join(changed_columns, ",")}
        )
        .filter(col(REPAIRED_COLUMNS) != "")
        .drop("_published", "_seconds")
    )


def get_repaired_events(bronze_df: DataFrame, settings: Settings) -> DataFrame:
    """Return silver rows for events that have no accepted delivery but are valid after repair."""
    repaired_df = materialize(
        valid_events(
            stage(repair_rows(bronze_df, settings), settings, keep=[REPAIRED_COLUMNS])
        )
    )
    deliveries = lookup_join(
        bronze_df, repaired_df.select(EVENT_ID), [EVENT_ID], "left_semi"
    )
    accepted_ids = (
        accepted_rows(stage(deliveries, settings)).select(EVENT_ID).distinct()
    )
    return repaired_df.join(accepted_ids, EVENT_ID, "left_anti")
