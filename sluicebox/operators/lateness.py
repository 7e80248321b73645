"""Batch simulation of streaming watermarks and late-data handling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros

from sluicebox.operators.joins import lookup_join

MAX_EVENT_TIME = "_high_mark"


def with_max_event_time(df: DataFrame, event_time: str, batch_col: str) -> DataFrame:
    """Add `MAX_EVENT_TIME`: the maximum event time of all earlier batches, NULL for the first.

    ``batch_col`` identifies the simulated micro-batch, such as the arrival hour. The running
    maximum is computed over one row per batch, so the window needs no partitioning.
    """
    prior_batches = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    max_event_times = (
        df.groupBy(batch_col)
        .agg(F.max(event_time).alias("_greatest"))
        .select(batch_col, F.max("_greatest").over(prior_batches).alias(MAX_EVENT_TIME))
    )
    return lookup_join(df, max_event_times, [batch_col], "inner")


def watermark(delay_seconds: int) -> Column:
    """Return the watermark in effect for a row from `with_max_event_time`."""
    return timestamp_micros(unix_micros(MAX_EVENT_TIME) - delay_seconds * 1_000_000)


def is_too_late(event_time: str, delay_seconds: int) -> Column:
    """Return whether a row from `with_max_event_time` is at or before its watermark. Never NULL."""
    return coalesce(col(event_time) <= watermark(delay_seconds), lit(False))


def drop_late_rows(
    df: DataFrame, event_time: str, batch_col: str, delay_seconds: int
) -> DataFrame:
    """Drop the rows that a stream with this watermark delay would discard as late."""
    with_max_time = with_max_event_time(df, event_time, batch_col)
    return with_max_time.filter(~is_too_late(event_time, delay_seconds)).drop(
        MAX_EVENT_TIME
    )
