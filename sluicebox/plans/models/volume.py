"""Seasonal forecast of hourly event volume per wiki."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    try_divide,
    weekday,
    zeroifnull,
)

from sluicebox.functions.times import HOUR, time_bucket_start, utc_date, utc_hour
from sluicebox.operators.joins import lookup_join
from sluicebox.sources.scratch import materialize

# Prior strength: at this many events, a wiki's hourly profile and the global one have equal weight.
_PRIOR_EVENTS = 2000


def forecast_volume(
    valid_df: DataFrame, start_date: date, end_date: date, horizon_hours: int = 168
) -> DataFrame:
    """Train on a date range and forecast the following hours, alongside their ``actual_count``.

    The forecast is the wiki's daily mean, times a weekday factor shared by all wikis, times the
    hour's share of daily volume. Most wikis have too few events to estimate that share reliably,
    so the per-wiki share is shrunk towards the global one.
    """
    hourly_df = materialize(
        valid_df.groupBy(
            "wiki", time_bucket_start("meta_dt", HOUR).alias("hour_start")
        ).agg(count("*").alias("events"))
    )
    calendar_columns = {
        "hour": utc_hour("hour_start"),
        "weekday": weekday(utc_date("hour_start")),
    }
    in_training_period = utc_date("hour_start").between(start_date, end_date)
    training_df = hourly_df.filter(in_training_period).withColumns(calendar_columns)
    training_days = [
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ]

    forecast_start = int(
        datetime.combine(end_date + timedelta(days=1), time(), timezone.utc).timestamp()
    )
    horizon_steps = sequence(lit(0), lit(horizon_hours - 1))
    grid_df = (
        training_df.groupBy("wiki")
        .agg(F.sum("events").alias("wiki_events"))
        .withColumn("step", explode(horizon_steps))
        .withColumn(
            "hour_start", timestamp_seconds(col("step") * HOUR + forecast_start)
        )
        .withColumns(calendar_columns)
    )
    wiki_profile_df = training_df.groupBy("wiki", "hour").agg(
        F.sum("events").alias("own_events")
    )
    grid_df = lookup_join(grid_df, wiki_profile_df, ["wiki", "hour"])
    grid_df = lookup_join(grid_df, _seasonal_shares(training_df, "hour"), ["hour"])
    grid_df = lookup_join(
        grid_df, _seasonal_shares(training_df, "weekday"), ["weekday"]
    )

    days_per_weekday = lit(
        [sum(day.weekday() == n for day in training_days) for n in range(7)]
    )
    day_share = try_divide(
        zeroifnull("weekday_share"), days_per_weekday[col("weekday")]
    )
    day_total = col("wiki_events") * coalesce(day_share, lit(1 / len(training_days)))
    hour_share = (
        zeroifnull("own_events") + _PRIOR_EVENTS * zeroifnull("hour_share")
    ) / (col("wiki_events") + _PRIOR_EVENTS)
    return grid_df.join(hourly_df, ["wiki", "hour_start"], "left").select(
        "wiki",
        "hour_start",
        zeroifnull("events").alias("actual_count"),
        (day_total * hour_share).alias("forecast_count"),
    )


def _seasonal_shares(training_df: DataFrame, time_unit: str) -> DataFrame:
    """Compute the share of all events in each hour of the day or day of the week."""
    totals_df = training_df.groupBy(time_unit).agg(F.sum("events").alias("events"))
    share = col("events") / F.sum("events").over(Window.partitionBy())
    return totals_df.select(time_unit, share.alias(f"{time_unit}_share"))
