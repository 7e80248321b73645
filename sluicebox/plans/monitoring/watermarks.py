"""Deduplication watermark trade-offs: short delays drop more rows, long delays keep more state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_first,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    min_by,
    sort_array,
    struct,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)

from sluicebox.functions.columns import alias_columns, percent
from sluicebox.functions.times import DAY, HOUR, MINUTE, time_bucket_start
from sluicebox.operators.joins import lookup_join
from sluicebox.operators.lateness import (
    MAX_EVENT_TIME,
    is_too_late,
    watermark,
    with_max_event_time,
)
from sluicebox.operators.quality import accepted_rows
from sluicebox.operators.sequences import with_sequence_columns
from sluicebox.plans.schemas import EVENT_ID
from sluicebox.sources.scratch import materialize

CANDIDATE_DELAYS = (10 * MINUTE, HOUR, 2 * HOUR, 6 * HOUR, DAY)


def dropped_by_watermark(staged: DataFrame, delay_seconds: int) -> DataFrame:
    """Find accepted rows that a stream triggered hourly would drop as late.

    ``event_lost`` is true if no delivery of the event arrives on time.
    """
    arrivals = _hourly_arrivals(staged, "wiki")
    too_late = is_too_late("meta_dt", delay_seconds)
    partially_dropped = (
        arrivals.groupBy(EVENT_ID)
        .agg((bool_or(too_late) & ~bool_and(too_late)).alias("_saved_by_copy"))
        .filter("_saved_by_copy")
    )
    return lookup_join(arrivals.filter(too_late), partially_dropped, [EVENT_ID]).select(
        EVENT_ID,
        "wiki",
        "meta_dt",
        "arrival_hour",
        watermark(delay_seconds).alias("watermark"),
        isnull("_saved_by_copy").alias("event_lost"),
    )


def compare_delays(
    staged: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the dropped rows and lost events for every watermark delay in a single pass."""

    def build_metrics(delay: int) -> Column:
        dropped = col(f"_dropped_{delay}")
        return struct(
            lit(delay).alias("delay_seconds"),
            zeroifnull(F.sum("_copies")).alias("considered_rows"),
            zeroifnull(F.sum(dropped)).alias("dropped_rows"),
            count_if(dropped == col("_copies")).alias("lost_events"),
            percent(F.sum(dropped), F.sum("_copies")).alias("dropped_pct"),
        )

    drop_counts = {
        f"_dropped_{delay}": count_if(is_too_late("meta_dt", delay)) for delay in delays
    }
    return (
        _hourly_arrivals(staged)
        .groupBy(EVENT_ID)
        .agg(count("*").alias("_copies"), *alias_columns(drop_counts))
        .agg(array(*map(build_metrics, delays)).alias("rows"))
        .select(inline("rows"))
    )


def peak_state_size(
    staged: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Compute, for each delay, the peak number of ids left in state after an hourly run.

    ``peak_at`` is the first hour that reaches the peak. State size is the cumulative number of rows
    written minus those evicted, which happens once the watermark reaches their event time plus the
    delay. Each partition of the cumulative window has only one row per hour.
    """
    arrivals = _hourly_arrivals(staged).withColumn(
        "delay_seconds", explode(lit(list(delays)))
    )
    delay_micros = col("delay_seconds").cast("long") * 1_000_000
    written = materialize(_written_rows(arrivals, delay_micros))
    run_keys = ["delay_seconds", "arrival_hour"]
    cumulative_window = Window.partitionBy("delay_seconds").orderBy("arrival_hour")
    runs = materialize(
        arrivals.groupBy(*run_keys)
        .agg(F.max(unix_micros("meta_dt")).alias("newest"))
        .join(written.groupBy(*run_keys).count(), run_keys, "left")
        .select(
            *run_keys,
            (F.max("newest").over(cumulative_window) - delay_micros).alias("at"),
            F.sum("count").over(cumulative_window).alias("written"),
        )
    )
    expiries = written.groupBy("delay_seconds", col("expires").alias("at")).count()
    timeline = runs.unionByName(expiries, allowMissingColumns=True)
    order = ["at", asc_nulls_first("arrival_hour")]
    running_totals = with_sequence_columns(
        timeline, ["delay_seconds"], order, total_before={"gone": col("count")}
    )
    state_size = col("written") - col("gone")
    first_peak = min_by("arrival_hour", struct(-state_size, "arrival_hour"))
    return (
        running_totals.dropna(subset=["arrival_hour"])
        .groupBy("delay_seconds")
        .agg(F.max(state_size).alias("peak_ids"), first_peak.alias("peak_at"))
    )


def _written_rows(arrivals: DataFrame, delay_micros: Column) -> DataFrame:
    """Return the arrival hour and state expiry of each on-time row whose id is not in state."""
    watermark_micros = unix_micros(MAX_EVENT_TIME) - delay_micros
    event_micros = unix_micros("meta_dt")

    def append_if_not_in_state(acc: Column, candidate: Column) -> Column:
        is_in_state = try_element_at(acc, lit(-1))["expires"] > candidate["mark"]
        return when(is_in_state, acc).otherwise(array_append(acc, candidate))

    candidates = sort_array(collect_list(struct("arrival_hour", "mark", "expires")))
    empty_array = array().cast(
        "array<struct<arrival_hour: timestamp, mark: long, expires: long>>"
    )
    return (
        arrivals.filter(isnull(watermark_micros) | (event_micros > watermark_micros))
        .groupBy(
            "delay_seconds", EVENT_ID, "arrival_hour", watermark_micros.alias("mark")
        )
        .agg(F.min(event_micros + delay_micros).alias("expires"))
        .groupBy("delay_seconds", EVENT_ID)
        .agg(candidates.alias("offers"))
        .select(
            "delay_seconds",
            inline(aggregate("offers", empty_array, append_if_not_in_state)),
        )
    )


def _hourly_arrivals(staged: DataFrame, *extra_columns: str) -> DataFrame:
    """Return accepted rows with their arrival hour and its event-time high-water mark.

    The rows are materialized so that staging runs only once.
    """
    timestamped = accepted_rows(staged).dropna(subset=["_ingested_at"])
    arrival_hour = time_bucket_start("_ingested_at", HOUR).alias("arrival_hour")
    arrivals = materialize(
        timestamped.select(EVENT_ID, *extra_columns, "meta_dt", arrival_hour)
    )
    return with_max_event_time(arrivals, "meta_dt", "arrival_hour")
