"""Bounded-memory estimates of distinct editors, latency, frequent pages and seen event ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    from_json,
    inline,
    lit,
    percentile_approx,
    struct,
    to_json,
)
from pyspark.sql.types import BinaryType

from sluicebox.functions.text import nfc
from sluicebox.functions.times import week_start
from sluicebox.operators import sketches
from sluicebox.plans.events import PAGE_KEY, filter_edits
from sluicebox.plans.schemas import (
    DATE,
    EVENT_ID,
    LATENCY,
    LONG,
    PRODUCER,
    TEXT,
    build_schema,
)
from sluicebox.sources.tables import TableSpec

EDITOR_SKETCHES = TableSpec(
    "gold_editor_sketches",
    "gold",
    "Per wiki and day, the number of edits and a HyperLogLog sketch of the editors.",
    build_schema(wiki=TEXT, dt=DATE, total_edits=LONG, editors=BinaryType()),
)

SEEN_EVENTS = TableSpec(
    "bronze_seen_events",
    "bronze",
    "A Bloom filter of the ids of all landed events, in blocks of 256 bits.",
    build_schema(
        block=LONG, word_0=LONG, word_1=LONG, word_2=LONG, word_3=LONG, blocks=LONG
    ),
)

# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def daily_editor_sketches(valid_df: DataFrame) -> DataFrame:
    """Build the `EDITOR_SKETCHES` rows: an edit count and an editor sketch per wiki and day."""
    edits_df = filter_edits(valid_df).dropna(subset=["user", "dt"])
    return edits_df.groupBy("wiki", "dt").agg(
        count("*").alias("total_edits"),
        sketches.distinct_sketch("user").alias("editors"),
    )


def editors_by_period(daily_sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct editors per wiki by ``day``, ``week`` and ``all``."""
    period_starts = {
        "day": col("dt"),
        "week": week_start("dt"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(name).alias("period"), start.alias("start"))
        for name, start in period_starts.items()
    ]
    return (
        daily_sketches_df.select("*", inline(array(*periods)))
        .groupBy("wiki", "period", "start")
        .agg(
            coalesce("start", F.min("dt")).alias("period_start"),
            F.sum("total_edits").alias("total_edits"),
            sketches.estimate_distinct("editors").alias("approx_editors"),
        )
        .drop("start")
    )


def latency_percentiles(valid_df: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 ingestion latency per producer and day, without interpolation."""
    percentiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    estimates = percentile_approx(LATENCY, list(percentiles.values()), _RANK_ACCURACY)
    latency_df = valid_df.dropna(subset=[LATENCY])
    return latency_df.groupBy(PRODUCER, "dt").agg(
        count("*").alias("value_count"),
        *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
    )


def frequent_pages(bronze_df: DataFrame, inverse_support: int = 2000) -> DataFrame:
    """Find pages with at least ``1 / inverse_support`` of the raw rows, without counting every page."""
    page_key = to_json(struct("wiki", nfc("title").alias("title")))
    frequent_df = sketches.frequent_items(
        bronze_df.dropna(subset=list(PAGE_KEY)), page_key, inverse_support
    )
    parsed_df = frequent_df.withColumn(
        "page", from_json("item", "wiki string, title string")
    )
    return parsed_df.select("page.*", col("count").alias("approx_rows"))


def build_seen_events_filter(bronze_df: DataFrame) -> DataFrame:
    """Build the Bloom filter of event ids stored in `SEEN_EVENTS`."""
    return sketches.bloom_filter(bronze_df, EVENT_ID)


def flag_seen_events(incoming_df: DataFrame, bloom_filter_df: DataFrame) -> DataFrame:
    """Check each incoming event id against the Bloom filter.

    An id is definitely new if ``maybe_seen`` is false.
    """
    row_count = count("*").alias("replay_rows")
    ids_df = incoming_df.dropna(subset=[EVENT_ID]).groupBy(EVENT_ID).agg(row_count)
    return sketches.might_contain(ids_df, EVENT_ID, bloom_filter_df, "maybe_seen")
