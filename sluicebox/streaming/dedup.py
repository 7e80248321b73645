"""Streaming event deduplication with bounded state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count_if,
    current_timestamp,
    greatest,
    isnull,
    lit,
    spark_partition_id,
    struct,
    timestamp_micros,
    uuid,
    when,
    xxhash64,
)

_EVENT_TIME = "_event_time"


def with_event_watermark(
    df: DataFrame, event_time_col: str, delay: str, is_exempt: Column | None = None
) -> DataFrame:
    """Set a watermark that trails the maximum event time by ``delay``, for `dedup_events`.

    Rows matching ``is_exempt`` do not advance the watermark, are never late, and are not
    deduplicated.
    """
    # The initial watermark is the Unix epoch, which would drop earlier rows from the first batch.
    event_time = greatest(event_time_col, timestamp_micros(lit(1)))
    if is_exempt is not None:
        event_time = when(~is_exempt, event_time)
    return df.withColumn(_EVENT_TIME, event_time).withWatermark(_EVENT_TIME, delay)


def dedup_events(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row seen per key, evicting the key once the watermark is one delay past it.

    Rows at or behind the watermark are dropped, even if unique. Exempt rows are always kept, and
    their state is evicted as soon as there is a watermark. Each batch reports its non-exempt output
    count as ``written_rows``.

    Spark's operator has no map-side aggregation, so all duplicates of a hot key would go to one
    task. To avoid this skew, deduplication runs twice: first by key and input split, which spreads
    the duplicates across tasks, and then by key on the one row remaining from each split.
    """
    is_exempt = isnull(_EVENT_TIME)
    key_cols = {
        "_key": when(~is_exempt, struct(*keys)),
        "_exempt": when(is_exempt, uuid()),
    }
    # The batch timestamp distinguishes splits that have the same partition ID in different batches.
    split_id = xxhash64(current_timestamp(), spark_partition_id())
    return (
        df.withColumns(key_cols | {"_split": split_id})
        .dropDuplicatesWithinWatermark([*key_cols, "_split"])
        .dropDuplicatesWithinWatermark([*key_cols])
        .observe("dedup", count_if(~is_exempt).alias("written_rows"))
        .drop(_EVENT_TIME, "_split", *key_cols)
    )
