"""Timestamp parsing, bucketing and comparison, always in UTC."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    lit,
    pmod,
    regexp_replace,
    rtrim,
    substring_index,
    timestamp_seconds,
    trim,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from sluicebox.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Epoch seconds of the years 1 to 9999, which every consumer can represent.
CALENDAR_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)
# Epoch seconds that Spark's microsecond timestamps can handle without overflow.
SAFE_EPOCH_RANGE = (-9_000_000_000_000, 9_000_000_000_000)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_DATETIME_MINUTE_PATTERN = rf"{_DATE_PATTERN}[T ]\d\d:\d\d"
_DATETIME_SECOND_PATTERN = rf"{_DATETIME_MINUTE_PATTERN}:\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def reference_timestamp(as_of: datetime | None) -> Column:
    """Return ``as_of`` if given, otherwise the start time of the current query or micro-batch."""
    return current_timestamp() if as_of is None else lit(to_utc(as_of))


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp using its offset, or UTC if it has none. Return NULL if invalid.

    A plain cast would parse ``12:30`` as a time today and ``2024`` as midnight on January 1.
    """
    text = trim(text)
    text_with_offset = (
        when(text.rlike(f"^{_DATETIME_SECOND_PATTERN}{_UTC_OFFSET_PATTERN}$"), text)
        .when(text.rlike(f"^{_DATETIME_SECOND_PATTERN}$"), concat(text, lit("Z")))
        .when(
            text.rlike(f"^{_DATETIME_MINUTE_PATTERN}{_UTC_OFFSET_PATTERN}$"),
            regexp_replace(text, _DATETIME_MINUTE_PATTERN, "$0:00"),
        )
        .when(text.rlike(f"^{_DATETIME_MINUTE_PATTERN}$"), concat(text, lit(":00Z")))
        .when(text.rlike(f"^{_DATE_PATTERN}$"), concat(text, lit("T00:00:00Z")))
    )
    # Fast path for the common UTC case: strip the offset to avoid Spark's per-row time zone lookup.
    timestamp_ntz = rtrim(substring_index(text, "+", 1), lit("Z")).try_cast(
        "timestamp_ntz"
    )
    epoch_seconds = (timestamp_ntz - expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
        "decimal(18, 6)"
    )
    is_utc = text.rlike(rf"^{_DATETIME_SECOND_PATTERN}(?:Z|\+00:00)\z")
    return when(is_utc, timestamp_seconds(epoch_seconds)).otherwise(
        text_with_offset.try_cast("timestamp")
    )


def from_epoch(
    seconds: ColumnOrName, limits: tuple[int, int] = CALENDAR_EPOCH_RANGE
) -> Column:
    """Convert epoch seconds to a timestamp, or NULL if outside ``limits``."""
    seconds = as_column(seconds)
    return timestamp_seconds(when(seconds.between(*limits), seconds))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start``, flooring each to whole seconds first."""
    return unix_seconds(end) - unix_seconds(start)


def within_seconds(start: ColumnOrName, end: ColumnOrName, seconds: int) -> Column:
    """Check whether ``end`` is at most ``seconds`` after ``start``, with microsecond precision."""
    return unix_micros(end) <= unix_micros(start) + seconds * 1_000_000


def time_bucket_index(instant: ColumnOrName, seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor(unix_seconds(instant) / seconds)


def time_bucket_start(instant: ColumnOrName, seconds: int) -> Column:
    """Floor a timestamp to the start of its bucket, such as the UTC hour."""
    return timestamp_seconds(time_bucket_index(instant, seconds) * seconds)


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(instant, DAY).cast("int"))


def utc_hour(instant: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(time_bucket_index(instant, HOUR), lit(24)).cast("int")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))
