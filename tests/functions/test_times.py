from datetime import date, datetime

from pyspark.sql.functions import unix_micros

from sluicebox.functions.times import (
    HOUR,
    from_epoch,
    parse_iso,
    time_bucket_start,
    utc_date,
    utc_hour,
    week_start,
)
from tests.compare import evaluate


def test_parse_iso_returns_utc_timestamps(spark):
    cases = {
        "2024-01-30T12:00:00Z": datetime(2024, 1, 30, 12),
        "2024-01-30 12:00:00": datetime(2024, 1, 30, 12),
        "2024-01-30T12:00": datetime(2024, 1, 30, 12),
        "2024-01-30T12:00+01:00": datetime(2024, 1, 30, 11),
        "2024-01-30T12:00:00.123456+05:30": datetime(2024, 1, 30, 6, 30, 0, 123456),
        "2024-01-30T20:00:00.5-0800": datetime(2024, 1, 31, 4, 0, 0, 500000),
        "2024-01-30": datetime(2024, 1, 30),
        "1969-12-31T23:59:59.9Z": datetime(1969, 12, 31, 23, 59, 59, 900000),
    }
    assert evaluate(spark, parse_iso, cases) == cases


def test_zero_offset_formats_parse_to_same_timestamp(spark):
    days = [
        "0000-01-01",
        "1582-10-10",
        "1969-12-31",
        "2023-02-29",
        "2024-03-10",
        "9999-12-31",
    ]
    times = [
        "T02:30:00",
        " 23:59:59.9",
        "T23:59:59.999999999",
        "T23:59:60",
        "T24:00:00",
    ]
    prefixes = [day + time for day in days for time in times]
    offsets = ["Z", "+00:00", "Z ", "-0000"]
    texts = [prefix + offset for prefix in prefixes for offset in offsets]
    micros = evaluate(spark, lambda text: unix_micros(parse_iso(text)), texts)
    assert all(
        len({micros[prefix + offset] for offset in offsets}) == 1 for prefix in prefixes
    )
    assert micros["1969-12-31 23:59:59.9Z"] == -100_000
    assert micros["9999-12-31T23:59:59.999999999Z"] == 253_402_300_799_999_999


def test_parse_iso_returns_null_for_invalid_input(spark):
    texts = [
        "",
        "pending",
        "now",
        "12:30:00",
        "2024",
        "1706616000",
        "2024-02-30T00:00:00Z",
        None,
    ]
    assert set(evaluate(spark, parse_iso, texts).values()) == {None}


def test_from_epoch_returns_null_when_out_of_range(spark):
    cases = {
        0: datetime(1970, 1, 1),
        253402300799: datetime(9999, 12, 31, 23, 59, 59),
        253402300800: None,
        -62135596801: None,
        2**63 - 1: None,
        -(2**63): None,
        None: None,
    }
    assert evaluate(spark, from_epoch, cases, "bigint") == cases


def test_time_buckets_round_down_before_unix_epoch(spark):
    text = "1969-12-31T23:59:59.5Z"

    def apply_to_timestamp(function):
        return evaluate(spark, lambda column: function(parse_iso(column)), [text])[text]

    assert apply_to_timestamp(utc_date) == date(1969, 12, 31)
    assert apply_to_timestamp(utc_hour) == 23
    assert apply_to_timestamp(
        lambda timestamp: time_bucket_start(timestamp, HOUR)
    ) == datetime(1969, 12, 31, 23)


def test_weeks_start_on_monday(spark):
    cases = {date(2024, 1, 7): date(2024, 1, 1), date(2024, 1, 8): date(2024, 1, 8)}
    assert evaluate(spark, week_start, cases, "date") == cases
