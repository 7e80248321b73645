"""Each rule and boundary on a row of its own. The damage in the rows is made up for the tests."""

from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit

from sluicebox.operators.quality import FAILURE_REASONS, accepted_rows, rejected_rows
from sluicebox.plans import settings
from sluicebox.plans.feeds import Extract
from sluicebox.plans.schemas import VALIDATED_EVENT
from sluicebox.plans.settings import Settings
from sluicebox.plans.silver.refresh import select_valid_columns
from sluicebox.session import overriding
from tests.compare import assert_same_rows, physical_plan, rows
from tests.events import (
    CLOCK,
    NOON,
    SETTINGS,
    at,
    to_epoch,
    event,
    iso,
    raw_df,
    staged,
    valid,
)

ALL_REASONS = "completeness+validity+accuracy+consistency"
MAX_TIMESTAMP_FIELDS = {
    "timestamp": to_epoch(CLOCK) + 300,
    "dt": CLOCK.date(),
    "hour": 0,
}

# Case name -> (overrides to a valid row, default failure reasons, strict-mode failure reasons).
CASES = {
    "clean": ({}, "", ""),
    "no event id": ({"_event_id": None}, "completeness", "completeness"),
    "no title": ({"title": None}, "completeness", "completeness"),
    "no wiki": ({"wiki": None}, "completeness", "completeness"),
    "no meta": ({"meta": None}, "completeness", "completeness"),
    "unreadable publication time": (
        {"meta_dt": "pending"},
        "completeness",
        "completeness",
    ),
    "empty text": ({"_event_id": "", "title": "", "wiki": ""}, "", ""),
    "no id": ({"id": None}, "", "completeness"),
    "no type": ({"type": None}, "", "completeness"),
    "no timestamp": ({"timestamp": None}, "", "completeness"),
    "unreadable ingestion time": ({"_ingested_at": ""}, "", "completeness"),
    "unknown type": ({"type": "external"}, "validity", "validity"),
    "type in upper case": ({"type": "EDIT"}, "validity", "validity"),
    "no type and a control": (
        {"type": None, "title": "a\x00"},
        "validity",
        "completeness+validity",
    ),
    "allowed controls": ({"title": "a\t\n\r\x7f"}, "", ""),
    "control in user": ({"user": "a\x01"}, "", "validity"),
    "new with a size": ({"type": "new"}, "accuracy", "accuracy"),
    "new with a negative size": (
        {"type": "new", "length_old": -1},
        "accuracy",
        "accuracy",
    ),
    "new and empty": ({"type": "new", "length_old": 0}, "", ""),
    "new without sizes": ({"type": "new", "length": None}, "", ""),
    "at the future limit": (MAX_TIMESTAMP_FIELDS, "", ""),
    "past the future limit": (
        MAX_TIMESTAMP_FIELDS | {"timestamp": to_epoch(CLOCK) + 301},
        "accuracy",
        "accuracy",
    ),
    "milliseconds": (
        {"timestamp": to_epoch(NOON) * 1000},
        *["accuracy+consistency"] * 2,
    ),
    "microseconds": ({"timestamp": to_epoch(NOON) * 10**6}, "accuracy", "accuracy"),
    "least epoch": ({"timestamp": -(2**63)}, "accuracy", "accuracy"),
    "before the year 1": (
        {"timestamp": -9 * 10**12},
        "consistency",
        "accuracy+consistency",
    ),
    "year 2000": (
        {"timestamp": 946684800, "dt": date(2000, 1, 1), "hour": 0},
        "",
        "accuracy",
    ),
    "published in the future": (
        {"meta_dt": "2024-01-31T00:05:00.001Z"},
        "",
        "accuracy",
    ),
    "wrong date": ({"dt": date(2024, 1, 31)}, "consistency", "consistency"),
    "wrong hour": ({"hour": 13}, "", "consistency"),
    "no partition": ({"dt": None, "hour": None}, "", ""),
    "everything": (
        {"wiki": None, "type": "new", "title": "\x01", "dt": CLOCK.date()},
        ALL_REASONS,
        ALL_REASONS,
    ),
}
ROWS = [
    event("e", server_url=name, **overrides) for name, (overrides, *_) in CASES.items()
]


def get_reasons_by_case(spark, rule_settings):
    return {
        row.server_url: "+".join(row[FAILURE_REASONS])
        for row in staged(spark, ROWS, rule_settings).collect()
    }


def test_failure_reasons_in_default_mode(spark):
    assert get_reasons_by_case(spark, SETTINGS) == {
        name: case[1] for name, case in CASES.items()
    }


def test_failure_reasons_in_strict_mode(spark):
    strict = replace(SETTINGS, strict=True)
    assert get_reasons_by_case(spark, strict) == {
        name: case[2] for name, case in CASES.items()
    }


def test_every_row_is_either_accepted_or_rejected(spark):
    staged_df = staged(spark, ROWS)
    combined = rows(accepted_rows(staged_df), "server_url") + rows(
        rejected_rows(staged_df), "server_url"
    )
    assert sorted(combined) == rows(staged_df, "server_url")


def test_latency_uses_whole_seconds_and_late_arrivals_are_accepted(spark):
    events = [
        event("a", _ingested_at=iso(at(12, 10, 0.9))),
        event("b", _ingested_at=iso(at(12, 10, 1))),
        event("c", at(12, 0, 0.9), _ingested_at=iso(at(12, 10, 1.1))),
        event("d", _ingested_at=iso(at(11, 59, 55))),
        event("e", _ingested_at=None),
    ]
    accepted_df = accepted_rows(staged(spark, events))
    assert rows(
        accepted_df, "_event_id", "_ingestion_latency_seconds", "_is_late_arrival"
    ) == [
        ("a", 600, False),
        ("b", 601, True),
        ("c", 601, True),
        ("d", -5, False),
        ("e", None, False),
    ]


def test_session_config_overrides_validation_settings(spark):
    overrides = {
        settings.FUTURE_TOLERANCE: "299",
        settings.ALLOWED_TYPES: "edit, external",
    }
    with overriding(spark, overrides):
        custom_settings = Settings.from_session(spark, CLOCK)
    assert custom_settings == Settings(
        CLOCK, future_tolerance_seconds=299, allowed_types=("edit", "external")
    )
    reasons = get_reasons_by_case(spark, custom_settings)
    assert (reasons["at the future limit"], reasons["unknown type"]) == ("accuracy", "")
    assert Settings.from_session(spark) == Settings()


def test_invalid_setting_raises_with_config_key(spark):
    with overriding(spark, {settings.LATE_THRESHOLD: "ten minutes"}):
        with pytest.raises(ValueError, match=settings.LATE_THRESHOLD):
            Settings.from_session(spark)


def test_future_timestamp_check_defaults_to_current_time(spark):
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    events = [event("now", now), event("tomorrow", now + timedelta(days=1))]
    staged_df = staged(spark, events, Settings())
    assert rows(staged_df, "_event_id", FAILURE_REASONS) == [
        ("now", ()),
        ("tomorrow", ("accuracy",)),
    ]


def test_staging_matches_declared_schema_without_shuffle_or_python_udfs(spark):
    staged_df = staged(spark, ROWS)
    assert staged_df.schema.simpleString() == VALIDATED_EVENT.simpleString()
    assert "Exchange" not in physical_plan(staged_df) and "Python" not in physical_plan(
        staged_df
    )


def test_deduplication_keeps_earliest_accepted_row(spark):
    events = [
        event("a", title=None, _ingested_at=iso(at(1))),
        event("a", title="unknown time", _ingested_at=None),
        event("a", title="earliest accepted", _ingested_at=iso(at(13))),
        event("b", title="a later offset", meta_offset=2),
        event("b", title="least offset"),
        event("", title="\U0001f600"),
        event("", title="Ａ"),
    ]
    valid_titles = rows(valid(spark, events), "title")
    assert valid_titles == [("earliest accepted",), ("least offset",), ("Ａ",)]


def test_unselected_columns_still_break_deduplication_ties(spark):
    events = [
        event("tied", title="A", user="winner"),
        event("tied", title="B", user="loser"),
        event("tied with a null", title="A", user=None),
        event("tied with a null", title="B", user="loser"),
        event("extreme", meta_offset=2**63 - 1, user="winner"),
        event("extreme", meta_offset=None, user="loser"),
    ]
    result = select_valid_columns(
        raw_df(spark, events), SETTINGS, ["_event_id", "user"], lit(True)
    )
    assert rows(result) == [
        ("extreme", "winner"),
        ("tied", "winner"),
        ("tied with a null", None),
    ]


@pytest.mark.parametrize("columns", [["_producer_instance", "dt"], ["hour"]])
def test_column_pruning_does_not_change_valid_events(spark, dirty_extract, columns):
    extract = Extract(spark, str(dirty_extract))
    assert_same_rows(extract.valid(*columns), extract.valid().select(*columns))
