"""Test monitoring metrics against hand-computed values and actual streaming runs."""

import random
from dataclasses import replace

import pytest

from sluicebox.plans import update
from sluicebox.plans.bronze.ingest import conform_to_bronze
from sluicebox.plans.monitoring import queries
from sluicebox.plans.monitoring.deliveries import row_counts, stored_row_counts
from sluicebox.plans.monitoring.timeliness import clock_offsets
from sluicebox.plans.monitoring.watermarks import peak_state_size
from sluicebox.plans.schemas import BRONZE_CHANGES
from sluicebox.plans.settings import WATERMARK_DURATION
from sluicebox.session import overriding
from tests.compare import rows
from tests.events import (
    SETTINGS,
    at,
    event,
    iso,
    write_landing_file,
    correction_log_df,
    raw_df,
    staged,
    valid,
)


def deliver(warehouse, events, settings=SETTINGS):
    warehouse.table(BRONZE_CHANGES).append(
        conform_to_bronze(raw_df(warehouse.spark, events), settings)
    )
    update.update_silver(warehouse, settings)


def test_event_duplicated_across_dates_counts_as_valid_on_first_delivery_date(spark):
    earlier, later = at(12, day=29), at(12)
    duplicates = [event("a", later), event("a", earlier), event("a", later)]
    other_events = [event("b"), event("b"), event("a", wiki=None), event(None, earlier)]
    counts = row_counts(raw_df(spark, duplicates + other_events), SETTINGS)
    assert sorted(counts.collect()) == [
        (earlier.date(), 2, 1, 0, 1),
        (later.date(), 5, 1, 3, 1),
    ]


def test_predicted_peak_state_size_matches_hourly_stream(spark, warehouse):
    rng = random.Random(3)
    settings = replace(SETTINGS, watermark_duration="20 minutes")
    events_by_hour = {
        at(hour): [
            event(
                f"{event_id}",
                at(hour, rng.randint(-45, 59)),
                _ingested_at=iso(at(hour, 59)),
            )
            for event_id in rng.sample(range(60), batch_size)
        ]
        for hour, batch_size in ((10, 20), (11, 45), (12, 30))
    }
    for events in events_by_hour.values():
        deliver(warehouse, events, settings)
    state_sizes = [
        size
        for _, size in rows(update.silver_health(warehouse), "run", "remembered_ids")
    ]
    peak_at = list(events_by_hour)[state_sizes.index(max(state_sizes))]
    staged_df = staged(
        spark, [row for events in events_by_hour.values() for row in events]
    )
    assert rows(peak_state_size(staged_df, [1200])) == [
        (1200, max(state_sizes), peak_at)
    ]


@pytest.mark.parametrize(
    ("delay", "is_too_far"), [("2 hours", True), ("3 hours 1 minute", False)]
)
def test_watermark_reports_use_configured_duration(spark, tmp_path, delay, is_too_far):
    duplicates = [event("a", at(12)), event("a", at(9), _ingested_at=iso(at(13)))]
    write_landing_file(tmp_path / "recent_changes.parquet", duplicates)
    with overriding(spark, {WATERMARK_DURATION: delay}):
        dropped_df = queries.watermark_dropped_rows(spark, str(tmp_path))
        audit_df = queries.duplicate_delivery_audit(spark, str(tmp_path))
    assert dropped_df.count() == is_too_far
    assert rows(audit_df, "beyond_watermark") == [(is_too_far,)]


def test_flags_clock_skew_relative_to_other_producers(spark):
    latencies = {"a": [4, 6], "b": [5, 7, 900], "slow": [-55]}
    events = [
        event(
            f"{producer}{seconds}",
            _producer_instance=producer,
            _ingested_at=iso(at(12, 0, seconds)),
        )
        for producer in latencies
        for seconds in latencies[producer]
    ]
    assert rows(clock_offsets(valid(spark, events)).drop("dt")) == [
        ("a", 2, 5, 0, False),
        ("b", 3, 7, 2, False),
        ("slow", 1, -55, -60, True),
    ]
