from dataclasses import replace

import pytest

from sluicebox.plans.bronze.ingest import conform_to_bronze
from sluicebox.plans.corrections import history
from sluicebox.plans.corrections.mend import REPAIRED_COLUMNS, get_repaired_events
from sluicebox.plans.corrections.purge import purge_duplicates
from sluicebox.plans.corrections.queries import silver_destinations
from sluicebox.plans.corrections.readmit import reprocess_rejected
from sluicebox.plans.schemas import BRONZE_CHANGES
from sluicebox.plans.silver.refresh import full_refresh
from sluicebox.plans.update import update_silver
from tests.compare import rows
from tests.events import (
    NOON,
    SETTINGS,
    at,
    correction,
    to_epoch,
    event,
    correction_log_df,
    raw_df,
    staged,
)


@pytest.fixture
def start_with(spark, warehouse):
    def seed_warehouse(*events):
        warehouse.table(BRONZE_CHANGES).append(
            conform_to_bronze(raw_df(spark, list(events)), SETTINGS)
        )
        return full_refresh(warehouse, SETTINGS)

    return seed_warehouse


def collect_silver_destinations(warehouse, *columns):
    return rows(silver_destinations(warehouse), "_event_id", "destination", *columns)


def test_purge_keeps_first_delivery_and_stream_can_resume(spark, warehouse):
    def ingest_batch(*events):
        warehouse.table(BRONZE_CHANGES).append(
            conform_to_bronze(raw_df(spark, list(events)), SETTINGS)
        )
        update_silver(warehouse, SETTINGS)

    ingest_batch(event("", at(1, day=2), _ingested_at=None), event("b", at(12, day=2)))
    ingest_batch(event("", at(12), user="Bob"))
    assert rows(purge_duplicates(warehouse)) == [("", 1)]
    assert purge_duplicates(warehouse).isEmpty()
    ingest_batch(event("", at(12, 1)))
    assert collect_silver_destinations(warehouse, "user") == [
        ("", "valid", "Bob"),
        ("b", "valid", "Ann"),
    ]


def test_event_history_has_one_version_per_validity_interval(spark):
    events = [
        event("a"),
        event("a", at(13)),
        event("never", _ingested_at=None),
        event("b", at(14)),
    ]
    stale_update = correction(2, "update", "a", user="Eve") | {
        "committed_at": at(12, 4)
    }
    corrections = [
        correction(1, "update", "a"),
        *[correction(3, "update", "a", user="Bob")] * 2,
        stale_update,
        correction(5, "update", "a", wiki=None),
        correction(6, "insert", "a", user="Bob"),
        correction(7, "delete", "a"),
        correction(8, "update", "b", user="Cy"),
    ]
    versions = history.valid_versions(
        raw_df(spark, events), correction_log_df(spark, corrections), SETTINGS
    )
    assert rows(versions.select("*", "row.user").drop("row")) == [
        ("a", 1, at(12, 0, 5), at(12, 3), None, "updated", "Ann"),
        ("a", 2, at(12, 3), at(12, 5), 3, "rejected", "Bob"),
        ("a", 3, at(12, 6), at(12, 7), 6, "deleted", "Bob"),
        ("b", 1, at(12, 8), None, 8, None, "Cy"),
    ]


def test_bronze_as_of_cutoff_is_inclusive(spark):
    events = [
        event("a", at(12, 0, 55)),
        event("b", at(12, 0, 56)),
        event("c", _ingested_at="?"),
    ]
    corrections = correction_log_df(
        spark, [correction(1, "insert", "d"), correction(2, "delete", "a")]
    )
    snapshot = history.bronze_as_of(raw_df(spark, events), corrections, at(12, 1))
    assert rows(snapshot, "_event_id", "change_seq") == [("a", None), ("d", 1)]


def test_reprocess_rejected_releases_only_rows_passing_all_rules(warehouse, start_with):
    external = {"type": "external"}
    start_with(
        *[event("a", **external)] * 2,
        event("a", title="\x01", **external),
        event("b"),
        event("b", title="Other", **external),
        event("c", timestamp=10**16, **external),
    )
    relaxed_settings = replace(SETTINGS, allowed_types=("edit", "external"))
    released = reprocess_rejected(warehouse, relaxed_settings)
    assert rows(released, "_event_id", "released_rows", "outcome") == [
        ("a", 2, "inserted"),
        ("b", 1, "already_valid"),
    ]
    assert reprocess_rejected(warehouse, relaxed_settings).isEmpty()
    assert collect_silver_destinations(warehouse, "title") == [
        ("a", "rejected", "\x01"),
        ("a", "valid", "Alpha"),
        ("b", "valid", "Alpha"),
        ("c", "rejected", "Alpha"),
    ]


def test_repairs_only_unambiguous_errors(spark):
    events = [
        event("case", type=" EDIT"),
        event("millis", timestamp=1000 * to_epoch(NOON) + 999, title="Al\x00pha"),
        event("misfiled", dt=at(0, day=29).date()),
        event("doubtful", timestamp=to_epoch(at(0, day=3))),
        event("unknown type", type="external"),
        event("still bad", type="EDIT", wiki=None),
        event("had", type="EDIT"),
        event("had"),
        event(None, type="EDIT"),
    ]
    repaired_df = get_repaired_events(raw_df(spark, events * 2), SETTINGS)
    assert rows(repaired_df, "_event_id", REPAIRED_COLUMNS) == [
        ("case", "type"),
        ("millis", "title,timestamp"),
        ("misfiled", "dt"),
    ]
    expected_row = ("edit", "Alpha", NOON, NOON.date())
    assert rows(repaired_df, "type", "title", "timestamp", "dt") == [expected_row] * 3
