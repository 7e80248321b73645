"""Deduplication depends on micro-batch and run boundaries, so these tests set them explicitly."""

import os
from datetime import datetime, timedelta

import pytest

from sluicebox.plans.schemas import TEXT, TIME, build_schema
from sluicebox.session import overriding
from sluicebox.sources.landing import ingest_files
from sluicebox.sources.tables import TableSpec
from sluicebox.streaming.dedup import dedup_events, with_event_watermark
from sluicebox.streaming.sinks import resume_incremental
from tests.compare import row_multiset, rows
from tests.events import write_landing_file

SPEC = TableSpec("events", "silver", "", build_schema(key=TEXT, at=TIME))
FILES = [
    "A 10:00, A 10:00, B 10:30",
    "A 10:05, C 15:00",
    "D 11:00, B 15:01",
    "E 11:00, F 13:00, G 13:01, A 15:05, B 10:30, C 15:00",
]


def events(text, day="2024-01-30"):
    pairs = [entry.split() for entry in text.split(", ")]
    return [(key, datetime.fromisoformat(f"{day} {time}")) for key, time in pairs]


class DedupStreamHarness:
    def __init__(self, warehouse, folder):
        self.table = warehouse.table(SPEC)
        self.folder = folder

    def deliver(self, records):
        file = write_landing_file(
            self.folder, [{"key": key, "at": ts} for key, ts in records], SPEC.schema
        )
        mtime = len(list(self.folder.iterdir()))
        os.utime(file, (mtime, mtime))

    def run(self, files_per_batch=1):
        stream_df = ingest_files(
            self.table.spark, str(self.folder), SPEC.schema, files_per_batch
        )
        deduped_df = dedup_events(
            with_event_watermark(stream_df, "at", "2 hours"), ["key"]
        )
        return resume_incremental(deduped_df, self.table)


@pytest.fixture
def feed(warehouse, tmp_path):
    return DedupStreamHarness(warehouse, tmp_path / "landing")


def test_deduplicates_across_batches_in_single_run(feed):
    for text in FILES:
        feed.deliver(events(text))
    feed.run()
    assert rows(feed.table.read()) == events(
        "A 10:00, A 15:05, B 10:30, C 15:00, D 11:00, G 13:01"
    )


def test_dedup_state_persists_across_restarts(feed):
    for text in FILES:
        feed.deliver(events(text))
        feed.run()
    feed.run()
    assert rows(feed.table.read()) == events(
        "A 10:00, A 15:05, B 10:30, B 15:01, C 15:00"
    )


def test_first_batch_drops_no_rows_as_late(feed):
    feed.deliver(events("A 10:00", day="1969-07-20"))
    feed.run()
    assert rows(feed.table.read()) == events("A 10:00", day="1969-07-20")


def test_keeps_first_occurrence_regardless_of_duplicate_count(feed):
    counts = {"two": 2, "four": 4, "many": 5000}
    start = datetime(2024, 1, 30, 10)
    feed.deliver(
        [(key, start + timedelta(0, n)) for key in counts for n in range(counts[key])]
    )
    feed.run()
    assert rows(feed.table.read()) == [(key, start) for key in sorted(counts)]


def test_hot_key_duplicates_are_distributed_across_tasks(spark, feed):
    for _ in range(24):
        feed.deliver(events("A 10:00") * 500)
    with overriding(spark, {"spark.sql.files.minPartitionNum": "24"}):
        feed.run(files_per_batch=None)
    assert rows(feed.table.read()) == events("A 10:00")
    split_state_df = spark.read.load(
        feed.table.checkpoint("append"), "statestore", operatorId=1
    )
    assert split_state_df.count() == 24
    assert split_state_df.select("partition_id").distinct().count() > 3


def test_hot_key_keeps_on_time_row_and_counts_late_duplicates(feed):
    feed.deliver(events("A 15:00"))
    feed.run()
    feed.deliver(
        events("B 13:00, C 12:00") * 400 + events("B 13:01") + events("B 09:00") * 400
    )
    state_operators = feed.run().recentProgress[0].stateOperators
    assert rows(feed.table.read()) == events("A 15:00, B 13:01")
    assert sum(op.numRowsDroppedByWatermark for op in state_operators) == 1200


def test_null_empty_and_special_character_keys_do_not_collide(feed):
    keys = [None, "", *(f"a\x00{i}" for i in range(9)), "\u00e9", "e\u0301"]
    noon = datetime(2024, 1, 30, 12)
    feed.deliver([(key, noon) for key in keys * 5])
    feed.run()
    assert row_multiset(feed.table.read(), "key") == {(key,): 1 for key in keys}
