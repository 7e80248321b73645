"""Tests for the landing-to-silver pipeline across multiple runs."""

import json
import re
import time
from dataclasses import replace
from datetime import date
from pathlib import Path
from threading import Lock
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, unix_millis

from sluicebox.operators.joins import BROADCAST_BYTES_CONF
from sluicebox.plans import update
from sluicebox.plans.bronze.ingest import add_columns, start_ingest
from sluicebox.plans.corrections.purge import purge_duplicates
from sluicebox.plans.corrections.recover import recover_dropped
from sluicebox.plans.schemas import (
    BRONZE_CHANGES,
    CORRECTION_LOG,
    SILVER_REJECTED,
    SILVER_VALID,
    TEXT,
    build_schema,
)
from sluicebox.plans.silver.refresh import full_refresh
from sluicebox.plans.silver.streams import start_silver
from sluicebox.session import overriding
from sluicebox.sources.files import Location
from sluicebox.sources.tables import Warehouse
from sluicebox.streaming.progress import ProgressLog
from sluicebox.streaming.sinks import catch_up
from tests.compare import physical_plan, rows
from tests.events import (
    SETTINGS,
    to_arrow,
    at,
    correction,
    event,
    write_landing_file,
    staged,
)
from tests.faults import failing_once


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing zone [new]"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def snapshots(tmp_path):
    snapshot_dir = tmp_path / "snapshots"
    snapshot_dir.mkdir()
    # The last JSON record is intentionally malformed.
    (snapshot_dir / "one.json").write_text(
        '{"wiki_code": "aawiki"}\n{"wiki_code": "aawiki"}\n{"wiki'
    )
    return snapshot_dir


@pytest.fixture
def deliver(warehouse, landing):
    def land_and_run(*events, settings=SETTINGS):
        if events:
            write_landing_file(landing, list(events))
        update.update_bronze(warehouse, str(landing), settings)
        update.update_silver(warehouse, settings)

    return land_and_run


def ids(warehouse, spec):
    return [event_id for (event_id,) in rows(warehouse.table(spec).read(), "_event_id")]


def test_update_populates_four_tables_and_is_idempotent(warehouse, landing, snapshots):
    input_events = [event("a"), event("a"), event("b", title=None), event(None)]
    events = to_arrow(input_events).drop(["dt", "hour"])
    write_landing_file(landing / "dt=2024-01-30" / "hour=12", events)
    write_landing_file(
        landing / "dt=__HIVE_DEFAULT_PARTITION__" / "hour=03", events.slice(0, 1)
    )
    for _ in range(2):
        update.update(warehouse, str(landing), str(snapshots), SETTINGS)
        assert rows(update.table_summary(warehouse)) == [
            ("bronze_changes", "bronze", 19, 5, 2, 1),
            ("bronze_reference", "bronze", 6, 2, 1, 0),
            ("silver_rejected", "silver", 30, 2, 1, 1),
            ("silver_valid", "silver", 29, 1, 1, 0),
        ]
    partitions = rows(
        warehouse.table(BRONZE_CHANGES).read().select("dt", "hour").distinct()
    )
    assert partitions == [(None, 3), (date(2024, 1, 30), 12)]


@pytest.mark.usefixtures("cluster_checkpoints")
@pytest.mark.parametrize("after_writing", [False, True])
@pytest.mark.parametrize("table", ["bronze_changes", "silver_valid"])
def test_next_run_recovers_from_write_failure(warehouse, deliver, table, after_writing):
    with failing_once(table, after_writing), pytest.raises(StreamingQueryException):
        deliver(event("a"), event("bad", wiki=None))
    deliver(event("a"), event("b"))
    assert ids(warehouse, BRONZE_CHANGES) == ["a", "a", "b", "bad"]
    assert (ids(warehouse, SILVER_VALID), ids(warehouse, SILVER_REJECTED)) == (
        ["a", "b"],
        ["bad"],
    )


@pytest.mark.parametrize(
    "changed",
    [{"as_of": at(21)}, {"allowed_types": ("external",)}],
    ids=["clock", "types"],
)
def test_restart_with_new_settings_preserves_validation_results(
    warehouse, deliver, changed
):
    noon_settings = replace(SETTINGS, as_of=at(12))
    with failing_once("silver_valid"), pytest.raises(StreamingQueryException):
        deliver(
            event("a"),
            event("future", at(20)),
            event("odd", type="external"),
            settings=noon_settings,
        )
    deliver(settings=replace(noon_settings, **changed))
    assert ids(warehouse, SILVER_VALID) == ["a"]
    assert ids(warehouse, SILVER_REJECTED) == ["future", "odd"]


def test_committed_batch_is_replayed_with_only_event_ids(
    warehouse, deliver, monkeypatch
):
    with failing_once("silver_valid"), pytest.raises(StreamingQueryException):
        deliver(event("a", title="First"))
    replayed_rows = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer: replayed_rows.extend(writer._df.collect()),
    )
    deliver(event("a", title="Copy"), event("b", title="Second"))
    assert [set(row) for row in replayed_rows] == [{"a", None}]
    stored_rows = rows(warehouse.table(SILVER_VALID).read(), "_event_id", "title")
    assert stored_rows == [("a", "First"), ("b", "Second")]


def test_silver_scans_bronze_once_without_python_udfs(warehouse, landing):
    write_landing_file(landing, [event("a"), event(None)])
    update.update_bronze(warehouse, str(landing), SETTINGS)
    query = start_silver(warehouse, SETTINGS)
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "Union" not in plan and "Python" not in plan
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2


@pytest.mark.usefixtures("bulk_writes")
def test_bronze_shuffles_only_small_date_partitions(
    warehouse, landing, rebalanced_rows
):
    events = [*(event(f"{i:03}") for i in range(100)), event("stray", at(12, day=3))]
    write_landing_file(landing, events)
    update.update_bronze(warehouse, str(landing), SETTINGS)
    assert rebalanced_rows == [1]
    assert ids(warehouse, BRONZE_CHANGES) == [row["_event_id"] for row in events]


@pytest.mark.usefixtures("bulk_writes")
def test_bronze_does_not_shuffle_large_partition_read_from_small_files(
    warehouse, landing, rebalanced_rows
):
    events = [event(f"{i:03}") for i in range(120)]
    for start in range(0, len(events), 2):
        write_landing_file(landing, events[start : start + 2])
    with overriding(warehouse.spark, {"spark.sql.files.minPartitionNum": "2"}):
        update.update_bronze(warehouse, str(landing), SETTINGS)
    assert rebalanced_rows == [0]
    assert ids(warehouse, BRONZE_CHANGES) == [row["_event_id"] for row in events]


def test_bronze_uses_fewer_tasks_than_input_files(
    spark, warehouse, landing, monkeypatch
):
    num_files = 300
    run_ids = []
    original_record = ProgressLog.record_until_done
    for i in range(num_files):
        write_landing_file(landing, [event(f"{i:03}")])

    def capture_run_id(log):
        run_ids.append(log.query.runId)
        original_record(log)

    monkeypatch.setattr(ProgressLog, "record_until_done", capture_run_id)
    update.update_bronze(warehouse, str(landing), SETTINGS)
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(*run_ids))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < num_files
    assert len(ids(warehouse, BRONZE_CHANGES)) == num_files


@pytest.mark.usefixtures("bulk_writes")
def test_full_refresh_shuffles_only_duplicate_and_corrected_events(
    warehouse, landing, snapshots, tmp_path, rebalanced_rows
):
    event_ids = [f"{i:03}" for i in range(100)]
    write_landing_file(
        landing,
        [
            *map(event, event_ids),
            event("000", at(11), title="Early"),
            event("x", wiki=None),
        ],
    )
    corrections = [
        correction(1, "delete", "099"),
        correction(2, "update", "001", title="Mended"),
    ]
    log_dir = write_landing_file(tmp_path / "log", corrections, CORRECTION_LOG).parent
    update.update(warehouse, str(landing), str(snapshots), SETTINGS, str(log_dir))
    rebalanced_rows.clear()
    valid_table = full_refresh(warehouse, SETTINGS)
    assert rebalanced_rows == [2]
    titles = ["Early", "Mended", *["Alpha"] * 97]
    assert rows(valid_table.read(), "_event_id", "title") == list(
        zip(event_ids, titles)
    )
    assert ids(warehouse, SILVER_REJECTED) == ["x"]


@pytest.mark.usefixtures("bulk_writes")
def test_silver_shuffles_full_rows_only_for_small_partitions(
    warehouse, landing, rebalanced_rows
):
    events = [*(event(f"{i:03}") for i in range(100)), event("stray", at(12, day=3))]
    write_landing_file(landing, [*events, *events[:10], event("bad", wiki=None)])
    update.update_bronze(warehouse, str(landing), SETTINGS)
    rebalanced_rows.clear()
    update.update_silver(warehouse, SETTINGS)
    assert rebalanced_rows == [1]
    assert ids(warehouse, SILVER_VALID) == [row["_event_id"] for row in events]
    assert ids(warehouse, SILVER_REJECTED) == ["bad"]


def test_silver_uses_batch_timestamp_when_as_of_is_unset(warehouse, deliver):
    deliver(event("a"), settings=replace(SETTINGS, as_of=None))
    valid_table = warehouse.table(SILVER_VALID)
    offsets = (
        Location(warehouse.spark, valid_table.checkpoint("route")) / "offsets/0"
    ).read_text()
    batch_ts_ms = json.loads(offsets.splitlines()[1])["batchTimestampMs"]
    assert rows(valid_table.read().select(unix_millis("_silver_loaded_at"))) == [
        (batch_ts_ms,)
    ]


def test_silver_ingests_pending_rows_after_bronze_compaction(
    warehouse, landing, deliver
):
    write_landing_file(landing, [event("a"), event("b", at(12, day=3))])
    update.update_bronze(warehouse, str(landing), SETTINGS)
    warehouse.table(BRONZE_CHANGES).compact(lit(True))
    deliver(event("a"), event("c"))
    assert ids(warehouse, SILVER_VALID) == ["a", "b", "c"]


def test_backlog_ingested_in_chunks_is_not_dropped_as_late(warehouse, landing):
    for day in (20, 3, 11):
        write_landing_file(
            landing / f"day {31 - day}", [event(f"{day}", at(12, day=day))]
        )
    silver_query = start_silver(warehouse, SETTINGS, "50 milliseconds")
    try:
        start_ingest(
            warehouse, str(landing), SETTINGS, files_per_read=1
        ).awaitTermination()
        catch_up(silver_query)
    finally:
        silver_query.stop()
    assert ids(warehouse, SILVER_VALID) == ["11", "20", "3"]


def test_full_refresh_overwrites_outdated_schema(spark, warehouse, landing):
    write_landing_file(landing, [event("a")])
    update.update_bronze(warehouse, str(landing), SETTINGS)
    other_fields = [
        field for field in SILVER_VALID.schema if field.name != "_ingested_at"
    ]
    outdated_spec = replace(
        SILVER_VALID, schema=build_schema(other_fields, _ingested_at=TEXT)
    )
    warehouse.table(outdated_spec).append(staged(spark, [event("old")]))
    valid_table = full_refresh(warehouse, SETTINGS)
    assert rows(spark.table(valid_table.name), "_event_id", "_ingested_at") == [
        ("a", at(12, 0, 5))
    ]


def test_full_refresh_failure_between_tables_creates_no_duplicates(
    warehouse, landing, deliver
):
    write_landing_file(landing, [event("a"), event("bad", wiki=None)])
    update.update_bronze(warehouse, str(landing), SETTINGS)
    with failing_once("silver_valid"), pytest.raises(OSError):
        full_refresh(warehouse, SETTINGS)
    deliver(event("b"))
    assert (ids(warehouse, SILVER_VALID), ids(warehouse, SILVER_REJECTED)) == (
        ["a", "b"],
        ["bad"],
    )


def test_health_report_includes_every_run(warehouse, deliver):
    deliver()
    deliver(
        *[event("a", at(10))] * 2, event("b", at(15)), event("x", at(23), wiki=None)
    )
    deliver()
    deliver(
        event("late", at(13)),
        event("b", at(15)),
        event("a", at(14)),
        event("y", at(1), wiki=None),
    )
    assert rows(update.silver_health(warehouse)) == [
        (1, 0, 0, 0, 0, 0, None, None, 0),
        (2, 4, 3, 0, 2, 1, at(13), 36005, 1),
        (3, 0, 0, 0, 0, 0, at(13), 36005, 1),
        (4, 4, 3, 1, 1, 1, at(13), 36005, 2),
    ]
    assert ids(warehouse, SILVER_VALID) == ["a", "a", "b"]
    assert ids(warehouse, SILVER_REJECTED) == ["x", "y"]


def test_health_metrics_are_exact_with_hot_key_duplicates(warehouse, deliver):
    deliver(*(event("hot", at(10, minute)) for minute in range(50)))
    deliver()
    deliver(event("a", at(12)))
    deliver(
        *(event("hot", at(9, 2 * minute)) for minute in range(50)), event("b", at(15))
    )
    metric_columns = (
        "run",
        "late_dropped",
        "written_rows",
        "duplicate_dropped",
        "remembered_ids",
    )
    assert rows(update.silver_health(warehouse), *metric_columns) == [
        (1, 0, 1, 49, 1),
        (2, 0, 0, 0, 1),
        (3, 0, 1, 0, 2),
        (4, 31, 1, 19, 2),
    ]


def test_recovery_is_idempotent_and_skips_quarantined_events(
    warehouse, deliver, landing
):
    noon_settings = replace(SETTINGS, as_of=at(12))
    deliver(event("a", at(11)), event("future", at(20)), settings=noon_settings)
    deliver(*[event("late", at(1))] * 2, event("a", at(1)), event("old", at(1, day=2)))
    write_landing_file(landing, [event("waiting", at(11))])
    update.update_bronze(warehouse, str(landing), SETTINGS)
    results = [
        recover_dropped(warehouse, SETTINGS, since)
        for since in (at(0).date(), None, None)
    ]
    assert [rows(df, "_event_id") for df in results] == [[("late",)], [("old",)], []]
    assert ids(warehouse, SILVER_VALID) == ["a", "late", "old", "waiting"]


def test_large_recovery_broadcasts_row_positions_instead_of_ids(
    warehouse, deliver, monkeypatch
):
    late_ids = [f"late {i}" for i in range(9)]
    deliver(event("a", at(11)))
    deliver(*(event(event_id, at(1)) for event_id in late_ids))
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    with overriding(warehouse.spark, {"sluicebox.join.broadcast_rows": "5"}):
        recovered_df = recover_dropped(warehouse, SETTINGS)
    assert rows(recovered_df, "_event_id") == [(event_id,) for event_id in late_ids]
    broadcast_joins = re.findall("BroadcastHashJoin .*", "".join(plans))
    assert broadcast_joins and not any("_event_id" in join for join in broadcast_joins)


def test_purge_over_broadcast_limit_does_not_shuffle_unaffected_rows(
    spark, warehouse, monkeypatch
):
    duplicate_ids = sorted(uuid4().hex for _ in range(2000))
    warehouse.table(SILVER_VALID).append(
        staged(spark, [*map(event, duplicate_ids * 2), event("once")])
    )
    joins = []
    original_write = DataFrameWriter.parquet
    explain_lock = Lock()

    def capture_anti_joins(writer, path):
        with explain_lock:
            joins.extend(re.findall(r"(\w+Join) .*LeftAnti", physical_plan(writer._df)))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_anti_joins)
    limits = {
        BROADCAST_BYTES_CONF[0]: "20000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overriding(spark, limits):
        assert rows(purge_duplicates(warehouse)) == [
            (event_id, 1) for event_id in duplicate_ids
        ]
    assert set(joins) == {"BroadcastHashJoin"}
    assert ids(warehouse, SILVER_VALID) == [*duplicate_ids, "once"]


@pytest.mark.parametrize(
    ("strict", "kept"), [(False, ["future"]), (True, ["ordinary"])]
)
def test_strict_mode_protects_watermark_from_future_timestamps(
    warehouse, deliver, strict, kept
):
    settings = replace(SETTINGS, strict=strict)
    deliver(event("future", meta_dt="2030-01-01T00:00:00Z"), settings=settings)
    deliver(event("ordinary"), settings=settings)
    assert ids(warehouse, SILVER_VALID) == kept


def test_watermark_delay_is_configurable(warehouse, deliver):
    settings = replace(SETTINGS, watermark_duration="6 hours")
    deliver(event("a", at(15)), settings=settings)
    deliver(event("b", at(10)), event("c", at(9)), settings=settings)
    assert ids(warehouse, SILVER_VALID) == ["a", "b"]


def test_full_refresh_recovers_late_rows_and_stream_resumes(warehouse, deliver):
    deliver(event("a", at(15)), event("bad", type="external"))
    deliver(event("late", at(1)))
    full_refresh(warehouse, SETTINGS)
    deliver(event("new", at(2)))
    assert ids(warehouse, SILVER_VALID) == ["a", "late", "new"]
    assert ids(warehouse, SILVER_REJECTED) == ["bad"]


def test_schema_drift_is_rescued_and_can_be_promoted_to_columns(
    warehouse, landing, deliver
):
    def build_drifted_table(event_id):
        table = to_arrow([event(event_id)]).drop(["id", "bot"])
        table = table.append_column("id", pa.array(["abc"]))
        return table.append_column("comment", pa.array(["hi"]))

    write_landing_file(landing, build_drifted_table("before"))
    deliver(event("plain"))
    stored_rows = rows(
        warehouse.table(BRONZE_CHANGES).read(),
        "_event_id",
        "id",
        "bot",
        "_rescued_data",
    )
    assert stored_rows[1] == ("plain", 1, False, None) and stored_rows[0][:3] == (
        "before",
        None,
        None,
    )
    assert json.loads(stored_rows[0][3]) == {"id": "abc", "comment": "hi"}

    for _ in range(2):
        add_columns(warehouse, build_schema(comment=TEXT).fields)
    write_landing_file(landing, build_drifted_table("later"))
    deliver()
    warehouse.table(BRONZE_CHANGES).compact(lit(True))
    evolved_df = warehouse.table(BRONZE_CHANGES).read()
    assert rows(evolved_df, "_event_id", "comment", "_rescued_data") == [
        ("before", "hi", '{"id":"abc"}'),
        ("later", "hi", '{"id":"abc"}'),
        ("plain", None, None),
    ]
    assert ids(warehouse, SILVER_VALID) == ["before", "later", "plain"]


def test_update_supports_hadoop_only_filesystems(spark, tmp_path, snapshots):
    mount = uuid4().hex
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount}.link./data", tmp_path.as_uri())
    for i in range(5):
        base_table = to_arrow([event(f"{i}")]).drop(["id", "dt", "hour"])
        input_table = base_table.append_column("id", pa.array([str(i) if i % 2 else i]))
        write_landing_file(tmp_path / "in" / "dt=2024-01-30" / "hour=12", input_table)
    root = f"viewfs://{mount}/data"
    remote_warehouse = Warehouse(spark, f"{root}/tables", f"test_{mount}")
    update.update(remote_warehouse, f"{root}/in", f"{root}/snapshots", SETTINGS)
    assert rows(remote_warehouse.table(SILVER_VALID).read(), "id", "hour") == [
        (n, 12) for n in range(5)
    ]


def test_corrupt_landing_file_fails_ingestion_with_filename_in_error(
    warehouse, landing
):
    # Intentionally not a valid Parquet file.
    (landing / "torn.parquet").write_text("torn")
    with pytest.raises(StreamingQueryException, match="torn.parquet"):
        update.update_bronze(warehouse, str(landing), SETTINGS)


def test_live_update_ingests_new_files_with_bounded_state(warehouse, landing):
    with update.LiveUpdate(
        warehouse, str(landing), SETTINGS, "100 milliseconds"
    ) as live:
        for day in (1, 2, 3):
            event_time = at(12, day=day)
            write_landing_file(
                landing,
                [
                    event(f"{day}", event_time),
                    event(f"{day}", event_time),
                    event(None, event_time),
                ],
            )
            live.catch_up()
            assert (
                len(ids(warehouse, SILVER_VALID))
                == len(ids(warehouse, SILVER_REJECTED))
                == day
            )
    assert not warehouse.spark.streams.active
    batches_df = update.silver_batches(warehouse)
    count_columns = ("input_rows", "rejected_rows", "duplicate_dropped", "written_rows")
    assert (
        rows(batches_df.filter("input_rows > 0"), *count_columns) == [(3, 1, 1, 1)] * 3
    )
    assert max(rows(batches_df, "remembered_ids")) == (2,)


@pytest.mark.parametrize("chosen", [{}, {"sluicebox.stream.state_partitions": "3"}])
def test_silver_uses_one_state_store_per_core_unless_configured(
    spark, warehouse, landing, chosen
):
    write_landing_file(landing, [event("a"), event("a")])
    update.update_bronze(warehouse, str(landing), SETTINGS)
    cores = max(8, spark.sparkContext.defaultParallelism)
    with overriding(spark, {"spark.sql.shuffle.partitions": str(3 * cores), **chosen}):
        query = start_silver(warehouse, SETTINGS)
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * cores)
    partition_counts = {
        op.numShufflePartitions for op in query.lastProgress.stateOperators
    }
    assert partition_counts == {3 if chosen else cores}
    assert ids(warehouse, SILVER_VALID) == ["a"]


def test_silver_looks_up_each_id_once_per_state_store(warehouse, landing):
    write_landing_file(
        landing, [*(event(f"{n}", at(1)) for n in range(50)), event("last", at(12))]
    )
    update.update_bronze(warehouse, str(landing), SETTINGS)
    query = start_silver(warehouse, SETTINGS)
    query.awaitTermination()
    state_operators = [
        op for batch in query.recentProgress for op in batch.stateOperators
    ]
    assert sum(op.numRowsRemoved for op in state_operators) == 2 * 50
    # All IDs are unique, so only a lookup just before eviction could find one in the state store.
    assert sum(op.customMetrics["rocksdbTotalBytesRead"] for op in state_operators) == 0


def test_dictionary_encoding_is_disabled_for_event_ids(warehouse, landing):
    # Parquet would dictionary-encode duplicates, so no dictionary page means it was disabled.
    write_landing_file(landing, [event("a", title=None)] * 200)
    update.update_bronze(warehouse, str(landing), SETTINGS)
    update.update_silver(warehouse, SETTINGS)
    for spec in (BRONZE_CHANGES, SILVER_REJECTED):
        (file,) = warehouse.table(spec).read().inputFiles()
        row_group = parquet.read_metadata(urlparse(file).path).row_group(0).to_dict()
        dict_columns = {
            c["path_in_schema"]
            for c in row_group["columns"]
            if c["has_dictionary_page"]
        }
        assert "wiki" in dict_columns and not dict_columns & {
            "_event_id",
            "meta.dt",
            "meta_dt",
        }


def test_state_id_count_is_correct_after_unlogged_run(warehouse, landing):
    def ingest_to_bronze(*events):
        write_landing_file(landing, list(events))
        update.update_bronze(warehouse, str(landing), SETTINGS)

    ingest_to_bronze(
        event("forgotten", at(1)), event("a"), event("b"), event("b"), event(None)
    )
    start_silver(warehouse, SETTINGS).awaitTermination()
    ingest_to_bronze(event("a"), event("c", at(13)))
    update.update_silver(warehouse, SETTINGS)
    assert rows(update.silver_health(warehouse), "written_rows", "remembered_ids") == [
        (1, 3)
    ]


def test_scheduled_run_writes_no_changelog_and_shares_state_with_live_update(
    warehouse, landing
):
    def run_scheduled_update(*events):
        write_landing_file(landing, list(events))
        update.update_bronze(warehouse, str(landing), SETTINGS)
        update.update_silver(warehouse, SETTINGS)

    run_scheduled_update(event("a"))
    checkpoint = Path(
        warehouse.table(SILVER_VALID).checkpoint("route").removeprefix("file:")
    )
    assert list(checkpoint.rglob("*.zip")) and not list(checkpoint.rglob("*.changelog"))
    with update.LiveUpdate(
        warehouse, str(landing), SETTINGS, "100 milliseconds"
    ) as live:
        write_landing_file(landing, [event("a"), event("b")])
        live.catch_up()
    run_scheduled_update(event("a"), event("b"), event("c"))
    assert ids(warehouse, SILVER_VALID) == ["a", "b", "c"]
    assert rows(update.silver_health(warehouse), "remembered_ids") == [(1,), (2,), (3,)]


def test_metrics_report_files_arriving_mid_batch_as_backlog(
    warehouse, landing, deliver
):
    write_landing_file(landing, [event("a"), event("b")])
    with warehouse.writing():
        query = start_ingest(warehouse, str(landing), SETTINGS)
        while query.isActive and not query.status["isDataAvailable"]:
            time.sleep(0.05)
        time.sleep(0.05)
        write_landing_file(landing, [event("a")])
    ProgressLog(warehouse, "bronze", query).record_until_done()
    deliver()
    metrics_df = update.stream_metrics(warehouse, str(landing)).filter("input_rows > 0")
    assert rows(
        metrics_df,
        "stream",
        "batch_id",
        "input_rows",
        "backlog_files",
        "remembered_ids",
    ) == [
        ("bronze", 0, 2, 1, 0),
        ("bronze", 1, 1, 0, 0),
        ("silver", 0, 3, 0, 2),
    ]
    for batch in metrics_df.collect():
        assert batch.processing_latency_seconds >= batch.duration_seconds > 0
        assert batch.rows_per_second == pytest.approx(
            batch.input_rows / batch.duration_seconds
        )
        assert (batch.state_bytes > 0) == (batch.stream == "silver")
