"""Tests that streaming sinks write each row exactly once, even when a commit fails midway."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from sluicebox.plans.schemas import LONG, build_schema
from sluicebox.sources.landing import ingest_files
from sluicebox.sources.scratch import materialize
from sluicebox.sources.tables import TableSpec
from sluicebox.streaming.sinks import start_stream
from tests.compare import rows
from tests.events import write_landing_file
from tests.faults import failing_once

NUMBERS_SCHEMA = build_schema(n=LONG)


@pytest.fixture
def deliver(spark, tmp_path):
    def land_and_read_stream(*numbers):
        write_landing_file(
            tmp_path / "landing", [{"n": n} for n in numbers], NUMBERS_SCHEMA
        )
        return ingest_files(spark, str(tmp_path / "landing"), NUMBERS_SCHEMA)

    return land_and_read_stream


@pytest.mark.parametrize("after_writing", [False, True])
def test_multi_table_write_is_exactly_once_after_partial_failure(
    warehouse, deliver, after_writing
):
    table_a, table_b = (
        warehouse.table(TableSpec(name, "gold", "", NUMBERS_SCHEMA)) for name in "ab"
    )

    def run_stream(stream_df):
        def plan_writes(batch_df):
            return [table_a.adding(batch_df), table_b.adding(batch_df)]

        start_stream(stream_df, plan_writes, table_a, "both").awaitTermination()

    with failing_once("b", after_writing), pytest.raises(StreamingQueryException):
        run_stream(deliver(1, 2))
    run_stream(deliver(3))
    assert rows(table_a.read()) == rows(table_b.read()) == [(1,), (2,), (3,)]


def test_batch_cleans_up_intermediate_files(warehouse, deliver):
    table = warehouse.table(TableSpec("numbers", "gold", "", NUMBERS_SCHEMA))
    temp_files = []

    def plan_writes(batch_df):
        materialized_df = materialize(batch_df)
        temp_files.extend(
            Path(urlparse(file).path) for file in materialized_df.inputFiles()
        )
        return [table.adding(materialized_df)]

    start_stream(deliver(1, 2), plan_writes, table, "copy").awaitTermination()
    assert rows(table.read()) == [(1,), (2,)]
    assert temp_files and not any(file.exists() for file in temp_files)
    assert (
        (warehouse.root / "drafts").children()
        == (warehouse.root / "switching").children()
        == []
    )


@pytest.mark.usefixtures("cluster_checkpoints")
def test_mounted_disk_defaults_to_filesystem_checkpoint_manager(
    spark, warehouse, deliver
):
    conf_key = "spark.sql.streaming.checkpointFileManagerClass"
    managers = []
    table = warehouse.table(TableSpec("numbers", "silver", "", NUMBERS_SCHEMA))

    def plan_writes(batch_df):
        managers.append(batch_df.sparkSession.conf.get(conf_key, "").rpartition(".")[2])
        return [table.adding(batch_df)]

    start_stream(deliver(1), plan_writes, table, "numbers").awaitTermination()
    spark.conf.unset(conf_key)
    start_stream(deliver(2), plan_writes, table, "numbers").awaitTermination()
    assert managers == [
        f"File{kind}BasedCheckpointFileManager" for kind in ("Context", "System")
    ]
    assert rows(table.read()) == [(1,), (2,)]
