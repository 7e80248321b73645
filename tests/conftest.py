"""Shared pytest fixtures: the Spark session, test data, warehouses and config overrides."""

import os
import time
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter

from sluicebox.operators.joins import BROADCAST_BYTES_CONF, ROWS_PER_TASK_CONF
from sluicebox.session import LOCAL_DISK_CONF, overriding, session_builder
from sluicebox.sources.tables import MIN_FILE_ROWS, SMALL_SCAN_BYTES, Warehouse
from tests.compare import physical_plan
from tests.dirty_extract import write_dirty_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps use the process time zone. The session time zone is deliberately
    # different, with a half-hour offset, because results must not depend on it.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config(map=LOCAL_DISK_CONF)
        .config("spark.driver.memory", "4g")
        # Without its native library, Hadoop starts a `chmod` process for every file it writes.
        .config(
            "spark.driver.extraJavaOptions", "-Djdk.lang.Process.launchMechanism=vfork"
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def extracts() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 extracts."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_extract(tmp_path_factory) -> Path:
    return write_dirty_extract(tmp_path_factory.mktemp("dirty"))


@pytest.fixture(params=["ordinary", "dirty"])
def extract(request, extracts, dirty_extract) -> Path:
    """Parametrize a test over the largest standard extract and the small extract of dirty data."""
    return dirty_extract if request.param == "dirty" else extracts / "sf0.1"


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid4().hex}")


@pytest.fixture
def cluster_checkpoints(spark):
    """Configure streams to checkpoint as they do on shared storage."""
    with overriding(spark, LOCAL_DISK_CONF):
        for key in LOCAL_DISK_CONF:
            spark.conf.unset(key)
        spark.conf.set(
            "spark.sql.streaming.checkpointFileManagerClass",
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileContextBasedCheckpointFileManager",
        )
        yield


@pytest.fixture
def large_scale(spark):
    """Force large-scale code paths on small data: many partitions, salted joins, no broadcasts."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_BYTES_CONF[0]: "-1",
        ROWS_PER_TASK_CONF[0]: "50",
    }
    with overriding(spark, settings):
        yield


@pytest.fixture
def bulk_writes(spark):
    """Lower the threshold for writing without a shuffle to 20 rows per file."""
    with overriding(spark, {SMALL_SCAN_BYTES[0]: "0", MIN_FILE_ROWS[0]: "20"}):
        yield


@pytest.fixture
def rebalanced_rows(monkeypatch) -> list[int]:
    """Record the row count of each Parquet write that rebalances its data."""
    counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        if "REBALANCE" in physical_plan(writer._df):
            counts.append(writer._df.count())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return counts
