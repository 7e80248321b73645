"""Recommended Spark session settings for the jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Session config key and its default value.
STATE_PARTITIONS = ("sluicebox.stream.state_partitions", None)

_STREAMING = "org.apache.spark.sql.execution.streaming"
_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"

# These take effect only when a session is created.
_STARTUP_CONF = {
    # Recording the Python call site of every expression costs more than running a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single update batch compiles more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_PREFERRED_CONF = {
    # The default INT96 timestamps have no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Ids and other strings are about a third smaller than with the default codec.
    "spark.sql.parquet.compression.codec": "zstd",
    # Each task sorts its input before writing, and rows are many times larger in memory.
    # Small partitions also keep all cores busy when a filter matches only some of the files.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Each date gets its own file anyway, so even a small write is faster spread over many tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # The state for hours of event ids does not fit on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted disk, the default checkpoint file manager spawns several processes per file rename.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

#: For a local-disk warehouse, where listing is faster than launching a job and renames are atomic.
LOCAL_DISK_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    **_MOUNTED_CHECKPOINT_CONF,
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the settings that cannot be changed once a session is running."""
    return SparkSession.builder.appName("sluicebox").config(map=_STARTUP_CONF)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def preferred_settings(spark: SparkSession, checkpoint: str = "") -> Iterator[None]:
    """Temporarily apply the recommended write and streaming settings that are not already set.

    ``checkpoint`` is the checkpoint URI for a stream started inside the ``with`` block.
    """
    settings = dict(_PREFERRED_CONF)
    if is_local_mode(spark):
        settings["spark.sql.shuffle.partitions"] = str(_task_parallelism(spark))
    if checkpoint.startswith("file:"):
        settings |= _MOUNTED_CHECKPOINT_CONF
    with overriding(spark, _unset_settings(spark, settings)), listing_per_core(spark):
        yield


@contextmanager
def listing_per_core(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit micro-batch file listing to one task per core.

    By default Spark launches one task per file. A file stream reads this setting from the session
    when each batch runs, so the ``with`` block must stay open for the lifetime of the stream.
    """
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with overriding(
        spark, _unset_settings(spark, {conf_key: str(_task_parallelism(spark))})
    ):
        yield


@contextmanager
def packing_small_files(spark: SparkSession) -> Iterator[None]:
    """Pack files into tasks by actual size for a stream started inside the ``with`` block.

    By default Spark adds a 4 MB open cost per file. Each task then reads only a few small files,
    with so few rows per date that they have to be shuffled before writing.
    """
    with overriding(
        spark, _unset_settings(spark, {"spark.sql.files.openCostInBytes": "64k"})
    ):
        yield


@contextmanager
def short_lived_state(spark: SparkSession, keeps_running: bool) -> Iterator[None]:
    """Tune a stream started inside the ``with`` block for write-once, short-lived state keys.

    Tracking the state row count costs an extra lookup for each inserted or evicted key, so it is
    disabled. A `ProgressLog` that is given the stream's checkpoint tracks the count instead.

    A stream that stops after its backlog checkpoints state snapshots instead of changelogs. It
    exits before Spark compacts the changelogs, so each later run would replay all earlier ones.
    """
    settings = {f"{_ROCKSDB}.trackTotalNumberOfRows": "false"}
    if not keeps_running:
        settings[f"{_ROCKSDB}.changelogCheckpointing.enabled"] = "false"
    with overriding(spark, _unset_settings(spark, settings)):
        yield


@contextmanager
def state_per_core(spark: SparkSession) -> Iterator[None]:
    """Apply `STATE_PARTITIONS` (default: one per core) to new streams in the ``with`` block.

    Each partition has a state store that every batch opens and commits, however few rows it has.
    The session's shuffle partition count is sized for full rows and is too high for keys alone.
    """
    conf_key = "spark.sql.shuffle.partitions"
    default_partitions = min(int(spark.conf.get(conf_key)), _task_parallelism(spark))
    with overriding(
        spark, {conf_key: spark.conf.get(*STATE_PARTITIONS) or str(default_partitions)}
    ):
        yield


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_in_parallel(spark: SparkSession, steps: Iterable[Callable]) -> list:
    """Run independent Spark steps concurrently and return their results once all have finished."""
    steps = list(steps)
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def _unset_settings(spark: SparkSession, settings: Mapping[str, str]) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def _task_parallelism(spark: SparkSession) -> int:
    return max(8, spark.sparkContext.defaultParallelism)
