"""Store intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sluicebox.session import is_local_mode
from sluicebox.sources.files import Location, create_session_folder, temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_step_folder: ContextVar[Location | None] = ContextVar("step_folder", default=None)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make an empty folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return create_session_folder(_shared_folder(spark), purpose).path


def step_folder(spark: SparkSession) -> str:
    """Return a new path for an intermediate result, scoped to `temporary_steps` if active."""
    parent = _step_folder.get()
    return (
        (parent / uuid4().hex).path
        if parent
        else f"{scratch_folder(spark, 'step')}/rows"
    )


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, with truncated lineage and a known size."""
    path = path or step_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Scope `materialize` output to a ``with`` block, e.g. one micro-batch, deleting it on exit."""
    with temporary_folder(_shared_folder(spark)) as folder:
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate: the file size for stored data, an overestimate after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _shared_folder(spark: SparkSession) -> Location:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return Location(spark, checkpoint_dir or _local_temp_folder())


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="sluicebox-")
