"""Change event builders for tests. All names, texts and corrupt values are synthetic."""

from datetime import datetime, timedelta, timezone
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluicebox.plans.schemas import CORRECTION_LOG, LANDING
from sluicebox.plans.settings import Settings
from sluicebox.plans.silver.refresh import valid_events
from sluicebox.plans.silver.staging import stage

CLOCK = datetime(2024, 1, 31)
SETTINGS = Settings(as_of=CLOCK)
NOON = datetime(2024, 1, 30, 12)


def at(hour: int, minute: int = 0, second: float = 0, day: int = 30) -> datetime:
    """Return a naive UTC timestamp in January 2024."""
    return datetime(2024, 1, day, hour) + timedelta(minutes=minute, seconds=second)


def to_epoch(moment: datetime) -> int:
    return int(moment.replace(tzinfo=timezone.utc).timestamp())


def iso(moment: datetime) -> str:
    return f"{moment.isoformat()}Z"


def event(event_id: str | None, when: datetime = NOON, **values) -> dict:
    """Build a valid raw edit. ``values`` override columns or struct fields (e.g. ``meta_dt``)."""
    row = {
        "id": 1,
        "type": "edit",
        "title": "Alpha",
        "user": "Ann",
        "bot": False,
        "wiki": "aawiki",
        "timestamp": to_epoch(when),
        "meta": {"dt": iso(when), "topic": "changes", "partition": 0, "offset": 1},
        "length": {"old": 100, "new": 120},
        "_event_id": event_id,
        "_ingested_at": iso(when + timedelta(seconds=5)),
        "_producer_instance": "feeder",
        "dt": when.date(),
        "hour": when.hour,
    }
    for name, value in values.items():
        struct, _, field = name.partition("_")
        if struct in ("meta", "length") and field:
            row[struct][field] = value
        else:
            row[name] = value
    return row


def correction(sequence: int, operation: str, event_id: str | None, **values) -> dict:
    """Build a correction log entry."""
    row = (
        {"_event_id": event_id} if operation == "delete" else event(event_id, **values)
    )
    committed_at = NOON + timedelta(minutes=sequence)
    return {
        "change_seq": sequence,
        "change_op": operation,
        "committed_at": committed_at,
    } | row


def to_arrow(rows: list[dict], schema: StructType = LANDING) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def raw_df(
    spark: SparkSession, rows: list[dict], schema: StructType = LANDING
) -> DataFrame:
    return spark.createDataFrame(to_arrow(rows, schema), schema)


def correction_log_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return raw_df(spark, rows, CORRECTION_LOG)


def staged(
    spark: SparkSession, rows: list[dict], settings: Settings = SETTINGS
) -> DataFrame:
    return stage(raw_df(spark, rows), settings)


def valid(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return valid_events(staged(spark, rows))


def write_landing_file(
    folder: Path, rows: list[dict] | pa.Table, schema: StructType = LANDING
) -> Path:
    """Atomically write one Parquet file to ``folder`` and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    temp_path = folder / f".{uuid4().hex}"
    parquet.write_table(
        rows if isinstance(rows, pa.Table) else to_arrow(rows, schema), temp_path
    )
    return temp_path.rename(folder / f"{uuid4().hex}.parquet")
