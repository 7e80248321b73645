"""Landing file ingestion and schema evolution for the bronze table."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from sluicebox.operators.drift import RESCUED_DATA, promote_rescued, rescue_drift
from sluicebox.operators.shape import stamp_load_time, union_by_name
from sluicebox.plans.schemas import BRONZE_CHANGES, LOADED_AT
from sluicebox.plans.settings import Settings
from sluicebox.session import packing_small_files
from sluicebox.sources.landing import discover_files, read_by_schema
from sluicebox.sources.tables import Table, Warehouse, Write
from sluicebox.streaming.progress import observe_input
from sluicebox.streaming.sinks import start_stream

FILES_PER_READ = 20_000


def conform_to_bronze(
    raw_df: DataFrame, settings: Settings, schema: StructType = BRONZE_CHANGES.schema
) -> DataFrame:
    """Conform raw rows to the bronze schema, moving mismatched values to the rescued data column."""
    source_fields = [
        field for field in schema if field.name not in (RESCUED_DATA, LOADED_AT)
    ]
    return stamp_load_time(
        rescue_drift(raw_df, StructType(source_fields)), LOADED_AT, settings.as_of
    )


def start_ingest(
    warehouse: Warehouse,
    landing: str,
    settings: Settings,
    interval: str | None = None,
    files_per_read: int = FILES_PER_READ,
) -> StreamingQuery:
    """Stream each Parquet file under ``landing`` into the bronze table exactly once.

    Partition directories such as ``dt=2024-01-05/hour=03`` become columns. File schemas may differ.
    A backlog is read in chunks of ``files_per_read`` but committed to bronze atomically, so that
    silver processes it as one batch and its watermark drops none of it.
    """
    bronze = warehouse.table(BRONZE_CHANGES)

    def plan_writes(batch_df: DataFrame) -> list[Write]:
        write = bronze.adding()
        chunks = (
            union_by_name(
                conform_to_bronze(df, settings, write.schema) for df in dfs_by_schema
            )
            for dfs_by_schema in read_by_schema(batch_df, landing, files_per_read)
        )
        return [replace(write, parts=chunks)]

    files_df = discover_files(warehouse.spark, landing)
    observed_df = observe_input(files_df, col("rows"), col("modificationTime"))
    with warehouse.writing(), packing_small_files(warehouse.spark):
        return start_stream(observed_df, plan_writes, bronze, "ingest", interval)


def add_columns(warehouse: Warehouse, fields: Sequence[StructField]) -> Table:
    """Add columns to the bronze table and backfill them from previously rescued data.

    Later ingestion runs populate them directly. The silver stream is unaffected.
    """
    bronze = warehouse.table(BRONZE_CHANGES)
    with warehouse.writing():
        df = bronze.read()
        new_fields = [field for field in fields if field.name not in df.columns]
        evolved_df = df.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in new_fields}
        )
        write = bronze.rewriting(
            bronze.days_of(df), promote_rescued(evolved_df, fields)
        )
        warehouse.commit(
            [replace(write, schema=StructType([*write.schema, *new_fields]))]
        )
    return bronze
