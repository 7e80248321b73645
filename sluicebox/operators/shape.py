"""Row-level transformations. Every operator supports batch and streaming, without a shuffle."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from sluicebox.functions.columns import quoted
from sluicebox.functions.text import nfc
from sluicebox.functions.times import (
    reference_timestamp,
    from_epoch,
    parse_iso,
    seconds_between,
)


def require_columns(rows: DataFrame, columns: Iterable[str]) -> None:
    """Raise if a column is missing. Spark would resolve a missing ``user`` to ``current_user()``."""
    missing = sorted(set(columns) - set(rows.columns))
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def conform_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Enforce the schema's column names, order and types.

    Parquet does not enforce NOT NULL, so a NULL in a required column fails the job here, with
    the column's name in the message.
    """
    require_columns(rows, schema.names)
    actual_types = dict(rows.dtypes)
    expressions = []
    for field in schema:
        value = quoted(field.name)
        if actual_types[field.name] != field.dataType.simpleString():
            value = f"CAST({value} AS {field.dataType.simpleString()})"
        if not field.nullable:
            value = f"coalesce({value}, raise_error('required column {field.name} is NULL'))"
        expressions.append(f"{value} AS {quoted(field.name)}")
    return rows.selectExpr(*expressions)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with NULL."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def stamp_load_time(
    rows: DataFrame, name: str, as_of: datetime | None = None
) -> DataFrame:
    """Add the processing time, or ``as_of`` for a reproducible run."""
    return rows.withColumn(name, reference_timestamp(as_of))


def flatten_structs(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Flatten the given structs into ``<struct>_<field>`` columns. A NULL struct yields NULLs."""
    require_columns(rows, columns)
    expressions = []
    for field in rows.schema:
        if field.name in columns:
            expressions += [
                f"{quoted(field.name)}.{quoted(subfield)} AS {quoted(f'{field.name}_{subfield}')}"
                for subfield in field.dataType.names
            ]
        else:
            expressions.append(quoted(field.name))
    return rows.selectExpr(*expressions)


def drop_working_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop intermediate columns, ignoring any that do not exist."""
    return rows.drop(*columns)


def normalize_text(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize string columns to Unicode NFC, so that equivalent strings compare equal."""
    require_columns(rows, columns)
    return rows.withColumns({name: nfc(name) for name in columns})


def parse_timestamps(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse ISO 8601 string columns as timestamps. Malformed values become NULL."""
    return rows.withColumns({name: parse_iso(name) for name in columns})


def epoch_to_timestamp(rows: DataFrame, column: str) -> DataFrame:
    """Convert epoch seconds to a timestamp, or NULL outside the years 1 to 9999."""
    return rows.withColumn(column, from_epoch(column))


def ingestion_latency(
    rows: DataFrame, start: str, end: str, name: str = "_ingestion_latency_seconds"
) -> DataFrame:
    """Add the latency from ``start`` to ``end`` in whole seconds. It may be negative or NULL."""
    return rows.withColumn(name, seconds_between(start, end))


def flag_late(
    rows: DataFrame,
    threshold_seconds: int,
    latency: str = "_ingestion_latency_seconds",
    name: str = "_is_late_arrival",
) -> DataFrame:
    """Flag latencies strictly above the threshold. A NULL latency does not count as late."""
    return rows.withColumn(name, coalesce(col(latency) > threshold_seconds, lit(False)))
