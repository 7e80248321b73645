"""Catalog DDL for tables, each made up of a partitioned Parquet dataset and a view over it."""

from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from sluicebox.functions.columns import quoted
from sluicebox.sources.files import Location

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_database(name: str, location: Location) -> None:
    """Create a database if it does not exist. Raise if it exists at a different location."""
    spark = location.spark
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {_sql_string_literal(location.path)}"
    )
    actual_uri = unquote(spark.catalog.getDatabase(quoted(name)).locationUri)
    if Location(spark, actual_uri).qualified() != location:
        raise ValueError(f"database {name} describes {actual_uri}, not {location.path}")


def register_external_table(
    name: str, location: Location, schema: StructType, partition_by: Sequence[str]
) -> None:
    """Register a folder as an external Parquet table, recreating the table if its columns differ."""
    spark = location.spark
    if spark.catalog.tableExists(name):
        existing_fields = {field.simpleString() for field in spark.table(name).schema}
        if existing_fields == {field.simpleString() for field in schema}:
            return
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} belongs to someone else, and dropping it would delete data"
            )
        spark.sql(f"DROP TABLE {name}")
    location.make_folder()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_column_list(schema)}) USING parquet"
        f" PARTITIONED BY ({', '.join(map(quoted, partition_by))}) LOCATION {_sql_string_literal(location.path)}"
    )


def add_partitions(
    spark: SparkSession, name: str, partition_paths: Sequence[str]
) -> None:
    """Register partitions by their relative paths, such as ``_written=1/dt=2024-01-05``."""

    def format_assignment(segment: str) -> str:
        column, _, value = segment.partition("=")
        return f"{quoted(column)} = {'NULL' if value == _NULL_PARTITION else _sql_string_literal(value)}"

    partition_specs = (
        f"PARTITION ({', '.join(map(format_assignment, path.split('/')))})"
        for path in partition_paths
    )
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partition_specs)}")


def replace_view(
    spark: SparkSession, name: str, query: str, comment: str, tags: Mapping[str, str]
) -> None:
    """Create or replace a view. Readers see the new definition immediately."""
    properties = ", ".join(
        f"{_sql_string_literal(key)} = {_sql_string_literal(value)}"
        for key, value in tags.items()
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} COMMENT {_sql_string_literal(comment)}"
        f" TBLPROPERTIES ({properties}) AS {query}"
    )


def read_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the properties of a table or view, or an empty dict if it does not exist."""
    if not spark.catalog.tableExists(name):
        return {}
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def _column_list(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
