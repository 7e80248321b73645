"""Test helpers for inspecting results and comparing them regardless of row order."""

import io
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession


def run_sql(statement: str, extract_dir: Path) -> pa.Table:
    """Run a SQL statement in DuckDB with each of the extract's datasets registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for dataset in extract_dir.glob("*.parquet"):
            files = dataset / "*.parquet" if dataset.is_dir() else dataset
            connection.execute(
                f"CREATE VIEW {dataset.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return rows as dicts, with naive UTC times and floats rounded to ten significant digits."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        {name: _plain(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def row_multiset(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Count the occurrences of each row, as a tuple of the given columns (all by default)."""
    return Counter(
        tuple(row[name] for name in columns or row) for row in to_records(result)
    )


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as a sorted list of tuples, NULLs first."""
    row_tuples = row_multiset(result, *columns).elements()
    return sorted(
        row_tuples, key=lambda row: [(value is not None, value) for value in row]
    )


def evaluate(
    spark: SparkSession,
    func: Callable[[str], Column],
    values: Iterable,
    data_type: str = "string",
) -> dict:
    """Apply a column function to each value and return a mapping from input to output."""
    input_df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    )
    return dict(input_df.select("value", func("value")).collect())


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names match in order and rows match in any order, including duplicates."""
    assert actual.columns == expected.schema.names
    actual_counts = row_multiset(actual)
    expected_counts = row_multiset(expected)
    surplus = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not surplus and not missing, (
        f"{surplus.total()} surplus rows such as {list(surplus)[:3]}, "
        f"{missing.total()} missing rows such as {list(missing)[:3]}"
    )


def _plain(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return float(f"{value * (1 + 1e-13):.10g}")
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    if isinstance(value, list):
        return tuple(map(_plain, value))
    return value
