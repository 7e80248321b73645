"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from sluicebox.functions.columns import ColumnOrName, unique_column_names

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace NULL with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace. Return 0 for NULL."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def deterministic_uniform(seed: int, *columns: ColumnOrName) -> Column:
    """Hash the columns to a uniform value in (0, 1), so that task retries give the same result."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / 2.0**52


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it, including inside lambdas."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def constant_array(spark: SparkSession, items: pa.Array | np.ndarray) -> Column:
    """Wrap a bounded array in a scalar subquery. Unlike a literal, it is not printed in every plan."""
    row = pa.ListArray.from_arrays([0, len(items)], items)
    return spark.createDataFrame(pa.table({"items": row})).scalar()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating it once per row."""
    (temp_column,) = unique_column_names(df.columns, "fields")
    struct_df = df.withColumn(temp_column, struct)
    fields = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {field: col(temp_column)[field] for field in fields}
    ).drop(temp_column)
