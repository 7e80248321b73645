"""Helpers for naming, comparing and listing columns."""

import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    equal_null,
    isnull,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

ColumnOrName = Column | str


class LeafField(NamedTuple):
    """A top-level column or nested struct field, with a dotted name such as ``length.old``."""

    name: str
    data_type: DataType
    value: Column


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def unique_column_names(existing_names: Iterable[str], *base_names: str) -> list[str]:
    """Generate temporary column names that do not collide with existing ones, ignoring case."""
    existing_lower, prefix = {name.lower() for name in existing_names}, "_"
    while any(
        (prefix + base_name).lower() in existing_lower for base_name in base_names
    ):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def null_safe_hash(columns: Sequence[str]) -> Column:
    """Compute a 64-bit hash that accounts for NULL positions. Spark's built-in hash skips NULLs."""
    return xxhash64(*map(isnull, columns), *columns)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with SQL ``OR``."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with SQL ``AND``."""
    return reduce(operator.and_, conditions)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, unrounded, or NULL if the denominator is 0."""
    return try_divide(100.0 * as_column(numerator), denominator)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order. Never NULL."""
    # array_compact would do the same but takes its operator out of whole-stage code generation.
    names_or_empty = [
        when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return array_remove(array(*names_or_empty), "")


def differing_fields(left: str, right: str, fields: Iterable[str]) -> Column:
    """Return the names of fields that differ between two structs, using null-safe equality."""
    return matching_condition_names(
        {name: ~equal_null(f"{left}.{name}", f"{right}.{name}") for name in fields}
    )


def iter_leaf_fields(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[LeafField]:
    """Yield every leaf field of a schema, flattening nested structs."""
    for field in schema:
        path = (*parent_path, field.name)
        if isinstance(field.dataType, StructType):
            yield from iter_leaf_fields(field.dataType, path)
        else:
            yield LeafField(
                ".".join(path), field.dataType, col(".".join(map(quoted, path)))
            )
