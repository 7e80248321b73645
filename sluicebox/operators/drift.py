"""Schema drift handling: conform rows to a declared schema without data loss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    inline,
    json_object_keys,
    lit,
    map_filter,
    nullif,
    sort_array,
    struct,
    to_json,
    trim,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sluicebox.functions.columns import any_of, iter_leaf_fields, quoted
from sluicebox.functions.json_values import parse_json_object, cast_variant
from sluicebox.functions.times import parse_iso

RESCUED_DATA = "_rescued_data"


def cast_lossless(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast a value to ``target_type``, returning NULL if the cast would be lossy or ambiguous."""
    if source_type.simpleString() == target_type.simpleString():
        return value
    if isinstance(source_type, StringType):
        return _cast_from_string(trim(value), target_type)
    both_numeric = isinstance(source_type, NumericType) and isinstance(
        target_type, NumericType
    )
    if both_numeric or (
        isinstance(source_type, AtomicType) and isinstance(target_type, StringType)
    ):
        converted = value.try_cast(target_type)
        return when(converted.try_cast(source_type) == value, converted)
    return lit(None).cast(target_type)


def rescue_drift(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform rows to ``schema``, preserving nonconforming values in `RESCUED_DATA`.

    That column is a JSON object mapping column names (``meta.extra`` for a struct field) to their
    original values. It holds unknown columns and values that cannot be cast, and is NULL if there
    are none. Declared columns missing from the input are filled with NULL.
    """
    conformed, nonconforming = _conform_fields((), df.schema, schema)
    rescued_json = lit(None).cast("string")
    if nonconforming:
        rescued_struct = struct(
            *(value.alias(name) for name, value in nonconforming.items())
        )
        rescued_json = when(
            any_of(value.isNotNull() for value in nonconforming.values()),
            to_json(rescued_struct, {"ignoreNullFields": "true"}),
        )
    return df.select(*conformed, rescued_json.alias(RESCUED_DATA))


def rescued_columns() -> Column:
    """Return the sorted, comma-separated keys of `RESCUED_DATA`, or NULL if nothing was rescued."""
    return array_join(sort_array(json_object_keys(RESCUED_DATA)), ",")


def promote_rescued(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Promote ``fields`` from `RESCUED_DATA` to top-level columns.

    Values that cannot be cast to the new column's type stay in `RESCUED_DATA`, as do all other
    keys. This operation is idempotent.
    """
    rescued_map = col("_held")
    values = {
        field.name: cast_variant(rescued_map[field.name], field.dataType)
        for field in fields
    }
    remaining = map_filter(
        rescued_map,
        lambda key, _: ~any_of(
            (key == name) & value.isNotNull() for name, value in values.items()
        ),
    )
    promoted = {
        name: coalesce(value, name) if name in df.columns else value
        for name, value in values.items()
    }
    return (
        df.withColumn("_held", parse_json_object(RESCUED_DATA))
        .withColumns(promoted | {RESCUED_DATA: nullif(to_json(remaining), lit("{}"))})
        .drop("_held")
    )


def drift_report(df: DataFrame, schema: StructType) -> DataFrame:
    """Report drift from ``schema`` in a single pass, with one row per column or struct field.

    ``filled_rows`` counts non-NULL values; ``unfit_rows`` counts those `rescue_drift` would rescue.
    """
    declared_types = {leaf.name: leaf.data_type for leaf in iter_leaf_fields(schema)}
    source_fields = {leaf.name: leaf for leaf in iter_leaf_fields(df.schema)}
    entries = []
    for name in declared_types | source_fields:
        leaf, target_type = source_fields.get(name), declared_types.get(name)
        target_type_name = target_type.simpleString() if target_type else None
        source_type_name = leaf.data_type.simpleString() if leaf else None
        value_count = count(leaf.value) if leaf else lit(0)
        if leaf is None:
            status, rescued_count = "missing", lit(0)
        elif target_type is None:
            status, rescued_count = "unknown", value_count
        else:
            status = "same" if source_type_name == target_type_name else "retyped"
            rescued_count = value_count - count(
                cast_lossless(leaf.value, leaf.data_type, target_type)
            )
        entries.append(
            struct(
                lit(name).alias("column_name"),
                lit(status).alias("status"),
                lit(target_type_name).cast("string").alias("declared_type"),
                lit(source_type_name).cast("string").alias("found_type"),
                value_count.cast("bigint").alias("filled_rows"),
                rescued_count.cast("bigint").alias("unfit_rows"),
            )
        )
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))


def _cast_from_string(text: Column, target_type: DataType) -> Column:
    if isinstance(target_type, BooleanType):
        return when(text.rlike(r"(?i)^(true|false)\z"), text.try_cast(target_type))
    if isinstance(target_type, IntegralType):
        return when(text.rlike(r"^[+-]?\d+\z"), text.try_cast(target_type))
    if isinstance(target_type, DateType):
        return when(text.rlike(r"^\d{4}-\d\d-\d\d\z"), text.try_cast(target_type))
    if isinstance(target_type, TimestampType):
        return parse_iso(text)
    return lit(None).cast(target_type)


def _conform_fields(
    parent_path: tuple[str, ...], source: StructType, target: StructType
) -> tuple[list[Column], dict[str, Column]]:
    """Return one nesting level's conformed columns, and its nonconforming values by field path."""
    conformed = {}
    nonconforming = {}
    for field in source:
        path = (*parent_path, field.name)
        value = col(".".join(map(quoted, path)))
        target_type = (
            target[field.name].dataType if field.name in target.names else None
        )
        if target_type is None:
            nonconforming[".".join(path)] = value
        elif field.dataType.simpleString() == target_type.simpleString():
            conformed[field.name] = value
        elif isinstance(field.dataType, StructType) and isinstance(
            target_type, StructType
        ):
            nested_cols, nested_nonconforming = _conform_fields(
                path, field.dataType, target_type
            )
            conformed[field.name] = when(value.isNotNull(), struct(*nested_cols))
            nonconforming |= nested_nonconforming
        else:
            conformed[field.name] = cast_lossless(value, field.dataType, target_type)
            nonconforming[".".join(path)] = when(conformed[field.name].isNull(), value)
    for field in target:
        if field.name not in conformed:
            conformed[field.name] = lit(None).cast(field.dataType)
    return [conformed[name].alias(name) for name in target.names], nonconforming
