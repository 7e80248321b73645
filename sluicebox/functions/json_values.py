"""Strict JSON parsing: complete objects only, with no implicit type coercion."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    StringType,
    TimestampType,
)

from sluicebox.functions.columns import ColumnOrName
from sluicebox.functions.times import parse_iso

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_VARIANT_MAP_TYPE = "map<string,variant>"

# Spark's name for the only variant type that each of these column types accepts.
_VARIANT_TYPE_NAMES = {
    IntegralType: "BIGINT",
    BooleanType: "BOOLEAN",
    StringType: "STRING",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Make `parse_json_object` keep the last value of a duplicate key, unless already configured.

    Spark reads this setting only at execution time, so it must remain set.
    """
    if spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")


def parse_json_object(text: ColumnOrName) -> Column:
    """Parse text into a map of variants, or NULL unless it is exactly one valid JSON object.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash as a sentinel, and is accepted only if that is the second element.
    """
    sentinel = xxhash64(text)
    wrapped_json = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    valid_pairs = F.filter(
        array(try_parse_json(wrapped_json)),
        lambda pair: try_variant_get(pair, "$[1]", "bigint") == sentinel,
    )
    return try_variant_get(get(valid_pairs, 0), "$[0]", _VARIANT_MAP_TYPE)


def variant_to_map(value: Column) -> Column:
    """Convert a nested JSON object to a map of variants. Return NULL for any other value."""
    return try_variant_get(value, "$", _VARIANT_MAP_TYPE)


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to the given type, or NULL if its JSON type differs or it does not fit."""
    if isinstance(data_type, TimestampType):
        return parse_iso(cast_variant(value, StringType()))
    converted = try_variant_get(value, "$", data_type.simpleString())
    for type_class, variant_type in _VARIANT_TYPE_NAMES.items():
        if isinstance(data_type, type_class):
            return when(schema_of_variant(value) == variant_type, converted)
    return converted
