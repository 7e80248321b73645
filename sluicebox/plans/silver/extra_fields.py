"""Parsing and profiling of the ``_extra_fields`` JSON, which the silver tables store unparsed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    is_variant_null,
    isnull,
    lit,
    map_entries,
    when,
)
from pyspark.sql.types import DataType

from sluicebox.functions.json_values import (
    allow_duplicate_keys,
    variant_to_map,
    parse_json_object,
    cast_variant,
)
from sluicebox.plans.schemas import FLAG, INT, LONG, TEXT

_RAW_COLUMN = "_extra_fields"
_PARSED_COLUMN = "_extra"


def parse_extra_fields(events: DataFrame) -> DataFrame:
    """Parse the JSON once for `extra_field`. Anything but a single valid object yields NULL."""
    allow_duplicate_keys(events.sparkSession)
    return events.withColumn(_PARSED_COLUMN, parse_json_object(_RAW_COLUMN))


def extra_field(key: str, data_type: DataType = TEXT) -> Column:
    """Extract a top-level field, or NULL if it is missing or has a different type.

    Requires `parse_extra_fields` to be applied first.
    """
    return cast_variant(col(_PARSED_COLUMN)[key], data_type)


def with_extra_columns(events: DataFrame) -> DataFrame:
    """Add the well-known extra fields as typed columns, and a ``parse_status``."""
    status = (
        when(isnull(_RAW_COLUMN), "missing")
        .when(isnull(_PARSED_COLUMN), "malformed")
        .otherwise("ok")
    )
    revision = variant_to_map(col(_PARSED_COLUMN)["revision"])
    columns = {
        "parse_status": status,
        "namespace": extra_field("namespace", INT),
        "minor": extra_field("minor", FLAG),
        "comment": extra_field("comment"),
        "log_type": extra_field("log_type"),
        "revision_old": cast_variant(revision["old"], LONG),
        "revision_new": cast_variant(revision["new"], LONG),
    }
    return parse_extra_fields(events).withColumns(columns).drop(_PARSED_COLUMN)


def key_profile(events: DataFrame) -> DataFrame:
    """Profile top-level keys per schema version. Malformed JSON is counted under a NULL key."""
    parsed = parse_extra_fields(events.dropna(subset=[_RAW_COLUMN]))
    # Use coalesce rather than a filter or an outer explode, so the JSON is parsed only once.
    null_entries = array(lit(None).cast("struct<key:string,value:variant>"))
    entries = inline(coalesce(map_entries(_PARSED_COLUMN), null_entries))
    return (
        parsed.select("_schema_version", "dt", entries)
        .groupBy("_schema_version", col("key").alias("field"))
        .agg(
            count("*").alias("row_count"),
            count_if(is_variant_null("value")).alias("null_values"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )
