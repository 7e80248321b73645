"""Readers for folders of JSON snapshot files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, try_variant_get, when
from pyspark.sql.types import StringType, StructField, StructType

from sluicebox.functions.json_values import (
    allow_duplicate_keys,
    parse_json_object,
    cast_variant,
)

SOURCE_FILE = "file_name"
LINE = "line"
PROBLEM = "problem"


def scan_json_snapshot(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read all JSON Lines files under ``path`` as one batch and parse them with `parse_lines`.

    If no schema is given, it is inferred from the files.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    if schema is None:
        schema = reader.json(path, mode="DROPMALFORMED").schema
    lines_df = reader.text(path).select(
        col("_metadata.file_path").alias(SOURCE_FILE), col("value").alias(LINE)
    )
    return parse_lines(lines_df, schema)


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each `LINE` as JSON and add the schema's columns, dropping blank lines.

    A value that cannot be cast to its column type becomes NULL, and the rest of the record is kept.
    `PROBLEM` is NULL unless the line is not a JSON object or is missing a required column.
    """
    allow_duplicate_keys(lines_df.sparkSession)
    parsed_df = lines_df.filter(col(LINE).rlike(r"\S")).withColumn(
        "_members", parse_json_object(LINE)
    )
    records_df = parsed_df.withColumns(
        {field.name: _field_value(field) for field in schema}
    )
    parse_error = when(isnull("_members"), "not a JSON object")
    for field in schema:
        if not field.nullable:
            parse_error = parse_error.when(isnull(field.name), f"no {field.name}")
    return records_df.withColumn(PROBLEM, parse_error).drop("_members")


def _field_value(field: StructField) -> Column:
    value = col("_members")[field.name]
    if isinstance(field.dataType, StringType):
        return try_variant_get(value, "$", "string")
    return cast_variant(value, field.dataType)
