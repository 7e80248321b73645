import json

from pyspark.sql.types import StructType

from sluicebox.operators.drift import (
    RESCUED_DATA,
    drift_report,
    promote_rescued,
    rescue_drift,
)
from tests.compare import assert_same_rows, rows


def fit(spark, data, source_schema, target_schema):
    conformed_df = rescue_drift(
        spark.createDataFrame(data, source_schema), StructType.fromDDL(target_schema)
    )
    return [
        (*row[:-1], json.loads(row[RESCUED_DATA] or "null"))
        for row in conformed_df.collect()
    ]


def test_strings_are_cast_only_when_strictly_valid_for_target_type(spark):
    data = [
        (" -7 ", " TRUE "),
        ("1.5", "yes"),
        (str(2**63), "1"),
        ("", ""),
        (None, None),
    ]
    assert fit(spark, data, "id string, bot string", "id bigint, bot boolean") == [
        (-7, True, None),
        (None, None, {"id": "1.5", "bot": "yes"}),
        (None, None, {"id": "9223372036854775808", "bot": "1"}),
        (None, None, {"id": "", "bot": ""}),
        (None, None, None),
    ]


def test_numbers_are_cast_only_when_lossless(spark):
    assert fit(
        spark, [(2.0, 5), (2.5, 2**40)], "a double, b bigint", "a bigint, b int"
    ) == [
        (2, 5, None),
        (None, None, {"a": 2.5, "b": 2**40}),
    ]


def test_unknown_columns_are_rescued_and_missing_columns_are_null(spark):
    source_schema = "tags array<string>, `odd.name` int, id array<int>"
    assert fit(
        spark,
        [([], 1, [3]), (None, None, None)],
        source_schema,
        "id bigint, bot boolean",
    ) == [
        (None, None, {"tags": [], "odd.name": 1, "id": [3]}),
        (None, None, None),
    ]


def test_structs_are_conformed_field_by_field(spark):
    source_schema = "s struct<b: string, c: int, a: int>"
    target_schema = "s struct<a: bigint, b: bigint>"
    assert fit(spark, [(("x", 9, 1),), (None,)], source_schema, target_schema) == [
        ((1, None), {"s.b": "x", "s.c": 9}),
        (None, None),
    ]


def test_promotion_restores_exact_values_and_is_idempotent(spark):
    note = 'line\n"quoted" \\ é \x00'
    source_df = spark.createDataFrame(
        [(1, note, "seven"), (2, "", None), (3, None, None)],
        "id int, note string, size string",
    )
    fields = StructType.fromDDL("note string, size int").fields
    promoted_df = promote_rescued(
        rescue_drift(source_df, StructType.fromDDL("id int")), fields
    )
    assert rows(promoted_df, "id", "note", "size", RESCUED_DATA) == [
        (1, note, None, '{"size":"seven"}'),
        (2, "", None, None),
        (3, None, None, None),
    ]
    assert_same_rows(promote_rescued(promoted_df, fields), promoted_df)


def test_drift_report_covers_columns_from_both_schemas(spark):
    source_df = spark.createDataFrame(
        [("1", 1, 1), ("x", None, 2)], "id string, new int, same int"
    )
    report_df = drift_report(
        source_df, StructType.fromDDL("id bigint, gone date, same int")
    )
    assert rows(report_df) == [
        ("gone", "missing", "date", None, 0, 0),
        ("id", "retyped", "bigint", "string", 2, 1),
        ("new", "unknown", None, "int", 1, 1),
        ("same", "same", "int", "int", 2, 0),
    ]
