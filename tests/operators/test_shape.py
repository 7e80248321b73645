import pytest
from pyspark.sql.types import StructType

from sluicebox.operators import shape
from tests.compare import rows


def test_conform_schema_reorders_casts_and_drops_columns(spark):
    source = spark.createDataFrame(
        [("x", 1, True)], "name string, id int, spare boolean"
    )
    result = shape.conform_schema(
        source, StructType.fromDDL("id bigint not null, name string")
    )
    assert result.dtypes == [("id", "bigint"), ("name", "string")]
    assert rows(result) == [(1, "x")]


def test_null_in_required_column_raises_with_column_name(spark):
    source = spark.createDataFrame([(None,)], "code string")
    with pytest.raises(Exception, match="required column code is NULL"):
        shape.conform_schema(
            source, StructType.fromDDL("code string not null")
        ).collect()


def test_missing_user_column_does_not_resolve_to_current_user(spark):
    with pytest.raises(ValueError, match="missing columns: user"):
        shape.normalize_text(spark.range(1), ["user"])


def test_flatten_structs_preserves_column_order_and_nulls(spark):
    source = spark.createDataFrame(
        [(1, (2, None), 3), (4, None, 5)], "a int, s struct<x: int, y: int>, z int"
    )
    result = shape.flatten_structs(source, ["s"])
    assert result.columns == ["a", "s_x", "s_y", "z"]
    assert rows(result) == [(1, 2, None, 3), (4, None, None, 5)]


def test_load_timestamp_is_identical_for_all_rows(spark):
    result = shape.stamp_load_time(spark.range(100, numPartitions=4), "loaded")
    assert result.dropna().select("loaded").distinct().count() == 1
