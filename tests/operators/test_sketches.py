import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, md5

from sluicebox.operators import sketches
from sluicebox.sources.scratch import materialize


def test_merged_sketches_count_overlapping_values_once(spark):
    values = spark.range(300_000).selectExpr("id % 7 AS day", "id % 90001 AS v")
    daily = values.groupBy("day").agg(sketches.distinct_sketch("v").alias("sketch"))
    (estimate,) = daily.agg(sketches.estimate_distinct("sketch")).first()
    assert estimate == pytest.approx(90_001, rel=0.03)
    assert daily.agg(F.max(length("sketch"))).first()[0] < 17_000


def test_distinct_sketch_counts_empty_strings_and_ignores_nulls(spark):
    values = spark.createDataFrame([("",), (None,), ("a",), ("a",)], "v string")
    sketch = values.agg(sketches.distinct_sketch("v").alias("sketch"))
    assert sketch.agg(sketches.estimate_distinct("sketch")).first()[0] == 2


@pytest.mark.parametrize("position", ["id", "199999 - id", "id * 7919 % 200000"])
def test_frequent_items_error_bounds_hold_for_any_row_order(spark, position):
    exact_counts = {"third": 66_000, "at_threshold": 2_000}
    item_sql = """CASE WHEN n < 66000 THEN 'third' WHEN n < 68000 THEN 'at_threshold'
        WHEN n < 68999 THEN 'under_half' ELSE string(n) END"""
    values = spark.range(200_000, numPartitions=5).selectExpr(f"{position} AS n")
    estimates = dict(
        sketches.frequent_items(values, expr(item_sql), one_in=100).collect()
    )
    assert estimates.keys() == exact_counts.keys()
    assert all(
        0 <= estimates[name] - count < 1_000 for name, count in exact_counts.items()
    )


def test_frequent_items_is_empty_for_all_null_input(spark):
    assert sketches.frequent_items(
        spark.range(9), lit(None).cast("string"), 10
    ).isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(100_000).select("id", md5(col("id").cast("string")).alias("key"))
    bloom = materialize(sketches.bloom_filter(keys.filter("id < 50000"), "key"))
    matches = sketches.might_contain(keys, "key", bloom, "maybe").filter("maybe")
    assert matches.filter("id < 50000").count() == 50_000
    assert matches.filter("id >= 50000").count() < 500
    assert bloom.count() * 32 < 2 * 50_000


def test_empty_bloom_filter_matches_no_keys(spark):
    keys = spark.createDataFrame([("a",), ("",), (None,)], "key string")
    empty_bloom = sketches.bloom_filter(keys.limit(0), "key")
    result = sketches.might_contain(keys, "key", empty_bloom, "maybe")
    assert [row.maybe for row in result.collect()] == [False] * 3
