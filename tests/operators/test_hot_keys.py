"""Tests for operators that handle data skew, where one hot key may hold most of the rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    equal_null,
    isnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from sluicebox.operators.dedup import (
    first_per_key,
    first_per_key_unless,
    deterministic_order,
)
from sluicebox.operators.joins import ROWS_PER_TASK_CONF, lookup_join, many_to_many_join
from sluicebox.operators.percentiles import exact_summary
from sluicebox.operators.sequences import with_sequence_columns
from sluicebox.session import overriding
from tests.compare import assert_same_rows, physical_plan, rows


@pytest.fixture
def skewed(spark):
    rng = random.Random(2)
    keys = rng.choices(["hot", None, *"abcdefgh"], [30, 10, *[1] * 8], k=2000)
    values = [rng.choice([None, None, rng.randint(-50, 50)]) for _ in keys]
    data = list(zip(keys, range(2000), values, strict=True))
    return spark.createDataFrame(data, "key string, turn int, value int")


def test_first_per_key_partially_deduplicates_before_shuffle(skewed):
    plan = physical_plan(first_per_key(skewed, ["key"], ["turn"]))
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


def test_exempt_rows_are_preserved_and_others_are_deduplicated(spark):
    data = [("k", 1, None), ("k", None, 1), ("k", 2, 2), ("k", 3, 3)] * 20
    source_df = spark.createDataFrame(data, "key string, x int, y int")
    deduplicated_df = first_per_key_unless(
        source_df, ["key"], ["x"], isnull("x") | isnull("y")
    )
    assert rows(deduplicated_df) == [("k", None, 1)] * 20 + [("k", 1, None)] * 20 + [
        ("k", 2, 2)
    ]
    assert "1, Partial" in physical_plan(deduplicated_df)


def test_deterministic_order_sorts_nulls_last_and_breaks_all_ties(spark):
    source_df = spark.createDataFrame(
        [("k", "a", None), ("k", None, 1), ("k", "c", 1), ("k", "b", 1)],
        "key string, x string, y int",
    )
    order = deterministic_order(source_df, ["key"], ["y"])
    assert rows(first_per_key(source_df, ["key"], order)) == [("k", "b", 1)]


def test_small_lookup_is_broadcast(spark):
    facts_df = spark.range(10**9).select((col("id") % 5).alias("key"))
    assert "BroadcastHashJoin" in physical_plan(
        lookup_join(facts_df, spark.range(3).toDF("key"), ["key"])
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_large_lookup_join_is_salted_and_matches_unsalted_join(
    spark, skewed, large_scale, how
):
    lookup_df = spark.createDataFrame(
        [("hot", 0), ("hot", 1500), (None, 5), ("a", 0), ("unused", 0)],
        "other string, since int",
    )
    range_condition = col("turn") >= col("since")
    joined_df = lookup_join(
        skewed,
        lookup_df.withColumnRenamed("other", "key"),
        ["key"],
        how,
        range_condition,
    )
    expected_df = skewed.join(
        lookup_df, equal_null("key", "other") & range_condition, how
    ).drop("other")
    assert re.search("SortMergeJoin.*_salt", physical_plan(joined_df))
    assert_same_rows(joined_df, expected_df)


def test_large_lookup_join_distributes_hot_key_across_partitions(
    spark, skewed, large_scale
):
    joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count("count").alias("rows")
    )
    assert (
        partition_counts_df.agg(F.max("rows")).first()[0]
        < skewed.filter("key = 'hot'").count() / 2
    )


def test_many_to_many_join_distributes_high_fanout_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(900).selectExpr("0 AS hub", f"id AS {name}") for name in "ab"
    )
    with overriding(spark, {ROWS_PER_TASK_CONF[0]: "20000"}):
        joined_df = many_to_many_join(left_df, right_df, ["hub"])
    partition_counts = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_counts) == 900 * 900
        and max(partition_counts) < sum(partition_counts) / 3
    )


def test_keys_that_fit_one_task_are_shuffled_once_and_not_materialized(skewed):
    result_df = with_sequence_columns(
        skewed, ["key"], ["turn"], following={"next": col("value")}
    )
    assert (
        physical_plan(result_df).count("Exchange") == 1 and not result_df.inputFiles()
    )


@pytest.mark.parametrize("order", [asc, desc])
def test_sequence_columns_match_window_functions_across_slices(
    skewed, large_scale, order
):
    sparse_column = when(col("turn") % 701 == 3, col("turn"))
    result_df = with_sequence_columns(
        skewed,
        ["key"],
        [order("turn")],
        previous={"neighbour": struct("value"), "last_rare": sparse_column},
        total_before={"total": col("value"), "position": lit(1)},
        following={"next_value": col("value"), "next_turn": col("turn")},
    )
    window = Window.partitionBy("key").orderBy(order("turn"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_columns = {
        "neighbour": lag(struct("value")).over(window),
        "last_rare": last(sparse_column, True).over(preceding_window),
        "total": zeroifnull(F.sum("value").over(preceding_window)),
        "position": row_number().over(window) - 1,
        "next_value": lead("value").over(window),
        "next_turn": lead("turn").over(window),
    }
    assert_same_rows(result_df, skewed.withColumns(expected_columns))


def test_exact_summary_matches_numpy(spark, skewed, large_scale):
    source_df = skewed.union(
        spark.createDataFrame([("none", 0, None), ("one", 0, 4)], skewed.schema)
    )
    source_rows = source_df.collect()
    summary = exact_summary(
        source_df, ["key"], "value", {"p50": 0.5, "p95": 0.95}
    ).collect()
    assert {row.key for row in summary} == {row.key for row in source_rows}
    for key, *stats in summary:
        values = [
            row.value for row in source_rows if row.key == key and row.value is not None
        ]
        if values:
            mean_and_percentiles = [np.mean(values), *np.percentile(values, [50, 95])]
            assert stats == pytest.approx(
                [len(values), min(values), *mean_and_percentiles, max(values)]
            )
        else:
            assert stats == [0, None, None, None, None, None]
