import pytest
from pyspark.sql.functions import desc

from sluicebox.operators.sampling import stratified_sample
from tests.compare import assert_same_rows, rows


def test_sample_keeps_all_rows_of_small_strata_and_is_order_independent(spark):
    data = [("large", n) for n in range(500)] + [(None, 1), (None, 1), (None, None)]
    source_df = spark.createDataFrame(data, "stratum string, value int")
    sample_df = stratified_sample(source_df, ["stratum"], 5)
    assert rows(sample_df.filter("stratum IS NULL"), "value") == [(None,), (1,), (1,)]
    large_stratum_df = sample_df.filter("stratum = 'large'")
    assert rows(large_stratum_df, "pick", "stratum_rows") == [
        (rank, 500) for rank in range(1, 6)
    ]
    assert large_stratum_df.select("value").distinct().count() == 5
    shuffled_df = source_df.repartition(3).sortWithinPartitions(desc("value"))
    assert_same_rows(stratified_sample(shuffled_df, ["stratum"], 5), sample_df)


def test_sampling_is_uniform_with_duplicate_rows(spark):
    # In each of 300 strata, 30 of the 90 rows are exact duplicates with value 0.
    source_df = spark.range(27_000).selectExpr(
        "id div 90 AS stratum", "greatest(id % 90 - 29, 0) AS value"
    )
    sampled_values = [
        row.value for row in stratified_sample(source_df, ["stratum"], 10).collect()
    ]
    assert len(sampled_values) == 3000
    assert sampled_values.count(0) == pytest.approx(1000, abs=90)
    assert sum(value > 30 for value in sampled_values) == pytest.approx(1000, abs=90)
