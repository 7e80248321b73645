from itertools import pairwise

import pytest
from pyarrow import parquet
from pyspark.errors import AnalysisException

from sluicebox.operators.layout import cluster_files, compact_files, write_sized_files
from tests.compare import assert_same_rows


@pytest.fixture
def events(spark):
    return spark.range(6000, numPartitions=12).selectExpr(
        "id",
        "timestamp_seconds(id * 7919 % 6000) AS at",
        "CASE WHEN id % 6 < 4 THEN 'hot' WHEN id % 60 = 4 THEN NULL ELSE 'cold' END AS day",
    )


def get_row_counts_per_file(directory):
    return [
        parquet.read_metadata(file).num_rows for file in directory.rglob("*.parquet")
    ]


def test_sized_writes_split_only_large_partitions(spark, events, tmp_path):
    target = tmp_path / "out"
    write_sized_files(events, str(target), "day", "id", file_rows=1000)
    assert get_row_counts_per_file(target / "day=hot") == pytest.approx(
        [1000] * 4, rel=0.15
    )
    assert len(get_row_counts_per_file(target)) == 4 + 2 + 1
    assert_same_rows(spark.read.parquet(str(target)), events)


def test_compaction_derives_file_count_from_source_file_sizes(spark, events, tmp_path):
    source = tmp_path / "small"
    target = tmp_path / "large"
    events.union(events).write.partitionBy("day").parquet(str(source))
    original_contents = {file: file.read_bytes() for file in source.rglob("*.parquet")}
    hot_bytes = sum(
        len(content)
        for file, content in original_contents.items()
        if "day=hot" in str(file)
    )
    compact_files(
        spark.read.parquet(str(source)), str(target), "day", file_bytes=hot_bytes - 1
    )
    assert len(get_row_counts_per_file(target / "day=hot")) == 2
    assert len(get_row_counts_per_file(target)) == 4
    assert_same_rows(spark.read.parquet(str(target)), events.union(events))
    assert {
        file: file.read_bytes() for file in source.rglob("*.parquet")
    } == original_contents


def test_clustered_files_are_balanced_and_key_ranges_do_not_overlap(
    spark, events, tmp_path
):
    target = tmp_path / "out"
    source_df = events.dropna()
    cluster_files(source_df, str(target), ["day", "at"])
    tables = [
        parquet.read_table(file, columns=["day", "at"])
        for file in target.glob("*.parquet")
    ]
    keys_per_file = sorted(
        [tuple(row.values()) for row in table.to_pylist()] for table in tables
    )
    assert all(
        previous[-1] <= current[0] for previous, current in pairwise(keys_per_file)
    )
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert len(keys_per_file) >= 8 and max(map(len, keys_per_file)) < 2 * min(
        map(len, keys_per_file)
    )
    assert (
        parquet.read_metadata(next(target.glob("*.parquet")))
        .row_group(0)
        .column(1)
        .statistics
    )
    assert_same_rows(spark.read.parquet(str(target)), source_df)


def test_existing_target_is_not_overwritten(events, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_sized_files(events, str(tmp_path), "day", "id")
