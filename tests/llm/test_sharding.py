import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql.functions import col, lit

from sluicebox.llm.queries import document_shards
from sluicebox.llm.sharding import assign_shards, write_shards
from sluicebox.llm.splitters import sample_ranges, with_range_id
from tests.compare import assert_same_rows, physical_plan, to_records
from tests.llm.corpus import (
    assert_clashing_columns_untouched,
    read_stored_documents,
    with_clashing_columns,
)


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_documents_are_balanced_across_forty_shards(spark, corpus):
    docs = read_stored_documents(corpus)
    assignments = to_records(document_shards(spark, str(corpus)))
    assert sorted(row["doc_id"] for row in assignments) == list(docs)
    assert_contiguous_slots(assignments)
    shard_sizes = Counter()
    for row in assignments:
        content = (docs[row["doc_id"]]["text"] or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 16,
            zlib.crc32(content),
        )
        shard_sizes[row["shard"]] += row["size"]
    mean_size = shard_sizes.total() / 40
    max_doc_size = max((row["size"] for row in assignments), default=0)
    assert set(shard_sizes) <= set(range(40))
    assert all(
        abs(shard_sizes[shard] - mean_size) <= mean_size / 32 + max_doc_size
        for shard in range(40)
    )


def test_range_sizes_are_bounded_with_skewed_row_sizes(spark):
    keyed_df = spark.range(20_000).selectExpr(
        "id AS key", "if(id % 500 = 0, 5000, 1 + id % 7) size"
    )
    ranges = sample_ranges(keyed_df, 200)
    splitters = ranges.splitters.to_pylist()
    assert splitters == sorted(splitters) and ranges.rows.sum() == 20_000
    assert (ranges.sizes % 5000).max() <= 2 * ranges.sizes.sum() / 200 + 7


def test_filtering_by_range_id_does_not_duplicate_search_expression(spark):
    ranged_df = with_range_id(
        spark.range(1280), "id", pa.array(range(10, 1280, 10)), "range"
    )
    filtered_df = ranged_df.filter(col("range") == 5)
    assert physical_plan(filtered_df).count("CASE WHEN") == 7
    assert to_records(filtered_df) == [{"id": key, "range": 5} for key in range(50, 60)]


def test_hot_key_is_split_across_shards_in_key_order(spark):
    source_df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS name",
        "if(id % 2 = 0, NULL, 3) AS weight",
    )
    assignments = to_records(assign_shards(source_df, 9, ["name"], "weight"))
    assert_contiguous_slots(assignments)
    assert all(
        950 < count < 1050
        for count in Counter(row["shard"] for row in assignments).values()
    )
    sorted_assignments = sorted(
        assignments, key=lambda row: (row["shard"], row["slot"])
    )
    names = [row["name"] or "" for row in sorted_assignments]
    assert names == sorted(names)


def test_sharding_of_distinct_keys_is_independent_of_input_partitioning(spark):
    input_dfs = (spark.range(0, 30_000, 1, 1), spark.range(30_000).repartition(7))
    assert_same_rows(*(assign_shards(df, 3, ["id"], lit(1), 4) for df in input_dfs))


def test_other_columns_pass_through_and_files_are_in_slot_order(spark, tmp_path):
    source_df = with_clashing_columns(spark.range(300).toDF("n")).withColumn(
        "slot", lit("old")
    )
    sharded_df = assign_shards(source_df, 3, [-col("n")], "n")
    assert_clashing_columns_untouched(sharded_df)
    write_shards(sharded_df, str(tmp_path / "out"))
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for f in files
            for slot in parquet.ParquetFile(f).read()["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))


def test_zero_shard_count_raises(spark):
    with pytest.raises(ValueError, match="positive"):
        assign_shards(spark.range(1), 0, ["id"], "id")
