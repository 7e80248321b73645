from dataclasses import replace
from datetime import date
from urllib.parse import urlparse

import pytest
from pyarrow import parquet
from pyspark.sql.functions import col, lit, spark_partition_id

from sluicebox.plans.schemas import DATE, INT, TEXT, build_schema
from sluicebox.session import overriding
from sluicebox.sources.tables import TableSpec, Warehouse
from sluicebox.streaming.sinks import resume_incremental
from tests.compare import physical_plan, rows
from tests.faults import failing_once

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
SPEC = TableSpec(
    "things",
    "silver",
    "Someone's things.",
    build_schema(key=TEXT, day=DATE, value=INT, required={"value"}),
    keys=("key",),
    date_column="day",
    tags={"owner": "tests"},
)


@pytest.fixture
def table(warehouse):
    return warehouse.table(SPEC)


@pytest.fixture
def things(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "key string, day date, value int"
    )


def merge(table, upserts_df, *delete_keys):
    deletes_df = table.spark.createDataFrame(
        [(key,) for key in delete_keys], "key string"
    )
    table.warehouse.commit(
        [table.merging(upserts_df, upserts_df.select("key").union(deletes_df))]
    )


def test_new_table_is_empty_and_registered_in_catalog(spark, table):
    assert spark.table(table.name).columns == ["key", "day", "value"]
    assert rows(table.read()) == []
    assert spark.catalog.getTable(table.name).description == "Someone's things."
    expected = {"layer": "silver", "quality": "silver", "owner": "tests"}
    assert expected.items() <= table.tags().items()


def test_merge_replaces_all_existing_rows_for_matched_keys(spark, table, things):
    table.append(
        things(("a", MONDAY, 1), ("a", None, 2), ("b", MONDAY, 3), (None, MONDAY, 4))
    )
    merge(table, things(("a", TUESDAY, 5), (None, None, 6)), "b")
    table.append(things(("b", MONDAY, 7)))
    expected = [(None, None, 6), ("a", TUESDAY, 5), ("b", MONDAY, 7)]
    assert rows(table.read()) == expected
    assert rows(spark.sql(f"SELECT * FROM {table.name}")) == expected


def test_merge_rewrites_only_affected_partitions_without_merge_on_read(table, things):
    table.append(things(("a", MONDAY, 1), ("b", MONDAY, 2), ("c", TUESDAY, 3)))
    files_before = set(table.read().inputFiles())
    merge(table, things(("a", TUESDAY, 4)))
    (replaced_file,) = files_before - set(table.read().inputFiles())
    assert f"day={MONDAY}" in replaced_file
    plan = physical_plan(table.read())
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.usefixtures("bulk_writes")
@pytest.mark.parametrize("broadcasts", [True, False])
def test_merge_rebalances_only_new_rows_and_small_partitions(
    request, table, things, rebalanced_rows, broadcasts
):
    bulk_rows = [(f"k{i}", day, i) for i in range(400) for day in (MONDAY, None)]
    table.append(
        things(*bulk_rows, ("a", TUESDAY, 1), ("b", TUESDAY, 2), (None, MONDAY, 3))
    )
    if not broadcasts:
        request.getfixturevalue("large_scale")
    rebalanced_rows.clear()
    merge(table, things(("k0", MONDAY, -1)), "a", None)
    assert rebalanced_rows == [2]
    assert rows(table.read()) == rows(
        things(*bulk_rows[2:], ("k0", MONDAY, -1), ("b", TUESDAY, 2))
    )


def test_readers_have_snapshot_isolation(table, things):
    table.append(things(("a", MONDAY, 1)))
    snapshot_df = table.read()
    merge(table, things(("a", MONDAY, 2)))
    table.replace(things(("z", MONDAY, 3)))
    assert (rows(snapshot_df, "value"), rows(table.read(), "value")) == ([(1,)], [(3,)])


def test_next_writer_completes_interrupted_commit(spark, warehouse, table, things):
    other_table = warehouse.table(replace(SPEC, name="zebras"))
    writes = [
        target.adding(things(("a", MONDAY, 1))) for target in (table, other_table)
    ]
    with failing_once("zebras"), pytest.raises(OSError):
        warehouse.commit(writes)
    assert (table.read().count(), other_table.read().count()) == (1, 0)
    with Warehouse(spark, warehouse.root.path, f"{warehouse.database}_again").writing():
        assert rows(table.read()) == rows(other_table.read()) == [("a", MONDAY, 1)]


def test_column_type_change_is_rejected_until_table_is_replaced(
    spark, warehouse, things
):
    string_spec = replace(SPEC, schema=build_schema(key=TEXT, day=DATE, value=TEXT))
    warehouse.table(string_spec).append(things(("a", MONDAY, 1)))
    table = warehouse.table(SPEC)
    assert rows(table.read(), "value") == [("1",)]
    with pytest.raises(ValueError, match="rebuild things"):
        table.append(things(("b", MONDAY, 2)))
    table.replace(table.read())
    assert rows(spark.table(table.name), "value") == [(1,)]


def test_warehouse_leaves_session_config_unchanged(spark, things):
    conf_before = spark.conf.getAll
    warehouse = Warehouse.scratch(spark)
    warehouse.table(SPEC).append(things(("a", MONDAY, 1)))
    target = warehouse.table(replace(SPEC, name="copy"))
    resume_incremental(warehouse.table(SPEC).read_stream(), target)
    assert spark.conf.getAll == conf_before


def test_failed_write_leaves_table_unchanged(table, things):
    table.replace(things(("a", MONDAY, 1)))
    with pytest.raises(Exception, match="required column value is NULL"):
        table.replace(things(("b", MONDAY, 2), ("c", TUESDAY, None)))
    assert rows(table.read()) == [("a", MONDAY, 1)]


def test_new_catalog_restores_data_and_metadata_from_storage(
    spark, warehouse, table, things
):
    warehouse.commit(
        [table.adding(things(("a", MONDAY, 1), ("b", None, 2)))], {"3/4 é": 7}
    )
    merge(table, things(("a", TUESDAY, 3)))
    reopened = Warehouse(
        spark, warehouse.root.path, f"{warehouse.database}_again"
    ).table(SPEC)
    assert rows(reopened.read()) == [("a", TUESDAY, 3), ("b", None, 2)]
    assert reopened.note("3/4 é") == 7


def test_date_filter_prunes_partitions(table, things):
    table.append(things(("a", MONDAY, 1), ("b", TUESDAY, 2)))
    plan = physical_plan(table.read().filter("day = DATE '2024-01-02'"), "formatted")
    assert "day=2024-01-02" in plan and "day=2024-01-01" not in plan


def test_commit_writes_one_sorted_file_per_table_partition(spark, warehouse):
    table_a, table_b = (
        warehouse.table(replace(SPEC, name=name, sort_by=("value",))) for name in "ab"
    )
    unsorted_df = spark.range(600, numPartitions=5).selectExpr(
        "string(id % 3) AS key",
        "DATE '2024-01-01' + int(id % 2) AS day",
        "hash(id) AS value",
    )
    warehouse.commit(
        [replace(table_a.adding(unsorted_df), diverted=(col("key") == "0", table_b))]
    )
    for table, row_count in ((table_a, 200), (table_b, 100)):
        files = [urlparse(file).path for file in table.read().inputFiles()]
        values_per_file = [
            parquet.ParquetFile(file).read()["value"].to_pylist() for file in files
        ]
        assert [len(values) for values in values_per_file] == [row_count, row_count]
        assert all(values == sorted(values) for values in values_per_file)


def test_stream_reads_appends_and_ignores_merges_and_rewrites(warehouse, table, things):
    target = warehouse.table(replace(SPEC, name="copy"))
    table.append(things(("gone", MONDAY, 0)))
    table.replace(things(("a", MONDAY, 1)))
    resume_incremental(table.read_stream(), target)
    table.append(things(("b", None, 2)))
    merge(table, things(("a", MONDAY, 9)))
    table.compact(lit(True))
    table.append(things(("c", TUESDAY, 3)))
    resume_incremental(table.read_stream(), target)
    assert rows(target.read()) == [("a", MONDAY, 1), ("b", None, 2), ("c", TUESDAY, 3)]


def test_compaction_preserves_rows_and_rewrites_only_selected_partitions(table, things):
    for value in range(3):
        table.append(
            things(*[(f"{day}{value}", day, value) for day in (MONDAY, TUESDAY, None)])
        )
    merge(table, things((f"{TUESDAY}0", MONDAY, 9), (f"{MONDAY}0", TUESDAY, 9)))
    table.append(things(("later", MONDAY, 5), ("later", TUESDAY, 5)))
    before_df = table.read()
    table.compact(col("day") == MONDAY)
    assert rows(table.read()) == rows(before_df)
    new_files = set(table.read().inputFiles()) - set(before_df.inputFiles())
    replaced_files = set(before_df.inputFiles()) - set(table.read().inputFiles())
    assert (len(new_files), len(replaced_files)) == (1, 2)
    assert all(f"day={MONDAY}" in file for file in new_files | replaced_files)


def test_large_file_is_split_across_read_tasks(spark, table):
    columns = ("md5(string(id)) AS key", f"date'{MONDAY}' AS day", "int(id) AS value")
    conf = {
        "sluicebox.table.row_group_bytes": "65536",
        "spark.sql.files.maxPartitionBytes": "64k",
    }
    with overriding(spark, conf):
        table.append(spark.range(20_000, numPartitions=1).selectExpr(*columns))
        assert len(table.read().inputFiles()) == 1
        assert table.read().select(spark_partition_id()).distinct().count() > 3


def test_database_cannot_map_to_two_warehouse_locations(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="describes"):
        Warehouse(spark, str(tmp_path / "another"), warehouse.database)


def test_warehouse_path_can_contain_spaces(spark, warehouse, things, tmp_path):
    for _ in range(2):
        other_warehouse = Warehouse(
            spark, f"{tmp_path}/our tables/", f"{warehouse.database}_spaced"
        )
        other_warehouse.table(SPEC).append(things(("a", MONDAY, 1)))
    assert other_warehouse.table(SPEC).read().count() == 2
