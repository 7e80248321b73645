"""Test that filtering stored rows by position is equivalent to joining the full rows."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, nullif, when

from sluicebox.operators.joins import BROADCAST_ROWS_CONF, counted_broadcasts
from sluicebox.operators.positions import filter_by_keys
from sluicebox.plans.schemas import DATE, LONG, build_schema
from sluicebox.session import overriding
from sluicebox.sources.tables import TableSpec
from tests.compare import row_multiset, physical_plan

SPEC = TableSpec(
    "numbers",
    "silver",
    "",
    build_schema(key=LONG, load=LONG, dt=DATE),
    date_column="dt",
)


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_filter_by_keys_does_not_shuffle_rows_above_broadcast_threshold(
    spark, warehouse, how
):
    table = warehouse.table(SPEC)
    id_column = col("id")
    date_column = when(id_column % 2 == 0, lit(date(2024, 1, 1))).alias("dt")
    for start in (0, 10_000):
        batch_df = spark.range(start, start + 10_000)
        key_column = nullif(id_column % 7001, lit(0)).alias("key")
        table.append(batch_df.select(key_column, id_column.alias("load"), date_column))
    keys_df = spark.range(0, 7001, 3).select(nullif("id", lit(0)).alias("key"))
    with overriding(spark, {BROADCAST_ROWS_CONF[0]: "100"}), counted_broadcasts():
        filtered_df = filter_by_keys(table.read(positions=True), keys_df, how)
    assert not re.search(r"\bExchange", physical_plan(filtered_df))
    full_df = table.read()
    assert row_multiset(filtered_df) == row_multiset(
        full_df.join(keys_df, full_df.key.eqNullSafe(keys_df.key), how)
    )
