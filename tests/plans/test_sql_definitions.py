"""Test that each query with a SQL definition exactly matches that definition's result in DuckDB."""

import pytest

from sluicebox.plans.catalog import all_queries
from sluicebox.plans.definitions import SqlDefinitions
from tests.compare import assert_same_rows, run_sql

DEFINITIONS = SqlDefinitions()
QUERIES = {name: query for name, query in all_queries().items() if name in DEFINITIONS}


def assert_matches_sql_definition(spark, name, extract):
    expected = run_sql(DEFINITIONS.statement(name), extract)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, str(extract)), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_ordinary_feed(spark, extracts, name):
    assert_matches_sql_definition(spark, name, extracts / "sf0.01")


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_dirty_data_with_large_scale_plans(
    spark, dirty_extract, large_scale, name
):
    assert_matches_sql_definition(spark, name, dirty_extract)
