"""Test that reports return the same results from a warehouse and from its source extract."""

import pytest

from sluicebox.plans.bronze.ingest import conform_to_bronze
from sluicebox.plans.catalog import all_queries
from sluicebox.plans.feeds import CLOSED_AT, DATABASE, FIRST_DAY, LAST_DAY, Extract
from sluicebox.plans.schemas import BRONZE_CHANGES
from sluicebox.plans.silver.refresh import full_refresh
from sluicebox.session import overriding
from sluicebox.sources.tables import Warehouse
from tests.compare import assert_same_rows, physical_plan

QUERIES = all_queries()


@pytest.fixture(scope="module")
def loaded(spark, extracts):
    extract = Extract(spark, str(extracts / "sf0.001"))
    warehouse = Warehouse.scratch(spark)
    warehouse.table(BRONZE_CHANGES).append(
        conform_to_bronze(extract.changes(), extract.settings)
    )
    full_refresh(warehouse, extract.settings)
    with overriding(spark, dict([CLOSED_AT, (DATABASE[0], warehouse.database)])):
        yield extract.folder, warehouse.root.path


@pytest.mark.parametrize(
    "name",
    [
        "gold_top_pages",
        "failures_by_combination",
        "row_count_reconciliation",
        "offset_gaps",
    ],
)
def test_report_results_match_between_extract_and_warehouse(spark, loaded, name):
    extract_df, warehouse_df = (QUERIES[name](spark, path) for path in loaded)
    assert_same_rows(warehouse_df.select(extract_df.columns), extract_df)


def test_warehouse_report_prunes_partitions_and_columns(spark, loaded):
    with overriding(spark, {FIRST_DAY[0]: "2024-01-05", LAST_DAY[0]: "2024-01-05"}):
        report = QUERIES["late_arrival_rate"](spark, loaded[1])
    assert [("dt=2024-01-05" in file) for file in report.inputFiles()] == [True]
    assert "title" not in physical_plan(report, "formatted")


def test_extract_report_pushes_down_date_filter(spark, loaded):
    plan = physical_plan(
        QUERIES["failures_by_combination"](spark, loaded[0]), "formatted"
    )
    assert "GreaterThanOrEqual(dt,2024-01-24)" in plan


def test_extract_report_materializes_only_required_rows_and_columns(spark, loaded):
    scratch_df = spark.read.parquet(
        *QUERIES["gold_top_pages"](spark, loaded[0]).inputFiles()
    )
    assert scratch_df.columns[:-1] == [
        "type",
        "wiki",
        "title",
        "user",
        "length_old",
        "length_new",
    ]
    assert scratch_df.filter("type <> 'edit' AND _undecided IS NULL").isEmpty()
