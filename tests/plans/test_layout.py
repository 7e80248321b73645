"""Test that layout jobs redistribute rows across files without otherwise changing the data."""

from sluicebox.plans.feeds import Extract
from sluicebox.plans.layout.files import cluster_by_wiki, compact_landing, write_by_date
from sluicebox.plans.layout.repair import repair_partitions
from sluicebox.plans.schemas import LANDING
from sluicebox.sources.landing import scan_partitioned
from sluicebox.sources.scratch import materialize
from tests.compare import assert_same_rows, rows
from tests.events import SETTINGS


def test_partition_repair_and_compaction_preserve_all_rows(
    spark, dirty_extract, tmp_path
):
    landing_df = Extract(spark, str(dirty_extract)).changes()
    assert not repair_partitions(landing_df, f"{tmp_path}/once", SETTINGS).isEmpty()
    repaired_df = scan_partitioned(spark, f"{tmp_path}/once", LANDING)
    assert_same_rows(repaired_df.drop("dt", "hour"), landing_df.drop("dt", "hour"))
    assert repair_partitions(repaired_df, f"{tmp_path}/twice", SETTINGS).isEmpty()

    report = compact_landing(spark, f"{tmp_path}/once", f"{tmp_path}/compact")
    assert_same_rows(
        scan_partitioned(spark, f"{tmp_path}/compact", LANDING), repaired_df
    )
    assert set(rows(report, "files_after")) == {(1,)}
    assert sum(count for (count,) in rows(report, "files_before")) == len(
        repaired_df.inputFiles()
    )


def test_exports_round_trip_valid_events(spark, dirty_extract, tmp_path):
    valid_df = materialize(Extract(spark, str(dirty_extract)).valid())
    for export in (write_by_date, cluster_by_wiki):
        output_path = str(tmp_path / export.__name__)
        report = export(valid_df, output_path)
        assert_same_rows(
            scan_partitioned(spark, output_path, valid_df.schema), valid_df
        )
        assert sum(count for (count,) in rows(report, "row_count")) == valid_df.count()
