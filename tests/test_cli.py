from uuid import uuid4

import pytest
from pyarrow import parquet

from sluicebox.cli import main
from sluicebox.plans.schemas import CORRECTION_LOG
from sluicebox.plans.settings import ALLOWED_TYPES
from sluicebox.session import overriding
from tests.compare import rows
from tests.events import at, correction, event, write_landing_file


def test_cli_manages_warehouse_end_to_end(spark, tmp_path, capsys):
    database = f"test_{uuid4().hex}"
    warehouse = tmp_path / "warehouse"
    landing = tmp_path / "landing"
    snapshots = tmp_path / "snapshots"

    def run_cli(*args):
        main([*map(str, args), "--database", database, "--as-of", "2024-01-31"])
        return capsys.readouterr().out

    write_landing_file(
        landing, [event("kept"), event("deleted"), event("readmitted", type="move")]
    )
    write_landing_file(
        tmp_path / "log", [correction(1, "delete", "deleted")], CORRECTION_LOG
    )
    write_landing_file(tmp_path / "refetched", [event("backfilled")])
    snapshots.mkdir()
    run_cli("refresh", warehouse)
    run_cli("ingest", warehouse, landing)
    run_cli("update", warehouse, landing, snapshots)
    write_landing_file(landing, [event("late", at(0, day=1), title="Old")])
    run_cli("update", warehouse, landing, snapshots, "--corrections", tmp_path / "log")
    run_cli("backfill", warehouse, tmp_path / "refetched", "first")
    with overriding(spark, {ALLOWED_TYPES: "edit,move"}):
        run_cli("readmit", warehouse)
    run_cli("recover", warehouse)
    assert '{"removed_rows":0}' in run_cli("purge", warehouse)
    run_cli("widen", warehouse, "comment string")
    run_cli("compact", warehouse)
    run_cli("compact", warehouse, "--first-day", "2024-01-30")
    run_cli("compact", warehouse, "--last-day", "2024-01-29")
    valid_df = spark.sql(f"SELECT _event_id FROM {database}.silver_valid")
    assert rows(valid_df) == [("backfilled",), ("kept",), ("late",), ("readmitted",)]
    assert "comment" in spark.table(f"{database}.bronze_changes").columns
    assert "silver_rejected" in run_cli("summary", warehouse)
    assert "late_dropped" in run_cli("health", warehouse)
    assert "rows_per_second" in run_cli("metrics", warehouse, landing)
    assert '"change_op":"delete"' in run_cli("changes", warehouse, "2024-01-01")
    assert '"ended_by":"deleted"' in run_cli("query", "silver_event_history", warehouse)
    top_pages = run_cli(
        "query", "gold_top_pages", warehouse, "--last-day", "2024-01-29"
    )
    assert "Old" in top_pages and "Alpha" not in top_pages


def test_query_prints_all_result_rows(spark, tmp_path, capsys):
    write_landing_file(
        tmp_path / "recent_changes.parquet",
        [event(f"{n}", user=f"{n}") for n in range(50)],
    )
    main(["query", "gold_editor_profile", str(tmp_path)])
    assert len(capsys.readouterr().out.splitlines()) == 50


def test_query_rejects_date_range_without_warehouse(spark, tmp_path):
    with pytest.raises(ValueError, match="only a warehouse"):
        main(["query", "gold_top_pages", str(tmp_path), "--first-day", "2024-01-30"])


def test_list_prints_each_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert "silver_staging" in descriptions and all(descriptions.values())
