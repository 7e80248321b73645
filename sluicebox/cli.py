"""Keep a warehouse of wiki change events current, maintain it, and run queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import StructType

from sluicebox.functions.times import to_utc
from sluicebox.operators.changes import CHANGE_OP
from sluicebox.plans import feeds, update
from sluicebox.plans.bronze.ingest import add_columns
from sluicebox.plans.catalog import all_queries
from sluicebox.plans.corrections.backfill import merge_backfill
from sluicebox.plans.corrections.purge import purge_duplicates
from sluicebox.plans.corrections.readmit import reprocess_rejected
from sluicebox.plans.corrections.recover import recover_dropped
from sluicebox.plans.live.update import update_gold
from sluicebox.plans.schemas import CORE_TABLES, LANDING, VALID_CHANGES
from sluicebox.plans.settings import Settings
from sluicebox.plans.silver.refresh import full_refresh
from sluicebox.session import overriding, session_builder
from sluicebox.sources.landing import scan_partitioned
from sluicebox.sources.scratch import temporary_steps
from sluicebox.sources.tables import Warehouse

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, or in a new one."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    spark = session_builder().getOrCreate()
    with temporary_steps(spark):
        if arguments.command == "query":
            result = _query(spark, arguments)
        else:
            warehouse = Warehouse(spark, arguments.warehouse, arguments.database)
            settings = Settings.from_session(spark, arguments.as_of)
            result = arguments.run(warehouse, settings, arguments)
        if result is not None and arguments.output:
            result.write.parquet(arguments.output)
        elif result is not None:
            # Every row is printed, as a line of JSON, with one partition in memory at a time.
            for (line,) in result.select(to_json(struct("*"))).toLocalIterator():
                print(line)


def _query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    given = {
        feeds.DATABASE: arguments.database,
        feeds.CLOSED_AT: arguments.as_of,
        feeds.FIRST_DAY: arguments.first_day,
        feeds.LAST_DAY: arguments.last_day,
    }
    with overriding(
        spark, {key: str(value) for (key, _), value in given.items() if value}
    ):
        return all_queries()[arguments.name](spark, arguments.folder)


def _update(warehouse: Warehouse, settings: Settings, arguments: Arguments) -> None:
    """Take new landing files, snapshots and corrections through to the silver tables."""
    landing = arguments.landing
    snapshots = arguments.snapshots
    corrections = arguments.corrections
    if arguments.every:
        further = (snapshots, corrections, arguments.gold)
        with update.LiveUpdate(
            warehouse, landing, settings, arguments.every, *further
        ) as live:
            live.watch()
        return
    update.update(warehouse, landing, snapshots, settings, corrections)
    if arguments.gold:
        update_gold(warehouse, settings)


def _ingest(warehouse: Warehouse, settings: Settings, arguments: Arguments) -> None:
    """Take new landing files into bronze, and no further."""
    update.update_bronze(warehouse, arguments.landing, settings)


def _refresh(warehouse: Warehouse, settings: Settings, _: Arguments) -> None:
    """Rebuild both silver tables from all of bronze."""
    full_refresh(warehouse, settings)


def _gold(warehouse: Warehouse, settings: Settings, _: Arguments) -> None:
    """Bring the gold tables up to date with silver."""
    update_gold(warehouse, settings)


def _backfill(
    warehouse: Warehouse, settings: Settings, arguments: Arguments
) -> DataFrame:
    """Upsert events that were fetched again into the valid table."""
    events = scan_partitioned(warehouse.spark, arguments.events, LANDING)
    return (
        merge_backfill(warehouse, events, arguments.name, settings)
        .groupBy(CHANGE_OP)
        .count()
    )


def _readmit(warehouse: Warehouse, settings: Settings, _: Arguments) -> DataFrame:
    """Release the rejected rows that the validity rules now allow."""
    return reprocess_rejected(warehouse, settings).groupBy("outcome").count()


def _recover(
    warehouse: Warehouse, settings: Settings, arguments: Arguments
) -> DataFrame:
    """Add the events that the watermark dropped to the valid table."""
    recovered = recover_dropped(warehouse, settings, arguments.first_day)
    return recovered.agg(count("*").alias("recovered_events"))


def _purge(warehouse: Warehouse, _settings: Settings, _: Arguments) -> DataFrame:
    """Remove the repeats that came too late for the stream to recognize."""
    removed = zeroifnull(F.sum("removed_rows")).alias("removed_rows")
    return purge_duplicates(warehouse).agg(removed)


def _widen(warehouse: Warehouse, _: Settings, arguments: Arguments) -> None:
    """Add columns to the bronze table and fill them from the rescued values."""
    add_columns(warehouse, StructType.fromDDL(arguments.columns).fields)


def _compact(warehouse: Warehouse, _: Settings, arguments: Arguments) -> None:
    """Rewrite the event tables in large files, for some dates or all."""
    dates = lit(True)
    if arguments.first_day or arguments.last_day:
        first = arguments.first_day or date.min
        last = arguments.last_day or date.max
        dates = expr(f"dt BETWEEN DATE '{first}' AND DATE '{last}'")
    for spec in CORE_TABLES:
        if spec.date_column:
            warehouse.table(spec).compact(dates)


def _changes(warehouse: Warehouse, _: Settings, arguments: Arguments) -> DataFrame:
    """Show the rows that corrections and repairs have put into the valid table or taken out."""
    changes = warehouse.table(VALID_CHANGES).read()
    return changes.filter(col("changed_at") >= lit(to_utc(arguments.since)))


def _summary(warehouse: Warehouse, _settings: Settings, _: Arguments) -> DataFrame:
    """Count the rows and keys of the bronze and silver tables."""
    return update.table_summary(warehouse)


def _health(warehouse: Warehouse, _settings: Settings, _: Arguments) -> DataFrame:
    """Show watermark, lag and dropped rows of the latest silver runs."""
    return update.silver_health(warehouse).orderBy(desc("run"))


def _metrics(warehouse: Warehouse, _: Settings, arguments: Arguments) -> DataFrame:
    """Show duration, throughput, backlog and state size of the latest batches."""
    return update.stream_metrics(warehouse, arguments.landing).orderBy(
        desc("started_at")
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sluicebox", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(name: str, purpose: str) -> argparse.ArgumentParser:
        options = commands.add_parser(name, help=purpose, description=purpose)
        options.add_argument(
            "--database", default=feeds.DATABASE[1], help="the catalog database"
        )
        options.add_argument(
            "--as-of", type=datetime.fromisoformat, help="fix the clock"
        )
        options.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        return options

    def on_warehouse(run: Callable, **positional: str) -> argparse.ArgumentParser:
        options = command(run.__name__.lstrip("_"), run.__doc__)
        for name, meaning in (
            {"warehouse": "the folder of the tables"} | positional
        ).items():
            options.add_argument(name, help=meaning)
        options.set_defaults(run=run)
        return options

    def add_day(options: argparse.ArgumentParser, *bounds: str) -> None:
        for bound in bounds:
            options.add_argument(
                f"--{bound}-day", type=date.fromisoformat, help=f"the {bound} dt"
            )

    landing = "the folder of landed Parquet files"
    options = on_warehouse(
        _update, landing=landing, snapshots="the folder of wiki list snapshots"
    )
    options.add_argument(
        "--every", help="keep running, with a batch this often, say '1 minute'"
    )
    options.add_argument(
        "--corrections", help="the folder of the source's correction log"
    )
    options.add_argument(
        "--gold", action="store_true", help="keep the gold tables current too"
    )
    on_warehouse(_ingest, landing=landing)
    on_warehouse(_gold)
    on_warehouse(_refresh)
    on_warehouse(
        _backfill, events="the folder of refetched events", name="this backfill's name"
    )
    on_warehouse(_readmit)
    on_warehouse(_purge)
    add_day(on_warehouse(_recover), "first")
    on_warehouse(_widen, columns="names and types, say 'comment string, namespace int'")
    add_day(on_warehouse(_compact), "first", "last")
    options = on_warehouse(_changes)
    options.add_argument(
        "since", type=datetime.fromisoformat, help="the earliest time of change"
    )
    on_warehouse(_summary)
    on_warehouse(_health)
    on_warehouse(_metrics, landing=landing)

    options = command("query", "Run a query on a warehouse or an extract.")
    options.add_argument(
        "name", choices=all_queries(), metavar="name", help="see `list`"
    )
    options.add_argument(
        "folder", help="a warehouse, or a folder of raw Parquet datasets"
    )
    add_day(options, "first", "last")
    commands.add_parser("list", help="Name the queries and say what each is for.")
    return parser
