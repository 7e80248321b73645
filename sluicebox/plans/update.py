"""Entry points that load landing files through bronze into the valid and rejected tables."""

import time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from sluicebox.operators.shape import union_by_name
from sluicebox.plans.bronze.ingest import start_ingest
from sluicebox.plans.bronze.wiki_list import refresh_snapshot, start_snapshot_refresh
from sluicebox.plans.corrections.apply import start_corrections
from sluicebox.plans.live.update import gold_streams
from sluicebox.plans.monitoring.deliveries import reconcile_corrections
from sluicebox.plans.schemas import (
    BRONZE_CHANGES,
    BRONZE_CORRECTIONS,
    CORE_TABLES,
    SILVER_REJECTED,
    SILVER_VALID,
)
from sluicebox.plans.settings import Settings
from sluicebox.plans.silver.streams import silver_checkpoint, start_silver
from sluicebox.session import run_in_parallel, listing_per_core
from sluicebox.sources.landing import list_files
from sluicebox.sources.tables import Warehouse
from sluicebox.streaming.health import reconcile_batches, batch_metrics, watermark_lag
from sluicebox.streaming.progress import ProgressLog, read_progress
from sluicebox.streaming.sinks import catch_up


def update(
    warehouse: Warehouse,
    landing: str,
    snapshots: str,
    settings: Settings,
    corrections: str | None = None,
) -> None:
    """Update the bronze and silver tables, then stop. A rerun processes only new files."""
    steps = [
        partial(update_bronze, warehouse, landing, settings),
        partial(refresh_snapshot, warehouse, snapshots, settings),
    ]
    with listing_per_core(warehouse.spark):
        run_in_parallel(warehouse.spark, steps)
        # Apply corrections first so that the rows they override are never written to silver.
        if corrections:
            start_corrections(warehouse, corrections, settings).awaitTermination()
        update_silver(warehouse, settings)


def update_bronze(warehouse: Warehouse, landing: str, settings: Settings) -> None:
    """Append unprocessed landing files to the bronze table."""
    with listing_per_core(warehouse.spark):
        _progress_log(
            warehouse, "bronze", start_ingest(warehouse, landing, settings)
        ).record_until_done()


def update_silver(warehouse: Warehouse, settings: Settings) -> None:
    """Route new bronze rows to the silver tables in one micro-batch with a single watermark."""
    _progress_log(
        warehouse, "silver", start_silver(warehouse, settings)
    ).record_until_done()


class LiveUpdate:
    """Context manager that runs the `update` pipeline continuously.

    Each stream polls for new input once per ``interval``, and their writes are serialized.
    Checkpoints are shared with `update`, so a warehouse can switch between scheduled and
    continuous runs. If ``gold`` is true, the gold tables are updated too.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        landing: str,
        settings: Settings,
        interval: str,
        snapshots: str | None = None,
        corrections: str | None = None,
        gold: bool = False,
    ):
        sources = {
            "snapshots": (start_snapshot_refresh, snapshots),
            "corrections": (start_corrections, corrections),
            "bronze": (start_ingest, landing),
        }
        self._starters = {
            stream_name: partial(
                start_query, warehouse, source_path, settings, interval
            )
            for stream_name, (start_query, source_path) in sources.items()
            if source_path
        }
        self._starters["silver"] = partial(start_silver, warehouse, settings, interval)
        if gold:
            self._starters |= gold_streams(warehouse, settings, interval)
        self._warehouse = warehouse
        self._logs: list[ProgressLog] = []

    def __enter__(self) -> "LiveUpdate":
        try:
            for stream_name, start_query in self._starters.items():
                self._logs.append(
                    _progress_log(self._warehouse, stream_name, start_query())
                )
        except BaseException:
            self.__exit__()
            raise
        return self

    def __exit__(self, *_exc_info: object) -> None:
        for log in self._logs:
            log.query.stop()
        self._record()

    def catch_up(self) -> None:
        """Block until all available input has been written to its target tables."""
        for log in self._logs:
            catch_up(log.query)
        self._record()

    def watch(self, poll_seconds: float = 10) -> None:
        """Record progress until a stream terminates, and raise its exception if it failed."""
        while all(log.query.isActive for log in self._logs):
            self._record()
            time.sleep(poll_seconds)
        for log in self._logs:
            if not log.query.isActive:
                log.query.awaitTermination()

    def _record(self) -> None:
        for log in self._logs:
            log.record()


def table_summary(warehouse: Warehouse) -> DataFrame:
    """Return the layer and the column, row and key counts for each of the four core tables."""
    summaries = []
    for spec in CORE_TABLES:
        table = warehouse.table(spec)
        df, (key,) = table.read(), spec.keys
        summaries.append(
            df.agg(
                lit(spec.name).alias("table_name"),
                lit(table.tags()["layer"]).alias("layer"),
                lit(len(df.columns)).alias("column_count"),
                count("*").alias("row_count"),
                count_distinct(key).alias("distinct_keys"),
                count_if(isnull(key)).alias("null_keys"),
            )
        )
    return union_by_name(summaries)


def event_summary(warehouse: Warehouse) -> DataFrame:
    """Summarize each event's rows in both silver tables, along with its active correction."""
    specs = (SILVER_VALID, SILVER_REJECTED, BRONZE_CORRECTIONS)
    return reconcile_corrections(*(warehouse.table(spec).read() for spec in specs))


def silver_health(warehouse: Warehouse) -> DataFrame:
    """Return the watermark, lag, dropped rows and state size after each silver stream run."""
    return watermark_lag(_silver_progress(warehouse))


def silver_batches(warehouse: Warehouse) -> DataFrame:
    """Return row counts by outcome and the resulting state size for each silver micro-batch."""
    return reconcile_batches(_silver_progress(warehouse).orderBy("started_at"))


def stream_metrics(warehouse: Warehouse, landing: str) -> DataFrame:
    """Return duration, throughput, backlog, state size and latency per bronze and silver batch."""
    sources = {
        "bronze": list_files(warehouse.spark, landing),
        "silver": warehouse.table(BRONZE_CHANGES).streamed_files(),
    }
    return batch_metrics(
        read_progress(warehouse).filter(col("stream").isin(*sources)), sources
    )


def _progress_log(
    warehouse: Warehouse, stream_name: str, query: StreamingQuery
) -> ProgressLog:
    checkpoint = silver_checkpoint(warehouse) if stream_name == "silver" else None
    return ProgressLog(warehouse, stream_name, query, checkpoint)


def _silver_progress(warehouse: Warehouse) -> DataFrame:
    return read_progress(warehouse).filter(col("stream") == "silver")
