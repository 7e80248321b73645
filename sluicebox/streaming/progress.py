"""A persistent log of micro-batch progress. Spark itself retains only the last 100 reports."""

import json
import time
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis
from pyspark.sql.streaming import StreamingQuery

from sluicebox.sources.tables import Warehouse

_PROGRESS_SCHEMA = """
    stream string, query_id string, run_id string, recorded_ms bigint, batch_id bigint,
    started_at timestamp, duration_ms bigint, input_rows bigint, oldest_file_ms bigint,
    newest_file_ms bigint, accepted_rows bigint, newest_ingested_seconds bigint,
    written_rows bigint, late_dropped bigint, remembered_ids bigint, state_bytes bigint,
    watermark timestamp
"""

_NO_WATERMARK = "1970-01-01T00:00:00.000Z"

# Batches between state store recounts. Recomputed stages double-count keys in the running total.
_RECOUNT_BATCHES = 100


def observe_input(stream: DataFrame, row_count: Column, file_time: Column) -> DataFrame:
    """Add observed metrics for each batch's input row count and oldest and newest file times."""
    observed_df = stream.withColumn("_file_ms", unix_millis(file_time)).observe(
        "input",
        F.sum(row_count).alias("input_rows"),
        F.min("_file_ms").alias("oldest_file_ms"),
        F.max("_file_ms").alias("newest_file_ms"),
    )
    return observed_df.drop("_file_ms")


def read_progress(warehouse: Warehouse) -> DataFrame:
    """Read one row per logged batch, plus one with a NULL ``batch_id`` per run that began idle."""
    log_dir = warehouse.root / "stream-progress"
    log_dir.make_folder()
    return warehouse.spark.read.schema(_PROGRESS_SCHEMA).json(
        log_dir.path, recursiveFileLookup=True
    )


class ProgressLog:
    """Persists the progress of one streaming query run as small JSON files in the warehouse.

    Given the stream's checkpoint path, it maintains its own count of keys in the state store, which
    is required for streams that use `short_lived_state`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        stream: str,
        query: StreamingQuery,
        checkpoint_path: str | None = None,
    ):
        self.query = query
        self._spark = warehouse.spark
        self._checkpoint = checkpoint_path
        self._keys, self._counted_batch = 0, -1
        self._header = {
            "stream": stream,
            "query_id": str(query.id),
            "run_id": str(query.runId),
        }
        self._folder = warehouse.root / "stream-progress" / str(query.id)
        self._last_batch: int | None = None

    def record(self) -> None:
        """Log the batches completed since the last call. A run with no batches is also logged."""
        last_logged_id = -1 if self._last_batch is None else self._last_batch
        reports = [json.loads(progress.json) for progress in self.query.recentProgress]
        completed = [
            report
            for report in reports
            if "addBatch" in report["durationMs"] and report["batchId"] > last_logged_id
        ]
        key_counts = self._key_totals(completed, last_logged_id)
        entries = list(map(self._entry, completed, key_counts))
        if entries or self._last_batch is None:
            now = time.time_ns()
            header = self._header | {"recorded_ms": now // 1_000_000}
            lines = [json.dumps(header | entry) for entry in entries or [{}]]
            (self._folder / f"{now}.json").write_text("\n".join(lines))
            self._last_batch = entries[-1]["batch_id"] if entries else last_logged_id
            self._keys = key_counts[-1] if key_counts else self._keys

    def record_until_done(self, poll_seconds: int = 60) -> None:
        """Log progress until the query terminates, and raise its exception if it failed."""
        try:
            while not self.query.awaitTermination(poll_seconds):
                self.record()
        finally:
            self.record()

    def _key_totals(self, reports: list[dict], last_logged_id: int) -> list[int]:
        """Return the key count of the stream's last stateful operator after each given batch."""
        states = [(report["stateOperators"] or [{}])[0] for report in reports]
        if not (self._checkpoint and reports):
            return [state.get("numRowsTotal", 0) for state in states]
        deltas = [state["numRowsUpdated"] - state["numRowsRemoved"] for state in states]
        first_id, last_id, base_count = (
            reports[0]["batchId"],
            reports[-1]["batchId"],
            self._keys,
        )
        if (
            first_id != last_logged_id + 1
            or last_id - self._counted_batch >= _RECOUNT_BATCHES
        ):
            state_df = self._spark.read.load(
                self._checkpoint, "statestore", batchId=last_id
            )
            base_count, self._counted_batch = state_df.count() - sum(deltas), last_id
        return [
            base_count + cumulative_delta for cumulative_delta in accumulate(deltas)
        ]

    def _entry(self, report: dict, key_count: int) -> dict:
        """Flatten a Spark progress report into a log entry."""
        entry = {}
        for metrics in report.get("observedMetrics", {}).values():
            entry |= metrics
        watermark = report.get("eventTime", {}).get("watermark", _NO_WATERMARK)
        # The last operator's state has one row per ID, plus exempt rows until there is a watermark.
        id_count = (
            entry.get("written_rows", 0) if watermark == _NO_WATERMARK else key_count
        )

        def sum_state_metric(metric: str) -> int:
            return sum(state[metric] for state in report["stateOperators"])

        return entry | {
            "batch_id": report["batchId"],
            "started_at": report["timestamp"],
            "duration_ms": report["batchDuration"],
            "late_dropped": sum_state_metric("numRowsDroppedByWatermark"),
            "remembered_ids": id_count,
            "state_bytes": sum_state_metric("memoryUsedBytes"),
            "watermark": None if watermark == _NO_WATERMARK else watermark,
        }
