"""Streaming table sinks with exactly-once semantics."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from sluicebox.functions.columns import quoted
from sluicebox.session import overriding, preferred_settings
from sluicebox.sources.files import Location
from sluicebox.sources.scratch import temporary_steps
from sluicebox.sources.tables import Table, Write


def start_stream(
    df: DataFrame,
    plan_writes: Callable[[DataFrame], Sequence[Write]],
    target: Table,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits the writes returned by ``plan_writes`` for each micro-batch.

    The writes must include ``target``. Each commit records the batch ID, so retries are idempotent.
    With a trigger ``interval`` such as ``"1 minute"`` the query keeps running; without one it
    processes the data added since the last run and stops.
    """
    warehouse = target.warehouse

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with warehouse.writing():
            if batch_id <= target.note(query_id, -1):
                # Stateful operators save their state only when their output is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            # Spark disables adaptive execution for stateful streams, but file sizing requires it.
            with overriding(
                spark, {"spark.sql.adaptive.enabled": "true"}
            ), temporary_steps(spark):
                warehouse.commit(plan_writes(batch_df), {query_id: batch_id})

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A streaming query captures the session config when it starts.
    with warehouse.writing(), preferred_settings(
        df.sparkSession, target.checkpoint(name)
    ):
        return (
            df.writeStream.queryName(f"{name} into {target.name}")
            .foreachBatch(write_batch)
            .option("checkpointLocation", target.checkpoint(name))
            .trigger(**trigger)
            .start()
        )


def nullify_if_committed(
    df: DataFrame, columns: Sequence[str], target: Table, name: str
) -> DataFrame:
    """Set columns to NULL in a batch that `start_stream` committed just before the query failed.

    That batch is replayed only to rebuild state, so columns that the state does not depend on need
    not be shuffled. It is identified by its batch timestamp, which Spark preserves on replay.
    """
    with target.warehouse.writing():
        checkpoint = Location(target.spark, target.checkpoint(name))
        if not (checkpoint / "metadata").exists():
            return df
        batch_id = target.note(
            json.loads((checkpoint / "metadata").read_text())["id"], -1
        )
    offset_file, commit_file = (
        checkpoint / log / str(batch_id) for log in ("offsets", "commits")
    )
    if commit_file.exists() or not offset_file.exists():
        return df
    batch_timestamp_ms = json.loads(offset_file.read_text().splitlines()[1])[
        "batchTimestampMs"
    ]
    is_new = unix_millis(current_timestamp()) != batch_timestamp_ms
    return df.withColumns(
        {column: when(is_new, col(quoted(column))) for column in columns}
    )


def catch_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all currently available files."""
    # The first call can return based on a file listing that began before the last file arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def append_stream(
    df: DataFrame, target: Table, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a table."""
    return start_stream(
        df, lambda batch_df: [target.adding(batch_df)], target, "append", interval
    )


def resume_incremental(df: DataFrame, target: Table) -> StreamingQuery:
    """Resume from the checkpointed state, append the data added since the last call, and stop."""
    query = append_stream(df, target)
    query.awaitTermination()
    return query
