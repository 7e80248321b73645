"""Write planning for the silver tables, and the valid table's change feed."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, now

from sluicebox.operators.changes import CHANGE_OP, DELETE, INSERT, filter_valid_changes
from sluicebox.operators.joins import lookup_join
from sluicebox.operators.quality import is_rejected
from sluicebox.plans.schemas import (
    BRONZE_CORRECTIONS,
    EVENT_ID,
    SILVER_REJECTED,
    SILVER_VALID,
    VALID_CHANGES,
)
from sluicebox.sources.scratch import materialize
from sluicebox.sources.tables import TableSpec, Warehouse, Write

_SOURCE_REBUILT_AT = "follows the valid table rebuilt at"


def plan_routed_write(
    warehouse: Warehouse, validated_df: DataFrame, replacing: bool = False
) -> Write:
    """Plan a single-pass write that routes each row to the valid or rejected table."""
    rejected_table = warehouse.table(SILVER_REJECTED)
    write = (
        rejected_table.replacing(validated_df)
        if replacing
        else rejected_table.adding(validated_df)
    )
    return replace(write, diverted=(~is_rejected(), warehouse.table(SILVER_VALID)))


def plan_valid_replacement(
    warehouse: Warehouse, replacement_df: DataFrame, ids_df: DataFrame
) -> list[Write]:
    """Plan writes that replace all valid rows for the given event ids and log the changes."""
    valid_table = warehouse.table(SILVER_VALID)
    deleted_df = materialize(valid_table.matching(ids_df.select(EVENT_ID)))
    inserted_df = replacement_df.select(
        *deleted_df.columns, lit(INSERT).alias(CHANGE_OP)
    )
    changes_df = inserted_df.union(deleted_df.select("*", lit(DELETE))).withColumn(
        "changed_at", now()
    )
    return [
        valid_table.merging(replacement_df, ids_df, found=deleted_df),
        warehouse.table(VALID_CHANGES).adding(changes_df),
    ]


def valid_change_stream(
    warehouse: Warehouse, downstream_specs: Sequence[TableSpec]
) -> DataFrame:
    """Stream the valid table's inserts and deletes, each tagged with its `CHANGE_OP`.

    The stream starts at the table's latest rebuild. Downstream tables that have not seen that
    rebuild are truncated so that they reload from scratch.
    """
    valid_table = warehouse.table(SILVER_VALID)
    downstream_tables = [warehouse.table(spec) for spec in downstream_specs]
    with warehouse.writing():
        rebuilt_at = valid_table.in_use().replaced
        if stale_tables := [
            table
            for table in downstream_tables
            if table.note(_SOURCE_REBUILT_AT, 0) != rebuilt_at
        ]:
            warehouse.commit(
                [table.replacing() for table in stale_tables],
                {_SOURCE_REBUILT_AT: rebuilt_at},
            )
    changes_df = warehouse.table(VALID_CHANGES).read_stream(after=rebuilt_at)
    appended_df = valid_table.read_stream().withColumn(CHANGE_OP, lit(INSERT))
    return changes_df.drop("changed_at").unionByName(appended_df)


def exclude_corrected_events(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Drop events that have a stored correction, since it overrides every row with that id."""
    corrections_table = warehouse.table(BRONZE_CORRECTIONS)
    if not corrections_table.written_at():
        return df
    df = materialize(df)
    # Filter to these event ids first so a small batch does not shuffle the whole corrections table.
    corrections_df = filter_valid_changes(
        corrections_table.matching(df.select(EVENT_ID).distinct()), [EVENT_ID]
    )
    return lookup_join(
        df, corrections_df.select(EVENT_ID).distinct(), [EVENT_ID], "left_anti"
    )
