"""Removal of duplicates that arrived after the stream's deduplication state expired."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from sluicebox.plans.schemas import EVENT_ID, SILVER_VALID
from sluicebox.plans.silver.refresh import first_deliveries
from sluicebox.plans.silver.store import plan_valid_replacement
from sluicebox.sources.scratch import materialize
from sluicebox.sources.tables import Warehouse


def purge_duplicates(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the valid table, keeping each event's first delivery.

    Returns the ``removed_rows`` count per duplicated event. Only IDs are compared across the whole
    table, and only date partitions containing a duplicate ID are rewritten. The rejected table and
    the stream's progress are unaffected.
    """
    valid_table = warehouse.table(SILVER_VALID)
    with warehouse.writing():
        duplicate_counts = (
            valid_table.read()
            .groupBy(EVENT_ID)
            .agg((count("*") - 1).alias("removed_rows"))
        )
        duplicates = materialize(duplicate_counts.filter(col("removed_rows") > 0))
        if not duplicates.isEmpty():
            deduplicated_df = materialize(
                first_deliveries(valid_table.matching(duplicates.select(EVENT_ID)))
            )
            warehouse.commit(
                plan_valid_replacement(warehouse, deduplicated_df, duplicates)
            )
    return duplicates
