"""Recovery of late events dropped by the watermark."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from sluicebox.functions.times import within_seconds
from sluicebox.operators.joins import counted_broadcasts
from sluicebox.operators.positions import filter_by_keys
from sluicebox.plans.schemas import BRONZE_CHANGES, EVENT_ID, LOADED_AT, SILVER_VALID
from sluicebox.plans.settings import Settings
from sluicebox.plans.silver.refresh import valid_events
from sluicebox.plans.silver.rules import event_timestamp
from sluicebox.plans.silver.staging import stage
from sluicebox.plans.silver.store import exclude_corrected_events
from sluicebox.plans.update import update_silver
from sluicebox.sources.scratch import materialize
from sluicebox.sources.tables import Warehouse


def recover_dropped(
    warehouse: Warehouse, settings: Settings, since: date | None = None
) -> DataFrame:
    """Append valid bronze events that are missing from the valid table, and return them.

    The stream drops rows older than its watermark even if they are not duplicates. This backfills
    them without a full refresh, for all dates or from ``since`` onwards.
    Only IDs are compared, so only the rows of missing events are staged and shuffled.
    """
    bronze_df = warehouse.table(BRONZE_CHANGES).read(positions=True)
    # Let the stream catch up first, so that unprocessed rows are not mistaken for dropped ones.
    update_silver(warehouse, settings)
    if since:
        bronze_df = bronze_df.filter(col("dt") >= since)
    valid_table = warehouse.table(SILVER_VALID)
    bronze_ids = bronze_df.select(EVENT_ID).dropna().distinct()
    # Spark underestimates the size of one column of a wide table and would broadcast every ID.
    existing_ids = valid_table.read().select(EVENT_ID).hint("merge")
    missing_ids = exclude_corrected_events(
        warehouse, materialize(bronze_ids.join(existing_ids, EVENT_ID, "left_anti"))
    )
    # Rows that were future-dated at load time stay quarantined, even if that time has now passed.
    within_tolerance = within_seconds(
        LOADED_AT, event_timestamp(), settings.future_tolerance_seconds
    )
    eligible_df = bronze_df.filter(coalesce(within_tolerance, lit(True)))
    with counted_broadcasts():
        candidates = filter_by_keys(eligible_df, missing_ids)
    recovered_df = materialize(valid_events(stage(candidates, settings)))
    valid_table.append(recovered_df)
    return recovered_df
