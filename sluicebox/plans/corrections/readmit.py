"""Reprocessing of quarantined rows after the validity rules have been relaxed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from sluicebox.operators.quality import FAILURE_REASONS, is_rejected, failure_reasons
from sluicebox.plans.schemas import EVENT_ID, SILVER_REJECTED, SILVER_VALID
from sluicebox.plans.settings import Settings
from sluicebox.plans.silver.refresh import first_deliveries
from sluicebox.plans.silver.rules import event_rules
from sluicebox.sources.scratch import materialize
from sluicebox.sources.tables import Warehouse

# The only quality dimension that can be rechecked from a stored row. The others need the raw epoch.
_DIMENSION = "validity"


def reprocess_rejected(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Move rejected rows that pass under ``settings`` (e.g. a new allowed type) to the valid table.

    Returns each released event's first row, with its ``released_rows`` count and an ``outcome``:
    ``inserted``, or ``already_valid`` if the ID already exists in the valid table.
    """
    valid_table = warehouse.table(SILVER_VALID)
    rejected_table = warehouse.table(SILVER_REJECTED)
    rules = [rule for rule in event_rules(settings) if rule.dimension == _DIMENSION]
    is_now_valid = (col(FAILURE_REASONS) == lit([_DIMENSION])) & ~is_rejected(
        failure_reasons(rules)
    )
    with warehouse.writing():
        released_df = materialize(
            rejected_table.read().filter(is_now_valid).drop(FAILURE_REASONS)
        )
        counts = released_df.groupBy(EVENT_ID).agg(count("*").alias("released_rows"))
        existing_ids = (
            valid_table.matching(counts.select(EVENT_ID)).select(EVENT_ID).distinct()
        )
        outcomes = materialize(
            first_deliveries(released_df)
            .join(counts, EVENT_ID)
            .join(
                existing_ids.withColumn("outcome", lit("already_valid")),
                EVENT_ID,
                "left",
            )
            .fillna("inserted", ["outcome"])
        )
        affected_dates = rejected_table.days_of(released_df)
        append_write = valid_table.adding(outcomes.filter(col("outcome") == "inserted"))
        warehouse.commit(
            [
                append_write,
                rejected_table.rewriting(
                    affected_dates,
                    rejected_table.read(affected_dates).filter(~is_now_valid),
                ),
            ]
        )
    return outcomes
