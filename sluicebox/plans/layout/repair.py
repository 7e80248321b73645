"""Partition repair for rows that landed under the wrong date or hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, equal_null, when

from sluicebox.functions.times import utc_date, utc_hour
from sluicebox.operators.quality import rule_min_year, rule_not_future
from sluicebox.plans.settings import Settings
from sluicebox.plans.silver.rules import event_timestamp


def repair_partitions(
    landing_df: DataFrame, target: str, settings: Settings
) -> DataFrame:
    """Copy each row to the ``dt`` and ``hour`` partition of its timestamp, and count moved rows.

    Rows whose timestamp is missing, too old or in the future keep their original partition.
    """
    new_dt, new_hour = _expected_partition(settings.pinned())
    repaired_df = landing_df.withColumns({"dt": new_dt, "hour": new_hour})
    # Rebalance so that small partitions get a single file and large ones are split across tasks.
    repaired_df.hint("rebalance", "dt", "hour").write.partitionBy("dt", "hour").parquet(
        target
    )
    partition_mapping_df = landing_df.select(
        col("dt").alias("old_dt"),
        col("hour").alias("old_hour"),
        new_dt.alias("new_dt"),
        new_hour.alias("new_hour"),
    )
    moved_df = partition_mapping_df.filter(
        ~(equal_null("old_dt", "new_dt") & equal_null("old_hour", "new_hour"))
    )
    return moved_df.groupBy(*partition_mapping_df.columns).agg(
        count("*").alias("row_count")
    )


def _expected_partition(settings: Settings) -> tuple[Column, Column]:
    event_time = event_timestamp()
    is_future = rule_not_future(
        event_time, settings.future_tolerance_seconds, settings.as_of
    )
    is_valid_time = ~(is_future | rule_min_year(event_time, settings.min_year))
    return (
        when(is_valid_time, utc_date(event_time)).otherwise(col("dt")),
        when(is_valid_time, utc_hour(event_time)).otherwise(col("hour")),
    )
