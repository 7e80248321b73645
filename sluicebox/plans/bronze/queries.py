"""Jobs that handle producer schema drift, run on an extract."""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.operators.drift import drift_report, rescued_columns
from sluicebox.plans.bronze.ingest import add_columns, conform_to_bronze
from sluicebox.plans.feeds import Extract
from sluicebox.plans.schemas import (
    BRONZE_CHANGES,
    EVENT_ID,
    INT,
    LANDING,
    TEXT,
    build_schema,
)
from sluicebox.sources.tables import Warehouse

NEW_COLUMNS_SCHEMA = build_schema(comment=TEXT, namespace=INT)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift to assess whether a trial producer is safe to onboard.

    Returns one row per declared or observed column, with the number of values that would be rescued.
    """
    return drift_report(Extract(spark, data_dir).read("drifted_changes"), LANDING)


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a producer's new columns to bronze without re-ingesting its files.

    Loads its rows, then promotes ``comment`` and ``namespace`` from the rescued data column.
    """
    extract = Extract(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    bronze_df = conform_to_bronze(extract.read("drifted_changes"), extract.settings)
    warehouse.table(BRONZE_CHANGES).append(bronze_df)
    evolved_df = add_columns(warehouse, NEW_COLUMNS_SCHEMA.fields).read()
    remaining_rescued = rescued_columns().alias("rescued_columns")
    return evolved_df.select(
        EVENT_ID, "dt", *NEW_COLUMNS_SCHEMA.names, remaining_rescued
    )
