"""Event sources for queries: an extract of raw datasets or a persisted warehouse."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from sluicebox.operators.quality import rejected_rows
from sluicebox.plans.bronze.ingest import conform_to_bronze
from sluicebox.plans.events import is_type
from sluicebox.plans.schemas import (
    BRONZE_CHANGES,
    BRONZE_CORRECTIONS,
    BRONZE_REFERENCE,
    CORRECTION_LOG,
    LANDING,
    SILVER_REJECTED,
    SILVER_VALID,
    WIKI_SNAPSHOT,
)
from sluicebox.plans.settings import Settings
from sluicebox.plans.silver.refresh import select_valid_columns, valid_events
from sluicebox.plans.silver.staging import stage
from sluicebox.sources.files import Location, escape_glob
from sluicebox.sources.landing import ingest_files, scan_partitioned
from sluicebox.sources.tables import TableSpec, Warehouse

# Session config options, as (key, default) pairs.
CLOSED_AT = ("sluicebox.extract.closed_at", "2024-01-31T00:00:00+00:00")
DATABASE = ("sluicebox.warehouse.database", "sluicebox")
FIRST_DAY = ("sluicebox.report.first_day", None)
LAST_DAY = ("sluicebox.report.last_day", None)


class Extract:
    """A folder with one Parquet dataset per source, such as ``recent_changes.parquet``.

    Nothing in it has been judged, so every query stages and deduplicates the rows it needs. Its
    clock stands at the moment it was closed, `CLOSED_AT`, so that every result can be repeated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        closed_at = datetime.fromisoformat(spark.conf.get(*CLOSED_AT))
        self.settings = Settings.from_session(spark, closed_at)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a dataset, inferring the schema if none is given."""
        path = f"{escape_glob(self.folder)}/{name}.parquet"
        if schema is None:
            return self.spark.read.parquet(path)
        return scan_partitioned(self.spark, path, schema)

    def stream(self, name: str, schema: StructType) -> DataFrame:
        """Read a dataset as a stream."""
        # Use a glob pattern because the file stream source does not accept a single-file path.
        return ingest_files(
            self.spark, f"{escape_glob(self.folder)}/{{{name}.parquet}}", schema
        )

    def changes(self) -> DataFrame:
        """Read the raw landed change events."""
        return self.read("recent_changes", LANDING)

    def replay(self) -> DataFrame:
        """Read the raw events that were replayed from the source."""
        return self.read("replayed_changes", LANDING)

    def corrections(self) -> DataFrame:
        """Read the change log of corrections to landed events."""
        return self.read("bronze_corrections", CORRECTION_LOG)

    def wiki_snapshots(self) -> DataFrame:
        """Read all snapshots of the wiki reference data."""
        return self.read("wiki_reference", WIKI_SNAPSHOT)

    def staged(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Return landed events with their validation results, optionally within a date range."""
        # Filter by date first, since Spark cannot push predicates down through staging.
        return stage(_on_days(self.changes(), start_date, end_date), self.settings)

    def staged_stream(self) -> DataFrame:
        """Return the streaming equivalent of `staged`."""
        return stage(self.stream("recent_changes", LANDING), self.settings)

    def valid(self, *columns: str, where: Column | None = None) -> DataFrame:
        """Return the first valid delivery of each event, optionally selecting only ``columns``.

        ``where`` filters the deduplicated rows and may only reference the selected columns.
        """
        predicate = lit(True) if where is None else where
        if columns:
            return select_valid_columns(
                self.changes(), self.settings, columns, predicate
            )
        return valid_events(self.staged()).filter(predicate)

    def valid_stream(self, *columns: str, where: Column) -> DataFrame:
        """Return the streaming equivalent of `valid`."""
        return select_valid_columns(
            self.changes(), self.settings, columns, where, as_stream=True
        )

    def rejected(self, start_date: date | None = None) -> DataFrame:
        """Return deliveries that fail a data quality check, optionally from ``start_date`` on."""
        return rejected_rows(self.staged(start_date))

    def in_bronze(self) -> "StoredFeed":
        """Load the landed events and corrections into a scratch warehouse and return its feed."""
        warehouse = Warehouse.scratch(self.spark)
        changes_append = warehouse.table(BRONZE_CHANGES).adding(
            conform_to_bronze(self.changes(), self.settings)
        )
        warehouse.commit(
            [
                changes_append,
                warehouse.table(BRONZE_CORRECTIONS).adding(self.corrections()),
            ]
        )
        return StoredFeed(warehouse, self.settings.as_of)


class StoredFeed:
    """An event feed backed by a warehouse, bounded by `FIRST_DAY` and `LAST_DAY` if set.

    The silver tables are already validated and deduplicated, so a report scans only the dates
    and columns it uses.
    """

    def __init__(self, warehouse: Warehouse, as_of: datetime | None = None):
        self._warehouse = warehouse
        self._days = [
            warehouse.spark.conf.get(*bound) for bound in (FIRST_DAY, LAST_DAY)
        ]
        closed_at = warehouse.spark.conf.get(CLOSED_AT[0], None)
        as_of = datetime.fromisoformat(closed_at) if closed_at else as_of
        self.settings = Settings.from_session(warehouse.spark, as_of).pinned()

    def changes(self) -> DataFrame:
        """Read the bronze events, projected to the landing schema."""
        return self._events(BRONZE_CHANGES).select(*LANDING.names)

    def corrections(self) -> DataFrame:
        """Read the stored correction log."""
        return self._warehouse.table(BRONZE_CORRECTIONS).read()

    def wiki_snapshots(self) -> DataFrame:
        """Read the stored snapshots of the wiki reference data."""
        return self._warehouse.table(BRONZE_REFERENCE).read()

    def staged(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Validate bronze events with the current settings, optionally within a date range."""
        return stage(_on_days(self.changes(), start_date, end_date), self.settings)

    def valid(self, *columns: str, where: Column | None = None) -> DataFrame:
        """Read the valid table, optionally selecting ``columns`` and filtering by ``where``."""
        events_df = self._events(SILVER_VALID).select(*columns or "*")
        return events_df if where is None else events_df.filter(where)

    def rejected(self, start_date: date | None = None) -> DataFrame:
        """Read the rejected table, optionally from ``start_date`` on."""
        return _on_days(self._events(SILVER_REJECTED), start_date)

    def in_bronze(self) -> "StoredFeed":
        """Return this feed, since its bronze layer is already loaded."""
        return self

    def _events(self, spec: TableSpec) -> DataFrame:
        return _on_days(self._warehouse.table(spec).read(), *self._days)


def open_feed(spark: SparkSession, folder: str) -> Extract | StoredFeed:
    """Open a directory as an event feed, detecting whether it is a warehouse or an extract."""
    if (Location(spark, folder) / BRONZE_CHANGES.name).exists():
        return StoredFeed(Warehouse(spark, folder, spark.conf.get(*DATABASE)))
    if spark.conf.get(*FIRST_DAY) or spark.conf.get(*LAST_DAY):
        raise ValueError(f"only a warehouse can be read by day, and {folder} is none")
    return Extract(spark, folder)


def valid_events_of_type(
    feed: Extract | StoredFeed, event_type: str, *columns: str
) -> DataFrame:
    """Return the valid events of one type, selecting ``type`` and the given columns."""
    return feed.valid("type", *columns, where=is_type(event_type))


def _on_days(
    events_df: DataFrame,
    start_date: date | str | None,
    end_date: date | str | None = None,
) -> DataFrame:
    if start_date:
        events_df = events_df.filter(col("dt") >= lit(start_date).cast("date"))
    if end_date:
        events_df = events_df.filter(col("dt") <= lit(end_date).cast("date"))
    return events_df
