"""Parquet tables that commit by writing a new directory and atomically updating a manifest.

A table is a Parquet dataset with one directory per write, plus a catalog view over the active
directories. A write appends to the table, overwrites it, or overwrites selected date partitions.
Reads are always plain scans.

Like Spark checkpoints, this requires a file system with atomic renames and a single writer process.
"""

import json
import time
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from threading import Lock, RLock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, collect_set, expr, lit, spark_partition_id
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from sluicebox.functions.columns import quoted
from sluicebox.operators.changes import replace_rows_by_key
from sluicebox.operators.positions import AT_FILE, AT_ROW, AT_WRITE, filter_by_keys
from sluicebox.operators.shape import conform_schema, union_by_name
from sluicebox.session import run_in_parallel, preferred_settings
from sluicebox.sources import ddl
from sluicebox.sources.files import (
    Location,
    escape_glob,
    moved_until_done,
    temporary_folder,
)
from sluicebox.sources.landing import ingest_files, list_files
from sluicebox.sources.scratch import estimated_bytes, scratch_folder

# Session config keys and their defaults.
SMALL_SCAN_BYTES = ("sluicebox.table.small_scan_bytes", str(16 * 1024 * 1024))
MIN_FILE_ROWS = ("sluicebox.table.min_file_rows", "2000")
ROW_GROUP_BYTES = ("sluicebox.table.row_group_bytes", str(8 * 1024 * 1024))

# Partition columns above the date: visibility to streams, and the commit time in microseconds.
_STREAMED, _WRITTEN = "_streamed", "_written"
_DIVERTED, _IN_BULK = "_diverted", "_in_bulk"
_NO_DAY = -(2**31)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, metadata and physical layout.

    ``keys`` are the merge keys and need not be unique. Files are partitioned by ``date_column`` and
    sorted by ``sort_by``. With ``rebalance``, each write shuffles its rows into a few large files.
    Set ``from_files`` if new rows come directly from a file scan, so that only partitions that
    would otherwise produce small files are shuffled. ``seldom_repeated`` lists high-cardinality
    columns, or ``struct.field`` paths, that do not benefit from dictionary encoding.
    """

    name: str
    layer: str
    comment: str
    schema: StructType
    keys: tuple[str, ...] = ()
    date_column: str | None = None
    sort_by: tuple[str, ...] = ()
    tags: Mapping[str, str] = field(default_factory=dict)
    rebalance: bool = True
    from_files: bool = False
    seldom_repeated: tuple[str, ...] = ()

    @property
    def partition_by(self) -> list[str]:
        """The partition columns within each write directory."""
        return [self.date_column] if self.date_column else []

    @property
    def encodings(self) -> dict[str, str]:
        """Writer options that disable Parquet dictionary encoding for high-cardinality columns."""
        return {
            f"parquet.enable.dictionary#{name}": "false"
            for name in self.seldom_repeated
        }


@dataclass(frozen=True)
class Write:
    """A pending write, created by `Table` methods and applied by `Warehouse.commit`."""

    table: "Table"
    parts: Iterable[DataFrame]
    schema: StructType
    replaces_all: bool = False
    #: The date partitions to overwrite. Partition overwrites are not visible to streams.
    days: Collection[int] | None = None
    #: A predicate, and a table with the same layout to which matching rows are routed instead.
    diverted: tuple[Column, "Table"] | None = None


@dataclass(frozen=True)
class _InUse:
    """Manifest of active directories, from the last table or partition overwrite to the latest."""

    columns: dict
    latest: int = 0
    previous: int = 0
    streamed: bool = True
    replaced: int = 0
    replaced_days: Mapping[str, int] = field(default_factory=dict)
    notes: Mapping[str, int] = field(default_factory=dict)

    @property
    def latest_folder(self) -> str:
        return f"{_STREAMED}={str(self.streamed).lower()}/{_WRITTEN}={self.latest}"

    def after(
        self, write: Write, has_rows: bool, now: int, notes: Mapping[str, int]
    ) -> "_InUse":
        updated = replace(
            self, columns=write.schema.jsonValue(), notes={**self.notes, **notes}
        )
        if write.replaces_all:
            updated = replace(updated, replaced=now, replaced_days={})
        elif write.days:
            overwritten_days = dict.fromkeys(map(str, write.days), now)
            updated = replace(
                updated, replaced_days={**self.replaced_days, **overwritten_days}
            )
        elif not has_rows:
            return updated
        return replace(
            updated, latest=now, previous=self.latest, streamed=write.days is None
        )


class Warehouse:
    """A directory of tables and the catalog database they are registered in."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = Location(spark, root).qualified()
        self.database = database
        self._tables: dict[str, Table] = {}
        self._writer, self._opener = RLock(), Lock()
        ddl.create_database(database, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse whose files last until the application ends."""
        return cls(
            spark, scratch_folder(spark, "warehouse"), f"sluicebox_{uuid4().hex}"
        )

    def table(self, spec: TableSpec) -> "Table":
        """Open a table, creating an empty one if it does not exist."""
        with self._opener:
            if spec.name not in self._tables or self._tables[spec.name].spec != spec:
                self._tables[spec.name] = Table(self, spec)
            return self._tables[spec.name]

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold the write lock, first rolling forward any interrupted commit."""
        with self._writer:
            for name in (self.root / "switching").children():
                self._switch(self.root / "switching" / name)
            yield

    def commit(
        self, writes: Sequence[Write], notes: Mapping[str, int] | None = None
    ) -> None:
        """Stage the data for all writes, then publish it one table at a time.

        After a failure, either no table has changed or the next writer publishes the staged data to
        the remaining tables. ``notes`` are saved in each manifest so jobs can track completed work.
        """
        with self.writing(), temporary_folder(self.root / "drafts") as draft:
            with preferred_settings(self.spark):
                run_in_parallel(
                    self.spark,
                    (partial(_write_files, write, draft) for write in writes),
                )
            changes = [
                change for write in writes for change in _per_table_writes(write)
            ]
            manifests = [change.table.in_use() for change in changes]
            now = max(
                time.time_ns() // 1000, *(manifest.latest + 1 for manifest in manifests)
            )
            for change, manifest in zip(changes, manifests, strict=True):
                name = change.table.spec.name
                updated = manifest.after(
                    change, bool(_list_data_entries(draft / name)), now, notes or {}
                )
                (draft / f"{name}.json").write_text(json.dumps(asdict(updated)))
            with moved_until_done(draft, self.root / "switching") as commit_dir:
                self._switch(commit_dir)
            run_in_parallel(self.spark, (change.table.in_use for change in changes))

    def _switch(self, commit_dir: Location) -> None:
        for name in commit_dir.children():
            if name.endswith(".json"):
                table = name.removesuffix(".json")
                manifest = _InUse(**json.loads((commit_dir / name).read_text()))
                if _list_data_entries(commit_dir / table):
                    (commit_dir / table).rename(
                        self.root / table / "data" / manifest.latest_folder
                    )
                (commit_dir / name).move_over(self.root / table / "in-use.json")


class Table:
    """A table in a warehouse. Use `Warehouse.table` to get an instance."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.spec = spec
        self.name = f"{quoted(warehouse.database)}.{quoted(spec.name)}"
        self.home = warehouse.root / spec.name
        self._dataset = f"{quoted(warehouse.database)}.{quoted(spec.name + '_files')}"
        self._streamed = self.home / "data" / f"{_STREAMED}=true"
        day_exprs = [f"unix_date({quoted(name)})" for name in spec.partition_by]
        self._day = f"coalesce({', '.join([*day_exprs, str(_NO_DAY)])})"
        self._described: tuple | None = None
        self._describer = Lock()
        self.in_use()

    def in_use(self) -> _InUse:
        """Load the current manifest and refresh the catalog if it is stale."""
        with self._describer:
            path, manifest = self.home / "in-use.json", _InUse(
                self.spec.schema.jsonValue()
            )
            if path.exists():
                manifest = _InUse(**json.loads(path.read_text()))
            if self._described != (manifest.latest, manifest.columns):
                self._describe(manifest)
                self._described = (manifest.latest, manifest.columns)
            return manifest

    def schema(self) -> StructType:
        """Return the stored schema, which differs from the spec after widening or a spec change."""
        return StructType.fromJson(self.in_use().columns)

    def tags(self) -> dict[str, str]:
        """Return the table's tags from the catalog."""
        return ddl.read_table_properties(self.spark, self.name)

    def written_at(self) -> int:
        """Return the commit time of the latest write in microseconds, or 0 if there is none."""
        return self.in_use().latest

    def note(self, key: str, default: int | None = None) -> int | None:
        """Return the latest value of a commit metadata key."""
        return self.in_use().notes.get(key, default)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint path for a stream into this table. A full overwrite changes it."""
        return (
            self.home / "checkpoints" / f"{stream_name}-{self.in_use().replaced}"
        ).path

    def read(
        self,
        days: Collection[int] | None = None,
        after: int = 0,
        positions: bool = False,
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered by partition (`days_of`) or commit time.

        With ``positions``, include the columns that identify each row's write, file and row index.
        """
        query = f"{self._query(self.in_use(), positions)} AND {_WRITTEN} > {after}"
        return self.spark.sql(
            query if days is None else f"{query} AND {self._on_days(days)}"
        )

    def read_stream(
        self, after: int | None = None, positions: bool = False
    ) -> DataFrame:
        """Stream rows added after a commit time, by default starting at the last full overwrite."""
        self._streamed.make_folder()
        schema = self.schema()
        source_df = ingest_files(
            self.spark, self._streamed.path, self._with_folders(schema)
        )
        after = self.in_use().replaced - 1 if after is None else after
        added_df = source_df.filter(col(_WRITTEN) > after)
        return added_df.selectExpr(*self._selected(schema.names, positions))

    def read_streamed(self, commit_times: Collection[int]) -> DataFrame:
        """Read the given writes as streams saw them, with positions, even if since overwritten."""
        schema = self.schema()
        paths = (
            escape_glob((self._streamed / f"{_WRITTEN}={ts}").path)
            for ts in commit_times
        )
        reader = self.spark.read.schema(self._with_folders(schema))
        df = reader.option("basePath", self._streamed.path).parquet(*paths)
        return df.selectExpr(*self._selected(schema.names, positions=True))

    def streamed_files(self) -> DataFrame:
        """List the data files that are visible to streams."""
        self._streamed.make_folder()
        return list_files(self.spark, self._streamed.path)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return stored rows that match ``keys_df`` on all its columns. Keys must be distinct."""
        return filter_by_keys(self.read(positions=True), keys_df)

    def days_of(self, df: DataFrame) -> list[int]:
        """Collect the distinct date partitions as epoch days. The date range bounds the size."""
        return df.selectExpr(f"collect_set({self._day})").first()[0]

    def adding(self, *dfs: DataFrame) -> Write:
        """Plan an append."""
        return Write(self, dfs, self._writable_schema())

    def replacing(self, *dfs: DataFrame) -> Write:
        """Plan a full overwrite using the declared schema, regardless of the stored schema."""
        return Write(self, dfs, self.spec.schema, replaces_all=True)

    def rewriting(self, days: Collection[int], df: DataFrame) -> Write:
        """Plan an overwrite of the given partitions (`days_of`), appending rows for other dates."""
        return Write(self, [df], self._writable_schema(), days=days)

    def merging(
        self, df: DataFrame, keys_df: DataFrame, found: DataFrame | None = None
    ) -> Write:
        """Plan a merge replacing all rows for the given keys, rewriting only affected partitions.

        ``found`` supplies the affected dates if they are known; otherwise the stored keys are
        scanned. If a partition's files are large enough, its other rows are copied unshuffled.
        """
        keys_df = keys_df.select(*self.spec.keys)
        days = []
        if self.written_at():
            days = self.days_of(self.matching(keys_df) if found is None else found)
        if days:
            existing_df = self.mark_bulk(self.read(days, positions=True))
            df = replace_rows_by_key(
                existing_df, keys_df, df.withColumn(_IN_BULK, lit(False))
            )
        return self.rewriting(days, df)

    def mark_bulk(self, scan_df: DataFrame) -> DataFrame:
        """Flag the rows of a file scan that can be written without a shuffle.

        A date partition qualifies if it averages at least `MIN_FILE_ROWS` rows per task. The check
        reads only the date column, and is skipped if the scan is so small that a shuffle is cheaper.
        """
        if estimated_bytes(scan_df) < int(self.spark.conf.get(*SMALL_SCAN_BYTES)):
            return scan_df
        min_rows = int(self.spark.conf.get(*MIN_FILE_ROWS))
        counts_df = scan_df.groupBy(
            expr(self._day).alias("day"), spark_partition_id()
        ).count()
        averages_df = counts_df.groupBy("day").agg(avg("count").alias("rows"))
        (days,) = (
            averages_df.filter(col("rows") >= min_rows).agg(collect_set("day")).first()
        )
        return (
            scan_df.withColumn(_IN_BULK, expr(self._on_days(days))) if days else scan_df
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self.warehouse.commit([self.adding(df)])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table. Existing rows stay visible until the write succeeds."""
        self.warehouse.commit([self.replacing(df)])

    def compact(self, date_filter: Column) -> None:
        """Compact the matching date partitions into large files without reading the others."""
        with self.warehouse.writing():
            days = self.days_of(self.read().filter(date_filter))
            self.warehouse.commit([self.rewriting(days, self.read(days))])

    def _describe(self, manifest: _InUse) -> None:
        data_dir = self.home / "data"
        latest = manifest.latest_folder
        if self._described != (manifest.previous, manifest.columns):
            schema = self._with_folders(StructType.fromJson(manifest.columns))
            partition_cols = [_STREAMED, _WRITTEN, *self.spec.partition_by]
            ddl.register_external_table(
                self._dataset,
                data_dir,
                schema.add(_STREAMED, BooleanType()),
                partition_cols,
            )
            if manifest.latest:
                self.spark.catalog.recoverPartitions(self._dataset)
        elif names := _list_data_entries(data_dir / latest):
            paths = (
                [f"{latest}/{name}" for name in names]
                if self.spec.date_column
                else [latest]
            )
            ddl.add_partitions(self.spark, self._dataset, paths)
        tags = {"layer": self.spec.layer, "quality": self.spec.layer, **self.spec.tags}
        ddl.replace_view(
            self.spark, self.name, self._query(manifest), self.spec.comment, tags
        )

    def _query(self, manifest: _InUse, positions: bool = False) -> str:
        days_by_commit: dict[int, list[str]] = {manifest.replaced: []}
        for day, ts in manifest.replaced_days.items():
            days_by_commit.setdefault(ts, []).append(day)
        cases = (
            f"WHEN {self._on_days(days)} THEN {ts}"
            for ts, days in days_by_commit.items()
        )
        lower_bound = f"CASE {' '.join(cases)} ELSE {manifest.replaced} END"
        names = (column["name"] for column in manifest.columns["fields"])
        columns = ", ".join(self._selected(names, positions))
        in_range = f"{_WRITTEN} >= {lower_bound} AND {_WRITTEN} <= {manifest.latest}"
        return f"SELECT {columns} FROM {self._dataset} WHERE {in_range}"

    def _selected(self, names: Iterable[str], positions: bool) -> list[str]:
        # Hash the date too, because a task reuses the same file name in every date partition.
        position_exprs = [
            f"{_WRITTEN} AS {AT_WRITE}",
            f"xxhash64({self._day}, _metadata.file_name) AS {AT_FILE}",
            f"_metadata.row_index AS {AT_ROW}",
        ]
        return [*map(quoted, names), *(position_exprs if positions else [])]

    def _on_days(self, days: Collection) -> str:
        return f"{self._day} IN ({', '.join(map(str, days))})" if days else "false"

    def _with_folders(self, schema: StructType) -> StructType:
        partition_fields = [schema[name] for name in self.spec.partition_by]
        data_fields = [column for column in schema if column not in partition_fields]
        return StructType(
            [*data_fields, StructField(_WRITTEN, LongType()), *partition_fields]
        )

    def _writable_schema(self) -> StructType:
        schema = self.schema()
        stored_columns = {column.simpleString() for column in schema}
        for column in self.spec.schema:
            if column.simpleString() not in stored_columns:
                raise ValueError(
                    f"rebuild {self.spec.name}: it lacks {column.simpleString()}"
                )
        return schema


def transform_preserving_bulk(
    df: DataFrame, func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a row-wise transformation, preserving the flag set by `Table.mark_bulk`.

    Bulk and non-bulk partitions are split first, so a write scans each only once even if Spark
    cannot push filters down through the transformation.
    """
    if _IN_BULK not in df.columns:
        return func(df)
    return union_by_name(
        func(df.filter(col(_IN_BULK) == flag).drop(_IN_BULK)).withColumn(
            _IN_BULK, lit(flag)
        )
        for flag in (True, False)
    )


def _write_files(write: Write, draft: Location) -> None:
    """Stage the data files under ``draft``, in one directory per table that receives rows."""
    spec = write.table.spec
    target = draft / write.table.spec.name
    spark = write.table.spark
    partition_cols = spec.partition_by
    schema = write.schema
    if write.diverted:
        partition_cols = [_DIVERTED, *partition_cols]
        target = draft / f"{spec.name}-and-diverted"
        schema = StructType([*schema, StructField(_DIVERTED, BooleanType())])
    for df, rebalance in _split_write_jobs(write):
        if write.diverted:
            df = df.withColumn(_DIVERTED, write.diverted[0])
        df = conform_schema(df, schema)
        if rebalance:
            df = df.hint("rebalance", *spec.partition_by)
        if spec.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *spec.sort_by)
        # Row groups are not splittable, so one per file would leave most scan tasks idle.
        writer = df.write.option("parquet.block.size", spark.conf.get(*ROW_GROUP_BYTES))
        writer.options(**spec.encodings).mode("append").partitionBy(
            *partition_cols
        ).parquet(target.path)
    if write.diverted:
        for flag, table in (("false", write.table), ("true", write.diverted[1])):
            if (partition_dir := target / f"{_DIVERTED}={flag}").exists():
                partition_dir.rename(draft / table.spec.name)


def _split_write_jobs(write: Write) -> Iterator[tuple[DataFrame, bool]]:
    """Yield the DataFrame for each write job, and whether to rebalance it into large files."""
    spec = write.table.spec
    for df in write.parts:
        if spec.from_files and write.days is None:
            df = write.table.mark_bulk(df)
        if _IN_BULK in df.columns:
            yield df.filter(col(_IN_BULK)), False
            df = df.filter(~col(_IN_BULK).eqNullSafe(True))
        yield df, spec.rebalance


def _per_table_writes(write: Write) -> list[Write]:
    """Expand a write into one `Write` per affected table."""
    if not write.diverted:
        return [write]
    diverted_table = write.diverted[1]
    return [
        write,
        diverted_table.replacing() if write.replaces_all else diverted_table.adding(),
    ]


def _list_data_entries(directory: Location) -> list[str]:
    return [name for name in directory.children() if name != "_SUCCESS"]
