"""Batch and streaming readers for a landing folder of Parquet files."""

import hashlib
import posixpath
import re
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyarrow import ArrowException, parquet
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, udf
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from sluicebox.sources.files import escape_glob

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default Spark silently skips a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def scan_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All files under ``path``, with folder names such as ``dt=2024-01-05/hour=03`` as columns."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def ingest_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from existing and newly arriving files, processing each file once.

    Partition columns must come last in the schema, in the order they appear in the path.
    """
    return _file_stream(spark, files_per_batch).schema(schema).parquet(path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list data files with their ``path`` and ``length``, without reading content."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(escape_glob(path)).drop("content")


def stream_file_names(spark: SparkSession, path: str) -> DataFrame:
    """Stream the same listing as `list_files`, emitting each file once."""
    reader = _file_stream(spark).option("recursiveFileLookup", True)
    return reader.load(escape_glob(path), "binaryFile", _FILE_LISTING_SCHEMA).drop(
        "content"
    )


def discover_files(spark: SparkSession, path: str) -> DataFrame:
    """Extend `stream_file_names` with footer metadata for Parquet files of any schema.

    Executors read each footer and add the row count (``rows``) and a schema hash (``schema``). Both
    are NULL if PyArrow cannot read it, e.g. on storage accessible only through Spark's connectors.
    """
    files_df = stream_file_names(spark, path)
    return files_df.withColumn("footer", _read_footer(col("path"))).select(
        *files_df.columns, "footer.*"
    )


def read_by_schema(
    files_df: DataFrame, base_path: str, files_per_read: int
) -> Iterator[list[DataFrame]]:
    """Read a `discover_files` micro-batch in chunks, each with one DataFrame per schema.

    A single scan would drop unknown columns and fail on conflicting column types. Only the batch's
    file listing is collected to the driver, where Spark's file stream already holds it.
    """
    reader = files_df.sparkSession.read.option("basePath", base_path)
    file_entries = sorted(files_df.select("path", "schema").collect())
    for start in range(0, len(file_entries), files_per_read):
        paths_by_schema: dict[str | None, list[str]] = {}
        for path, schema_hash in file_entries[start : start + files_per_read]:
            paths_by_schema.setdefault(schema_hash, []).append(escape_glob(path))
        # Files from one writer have similar names, so sorting by name groups matching schemas.
        unknown_schema_paths = sorted(
            paths_by_schema.pop(None, []), key=posixpath.basename
        )
        dfs = [reader.parquet(*paths) for paths in paths_by_schema.values()]
        yield (
            [*dfs, *_read_mergeable(reader, unknown_schema_paths)]
            if unknown_schema_paths
            else dfs
        )


def _read_mergeable(reader: DataFrameReader, paths: list[str]) -> Iterator[DataFrame]:
    """Read files with schema merging, recursively bisecting the list on schema conflicts."""
    try:
        merged_df = reader.parquet(*paths, mergeSchema=True)
    except Py4JJavaError as error:
        if len(paths) == 1 or "CANNOT_MERGE" not in str(error):
            raise
        yield from _read_mergeable(reader, paths[: len(paths) // 2])
        yield from _read_mergeable(reader, paths[len(paths) // 2 :])
    else:
        yield merged_df


def _file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _read_footer(path: Column) -> Column:
    # Nested so that it is pickled by value and executors do not need this package installed.
    def read_file_metadata(uri: str) -> tuple[str | None, int | None]:
        arrow_path = re.sub("^s3a:", "s3:", uri).removeprefix("file:")
        try:
            footer = parquet.read_metadata(arrow_path)
        except (OSError, ArrowException):
            return None, None
        schema = footer.schema.to_arrow_schema().remove_metadata()
        return hashlib.sha256(schema.serialize()).hexdigest(), footer.num_rows

    return udf(read_file_metadata, "schema string, rows bigint", useArrow=True)(path)
