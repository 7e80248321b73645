"""Store token ids in seekable files that allow random access to individual documents.

A dataset is a directory. ``tokens/`` holds files with one zstandard frame of little-endian ids per
document. ``index/`` is a Parquet table mapping each document to its file and frame. Each task
writes uniquely named files and Spark commits the index, so orphan files from failed or retried
tasks are never read. Executors access the files through PyArrow, on a shared disk, HDFS, S3 or GCS.
"""

import io
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    make_valid_utf8,
    sort_array,
    struct,
    xxhash64,
)

from sluicebox.llm.arrays import (
    DEFAULT_SLICE_SIZE,
    lengths_to_offsets,
    lists_from,
    iter_slices,
)
from sluicebox.llm.seekable import FrameReader, FrameWriter
from sluicebox.llm.tokenizer import TextEncoder
from sluicebox.llm.workers import ARROW_BATCH_BYTES_CONF, prepare_workers
from sluicebox.operators.joins import lookup_join
from sluicebox.session import overriding
from sluicebox.sources.files import Location, escape_glob

_BUFFER_BYTES = 1 << 16
_TEXT_BATCH_BYTES = 4 << 20
# Counting at least this many tokens per document caps the frames per file for very short documents.
_MIN_COUNTED_TOKENS = 128


class _EncodedBatch(NamedTuple):
    """Consecutive tokenized documents that belong to the same output file."""

    file_number: int
    doc_ids: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    id_column: str = "doc_id",
    text: str = "text",
    tokens_per_file: int = 1 << 27,
) -> None:
    """Tokenize each text, append ``end_id``, and write a new dataset sorted by document id.

    Token ids use two bytes if the vocabulary fits, otherwise four. NULL or empty text encodes to
    just ``end_id``, and long texts are never split across frames. NULL document ids sort first.
    Rows with duplicate ids are all written, ordered by text hash. An existing dataset is not
    overwritten. Other columns are ignored regardless of name. Empty input produces a dataset with
    no token files.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    root = Location(spark, folder).qualified()
    (root / "tokens").make_folder()
    tokens_dir = (root / "tokens").path
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    id_type = np.dtype(
        "<u2" if max(encoder.vocabulary_size - 1, end_id) < 2**16 else "<u4"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encode_batches(
            batches, broadcast_encoder.value, end_id, tokens_per_file
        )
        partition_id = TaskContext.get().partitionId()
        for file_number, file_batches in groupby(encoded, attrgetter("file_number")):
            file_name = f"{partition_id:07d}-{file_number:05d}-{uuid4().hex}.zst"
            yield from _write_file(tokens_dir, file_name, file_batches, id_type)

    text_df = docs.select(
        col(id_column).alias("doc_id"), make_valid_utf8(text).alias("text")
    )
    sort_keys = ["doc_id", xxhash64("text")]
    index_schema = f"doc_id {text_df.dtypes[0][1]}, file string, frame long, n_tokens long, id_bytes long"
    sorted_df = text_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with overriding(spark, {ARROW_BATCH_BYTES_CONF: str(_TEXT_BATCH_BYTES)}):
        sorted_df.mapInArrow(write_partition, index_schema).write.parquet(
            (root / "index").path
        )


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids``, optionally filtered by document id.

    ``doc_ids`` is a single-column DataFrame; only matching frames are decompressed, and unknown ids
    are ignored. ``start`` is the document's token offset in the full dataset. ``ids`` is an array,
    or little-endian uint32 bytes if ``packed`` is set. A corrupt frame fails the job.
    """
    prepare_workers(spark)
    root = Location(spark, folder).qualified()
    tokens_dir = (root / "tokens").path
    index_df = spark.read.parquet(escape_glob((root / "index").path))
    files_df = index_df.groupBy("file", "id_bytes").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    # This unpartitioned window only processes one row per file.
    token_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    if doc_ids is not None:
        index_df = lookup_join(
            index_df, doc_ids.toDF("doc_id").distinct(), ["doc_id"], "left_semi"
        )
    requests_df = (
        index_df.groupBy("file")
        .agg(sort_array(collect_list(struct("frame", "doc_id"))).alias("frames"))
        .join(files_df.select("file", "id_bytes", token_offset.alias("start")), "file")
        # Requests are small but expensive to process, so Spark must not coalesce these partitions.
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request, frames in zip(
                batch.drop_columns("frames").to_pylist(), batch["frames"]
            ):
                yield from _read_file(tokens_dir, frames.values, packed, **request)

    ids_type = "binary" if packed else "array<int>"
    schema = (
        f"doc_id {index_df.dtypes[0][1]}, start long, n_tokens long, ids {ids_type}"
    )
    return requests_df.mapInArrow(read_partition, schema)


def _encode_batches(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    tokens_per_file: int,
) -> Iterator[_EncodedBatch]:
    token_count = 0
    for batch in batches:
        for chunk in iter_slices(batch["text"], _TEXT_BATCH_BYTES):
            token_lists = encoder.encode(batch["text"][chunk])
            lengths = token_lists.value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(
                token_lists.flatten().to_numpy(), np.cumsum(lengths), end_id
            )
            yield _EncodedBatch(
                token_count // tokens_per_file, batch["doc_id"][chunk], ids, lengths + 1
            )
            token_count += max(len(ids), _MIN_COUNTED_TOKENS * len(lengths))


def _write_file(
    folder: str, file_name: str, batches: Iterable[_EncodedBatch], id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Write one token file, yielding the index rows for each batch as it is written."""
    fs, path = _resolve_file_system(folder)
    with fs.open_output_stream(f"{path}/{file_name}", None, _BUFFER_BYTES) as stream:
        writer = FrameWriter(stream)
        for batch in batches:
            documents = np.split(
                batch.ids.astype(id_type), np.cumsum(batch.lengths)[:-1]
            )
            frames = [writer.append(ids.tobytes()) for ids in documents]
            yield pa.record_batch(
                {
                    "doc_id": batch.doc_ids,
                    "file": pa.repeat(file_name, len(frames)),
                    "frame": frames,
                    "n_tokens": batch.lengths,
                    "id_bytes": pa.repeat(id_type.itemsize, len(frames)),
                }
            )
        writer.finish()


def _read_file(
    folder: str,
    frames: pa.StructArray,
    packed: bool,
    file: str,
    id_bytes: int,
    start: int,
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_file_system(folder)
    with io.BufferedReader(
        fs.open_input_file(f"{path}/{file}"), _BUFFER_BYTES
    ) as stream:
        reader = FrameReader(stream)
        frame_indices = frames.field("frame").to_numpy()
        lengths = np.diff(reader.content_bounds)[frame_indices] // id_bytes
        split_points = (
            np.flatnonzero(
                np.diff(4 * lengths_to_offsets(lengths)[:-1] // DEFAULT_SLICE_SIZE)
            )
            + 1
        )
        for chunk in np.split(np.arange(len(frame_indices)), split_points):
            content = b"".join(map(reader.read, frame_indices[chunk].tolist()))
            ids = np.frombuffer(content, f"<u{id_bytes}").astype("<i4")
            yield pa.record_batch(
                {
                    "doc_id": frames.field("doc_id").take(chunk),
                    "start": start
                    + reader.content_bounds[frame_indices[chunk]] // id_bytes,
                    "n_tokens": lengths[chunk],
                    "ids": (_pack_token_ids if packed else lists_from)(
                        ids, lengths_to_offsets(lengths[chunk])
                    ),
                }
            )


def _pack_token_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((ids.itemsize * bounds).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    # Hadoop does not percent-encode local paths, so they cannot be parsed as URIs.
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
