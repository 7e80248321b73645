"""Near-duplicate detection using SimHash over word shingles and deletion-variant signatures."""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from sluicebox.functions.columns import unique_column_names
from sluicebox.llm.hamming import (
    FINGERPRINT_BITS,
    bit_mask,
    close_in_buckets,
    compute_simhash,
)
from sluicebox.llm.workers import with_arrow_columns
from sluicebox.operators.graphs import connected_components, least_connected
from sluicebox.operators.joins import counted_broadcasts, lookup_join
from sluicebox.sources.code import distribute_package
from sluicebox.sources.scratch import materialize

HASH_SEED = 42


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and near-duplicate ``component_id`` of each input row.

    Two documents match if their fingerprints are within Hamming distance ``max_distance``. Each
    group is a connected component of the matches, labelled with its minimum id. Rows with a NULL id
    are grouped too, but the label is NULL only if the group has no other id.

    NULL and blank texts have fingerprint 0 and are matched normally. A text shorter than a shingle
    is treated as one shingle. Long texts are not truncated, and tied SimHash bits are 0. Duplicate
    rows are preserved. Other columns are ignored regardless of name, and empty input returns an
    empty result.
    """
    projected = docs.select(col(id_column).alias("id"), col(text).alias("text"))
    fingerprints = materialize(
        with_shingle_fingerprint(projected, shingle_words).drop("text")
    )
    return _with_group_min(fingerprints, "id", max_distance).select(
        col("id").alias(id_column), "fingerprint", col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate each of the `near_duplicate_groups` to one row, keeping the minimum id.

    NULL ids sort last. Ties on id are broken by text hash, and among rows with the same id and
    text, an arbitrary one is kept. All columns are preserved regardless of name, and empty input
    returns an empty result.
    """
    (key_column,) = unique_column_names(docs.columns, "row")
    row_key = struct(
        isnull(id_column).alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(text).alias("text_hash"),
    )
    projected = docs.select(row_key.alias(key_column), col(text).alias("text"))
    fingerprints = materialize(
        with_shingle_fingerprint(projected, shingle_words).drop("text")
    )
    key_counts = (
        _with_group_min(fingerprints, key_column, max_distance)
        .groupBy(key_column, (col(key_column) == col("least")).alias("stays"))
        .count()
    )
    # Most rows are unaffected. Listing only duplicate keys keeps the join with the texts small.
    duplicate_keys = materialize(key_counts.filter(~col("stays") | (col("count") > 1)))
    keyed_docs = docs.withColumn(key_column, row_key)
    result = lookup_join(
        keyed_docs, duplicate_keys.select(key_column), [key_column], "left_anti"
    )
    tied_keys = duplicate_keys.filter("stays").select(key_column)
    if not tied_keys.isEmpty():
        deduplicated = lookup_join(
            keyed_docs, tied_keys, [key_column], "left_semi"
        ).dropDuplicates([key_column])
        result = result.union(deduplicated)
    return result.drop(key_column)


def with_shingle_fingerprint(
    docs: DataFrame, shingle_words: int, text: str = "text"
) -> DataFrame:
    """Add a SimHash ``fingerprint``: the bits set in over half of the shingles' XXH64 hashes."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return with_arrow_columns(
        docs, partial(_compute_fingerprints, shingle_words), text, "fingerprint long"
    )


def find_fingerprint_components(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Map each matched ``fingerprint`` to ``root``, the minimum in its connected component."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    distribute_package(distinct.sparkSession)
    neighbours = close_in_buckets(
        _build_candidate_buckets(distinct, max_distance), max_distance
    )
    edges = neighbours.mapInArrow(_reduce_to_spanning_edges, "node long, root long")
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


@counted_broadcasts()
def _with_group_min(stored: DataFrame, name: str, max_distance: int) -> DataFrame:
    """Add ``least``, the minimum of column ``name`` in each fingerprinted row's group."""
    by_fingerprint = stored.groupBy("fingerprint")
    fingerprint_stats = materialize(
        by_fingerprint.agg(F.min(name).alias("least"), count("*").alias("copies"))
    )
    roots = find_fingerprint_components(
        fingerprint_stats.select("fingerprint"), max_distance
    )
    # Most documents are in singleton groups, so they need no entry in these lookup tables.
    duplicates = materialize(
        fingerprint_stats.join(roots.hint("merge"), "fingerprint", "left")
        .filter(isnotnull("root") | (col("copies") > 1))
        .select("fingerprint", coalesce("root", "fingerprint").alias("root"), "least")
    )
    min_by_root = duplicates.groupBy("root").agg(F.min("least").alias("least"))
    min_by_fingerprint = lookup_join(
        duplicates.drop("least"), min_by_root, ["root"], "inner"
    ).drop("root")
    joined = lookup_join(stored, min_by_fingerprint, ["fingerprint"])
    return joined.withColumn("least", coalesce("least", name))


@counted_broadcasts()
def _build_candidate_buckets(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Bucket fingerprints so that every pair within ``max_distance`` shares a bucket.

    When such a pair is split into ``max_distance // 2 + 1`` segments, some segment differs by at
    most one bit. Equal segments are bucketed by value. Segments one bit apart share a variant with
    a wildcard at that position. Only distinct segments are indexed, so each variant has at most two
    rows, one for each value of the wildcard bit.
    """
    n_segments = max_distance // 2 + 1
    masks = [
        bit_mask(
            b
            for b in range(FINGERPRINT_BITS)
            if b * n_segments // FINGERPRINT_BITS == n
        )
        for n in range(n_segments)
    ]
    segments = distinct.select(
        "fingerprint", explode(array(*masks)).alias("mask")
    ).withColumn("value", col("fingerprint").bitwiseAND(col("mask")))
    segment_counts = materialize(segments.groupBy("mask", "value").count())
    wildcard = col("wildcard")
    variants = (
        segment_counts.withColumn(
            "wildcard",
            explode(array(*(bit_mask([b]) for b in range(FINGERPRINT_BITS)))),
        )
        .filter(wildcard.bitwiseAND(col("mask")) != 0)
        .withColumn("variant", col("value").bitwiseOR(wildcard))
    )
    join_keys = ["mask", "wildcard", "variant"]
    with_zero = variants.filter(col("value") != col("variant")).select(join_keys)
    with_one = variants.filter(col("value") == col("variant")).select(join_keys)
    both_values = array("variant", col("variant").bitwiseXOR(wildcard))
    # Force a sort-merge join: Spark sizes exploded rows like their source and would broadcast them.
    one_bit_buckets = with_zero.join(with_one.hint("merge"), join_keys).select(
        "mask",
        explode(both_values).alias("value"),
        xxhash64(*join_keys).alias("bucket"),
    )
    exact_buckets = segment_counts.filter(col("count") > 1).select(
        "mask", "value", xxhash64("mask", "value").alias("bucket")
    )
    members = lookup_join(
        segments, exact_buckets.unionByName(one_bit_buckets), ["mask", "value"], "inner"
    )
    return materialize(members.select("bucket", "fingerprint"))


def _reduce_to_spanning_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of adjacency lists to node-to-root edges, preserving connectivity."""
    for batch in batches:
        sources = batch["fingerprint"].take(pc.list_parent_indices(batch["near"]))
        endpoints = np.concatenate([sources, batch["near"].flatten()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[least_connected(*node_indices.reshape(2, -1), len(nodes))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[pa.Array]:
    lowercased = pc.ascii_lower(texts.fill_null("")).cast(pa.large_binary()).to_pylist()
    return [
        pa.array(
            (_compute_fingerprint(text.split(), shingle_words) for text in lowercased),
            pa.int64(),
        )
    ]


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    return compute_simhash(hashes, np.ones(len(hashes)))
