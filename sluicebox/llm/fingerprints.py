"""SimHash document fingerprints and near-duplicate search using permuted block tables."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    flatten,
    sort_array,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from sluicebox.functions.columns import ColumnOrName
from sluicebox.llm.hamming import (
    FINGERPRINT_BITS,
    hamming_distance,
    bit_mask,
    close_in_buckets,
    compute_simhash,
)
from sluicebox.llm.workers import with_arrow_columns
from sluicebox.sources.scratch import materialize

FULL_WEIGHT_BYTES = 12


def with_fingerprint(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``. Texts that share many terms differ in few bits.

    Terms are lowercased words, weighted by log term frequency times byte length, with the length
    capped at `FULL_WEIGHT_BYTES`. Length is a proxy for rarity, which keeps fingerprints
    independent of the corpus. Tied bits are 0, and NULL or blank text has fingerprint 0.
    Long texts are not truncated. Duplicate rows get identical fingerprints, and empty input
    produces empty output. An existing ``fingerprint`` column is overwritten; all other columns
    are preserved.
    """
    return with_arrow_columns(docs, _compute_fingerprints, text, "fingerprint long")


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def find_near_fingerprints(
    docs: DataFrame, radius: int = 3, num_blocks: int = 6
) -> DataFrame:
    """Return each distinct ``fingerprint`` with neighbors within ``radius`` bits, listed in ``near``.

    Fingerprints are split into ``num_blocks`` blocks, and neighbors differ in at most ``radius`` of
    them. One table is built for each choice of the remaining blocks as a prefix, so every pair of
    neighbors shares a prefix in some table and there are no false negatives. The defaults give 20
    tables with roughly 32-bit prefixes, keeping collisions rare up to tens of billions of documents.

    Fingerprints are deduplicated, so the size of a Hamming ball bounds each list. NULLs are ignored.
    """
    if not 0 <= radius < num_blocks <= FINGERPRINT_BITS:
        raise ValueError(f"need 0 <= radius < blocks <= {FINGERPRINT_BITS}")
    distinct_df = materialize(docs.select("fingerprint").dropna().distinct())
    prefix_masks = [
        bit_mask(
            bit
            for bit in range(FINGERPRINT_BITS)
            if bit * num_blocks // FINGERPRINT_BITS in prefix_blocks
        )
        for prefix_blocks in combinations(range(num_blocks), num_blocks - radius)
    ]
    tables_df = distinct_df.select(
        "fingerprint", explode(array(*prefix_masks)).alias("leading")
    )
    prefix_hash = xxhash64("leading", col("fingerprint").bitwiseAND(col("leading")))
    matches_df = close_in_buckets(
        tables_df.select(prefix_hash.alias("bucket"), "fingerprint"), radius
    )
    neighbors = sort_array(array_distinct(flatten(collect_list("near"))))
    return matches_df.groupBy("fingerprint").agg(neighbors.alias("near"))


def _compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
    lowercased = pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary()).to_pylist()
    return [pa.array(map(_compute_fingerprint, lowercased), pa.int64())]


def _compute_fingerprint(text: bytes) -> int:
    term_counts = Counter(text.split())
    hashes = np.fromiter(
        map(xxh3_64_intdigest, term_counts), np.uint64, len(term_counts)
    )
    lengths = np.fromiter(map(len, term_counts), np.float64, len(term_counts))
    # Integer-valued weights sum exactly, so tie-breaking is deterministic across machines.
    _, log_counts = np.frexp(
        np.fromiter(term_counts.values(), np.float64, len(term_counts))
    )
    return compute_simhash(hashes, log_counts * np.minimum(lengths, FULL_WEIGHT_BYTES))
