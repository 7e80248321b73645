"""Hamming distance search over 64-bit fingerprints within candidate buckets of any size."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    lpad,
    size,
    xxhash64,
)

from sluicebox.functions.columns import ColumnOrName, as_column
from sluicebox.operators.joins import counted_broadcasts, lookup_join
from sluicebox.sources.scratch import materialize

FINGERPRINT_BITS = 64
MAX_BUCKET_SIZE = 1024
_HASH_BATCH_SIZE = 1 << 15


def compute_simhash(hashes: np.ndarray, weights: np.ndarray) -> int:
    """Compute a signed SimHash, setting each bit that a strict weighted majority of hashes has set."""
    bit_weights = np.zeros(FINGERPRINT_BITS)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        batch = slice(start, start + _HASH_BATCH_SIZE)
        bits = np.unpackbits(hashes[batch].view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
        bit_weights += weights[batch] @ bits.astype(np.float64)
    return int(np.packbits(2 * bit_weights > weights.sum()).view(np.int64)[0])


def bit_mask(bits) -> Column:
    """Return a long literal with the given bits set."""
    unsigned = sum(1 << bit for bit in bits)
    return lit(
        unsigned - (unsigned >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
    ).cast("long")


def hamming_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return bit_count(as_column(left).bitwiseXOR(as_column(right)))


def as_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


@counted_broadcasts()
def close_in_buckets(
    members: DataFrame, radius: int, limit: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return each ``fingerprint`` with its neighbors in the same ``bucket``, listed in ``near``.

    A fingerprint may appear in several rows, and is omitted if it has no neighbors. Only buckets of
    up to ``limit`` members are compared pairwise. Larger buckets are split repeatedly so that every
    pair within ``radius`` bits still shares at least one sub-bucket.
    """
    # Above this size, a bucket has enough varying bits for each split to fix at least one.
    limit = max(limit, 2**radius)
    result_df = None
    while True:
        candidates_df = materialize(_find_candidate_buckets(members))
        small_buckets_df = candidates_df.filter(col("size") <= limit).select("bucket")
        matches_df = _compare_within_buckets(
            lookup_join(members, small_buckets_df, ["bucket"], "left_semi"), radius
        )
        result_df = (
            matches_df if result_df is None else result_df.unionByName(matches_df)
        )
        oversized_df = candidates_df.filter(col("size") > limit)
        if oversized_df.isEmpty():
            return result_df
        members = materialize(_split_oversized_buckets(members, oversized_df, radius))


def _find_candidate_buckets(members: DataFrame) -> DataFrame:
    """Return the ``size`` and ``varying`` bits of buckets with multiple distinct fingerprints."""
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    buckets_df = members.groupBy("bucket").agg(
        count("*").alias("size"), varying_bits.alias("varying")
    )
    return buckets_df.filter(col("varying") != 0)


def _compare_within_buckets(members: DataFrame, radius: int) -> DataFrame:
    buckets_df = members.groupBy("bucket").agg(collect_list("fingerprint").alias("all"))
    neighbors = F.filter(
        "all", lambda other: hamming_distance(other, "fingerprint").between(1, radius)
    )
    return (
        buckets_df.select(explode("all").alias("fingerprint"), "all")
        .select("fingerprint", neighbors.alias("near"))
        .filter(size("near") > 0)
    )


def _split_oversized_buckets(
    members: DataFrame, oversized_df: DataFrame, radius: int
) -> DataFrame:
    """Split buckets on ``radius + 1`` disjoint masks of varying bits. Neighbors match on at least one."""
    single_bits = array(*(bit_mask([bit]) for bit in range(FINGERPRINT_BITS)))
    varying_bits = F.filter(
        single_bits, lambda bit: bit.bitwiseAND(col("varying")) != 0
    )

    def build_mask(mask_idx: int) -> Column:
        mask_bits = F.filter(varying_bits, lambda _, i: i % (radius + 1) == mask_idx)
        return aggregate(mask_bits, bit_mask([]), lambda mask, bit: mask.bitwiseOR(bit))

    masks = array(*map(build_mask, range(radius + 1)))
    masks_df = oversized_df.select("bucket", explode(masks).alias("hand"))
    sub_bucket = xxhash64("bucket", "hand", col("fingerprint").bitwiseAND(col("hand")))
    return lookup_join(members, masks_df, ["bucket"], "inner").select(
        sub_bucket.alias("bucket"), "fingerprint"
    )
