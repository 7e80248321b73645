"""Partition a key space into ranges of approximately equal size by sampling."""

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from sluicebox.llm.arrays import lengths_to_offsets
from sluicebox.llm.columns import constant_array, deterministic_uniform

SAMPLES_PER_RANGE = 16


class KeyRanges(NamedTuple):
    """Contiguous key ranges. Splitter i is the inclusive lower bound of range i + 1."""

    splitters: pa.Array
    rows: np.ndarray
    sizes: np.ndarray


def sample_ranges(df: DataFrame, n_ranges: int, sampling_col: str = "key") -> KeyRanges:
    """Compute about ``n_ranges`` ranges over rows with a unique ``key`` and a positive ``size``.

    Splitters are quantiles of a size-weighted sample. Range sizes are then computed over all rows,
    and oversized ranges are resampled and split until none exceeds twice the target size, excluding
    its largest row. Rows are sampled by the hash of ``sampling_col``.
    """
    splitters = df.select("key").limit(0).toArrow()["key"].combine_chunks()
    for attempt in itertools.count():
        ranged_df = with_range_id(df, "key", splitters, "range")
        row_counts, sizes, max_row_sizes = _compute_range_stats(
            ranged_df, len(splitters) + 1
        )
        target_size = sizes.sum() / n_ranges
        is_oversized = sizes - max_row_sizes > 2 * target_size
        if not is_oversized.any():
            break
        oversized_df = ranged_df.filter(
            constant_array(df.sparkSession, is_oversized)[col("range")]
        )
        new_splitters = _sample_quantile_keys(
            oversized_df, target_size, attempt, sampling_col
        )
        range_ids = np.concatenate(
            [np.arange(len(splitters)) + 1, new_splitters.field("range")]
        )
        sort_indices = np.argsort(range_ids, kind="stable")
        splitters = pa.concat_arrays([splitters, new_splitters.field("key")]).take(
            sort_indices
        )
    return KeyRanges(splitters, row_counts, sizes)


def with_range_id(
    df: DataFrame, key_col: str, splitters: pa.Array, output_col: str
) -> DataFrame:
    """Add each key's range id, using a binary search unrolled into column expressions."""
    splitter_array = constant_array(df.sparkSession, splitters)
    range_id = col(output_col)
    df = df.withColumn(output_col, lit(0))
    for power in reversed(range(len(splitters).bit_length())):
        in_upper_half = get(splitter_array, range_id + (2**power - 1)) <= col(key_col)
        df = df.withColumn(
            output_col, range_id + when(in_upper_half, 2**power).otherwise(0)
        )
    # The explode blocks predicate pushdown on the range id. A filter pushed through the search
    # would double in size at every step, ending up with one copy of the array per splitter.
    return df.withColumn(output_col, explode(array(range_id)))


def _compute_range_stats(ranged_df: DataFrame, n_ranges: int) -> np.ndarray:
    """Return the row count, total size and maximum row size of each range."""
    stats_df = ranged_df.groupBy("range").agg(count("*"), F.sum("size"), F.max("size"))
    stats = np.zeros((n_ranges, 3), np.int64)
    for range_id, *values in stats_df.collect():
        stats[range_id] = values
    return stats.T


def _sample_quantile_keys(
    ranged_df: DataFrame, target_size: float, seed: int, sampling_col: str
) -> pa.StructArray:
    """Return sorted sample keys spaced about ``target_size`` apart, with their range ids."""
    stride = max(1, int(target_size / SAMPLES_PER_RANGE))
    # Weight each sampled row by the stride, or by its size if it is large enough to always be picked.
    entry = struct("key", "range", greatest("size", lit(stride)).alias("weight"))
    sampled_df = ranged_df.filter(
        deterministic_uniform(seed, sampling_col) * stride < col("size")
    )
    sample = sampled_df.agg(sort_array(collect_list(entry))).toArrow()[0][0].values
    quantile = lengths_to_offsets(sample.field("weight").to_numpy())[:-1] // target_size
    return sample.take(np.flatnonzero(np.diff(quantile, prepend=0)))
