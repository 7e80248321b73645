"""Resample sources to target mixture weights using entropy balancing.

Document sampling rates meet each source's token target while minimizing the relative entropy to
sampling every document once. Rates have the form ``exp(multiplier * size)``, capped at the maximum
number of copies, with one multiplier per source that minimizes the problem's convex dual.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    make_valid_utf8,
    sequence,
    struct,
    when,
)

from sluicebox.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    unique_column_names,
)
from sluicebox.llm.columns import constant_array, deterministic_uniform
from sluicebox.sources.scratch import materialize

#: Per-source statistics are held on the driver and broadcast, so the number of sources is capped.
MAX_SOURCES = 100_000

_MAX_NEWTON_STEPS = 60
# Rounding corrects the residual error against each target, so a tighter tolerance is unnecessary.
_DUAL_TOLERANCE = 1e-4
_BIN_RESOLUTIONS = (2.0**8, 2.0**22, 2.0**36, 2.0**50)


def list_sources(docs: DataFrame, source: str = "source") -> list[str | None]:
    """Return the distinct source names, sorted by code point with NULL last."""
    rows = docs.select(_source_name(source)).distinct().limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
    return sorted((name for (name,) in rows), key=lambda name: (name is None, name))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    size: ColumnOrName,
    scale: float = 1.0,
    max_copies: int = 2,
    length_power: float = 1.0,
    source: str = "source",
    id_column: str = "doc_id",
    seed: int = 0,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` columns to each document.

    `allocate_capped_targets` divides ``scale`` times the total token count among the sources. Rates
    are exponentially tilted by ``size ** length_power``: at 1, long documents are the first to be
    upsampled or dropped, and at 0 the rate is uniform within a source. Rates are randomly rounded to
    copy counts so that each source is within half a document of its target. If the relative error
    exceeds ``tolerance``, shorter documents are re-rounded to reduce it as far as possible. Sampling
    is deterministic given the id and seed. Only sizes are materialized and shuffled, never text.

    NULL is treated as a regular source, and a source with no weight gets no tokens. A NULL or
    negative size is treated as 0 and yields no copies. Rows with the same source, size and id,
    including NULL ids, are rounded together as one document. Empty input produces empty output,
    and only columns with the output names are overwritten.
    """
    spark = docs.sparkSession
    names = list_sources(docs, source)
    index_col, name = unique_column_names(docs.columns, "number", "name")
    source_indices = np.arange(len(names), dtype=np.int32)
    source_lookup = pa.table(
        {name: pa.array(names, pa.string()), index_col: source_indices}
    )
    sized_df = (
        docs.join(
            broadcast(spark.createDataFrame(source_lookup)),
            _source_name(source).eqNullSafe(col(name)),
        )
        .drop(name)
        .withColumn("size", greatest(as_column(size).cast("long"), lit(0)))
    )
    draw = deterministic_uniform(seed, id_column)
    sampling_df = materialize(
        sized_df.select(col(index_col).alias("source"), "size", draw.alias("draw"))
    )
    size_counts_df = materialize(sampling_df.groupBy("source", "size").count())
    (sizes,) = _sum_by_source(size_counts_df, len(names), col("size") * col("count"))
    source_weights = np.array([weights.get(name, 0) for name in names], np.float64)
    targets = allocate_capped_targets(
        sizes, source_weights, scale * sizes.sum(), max_copies
    )
    rate_model = _SamplingRateModel(max_copies, length_power)
    multipliers = constant_array(
        spark, _solve_dual(size_counts_df, sizes, targets, rate_model)
    )
    rates_df = sampling_df.withColumn(
        "rate", rate_model.rate(multipliers[col("source")])
    )
    source_idx = col(index_col)
    copies = _round_to_copies(
        spark, _find_rounding_thresholds(rates_df, targets, tolerance), source_idx, draw
    )
    new_columns = {
        "source_size": constant_array(spark, sizes.astype(np.int64))[source_idx],
        "target": constant_array(spark, targets)[source_idx],
        "rate": rate_model.rate(multipliers[source_idx]),
    }
    return (
        sized_df.withColumns(new_columns).withColumn("copies", copies).drop(index_col)
    )


def explode_copies(mix_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return mix_df.withColumn("copy", explode(copy_indices))


def allocate_capped_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, max_copies: float
) -> np.ndarray:
    """Allocate ``total`` by weight, capping at ``max_copies * sizes`` and redistributing the excess."""
    if (weights < 0).any() or total < 0 or max_copies < 1:
        raise ValueError(
            "weights and scale must not be negative, and max_copies at least 1"
        )
    caps = max_copies * sizes.astype(np.float64)
    is_capped = np.zeros(len(sizes), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum() or 1.0
        targets = np.where(
            is_capped, caps, (total - caps[is_capped].sum()) * weights / uncapped_weight
        )
        if not (targets > caps).any():
            return targets
        is_capped |= targets > caps


def _source_name(source: str) -> Column:
    return make_valid_utf8(col(source).cast("string"))


@dataclass(frozen=True)
class _SamplingRateModel:
    """Computes a document's sampling rate from its ``size`` and its source's multiplier."""

    max_copies: int
    length_power: float

    def covariate(self) -> Column:
        return F.pow("size", self.length_power)

    def rate(self, multiplier: Column) -> Column:
        capped = least(exp(multiplier * self.covariate()), lit(float(self.max_copies)))
        return when(col("size") > 0, capped).otherwise(0.0)


def _solve_dual(
    size_counts_df: DataFrame,
    sizes: np.ndarray,
    targets: np.ndarray,
    rate_model: _SamplingRateModel,
) -> np.ndarray:
    """Solve the dual by Newton's method, with one aggregation per step for gradient and Hessian.

    Each document belongs to one source, so the Hessian is diagonal. Falls back to bisection when a
    Newton step would leave the interval that brackets the solution.
    """
    is_zero_target = targets <= 0
    is_capped = targets >= rate_model.max_copies * sizes
    multipliers = np.select([is_zero_target, is_capped], [-np.inf, np.inf], 0.0)
    with np.errstate(divide="ignore", invalid="ignore"):
        low = np.minimum(np.log(targets / sizes), 0) - 1
        high = np.full(len(sizes), np.log(rate_model.max_copies))
        for _ in range(_MAX_NEWTON_STEPS):
            rate = rate_model.rate(
                constant_array(size_counts_df.sparkSession, multipliers)[col("source")]
            )
            tokens = col("count") * col("size") * col("rate")
            derivative = when(
                col("rate") < rate_model.max_copies, tokens * rate_model.covariate()
            )
            expected, hessian = _sum_by_source(
                size_counts_df.withColumn("rate", rate), len(sizes), tokens, derivative
            )
            gradient = expected - targets
            is_unconverged = np.isfinite(multipliers) & (
                np.abs(gradient) > _DUAL_TOLERANCE * targets
            )
            if not is_unconverged.any():
                break
            low, high = np.where(gradient < 0, [multipliers, high], [low, multipliers])
            newton = multipliers - gradient / hessian
            next_multipliers = np.where(
                (low < newton) & (newton < high), newton, (low + high) / 2
            )
            multipliers = np.where(is_unconverged, next_multipliers, multipliers)
    return multipliers


def _pareto_priority(draw: Column) -> Column:
    """Return the Pareto sampling priority, where P(priority < 0) is the rate's fractional part, if any."""
    fraction = col("rate") - floor("rate")
    return log(draw) - log1p(-draw) - log(fraction) + log1p(-fraction)


class _RoundingThreshold(NamedTuple):
    """Per-source maximum ``priority`` for rounding up documents of size at most ``largest``."""

    largest: np.ndarray
    priority: np.ndarray


def _round_to_copies(
    spark: SparkSession,
    thresholds: Sequence[_RoundingThreshold],
    source_idx: Column,
    draw: Column,
) -> Column:
    """Round ``rate`` to a copy count using the last threshold that applies to the row's ``size``."""
    cutoff = lit(None)
    for threshold in thresholds:
        max_size, priority = (
            constant_array(spark, values)[source_idx] for values in threshold
        )
        cutoff = when(col("size") <= max_size, priority).otherwise(cutoff)
    return floor("rate") + when(_pareto_priority(draw) <= cutoff, 1).otherwise(0)


def _find_rounding_thresholds(
    rates_df: DataFrame, targets: np.ndarray, tolerance: float
) -> list[_RoundingThreshold]:
    """Find thresholds to round all documents, then re-round those no larger than their source's residual.

    Each additional threshold at least halves the residual, unless it exhausts those documents.
    """
    spark = rates_df.sparkSession
    source_idx = col("source")
    thresholds = []
    max_sizes = np.full(len(targets), np.inf)
    partly_rounded_df = rates_df
    while True:
        priority, residuals = _find_closest_threshold(partly_rounded_df, targets)
        thresholds.append(_RoundingThreshold(max_sizes, priority))
        needs_refinement = (residuals >= np.maximum(tolerance * targets, 1)) & (
            2 * residuals <= max_sizes
        )
        if not needs_refinement.any():
            return thresholds
        max_sizes = np.where(needs_refinement, residuals, 0)
        is_final = col("size") > constant_array(spark, max_sizes)[source_idx]
        final_copies = when(
            is_final, _round_to_copies(spark, thresholds, source_idx, col("draw"))
        )
        partly_rounded_df = rates_df.withColumn("rate", coalesce(final_copies, "rate"))


def _find_closest_threshold(
    rates_df: DataFrame, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the priority threshold that brings each source closest to its target, and the residual.

    Each pass sums sizes in narrow priority bins and refines the bin in which the target is
    reached, which avoids sorting a source's documents.
    """
    spark = rates_df.sparkSession
    source_idx = col("source")
    (floor_tokens,) = _sum_by_source(
        rates_df, len(targets), floor("rate") * col("size")
    )
    remaining = np.maximum(targets - floor_tokens, 0)
    boundary_tokens = np.zeros(len(targets))
    low = np.full(len(targets), -np.inf)
    high = np.full(len(targets), np.inf)
    priorities_df = rates_df.select(
        "source", "size", _pareto_priority(col("draw")).alias("priority")
    )
    bin_aggs = {
        "low": F.min("priority"),
        "high": F.max("priority"),
        "size": F.sum("size"),
    }
    preceding_tokens = F.sum("size").over(
        Window.partitionBy("source").orderBy("low")
    ) - col("size")
    for resolution in _BIN_RESOLUTIONS:
        states = pa.StructArray.from_arrays(
            [low, high, remaining], ["low", "high", "owed"]
        )
        state = constant_array(spark, states)[source_idx]
        boundary_bins_df = (
            priorities_df.filter(col("priority").between(state["low"], state["high"]))
            .groupBy("source", floor(col("priority") * resolution))
            .agg(*alias_columns(bin_aggs))
            .withColumn("before", preceding_tokens)
            .filter(col("before") <= state["owed"])
            .groupBy("source")
            .agg(F.max(struct("low", "high", "size", "before")))
        )
        for i, boundary in boundary_bins_df.collect():
            low[i], high[i], boundary_tokens[i] = (
                boundary.low,
                boundary.high,
                boundary.size,
            )
            remaining[i] -= boundary.before
        if ((low == high) | (boundary_tokens == 0)).all():
            break
    include_boundary = 2 * remaining >= boundary_tokens
    residuals = np.abs(remaining - include_boundary * boundary_tokens) + np.maximum(
        floor_tokens - targets, 0
    )
    return np.where(include_boundary, high, np.nextafter(low, -np.inf)), residuals


def _sum_by_source(
    df: DataFrame, num_sources: int, *exprs: Column
) -> Sequence[np.ndarray]:
    """Sum each expression by source index, returning one array per expression."""
    sums = np.zeros((num_sources, len(exprs)))
    for source_idx, *totals in df.groupBy("source").agg(*map(F.sum, exprs)).collect():
        sums[source_idx] = [total or 0 for total in totals]
    return sums.T
