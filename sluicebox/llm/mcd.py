"""Minimum covariance determinant (MCD) estimation for many groups of points at once, in Spark SQL.

A point is an array of coordinates, scaled so that a spread of 1 is ordinary variation. Every
covariance matrix is regularized by adding the identity. This keeps it invertible when most points
are identical, and prevents negligible differences from inflating distances.
"""

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    median,
    posexplode,
    rint,
    struct,
)

from sluicebox.operators.joins import lookup_join
from sluicebox.sources.scratch import materialize

# Heavy contamination inflates the raw covariance, and one reweighting only partly corrects it.
_INLIER_SHARE, _REWEIGHTINGS = 0.975, 2
_BINS_PER_LOG_DISTANCE = 64
_LOG_DETERMINANT_TOLERANCE = 0.01
# A median stores a count per distinct value. It is only an initial estimate, so quantize its input.
_MEDIAN_GRID_STEPS = 16


def fit_mcd(
    points_df: DataFrame, dimensions: int, support: float, max_steps: int = 20
) -> DataFrame:
    """Fit an MCD ``model`` for each ``pool`` from all of its ``point`` values.

    Concentration steps (C-steps) start from both the classical estimate and the medians. Each step
    refits on the ``support`` fraction of points closest to the previous fit, until the determinants
    converge. The fit with the lower determinant is selected and then reweighted by refitting on
    all of its inliers.
    """
    builder = _MatrixSqlBuilder(dimensions)
    fits_df = materialize(_initial_estimates(points_df, builder))
    for _ in range(max_steps):
        fits_df = materialize(_concentration_step(points_df, fits_df, builder, support))
        improvement = col("previous") - col("log_determinant")
        if fits_df.filter(
            isnull(improvement) | (improvement > _LOG_DETERMINANT_TOLERANCE)
        ).isEmpty():
            break
    best_model = F.min(struct("log_determinant", "start", "model"))["model"].alias(
        "model"
    )
    models_df = fits_df.groupBy("pool").agg(best_model)
    is_inlier = squared_mahalanobis_distance(dimensions) <= chi_square_quantile(
        _INLIER_SHARE, dimensions
    )
    for _ in range(_REWEIGHTINGS):
        inliers_df = lookup_join(points_df, models_df, ["pool"], "inner").filter(
            is_inlier
        )
        sums_df = inliers_df.groupBy("pool").agg(*builder.sums())
        models_df = materialize(
            builder.estimate(sums_df, _INLIER_SHARE).select("pool", "model")
        )
    return models_df


def squared_mahalanobis_distance(
    dimensions: int, point: str = "point", model: str = "model"
) -> Column:
    """Return the squared Mahalanobis distance of a point from a model's centre."""
    offsets = [f"({point}[{i}] - {model}.centre[{i}])" for i in range(dimensions)]
    terms = (
        f"{1 if i == j else 2} * {model}.inverse[{cell}] * {offsets[i]} * {offsets[j]}"
        for cell, (i, j) in enumerate(_MatrixSqlBuilder(dimensions).cells)
    )
    return greatest(expr(" + ".join(terms)), lit(0.0))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile for ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 200.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(x: float, dof: int) -> float:
    half_x = x / 2
    powers = (dof / 2 + term for term in range(1000))
    return sum(
        math.exp(power * math.log(half_x) - half_x - math.lgamma(power + 1))
        for power in powers
    )


class _MatrixSqlBuilder:
    """SQL builder for symmetric matrices, stored as one column per upper-triangular cell."""

    def __init__(self, dimensions: int):
        self.axes = range(dimensions)
        self.cells = list(combinations_with_replacement(self.axes, 2))
        self.moments = {
            "n": "1D",
            **{f"sum_{i}": f"point[{i}]" for i in self.axes},
            **{f"sum_{i}_{j}": f"point[{i}] * point[{j}]" for i, j in self.cells},
        }

    def sums(self) -> list[Column]:
        """Return the aggregate expressions needed to compute the mean and covariance."""
        return [expr(f"sum({term}) AS {name}") for name, term in self.moments.items()]

    def estimate(self, sums_df: DataFrame, coverage: float) -> DataFrame:
        """Estimate a whole pool's model from moment sums over its central ``coverage`` fraction."""
        consistency_factor = 1.0
        if coverage < 1:
            cutoff = chi_square_quantile(coverage, len(self.axes))
            consistency_factor = coverage / _chi_square_cdf(cutoff, len(self.axes) + 2)
        passthrough_cols = [
            name for name in sums_df.columns if name not in self.moments
        ]
        matrix_df = sums_df.selectExpr(
            *passthrough_cols,
            f"array({', '.join(f'sum_{i} / n' for i in self.axes)}) AS centre",
            "0D AS log_determinant",
            *(
                f"{consistency_factor}D * (sum_{i}_{j} - sum_{i} * sum_{j} / n) / n + {int(i == j)}"
                f" AS {_cell_name(i, j)}"
                for i, j in self.cells
            ),
        )
        for pivot in self.axes:
            log_det_expr = (
                f"log_determinant + ln({_cell_name(pivot, pivot)}) AS log_determinant"
            )
            sweep_exprs = (
                f"{_sweep_cell_sql(i, j, pivot)} AS {_cell_name(i, j)}"
                for i, j in self.cells
            )
            matrix_df = matrix_df.selectExpr(
                *passthrough_cols, "centre", log_det_expr, *sweep_exprs
            )
        inverse_sql = ", ".join(f"-{_cell_name(i, j)}" for i, j in self.cells)
        model_expr = f"struct(centre, array({inverse_sql}) AS inverse) AS model"
        return matrix_df.selectExpr(*passthrough_cols, "log_determinant", model_expr)


def _cell_name(i: int, j: int) -> str:
    return f"cell_{min(i, j)}_{max(i, j)}"


def _sweep_cell_sql(i: int, j: int, pivot: int) -> str:
    """Return the sweep operator's SQL for one cell. Sweeping all pivots gives the negated inverse."""
    if i == j == pivot:
        return f"-1 / {_cell_name(pivot, pivot)}"
    if pivot in (i, j):
        return f"{_cell_name(i, j)} / {_cell_name(pivot, pivot)}"
    return f"{_cell_name(i, j)} - {_cell_name(i, pivot)} * {_cell_name(pivot, j)} / {_cell_name(pivot, pivot)}"


def _initial_estimates(points_df: DataFrame, builder: _MatrixSqlBuilder) -> DataFrame:
    quantized = (rint(col("point")[i] * _MEDIAN_GRID_STEPS) for i in builder.axes)
    medians = array(*(median(coord) / _MEDIAN_GRID_STEPS for coord in quantized)).alias(
        "medians"
    )
    classical_df = builder.estimate(
        points_df.groupBy("pool").agg(medians, *builder.sums()), coverage=1
    )
    identity = lit([float(i == j) for i, j in builder.cells])
    median_model = struct(col("medians").alias("centre"), identity.alias("inverse"))
    return classical_df.select(
        "pool",
        posexplode(array("model", median_model)).alias("start", "model"),
        lit(None).cast("double").alias("log_determinant"),
    )


def _concentration_step(
    points_df: DataFrame, fits_df: DataFrame, builder: _MatrixSqlBuilder, support: float
) -> DataFrame:
    """Refit on the closest points without sorting them.

    Moments are pre-aggregated into narrow distance bins, reducing each pool to a few hundred rows
    before the shuffle. The boundary bin is weighted proportionally, including any tied points.
    """
    fit_keys = ["pool", "start", "previous"]
    distance_bin = floor(
        log(squared_mahalanobis_distance(len(builder.axes)) + 0.01)
        * _BINS_PER_LOG_DISTANCE
    )
    models_df = fits_df.select(
        "pool", "start", "model", col("log_determinant").alias("previous")
    )
    bins_df = (
        lookup_join(points_df, models_df, ["pool"], "inner")
        .groupBy(*fit_keys, distance_bin.alias("band"))
        .agg(*builder.sums())
    )
    fit_window = Window.partitionBy(*fit_keys)
    preceding_count = F.sum("n").over(fit_window.orderBy("band")) - col("n")
    bin_weight = least(
        (support * F.sum("n").over(fit_window) - preceding_count) / col("n"), lit(1.0)
    )
    support_groups = (
        bins_df.withColumn("share", bin_weight)
        .filter(col("share") > 0)
        .groupBy(*fit_keys)
    )
    sums_df = support_groups.agg(
        *(expr(f"sum(share * {name}) AS {name}") for name in builder.moments)
    )
    return builder.estimate(sums_df, support)
