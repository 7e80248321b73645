"""Quality filtering of documents that are statistical outliers for their language and source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    sqrt,
    when,
    xxhash64,
)

from sluicebox.functions.columns import unique_column_names
from sluicebox.llm.mcd import chi_square_quantile, fit_mcd, squared_mahalanobis_distance
from sluicebox.operators.joins import lookup_join
from sluicebox.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Maps each feature expression, transformed to be roughly symmetric, to its typical spread.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "ln(n_distinct_words) / ln(n_words)": 0.03,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.12,
    "sqrt(n_repeat_words / n_words)": 0.12,
}


def evaluate_quality(
    text_stats: DataFrame,
    groups: Sequence[str] = ("lang", "source"),
    min_group_size: int = 50,
    support: float = 0.6,
    false_positive_rate: float = 1e-8,
) -> DataFrame:
    """Add ``base_failed``, a robust ``distance`` and ``kept`` to rows from `with_text_statistics`.

    A text fails the base rules if it has fewer than 20 words (including NULL and empty texts) or if
    over 30% of its words are in repeated windows. Such rows get a NULL distance and are excluded
    from fitting. The rest are scored against their group's minimum covariance determinant (MCD)
    estimate, which is robust as long as the fraction of inliers is at least ``support``.

    Rows are kept up to the Mahalanobis distance that normally distributed data would exceed with
    probability ``false_positive_rate``. The default is low because good texts have heavier tails.
    Length is not a feature, so very long texts are scored like any other.

    A group smaller than ``min_group_size`` falls back to its parent group's estimate, dropping
    grouping columns from the right until it reaches the whole corpus. NULL is a regular group
    value. Duplicate rows are all counted and get the same result. The input is materialized once,
    so drop the text first if it is not needed. Empty input returns an empty result. Input columns
    are replaced only if they share a name with an output column.
    """
    point_column, pools_column, model_column = unique_column_names(
        text_stats.columns, "point", "pools", "model"
    )
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    )
    scaled_features = (
        expr(expression) / scale for expression, scale in FEATURES.items()
    )
    derived_columns = {
        "base_failed": base_failed,
        point_column: when(~base_failed, array(*scaled_features)),
    }
    featurized = materialize(text_stats.withColumns(derived_columns)).withColumn(
        pools_column, _pool_ids(groups)
    )
    points = featurized.filter(~col("base_failed")).select(
        col(pools_column).alias("pools"), col(point_column).alias("point")
    )
    selected_pools = materialize(_choose_pools(points, min_group_size))
    pooled_points = points.select(explode("pools").alias("pool"), "point")
    training_points = lookup_join(
        pooled_points, selected_pools.select("pool").distinct(), ["pool"], "left_semi"
    )
    models = fit_mcd(materialize(training_points), len(FEATURES), support)
    models_by_group = lookup_join(selected_pools, models, ["pool"], "inner").select(
        col("pools").alias(pools_column), col("model").alias(model_column)
    )
    threshold = chi_square_quantile(1 - false_positive_rate, len(FEATURES)) ** 0.5
    distance = sqrt(
        squared_mahalanobis_distance(len(FEATURES), point_column, model_column)
    )
    return (
        lookup_join(featurized, models_by_group, [pools_column])
        .withColumn("distance", when(~col("base_failed"), F.round(distance, 6)))
        .withColumn("kept", coalesce(col("distance") <= threshold, lit(False)))
        .drop(point_column, pools_column, model_column)
    )


def _pool_ids(groups: Sequence[str]) -> Column:
    """Return a hashed pool id for each rollup level, from the row's group to the whole corpus."""
    grouping_sets = (groups[:n_keys] for n_keys in range(len(groups), -1, -1))
    return array(
        *(xxhash64(lit(len(keys)), *map(isnull, keys), *keys) for keys in grouping_sets)
    )


def _choose_pools(points: DataFrame, min_size: int) -> DataFrame:
    """Select the first ``pool`` in ``pools`` with at least ``min_size`` rows, or else the last."""
    group_counts = points.groupBy("pools").count()
    levels = group_counts.select("*", posexplode("pools").alias("level", "pool"))
    pool_sizes = levels.groupBy("pool").agg(F.sum("count").alias("size"))
    return (
        lookup_join(levels, pool_sizes, ["pool"], "inner")
        .filter((col("size") >= min_size) | (col("level") == size("pools") - 1))
        .groupBy("pools")
        .agg(min_by("pool", "level").alias("pool"))
    )
