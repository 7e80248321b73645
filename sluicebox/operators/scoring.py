"""Model training and scoring for binary labels."""

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from sluicebox.functions.columns import alias_columns
from sluicebox.sources.scratch import materialize

TRAINING_ROWS = 1_000_000


def fit_and_score(
    df: DataFrame,
    key: str,
    label: str,
    holdout_flag: str,
    features: Mapping[str, Column],
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Train a random forest on labelled rows outside the holdout set, and ``score`` every row.

    Larger training sets are downsampled by key hash to approximately ``training_rows`` rows.
    Features must be boolean or non-negative. NULLs are imputed as -1 so that trees can split on
    them. With fewer than two classes in the training set, every row gets the smoothed base rate.
    """
    features_df = df.select(key, label, holdout_flag, *alias_columns(features))
    values = array(
        *(coalesce(col(name).cast("double"), lit(-1.0)) for name in features)
    )
    examples = materialize(
        features_df.select(key, label, holdout_flag, values.alias("_features"))
    )
    examples = examples.withColumn("_features", array_to_vector("_features"))
    labelled_df = examples.filter(~col(holdout_flag) & isnotnull(label))
    positive_count, total_count = labelled_df.agg(count_if(label), count("*")).first()
    if positive_count in (0, total_count):
        base_rate = lit((positive_count + 1) / (total_count + 2))
        return examples.select(key, label, holdout_flag, base_rate.alias("score"))
    train_df = labelled_df.filter(pmod(xxhash64(key), lit(total_count)) < training_rows)
    # Regressing on a label of 0 or 1 makes every prediction a probability.
    forest = RandomForestRegressor(
        featuresCol="_features",
        labelCol="_outcome",
        predictionCol="score",
        numTrees=30,
        maxDepth=7,
        minInstancesPerNode=max(1, min(5, total_count // 4)),
        bootstrap=False,
        seed=0,
    )
    model = forest.fit(train_df.withColumn("_outcome", col(label).cast("double")))
    return model.transform(examples).select(key, label, holdout_flag, "score")
