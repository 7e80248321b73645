"""Bounded, deterministic sampling for training classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    char_length,
    col,
    greatest,
    lit,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from sluicebox.llm.columns import deterministic_uniform
from sluicebox.operators.joins import lookup_join
from sluicebox.sources.scratch import materialize

MAX_LABELS = 256


def sample_per_label(df: DataFrame, label: Column, example: Column, size: int) -> dict:
    """Collect a hash-based sample of up to ``size`` distinct examples per label, in label order.

    Rows with a NULL label or example are dropped. The rest are downsampled map-side, so only about
    twice the sample size is shuffled.
    """
    labelled = df.select(label.alias("label"), example.alias("example")).dropna()
    distinct_count = approx_count_distinct("example").alias("n")
    label_counts = materialize(labelled.groupBy("label").agg(distinct_count))
    if label_counts.count() > MAX_LABELS:
        raise ValueError(f"a classifier can learn at most {MAX_LABELS} labels")
    sampling_key = deterministic_uniform(0, "example")
    rank = row_number().over(
        Window.partitionBy("label").orderBy(sampling_key, "example")
    )
    sampled = (
        lookup_join(labelled, label_counts, ["label"], "inner")
        .filter(sampling_key * col("n") < 2 * size + 20)
        .distinct()
        .select("label", rank.alias("rank"), "example")
        .filter(col("rank") <= size)
    )
    examples_by_label: dict = {}
    for label_value, _, example_value in sorted(sampled.collect()):
        examples_by_label.setdefault(label_value, []).append(example_value)
    return examples_by_label


def sample_excerpt(text: str, length: int) -> Column:
    """Extract up to ``length`` characters of the text, at an offset derived from its hash."""
    n_offsets = greatest(char_length(text) - length + 1, lit(1))
    return substring(text, (pmod(xxhash64(text), n_offsets) + 1).cast("int"), length)
