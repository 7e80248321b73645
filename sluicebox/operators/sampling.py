"""Deterministic random sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    ln,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from sluicebox.operators.dedup import top_per_key
from sluicebox.operators.joins import lookup_join
from sluicebox.sources.scratch import materialize


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows from each stratum without replacement.

    Adds ``pick`` (rank within the sample) and ``stratum_rows`` (stratum size). Every row in a
    stratum is equally likely to be sampled, including exact duplicates. The result depends only on
    the data and the seed, not on row order.

    Each row gets an exponential waiting time derived from its hash, and the rows with the shortest
    times are selected. For ``n`` duplicates, the first time is scaled by ``1/n``, the next adds an
    increment scaled by ``1/(n-1)``, and so on, so only the first ``size`` need to be generated.
    """
    row_counts = materialize(df.groupBy(*df.columns).agg(count("*").alias("_copies")))

    def add_wait_time(acc: Column, copy_index: Column) -> Column:
        bits = shiftrightunsigned(xxhash64("_identity", copy_index), 11)
        return acc - ln((bits + 1) / 2**53) / (col("_copies") - copy_index)

    candidates = (
        row_counts.withColumn(
            "_identity", xxhash64(lit(seed), *_with_null_flags(df.columns))
        )
        .withColumn("_copy", explode(sequence(lit(0), least("_copies", lit(size)) - 1)))
        .withColumn(
            "_wait", aggregate(sequence(lit(0), "_copy"), lit(0.0), add_wait_time)
        )
    )
    sampled_df = top_per_key(candidates, strata, ["_wait", "_identity"], size, "pick")
    stratum_sizes = row_counts.groupBy(*strata).agg(
        F.sum("_copies").alias("stratum_rows")
    )
    other_columns = [name for name in df.columns if name not in strata]
    return lookup_join(sampled_df, stratum_sizes, strata).select(
        *strata, "pick", "stratum_rows", *other_columns
    )


def _with_null_flags(columns: Sequence[str]) -> list[Column]:
    """Add NULL flags, since Spark skips NULLs and hashes ``(a, NULL)`` and ``(NULL, a)`` alike."""
    return [expr for name in columns for expr in (isnull(name), col(name))]
