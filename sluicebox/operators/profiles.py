"""Column-level data profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnull,
    length,
    lit,
    posexplode,
    unix_micros,
    when,
)
from pyspark.sql.types import StringType, TimestampType

from sluicebox.functions.columns import iter_leaf_fields
from sluicebox.functions.text import nfc


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact NULL and distinct counts for each column or struct field.

    String columns also get an empty-string count and a maximum length. A single scan counts every
    (column, value) pair, so skewed values are partially aggregated before the shuffle.
    """
    fields = list(iter_leaf_fields(df.schema))
    values = [
        (
            unix_micros(leaf.value)
            if isinstance(leaf.data_type, TimestampType)
            else leaf.value
        )
        for leaf in fields
    ]
    value_counts = (
        df.select(posexplode(array(*(value.cast("string") for value in values))))
        .groupBy("pos", "col")
        .count()
    )
    zero_counts = df.sparkSession.range(len(fields), numPartitions=1).select(
        col("id").cast("int").alias("pos"), lit(0).alias("count")
    )
    column_name = lit([leaf.name for leaf in fields])[col("pos")]
    is_string = lit([isinstance(leaf.data_type, StringType) for leaf in fields])[
        col("pos")
    ]

    def count_where(condition):
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("pos")
        .agg(
            column_name.alias("column_name"),
            F.sum("count").alias("row_count"),
            count_where(isnull("col")).alias("null_count"),
            count("col").alias("distinct_count"),
            when(is_string, count_where(col("col") == "")).alias("empty_count"),
            when(is_string, F.max(length("col"))).cast("bigint").alias("max_length"),
        )
        .drop("pos")
    )


def find_unicode_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that NFC changes or merges, normalizing each distinct spelling only once."""
    spellings = (
        df.unpivot([], list(columns), "column_name", "spelling")
        .dropna()
        .groupBy("column_name", "spelling")
        .count()
        .withColumn("normalized", nfc("spelling"))
    )
    changed_count = when(col("spelling") != col("normalized"), col("count"))
    return (
        spellings.groupBy("column_name", "normalized")
        .agg(
            count("*").alias("spellings"),
            F.sum("count").alias("row_count"),
            F.sum(changed_count).alias("changed_rows"),
        )
        .filter(col("changed_rows") > 0)
    )
