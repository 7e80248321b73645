"""Helpers for running this package's Arrow array functions in executor Python workers."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import StringType, StructType

from sluicebox.functions.columns import ColumnOrName
from sluicebox.llm.arrays import DEFAULT_SLICE_SIZE, iter_slices
from sluicebox.llm.columns import with_struct_fields
from sluicebox.sources.code import distribute_package

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size if none is configured.

    The JVM and the Python worker each hold several off-heap copies of a batch. Spark reads the
    setting only at execution time, so it must remain set after this call.
    """
    distribute_package(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, str(DEFAULT_SLICE_SIZE))


def with_arrow_columns(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    input_col: ColumnOrName,
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to a string or array column and add the columns declared in ``output_ddl``.

    ``func`` receives slices of about 1 MB and returns one array per output column. It is broadcast
    along with its model, so each worker deserializes it once and reuses cached state across tasks.
    Spark strings allow arbitrary bytes but Arrow's do not, so invalid UTF-8 becomes U+FFFD.
    """
    prepare_workers(df.sparkSession)
    if isinstance(df.select(input_col).schema[0].dataType, StringType):
        input_col = make_valid_utf8(input_col)
    broadcast_func = df.sparkSession.sparkContext.broadcast(func)
    schema = StructType.fromDDL(output_ddl)

    @arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for bounds in iter_slices(batch):
                yield pa.StructArray.from_arrays(
                    broadcast_func.value(batch[bounds]), schema.names
                )
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic, or Spark would inline it into later filters and run it twice.
    return with_struct_fields(df, compute.asNondeterministic()(input_col))
