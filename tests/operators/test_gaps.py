import random

from pyspark.sql.functions import col, timestamp_seconds
from sluicebox.operators.lateness import drop_late_rows
from tests.compare import rows


def create_timestamp_df(spark, seconds):
    data = [("k", second) for second in seconds]
    df = spark.createDataFrame(data, "key string, second double")
    return df.select("key", timestamp_seconds("second").alias("at"))


def collect_as_seconds(df, *columns):
    return rows(df.select(*(col(name).cast("double") for name in columns)))


def test_drops_rows_at_watermark_set_by_earlier_batches(spark):
    arrivals = [(1, 1000), (1, 0), (2, 900), (2, 901), (2, 5000), (7, 4900), (7, 4901)]
    events_df = spark.createDataFrame(arrivals, "arrival int, second int")
    timestamped_df = events_df.withColumn("at", timestamp_seconds("second"))
    on_time_df = drop_late_rows(timestamped_df, "at", "arrival", 100)
    assert rows(on_time_df, "second") == [(0,), (901,), (1000,), (4901,), (5000,)]
