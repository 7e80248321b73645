"""Trial runs of the layout jobs: each writes to a scratch directory and reports on the output."""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.plans.feeds import open_feed
from sluicebox.plans.layout.files import cluster_by_wiki, write_by_date
from sluicebox.plans.layout.repair import repair_partitions
from sluicebox.sources.scratch import materialize, scratch_folder


def write_sized_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export valid events, avoiding small or oversized files. Return one row per date partition."""
    return write_by_date(
        materialize(open_feed(spark, data_dir).valid()), _new_target_path(spark)
    )


def cluster_by_wiki_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export valid events clustered for single-wiki reads. Return file stats per wiki."""
    return cluster_by_wiki(open_feed(spark, data_dir).valid(), _new_target_path(spark))


def landing_partition_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy raw events to their correct partitions so that date filters do not miss rows.

    Return one row per pair of old and new partitions between which rows moved.
    """
    feed = open_feed(spark, data_dir)
    return repair_partitions(feed.changes(), _new_target_path(spark), feed.settings)


def _new_target_path(spark: SparkSession) -> str:
    return f"{scratch_folder(spark, 'layout')}/events"
