"""Wiki dimension jobs that run against an extract or a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from sluicebox.plans.feeds import Extract, open_feed
from sluicebox.plans.schemas import EVENT_ID, WIKI_SNAPSHOT
from sluicebox.sources.snapshots import parse_lines
