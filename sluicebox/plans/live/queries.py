"""Queries that run the streaming jobs over a full extract in a scratch warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.plans.events import is_type
from sluicebox.plans.feeds import Extract
from sluicebox.sources.tables import TableSpec, Warehouse
