"""Sluicebox: bronze, silver and gold tables from a stream of wiki change events, on PySpark."""

__version__ = "0.1.0"
