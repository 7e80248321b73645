"""Shared keys, filters and column expressions for reports on valid events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, isnotnull, when

from sluicebox.plans.schemas import EVENT_ID

PAGE_KEY = ("wiki", "title")

# Sort key that gives valid events a total order.
PUBLICATION_ORDER = ("meta_dt", EVENT_ID)

# Event payload columns, excluding delivery metadata.
CONTENT_COLUMNS = (
    "type",
    "title",
    "user",
    "bot",
    "wiki",
    "timestamp",
    "length_old",
    "length_new",
)

# Page size before and after an event.
SIZE_COLUMNS = ("length_old", "length_new")


def is_type(*event_types: str) -> Column:
    """Return a predicate matching events of any of the given types."""
    return col("type").isin(*event_types)


def filter_edits(valid_df: DataFrame) -> DataFrame:
    """Return edits to existing pages."""
    return valid_df.filter(is_type("edit"))


def filter_page_writes(valid_df: DataFrame) -> DataFrame:
    """Return edits and page creations."""
    return valid_df.filter(is_type("edit", "new"))


def is_human_write() -> Column:
    """Return a predicate for edits and page creations with a non-null user and ``bot`` = false."""
    return is_type("edit", "new") & ~col("bot") & isnotnull("user")


def filter_human_writes(valid_df: DataFrame) -> DataFrame:
    """Return the events that match `is_human_write`."""
    return valid_df.filter(is_human_write())


def size_change() -> Column:
    """Return an edit's change in page size; NULL for other event types or if a size is unknown."""
    return when(is_type("edit"), col("length_new") - col("length_old"))


def publication_order_desc() -> list[Column]:
    """Return descending sort expressions for `PUBLICATION_ORDER`."""
    return [desc(name) for name in PUBLICATION_ORDER]
