"""Queries that build gold tables and reports from an extract or a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from sluicebox.plans.events import (
    PAGE_KEY,
    PUBLICATION_ORDER,
    SIZE_COLUMNS,
    is_human_write,
)
from sluicebox.plans.feeds import Extract, open_feed, valid_events_of_type
from sluicebox.plans.gold import categories, editors, pages
from sluicebox.plans.schemas import SILVER_VALID
from sluicebox.sources.tables import Warehouse

_PAGE_HISTORY_COLUMNS = (*PAGE_KEY, *PUBLICATION_ORDER)


def gold_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wiki's top ten pages, ranked by edit count."""
    feed = open_feed(spark, data_dir)
    return pages.top_pages(
        valid_events_of_type(feed, "edit", *PAGE_KEY, "user", *SIZE_COLUMNS)
    )


def gold_edit_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely vandalism and mistakes: one row per edit reverted by the page's next editor."""
    feed = open_feed(spark, data_dir)
    return pages.edit_reverts(
        valid_events_of_type(
            feed, "edit", *_PAGE_HISTORY_COLUMNS, "user", *SIZE_COLUMNS
        )
    )


def gold_edit_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that may need protection: one row per session of three or more reverts."""
    feed = open_feed(spark, data_dir)
    return pages.edit_wars(
        valid_events_of_type(
            feed, "edit", *_PAGE_HISTORY_COLUMNS, "user", *SIZE_COLUMNS
        )
    )


def page_move_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve renamed pages: one row per move, with the final title in its move chain."""
    feed = open_feed(spark, data_dir)
    return pages.resolve_moves(
        valid_events_of_type(feed, "log", *_PAGE_HISTORY_COLUMNS, "_extra_fields")
    )


def gold_editor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account, with its activity totals, wiki and page counts and home wiki."""
    feed = open_feed(spark, data_dir)
    columns = ("type", *PAGE_KEY, "user", "bot", "meta_dt", *SIZE_COLUMNS)
    return editors.editor_profiles(feed.valid(*columns, where=isnotnull("user")))


def gold_rolling_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active, trailing-week and first-time editors per wiki and day."""
    feed = open_feed(spark, data_dir)
    return editors.rolling_editors(
        valid_events_of_type(feed, "edit", "wiki", "user", "dt")
    )


def gold_editor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new editor retention: one row per wiki, cohort week and week offset."""
    feed = open_feed(spark, data_dir)
    columns = ("type", "bot", "user", "wiki", "meta_dt")
    return editors.editor_retention(feed.valid(*columns, where=is_human_write()))


def coediting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per wiki and human editor, with their component of the co-editing graph."""
    feed = open_feed(spark, data_dir)
    columns = ("type", "bot", "user", *PAGE_KEY)
    return editors.coediting_groups(feed.valid(*columns, where=is_human_write()))


def gold_category_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current category membership: one row per member added and not since removed."""
    feed = open_feed(spark, data_dir)
    columns = (*_PAGE_HISTORY_COLUMNS, "_extra_fields")
    return categories.category_members(
        valid_events_of_type(feed, "categorize", *columns)
    )


def category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the category hierarchy for rollups: one row per category and ancestor."""
    return categories.category_ancestors(gold_category_members(spark, data_dir))
