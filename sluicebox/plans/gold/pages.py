"""Page analytics: most edited pages, reverts, edit wars and move chains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from sluicebox.functions.text import nfc
from sluicebox.functions.times import DAY, seconds_between, within_seconds
from sluicebox.operators.dedup import top_per_key
from sluicebox.operators.gaps import activity_spans, join_spans
from sluicebox.operators.graphs import resolve_chains
from sluicebox.operators.sequences import with_sequence_columns
from sluicebox.plans.events import (
    PAGE_KEY,
    PUBLICATION_ORDER,
    filter_edits,
    is_type,
    publication_order_desc,
    size_change,
)
from sluicebox.plans.schemas import EVENT_ID
from sluicebox.plans.silver.extra_fields import extra_field, parse_extra_fields

REVERT_WINDOW_SECONDS = DAY


def top_pages(valid_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most edited pages of each wiki, breaking ties by title."""
    edits_by_page = filter_edits(valid_df).groupBy(*PAGE_KEY)
    page_stats_df = edits_by_page.agg(
        count("*").alias("edit_count"),
        count_distinct("user").alias("unique_editors"),
        F.sum(size_change()).alias("net_content_change"),
    )
    ranked_df = top_per_key(
        page_stats_df, ["wiki"], [desc("edit_count"), "title"], limit, "position"
    )
    return ranked_df.select("wiki", "position", *page_stats_df.columns[1:])


def next_edit_columns() -> dict[str, Column]:
    """Return the next-edit columns that `with_sequence_columns` must add for `is_reverted`."""
    return {"next": struct(EVENT_ID, "meta_dt", "user", "length_old", "length_new")}


def is_reverted() -> Column:
    """Return a predicate matching reverted edits.

    An edit is reverted if the page's next edit is by another account and restores the previous
    page size within a day.
    """
    revert_condition = (
        (col("length_old") != col("length_new"))
        & (col("next.length_old") == col("length_new"))
        & (col("next.length_new") == col("length_old"))
        & (col("next.user") != col("user"))
        & within_seconds("meta_dt", "next.meta_dt", REVERT_WINDOW_SECONDS)
    )
    return coalesce(revert_condition, lit(False))


def edit_reverts(valid_df: DataFrame) -> DataFrame:
    """Return each reverted edit along with the edit that reverted it."""
    return _reverted_edits(valid_df).select(
        EVENT_ID,
        *PAGE_KEY,
        "user",
        col(f"next.{EVENT_ID}").alias("revert_event_id"),
        col("next.user").alias("revert_user"),
        seconds_between("meta_dt", "next.meta_dt").alias("seconds_to_revert"),
    )


def edit_wars(
    valid_df: DataFrame, min_reverts: int = 3, max_gap_seconds: int = DAY
) -> DataFrame:
    """Sessionize each page's reverts and return the sessions with at least ``min_reverts``.

    A gap longer than ``max_gap_seconds`` ends a session.
    """
    reverts_df = _reverted_edits(valid_df).select(*PAGE_KEY, "next.meta_dt")
    spans_df = activity_spans(
        reverts_df, PAGE_KEY, "meta_dt", max_gap_seconds, {"revert_count": count("*")}
    )
    return (
        join_spans(spans_df, PAGE_KEY, max_gap_seconds, ["revert_count"])
        .filter(col("revert_count") >= min_reverts)
        .withColumnsRenamed({"first_at": "war_start", "last_at": "war_end"})
    )


def resolve_moves(valid_df: DataFrame) -> DataFrame:
    """Resolve each page move to the page's final title after all subsequent moves."""
    moves_df = (
        parse_extra_fields(valid_df.filter(is_type("log")))
        .select(
            *PAGE_KEY,
            *PUBLICATION_ORDER,
            extra_field("log_type").alias("log_type"),
            nfc(extra_field("target")).alias("target"),
        )
        .filter((col("log_type") == "move") & isnotnull("target"))
    )
    # Explode each move into its target and source titles. Its successor is the next move
    # whose source is that target.
    endpoints_df = moves_df.select(
        "*", posexplode(array("target", "title")).alias("leaves", "name")
    )
    outgoing_move_id = when(col("leaves") == 1, col(EVENT_ID))
    sequenced_df = with_sequence_columns(
        endpoints_df,
        ["wiki", "name"],
        [*publication_order_desc(), "leaves"],
        previous={"successor": outgoing_move_id},
    )
    edges_df = sequenced_df.filter(col("leaves") == 0).select(
        EVENT_ID, *PAGE_KEY, "target", "successor"
    )
    resolved_df = resolve_chains(edges_df, EVENT_ID, "successor", "target")
    return resolved_df.withColumnRenamed("final", "final_title")


def _reverted_edits(valid_df: DataFrame) -> DataFrame:
    edits_df = filter_edits(valid_df).select(
        *PAGE_KEY, *PUBLICATION_ORDER, "user", "length_old", "length_new"
    )
    return with_sequence_columns(
        edits_df, PAGE_KEY, PUBLICATION_ORDER, following=next_edit_columns()
    ).filter(is_reverted())
