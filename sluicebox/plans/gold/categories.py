"""Current category membership and the category hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from sluicebox.functions.text import nfc
from sluicebox.operators.dedup import first_per_key
from sluicebox.operators.graphs import shortest_paths
from sluicebox.plans.events import PUBLICATION_ORDER, is_type, publication_order_desc
from sluicebox.plans.silver.extra_fields import extra_field, parse_extra_fields

CATEGORY_PREFIX = "Category:"


def category_members(valid_df: DataFrame) -> DataFrame:
    """Return the pages and subcategories whose latest action in a category is ``added``."""
    membership_key = ["wiki", "category", "member"]
    events_df = (
        parse_extra_fields(valid_df.filter(is_type("categorize")))
        .select(
            "wiki",
            col("title").alias("category"),
            nfc(extra_field("member")).alias("member"),
            extra_field("action").alias("action"),
            *PUBLICATION_ORDER,
        )
        .filter(isnotnull("member") & col("action").isin("added", "removed"))
    )
    current_df = first_per_key(
        events_df, membership_key, publication_order_desc()
    ).filter(col("action") == "added")
    return current_df.select(
        *membership_key,
        col("meta_dt").alias("added_at"),
        col("member").startswith(CATEGORY_PREFIX).alias("is_subcategory"),
    )


def category_ancestors(members_df: DataFrame) -> DataFrame:
    """Return all ancestors of each subcategory in `category_members`, with the shortest distance."""
    edges_df = members_df.filter("is_subcategory").select(
        "wiki", col("member").alias("category"), col("category").alias("ancestor")
    )
    return shortest_paths(edges_df, ["wiki"], "category", "ancestor")
