"""Editor analytics: activity profiles, rolling counts, cohort retention and co-editing groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    from_json,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_json,
)

from sluicebox.functions.columns import percent
from sluicebox.functions.times import utc_date, week_start
from sluicebox.operators.graphs import connected_components
from sluicebox.operators.joins import lookup_join
from sluicebox.plans.events import (
    filter_edits,
    filter_human_writes,
    is_type,
    size_change,
)
from sluicebox.sources.scratch import materialize


def editor_profiles(valid_df: DataFrame) -> DataFrame:
    """Aggregate each account's activity across all wikis."""
    user_events_df = valid_df.dropna(subset=["user"])
    per_wiki_df = user_events_df.groupBy("user", "wiki").agg(
        count("*").alias("event_count"),
        count_if(is_type("edit")).alias("edit_count"),
        count_if(is_type("new")).alias("created_count"),
        count_if("bot").alias("bot_count"),
        count_distinct("title").alias("page_count"),
        F.min("meta_dt").alias("first_seen"),
        F.max("meta_dt").alias("last_seen"),
        F.sum(greatest(size_change(), lit(0))).alias("bytes_added"),
        F.sum(greatest(-size_change(), lit(0))).alias("bytes_removed"),
    )

    def sum_columns(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    return per_wiki_df.groupBy("user").agg(
        *sum_columns("event_count", "edit_count", "created_count", "bot_count"),
        count("*").alias("wiki_count"),
        *sum_columns("page_count"),
        F.min(struct(-col("event_count"), "wiki"))["wiki"].alias("home_wiki"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *sum_columns("bytes_added", "bytes_removed"),
    )


def rolling_editors(valid_df: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute exact daily, trailing-week and first-time editor counts per wiki and date with edits.

    Each active day is exploded forward for up to ``window_days`` days, stopping before the editor's
    next active day, so the rolling distinct count is a plain row count. Each window partition
    holds one row per active day of an editor.
    """
    editor_window = Window.partitionBy("wiki", "user").orderBy("dt")
    days_covered = least(
        datediff(lead("dt").over(editor_window), "dt"), lit(window_days)
    )
    active_days_df = (
        filter_edits(valid_df)
        .select("wiki", "user", "dt")
        .dropna()
        .distinct()
        .withColumns(
            {"covers": days_covered, "last_active": lag("dt").over(editor_window)}
        )
    )
    is_active_day = col("offset") == 0
    return (
        active_days_df.withColumn(
            "offset", explode(sequence(lit(0), col("covers") - 1))
        )
        .groupBy("wiki", date_add("dt", "offset").alias("dt"))
        .agg(
            count_if(is_active_day).alias("daily_editors"),
            count("*").alias("weekly_editors"),
            count_if(is_active_day & isnull("last_active")).alias("first_time_editors"),
        )
        .filter(col("daily_editors") > 0)
    )


def editor_retention(valid_df: DataFrame) -> DataFrame:
    """Compute weekly retention of human editors per wiki, in cohorts by first active week."""
    cohorts_df = (
        filter_human_writes(valid_df)
        .select("wiki", "user", week_start(utc_date("meta_dt")).alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("wiki", "user"))
        )
        .withColumn("weeks_later", (datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("wiki", "cohort_week", "weeks_later")
        .agg(count("*").alias("active_editors"))
    )
    # Every editor is active in their cohort week, so the maximum count is the cohort size.
    cohort_size = F.max("active_editors").over(
        Window.partitionBy("wiki", "cohort_week")
    )
    return cohorts_df.withColumn("cohort_size", cohort_size).withColumn(
        "retained_pct", percent("active_editors", "cohort_size")
    )


def coediting_groups(valid_df: DataFrame) -> DataFrame:
    """Group each wiki's human editors into components connected through shared pages.

    The editor-page graph is bipartite, which avoids generating editor pairs for popular pages.
    """

    def build_node_id(column: str) -> Column:
        return to_json(struct("wiki", column))

    components_df = connected_components(
        filter_human_writes(valid_df).select(
            build_node_id("title"), build_node_id("user")
        )
    )
    members_df = materialize(
        components_df.select(
            "root", from_json("node", "wiki string, user string").alias("node")
        )
        .select("root", "node.*")
        .dropna()
    )
    groups_df = members_df.groupBy("root").agg(
        F.min("user").alias("group_label"), count("*").alias("group_size")
    )
    return lookup_join(members_df, groups_df, ["root"], "inner").drop("root")
