"""Bot detection from edit rate, page diversity and edit size, even for unflagged accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log1p,
    right,
    try_divide,
    when,
)

from sluicebox.functions.columns import alias_columns
from sluicebox.functions.times import HOUR, seconds_between, time_bucket_index
from sluicebox.operators.scoring import fit_and_score
from sluicebox.plans.events import PAGE_KEY, is_type, size_change
from sluicebox.plans.schemas import EVENT_ID

_TYPES = ("edit", "new", "log", "categorize")

# Event ids end in a hexadecimal digit, so this holds out a quarter of the accounts.
_HOLDOUT_SUFFIXES = ("0", "1", "2", "3")


def score_accounts(valid_df: DataFrame) -> DataFrame:
    """Train a bot classifier on behavioural features and return each account's ``score``.

    The ``label`` is the majority vote of the account's ``bot`` flags.
    """
    event_count = col("events")
    features = {
        "events": event_count,
        "events_per_active_hour": event_count / col("active_hours"),
        "events_in_busiest_hour": col("busiest_hour"),
        "seconds_between_events": try_divide(
            "busy_seconds", event_count - col("active_hours")
        ),
        "pages_per_event": col("pages") / event_count,
        "usual_size_change": try_divide("log_size_change", "sized_edits"),
        "share_shrinking": try_divide("shrinking_edits", "sized_edits"),
        **{
            f"share_{event_type}": col(f"{event_type}_events") / event_count
            for event_type in _TYPES
        },
    }
    return fit_and_score(
        _account_features(valid_df), "user", "label", "held_out", features
    )


def _account_features(valid_df: DataFrame) -> DataFrame:
    """Aggregate activity per account. Rates use hourly totals to avoid sorting its events."""
    aggregations = {
        "events": count("*"),
        "pages": count_distinct(*PAGE_KEY),
        "busy_seconds": seconds_between(F.min("meta_dt"), F.max("meta_dt")),
        "sized_edits": count(size_change()),
        "shrinking_edits": count_if(size_change() < 0),
        "log_size_change": F.sum(log1p(F.abs(size_change()))),
        "bot_votes": F.sum(when(col("bot"), 1).when(~col("bot"), -1)),
        **{
            f"{event_type}_events": count_if(is_type(event_type))
            for event_type in _TYPES
        },
    }
    user_events_df = valid_df.dropna(subset=["user"])
    hourly_df = user_events_df.groupBy("user", time_bucket_index("meta_dt", HOUR)).agg(
        F.min(EVENT_ID).alias(EVENT_ID), *alias_columns(aggregations)
    )
    return hourly_df.groupBy("user").agg(
        (F.sum("bot_votes") > 0).alias("label"),
        right(F.min(EVENT_ID), lit(1)).isin(*_HOLDOUT_SUFFIXES).alias("held_out"),
        count("*").alias("active_hours"),
        F.max("events").alias("busiest_hour"),
        *(F.sum(name).alias(name) for name in aggregations),
    )
