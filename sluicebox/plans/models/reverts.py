"""Revert prediction using only the features available at edit time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, struct, try_divide

from sluicebox.functions.times import to_utc, seconds_between
from sluicebox.operators.scoring import fit_and_score
from sluicebox.operators.sequences import with_sequence_columns
from sluicebox.plans.events import PAGE_KEY, PUBLICATION_ORDER, filter_edits
from sluicebox.plans.gold.pages import is_reverted, next_edit_columns
from sluicebox.plans.schemas import EVENT_ID

GUEST_PREFIX = "~"


def score_edits(valid_df: DataFrame, holdout_start: datetime) -> DataFrame:
    """Train on the edits before ``holdout_start`` and return a revert ``score`` for every edit.

    Features come from the edit and the page's earlier edits. The next edit only supplies the label.
    """
    edits_df = filter_edits(valid_df).select(
        *PAGE_KEY, *PUBLICATION_ORDER, "user", "bot", "length_old", "length_new"
    )
    history_df = with_sequence_columns(
        edits_df,
        PAGE_KEY,
        PUBLICATION_ORDER,
        previous={"last": struct("meta_dt", "user", "length_old", "length_new")},
        total_before={"earlier_edits": lit(1)},
        following=next_edit_columns(),
    )
    old_length = col("length_old").cast("double")
    new_length = col("length_new").cast("double")
    features = {
        "by_guest": col("user").startswith(GUEST_PREFIX),
        "by_bot": col("bot"),
        "bytes_added": greatest(new_length - old_length, lit(0)),
        "bytes_removed": greatest(old_length - new_length, lit(0)),
        "size_ratio": try_divide(new_length, old_length),
        "earlier_edits": col("earlier_edits"),
        "seconds_since_last": seconds_between("last.meta_dt", "meta_dt"),
        "same_editor_as_last": col("user") == col("last.user"),
        "last_by_guest": col("last.user").startswith(GUEST_PREFIX),
        "undoes_last": (new_length == col("last.length_old"))
        & (old_length == col("last.length_new")),
    }
    is_holdout = col("meta_dt") >= lit(to_utc(holdout_start))
    labeled_df = history_df.withColumns(
        {"reverted": is_reverted(), "held_out": is_holdout}
    ).drop("next")
    return fit_and_score(labeled_df, EVENT_ID, "reverted", "held_out", features)
