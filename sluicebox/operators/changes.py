"""Change data capture (CDC): derive change logs, apply them and reconstruct history.

Each change log record has a `CHANGE_SEQ` (higher is newer; equal means a duplicate delivery), a
`CHANGE_OP` and the full after-image of the row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from sluicebox.functions.columns import differing_fields
from sluicebox.operators.dedup import first_per_key
from sluicebox.operators.positions import filter_by_keys
from sluicebox.operators.sequences import with_sequence_columns

CHANGE_SEQ = "change_seq"
CHANGE_OP = "change_op"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def derive_changes(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the change feed between two snapshots of a table with one row per key.

    Each key that differs in ``compare_cols`` (default: all non-key columns) yields a row with
    `CHANGE_OP`, the ``before`` and ``after`` images and, for updates, sorted ``changed_columns``.
    """
    if compare_cols is None:
        compare_cols = [name for name in old.columns if name not in keys]
    before = old.select(
        struct(*keys).alias("_key"), struct(*old.columns).alias("before")
    )
    after = new.select(struct(*keys).alias("_key"), struct(*old.columns).alias("after"))
    is_matched = isnotnull("before") & isnotnull("after")
    operation = (
        when(is_matched, UPDATE).when(isnull("before"), INSERT).otherwise(DELETE)
    )
    changed_cols = when(
        is_matched, differing_fields("before", "after", sorted(compare_cols))
    )
    return (
        before.join(after, "_key", "full")
        .withColumns({CHANGE_OP: operation, "changed_columns": changed_cols})
        .filter(~is_matched | (size("changed_columns") > 0))
        .select("_key.*", CHANGE_OP, "changed_columns", "before", "after")
    )


def old_and_new_columns(columns: Sequence[str]) -> list[Column]:
    """Return ``old_<name>`` and ``new_<name>`` column pairs for a `derive_changes` feed."""
    return [
        col(f"{image}.{name}").alias(f"{prefix}_{name}")
        for name in columns
        for image, prefix in (("before", "old"), ("after", "new"))
    ]


def as_change_log(change_feed: DataFrame, sequence: Column) -> DataFrame:
    """Convert a `derive_changes` feed to a change log with the given sequence numbers."""
    df = change_feed.withColumn("_row", coalesce("after", "before"))
    return df.select(sequence.alias(CHANGE_SEQ), CHANGE_OP, "_row.*")


def filter_valid_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the changes with non-NULL keys and a recognized operation."""
    return changes.filter(col(CHANGE_OP).isin(INSERT, UPDATE, DELETE)).dropna(
        subset=list(keys)
    )


def get_latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest valid change for each key (see `filter_valid_changes`)."""
    return first_per_key(filter_valid_changes(changes, keys), keys, [desc(CHANGE_SEQ)])


def drop_deletes(changes: DataFrame) -> DataFrame:
    """Remove delete records from a change log."""
    return changes.filter(col(CHANGE_OP) != DELETE)


def replace_rows_by_key(
    base: DataFrame, keys_df: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Remove all rows of ``base`` that match ``keys_df``, then append ``replacements``."""
    unchanged = filter_by_keys(base, keys_df, "left_anti")
    return unchanged.unionByName(replacements.select(*unchanged.columns))


def apply_changes(
    base: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply each key's latest change to ``base`` as an upsert or delete of all rows with that key.

    Each output row has the `CHANGE_SEQ` of the change that produced it, or NULL if never changed.
    """
    if CHANGE_SEQ not in base.columns:
        base = base.withColumn(
            CHANGE_SEQ, lit(None).cast(changes.schema[CHANGE_SEQ].dataType)
        )
    changed_keys = filter_valid_changes(changes, keys).select(*keys).distinct()
    return replace_rows_by_key(
        base, changed_keys, drop_deletes(get_latest_changes(changes, keys))
    )


def state_as_of(
    base: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    as_of: object,
    by: str = CHANGE_SEQ,
) -> DataFrame:
    """Return the snapshot as of a sequence number, or a value of another change log column."""
    return apply_changes(base, changes.filter(col(by) <= lit(as_of)), keys)


def filter_inserts(changes: DataFrame) -> DataFrame:
    """Return only the inserts, for append-only consumers that cannot handle updates or deletes."""
    return changes.filter(col(CHANGE_OP) == INSERT)


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one record per `CHANGE_SEQ`."""
    return first_per_key(changes, [CHANGE_SEQ], [CHANGE_OP])


def build_audit_trail(
    changes: DataFrame, keys: Sequence[str], commit_time_col: str, fields: Sequence[str]
) -> DataFrame:
    """Return each key's numbered versions, with validity intervals and the changed ``fields``."""
    root_cols = sorted({field.partition(".")[0] for field in fields})
    versions = deduplicate_changes(filter_valid_changes(changes, keys)).select(
        CHANGE_SEQ,
        *keys,
        CHANGE_OP,
        commit_time_col,
        struct(CHANGE_OP, *root_cols).alias("_now"),
    )
    history = with_sequence_columns(
        versions,
        keys,
        [CHANGE_SEQ],
        previous={"_before": col("_now")},
        total_before={"_earlier": lit(1)},
        following={"_next": struct(commit_time_col)},
    )
    is_upsert = col(CHANGE_OP) != DELETE
    is_comparable = is_upsert & (col(f"_before.{CHANGE_OP}") != DELETE)
    changed_fields = array_join(differing_fields("_before", "_now", fields), ",")
    return history.select(
        CHANGE_SEQ,
        *keys,
        CHANGE_OP,
        (col("_earlier") + 1).cast("int").alias("version"),
        col(commit_time_col).alias("valid_from"),
        col(f"_next.{commit_time_col}").alias("valid_to"),
        (isnull("_next") & is_upsert).alias("is_current"),
        when(is_comparable, changed_fields).alias("changed_fields"),
    )
