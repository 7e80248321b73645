import random

import pytest
from pyspark.sql.functions import col, lit

from sluicebox.operators import changes
from tests.compare import assert_same_rows, rows

STATE_SCHEMA = "key string, value int"
LOG_SCHEMA = f"change_seq bigint, change_op string, {STATE_SCHEMA}"


@pytest.fixture
def old(spark):
    return spark.createDataFrame(
        [("a", 1), ("b", 2), ("c", None), ("e", 5)], STATE_SCHEMA
    )


@pytest.fixture
def new(spark):
    return spark.createDataFrame(
        [("a", 1), ("c", 3), ("d", 4), ("e", None)], STATE_SCHEMA
    )


def change_log_between(old_df, new_df, sequence=1):
    return changes.as_change_log(
        changes.derive_changes(old_df, new_df, ["key"]), lit(sequence)
    )


def test_change_feed_contains_only_changed_rows(old, new):
    assert rows(changes.derive_changes(old, new, ["key"])) == [
        ("b", "delete", None, ("b", 2), None),
        ("c", "update", ("value",), ("c", None), ("c", 3)),
        ("d", "insert", None, None, ("d", 4)),
        ("e", "update", ("value",), ("e", 5), ("e", None)),
    ]


def test_apply_changes_produces_new_state_and_is_idempotent(spark, large_scale):
    rng = random.Random(3)

    def generate_snapshot():
        keys = rng.sample(range(300), 200)
        data = [(str(key), rng.choice([None, 1, 2])) for key in keys]
        return spark.createDataFrame(data, STATE_SCHEMA)

    old_df = generate_snapshot()
    new_df = generate_snapshot()
    merged_df = changes.apply_changes(
        old_df, change_log_between(old_df, new_df), ["key"]
    )
    assert_same_rows(merged_df.drop("change_seq"), new_df)
    assert_same_rows(
        changes.apply_changes(merged_df, change_log_between(old_df, new_df), ["key"]),
        merged_df,
    )


def test_latest_valid_change_replaces_all_rows_for_its_key(spark):
    base_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 1), ("b", 1), (None, 1)], STATE_SCHEMA
    )
    log_entries = [
        (5, "insert", "a", 9),
        (5, "insert", "a", 9),
        (3, "delete", "a", None),
        (7, "UPDATE", "b", 0),
        (8, "delete", None, None),
        (9, "update", "c", None),
    ]
    assert rows(
        changes.apply_changes(
            base_df, spark.createDataFrame(log_entries, LOG_SCHEMA), ["key"]
        )
    ) == [
        (None, 1, None),
        ("a", 9, 5),
        ("b", 1, None),
        ("b", 1, None),
        ("c", None, 9),
    ]


def test_filter_inserts_drops_updates_and_deletes(old, new):
    assert rows(changes.filter_inserts(change_log_between(old, new)), "key") == [("d",)]


def test_state_as_of_rebuilds_each_snapshot(old, new):
    empty_df = old.limit(0)
    history_df = change_log_between(empty_df, old, 1).union(
        change_log_between(old, new, 2)
    )
    for sequence, expected_df in enumerate([empty_df, old, new]):
        rebuilt_df = changes.state_as_of(empty_df, history_df, ["key"], sequence)
        assert_same_rows(rebuilt_df.drop("change_seq"), expected_df)


def test_audit_trail_compares_only_consecutive_versions(spark, large_scale):
    log_entries = [
        (1, "insert", 1),
        (2, "update", 1),
        (2, "update", 1),
        (4, "update", None),
    ]
    log_entries += [(5, "delete", None), (9, "insert", 2)]
    history_df = spark.createDataFrame(
        [(seq, op, "a", value) for seq, op, value in log_entries], LOG_SCHEMA
    )
    timestamped_df = history_df.withColumn("at", col("change_seq"))
    audit_df = changes.build_audit_trail(timestamped_df, ["key"], "at", ["value"])
    assert rows(
        audit_df, "version", "valid_from", "valid_to", "is_current", "changed_fields"
    ) == [
        (1, 1, 2, False, None),
        (2, 2, 4, False, ""),
        (3, 4, 5, False, "value"),
        (4, 5, 9, False, None),
        (5, 9, None, True, None),
    ]
