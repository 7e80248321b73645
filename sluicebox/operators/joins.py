"""Skew-resistant joins using broadcasting and key salting."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from sluicebox.functions.columns import all_of, unique_column_names
from sluicebox.sources.scratch import estimated_bytes, materialize

# Session configs as (key, default) pairs.
BROADCAST_BYTES_CONF = ("sluicebox.join.broadcast_bytes", str(16 * 1024 * 1024))
BROADCAST_ROWS_CONF = ("sluicebox.join.broadcast_rows", "50000")
ROWS_PER_TASK_CONF = ("sluicebox.join.rows_per_task", "1000000")

_HASH_SLOTS = 1 << 20

_counting: ContextVar[bool] = ContextVar("counting", default=False)


@contextmanager
def counted_broadcasts() -> Iterator[None]:
    """Limit `lookup_join` broadcasts to `BROADCAST_ROWS_CONF` rows.

    Use as a context manager or decorator for narrow rows that hold little more than a key. These
    take at least ten times their on-disk size in a hash table, but are cheap to shuffle.
    """
    token = _counting.set(True)
    try:
        yield
    finally:
        _counting.reset(token)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join facts to a lookup table with few rows per key, using null-safe key equality.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``; ``condition`` is an extra join
    predicate. The lookup is broadcast if small enough, and is materialized first if needed to
    measure its size. Otherwise both sides are shuffled and the fact table's hot keys are salted.
    """
    if not fits_broadcast(lookup):
        lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return _join(facts, broadcast(lookup), on, how, condition)
    if _counting.get():
        # Force a sort-merge join, or Spark would still broadcast one side based on file size.
        lookup = lookup.hint("merge")
    key_counts = facts.groupBy(*on).agg(count("*"))
    return _salted_join(
        facts, lookup, on, how, condition, key_counts, spark_partition_id()
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Inner join two tables that may both have many rows per key, using null-safe key equality.

    Each key is salted across tasks according to the product of its left and right row counts. Both
    inputs are read twice, so they should be materialized.
    """
    left_count, right_count = unique_column_names(
        left.columns + right.columns, "left", "right"
    )
    counts = _join(
        left.groupBy(*on).agg(count("*").alias(left_count)),
        right.groupBy(*on).agg(count("*").alias(right_count)),
        on,
        "inner",
    )
    # Cap the right count, since a single left row cannot be split across tasks.
    num_pairs = col(left_count) * least(right_count, lit(_rows_per_task(left)))
    return _salted_join(
        left,
        right,
        on,
        "inner",
        condition,
        counts.select(*on, num_pairs),
        xxhash64("*"),
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose row count exceeds `ROWS_PER_TASK_CONF`."""
    counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    return counts.filter(col("_rows") > _rows_per_task(df)).drop("_rows")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is known to be within the broadcast thresholds of `lookup_join`."""
    conf = df.sparkSession.conf
    if estimated_bytes(df) > int(conf.get(*BROADCAST_BYTES_CONF)):
        return False
    return not _counting.get() or df.count() <= int(conf.get(*BROADCAST_ROWS_CONF))


def _rows_per_task(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(*ROWS_PER_TASK_CONF))


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
    key_counts: DataFrame,
    salt_by: Column,
) -> DataFrame:
    """Join by salting each hot key's left rows and replicating its right rows to every salt.

    ``key_counts`` holds the join keys followed by the number of rows each produces. Salt counts
    are assigned per hash slot, so the broadcast table has at most `_HASH_SLOTS` integer pairs.
    """
    existing_cols = left.columns + right.columns
    slot, salt, num_salts, task = unique_column_names(
        existing_cols, "slot", "salt", "salts", "task"
    )
    cast_keys = (col(key).try_cast(dict(left.dtypes)[key]) for key in on)
    key_slot = pmod(xxhash64(*cast_keys), lit(_HASH_SLOTS)).alias(slot)
    hot_keys = key_counts.toDF(*on, num_salts).filter(
        col(num_salts) > _rows_per_task(left)
    )
    required_salts = ceil(F.max(num_salts) / _rows_per_task(left)).alias(num_salts)
    hot_slots = materialize(hot_keys.groupBy(key_slot).agg(required_salts))
    if hot_slots.isEmpty():
        return _join(left, right, on, how, condition)
    salt_factor = coalesce(num_salts, lit(1))
    # Small inputs can be expensive here, so Spark must not coalesce partitions or skip the shuffle.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def apply_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        with_slots = _join(
            df.select("*", key_slot), broadcast(hot_slots), [slot], "left"
        )
        # Assign a key's salts to consecutive partitions, since hash partitioning could collide.
        partition_id = ((col(slot) + col(salt)) % num_partitions).cast("int")
        join_cols = {task: partition_id, salt: struct(*on, salt)}
        salted = (
            with_slots.withColumn(salt, salt_expr)
            .withColumns(join_cols)
            .drop(slot, num_salts)
        )
        return salted.repartitionById(num_partitions, task)

    salted_left = apply_salt(left, pmod(salt_by, salt_factor))
    salted_right = apply_salt(right, explode(sequence(lit(0), salt_factor - 1))).drop(
        *on
    )
    predicates = [salted_left[name] == salted_right[name] for name in (task, salt)]
    if condition is not None:
        predicates.append(condition)
    if _counting.get():
        salted_right = salted_right.hint("merge")
    return salted_left.join(salted_right, all_of(predicates), how).drop(salt, task)


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    right_keys = unique_column_names(
        left.columns + right.columns, *(f"other_{key}" for key in on)
    )
    key_aliases = dict(zip(on, right_keys, strict=True))
    predicates = [equal_null(key, right_key) for key, right_key in key_aliases.items()]
    if condition is not None:
        predicates.append(condition)
    joined = left.join(right.withColumnsRenamed(key_aliases), all_of(predicates), how)
    return joined.drop(*key_aliases.values())
