"""Skew-aware window functions for keys that are too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from sluicebox.functions.columns import ColumnOrName, alias_columns
from sluicebox.operators.joins import find_hot_keys, lookup_join
from sluicebox.sources.scratch import materialize

_SLICE = "_slice"


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    previous: Mapping[str, Column] | None = None,
    total_before: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns computed from the preceding and following rows of each key.

    ``previous`` adds the last non-NULL value in the preceding rows; pass a struct for ``lag``.
    ``total_before`` adds their running sum, 0 for the first row. ``following`` adds the next row's
    value, like ``lead``. ``order_by`` must have no ties.

    Rows are counted per key first. Keys that fit in one task use a regular window, with one shuffle
    and no materialization. Only hot keys are split into range partitions (slices).
    """
    column_specs = (previous or {}, total_before or {}, following or {})
    window_columns = _window_columns(
        Window.partitionBy(*keys).orderBy(*order_by), *column_specs
    )
    hot_keys = find_hot_keys(df, keys)
    if hot_keys.isEmpty():
        return df.withColumns(window_columns)
    hot_keys = materialize(hot_keys)
    sliced_df = _with_sliced_windows(
        lookup_join(df, hot_keys, keys, "left_semi"), keys, order_by, *column_specs
    )
    return (
        lookup_join(df, hot_keys, keys, "left_anti")
        .withColumns(window_columns)
        .unionByName(sliced_df)
    )


def _window_columns(
    window: WindowSpec,
    previous: Mapping[str, Column],
    total_before: Mapping[str, Column],
    following: Mapping[str, Column],
) -> dict[str, Column]:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{name: last(value, True).over(preceding) for name, value in previous.items()},
        **{
            name: zeroifnull(F.sum(value).over(preceding))
            for name, value in total_before.items()
        },
        **{name: lead(value).over(window) for name, value in following.items()},
    }


def _with_sliced_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    previous: Mapping[str, Column],
    total_before: Mapping[str, Column],
    following: Mapping[str, Column],
) -> DataFrame:
    """Compute window columns with hot keys spread over evenly sized range partitions (slices).

    The window runs within each slice, then values from its first and last rows are propagated to
    adjacent slices. Every range ends at a sampled row, so no intermediate slice is empty.
    """
    slice_window = Window.partitionBy(_SLICE, *keys).orderBy(*order_by)
    local_columns = _window_columns(slice_window, previous, total_before, following) | {
        "_opens_key": lag(_SLICE).over(slice_window).isNull(),
        "_closes_key": lead(_SLICE).over(slice_window).isNull(),
    }
    # Range boundaries are resampled on each evaluation, so materialize to keep the slices stable.
    result = sliced_df = materialize(
        df.repartitionByRange(*keys, *order_by)
        .withColumn(_SLICE, spark_partition_id())
        .withColumns(local_columns)
    )

    global_columns = {}
    if previous or total_before:
        carryover_df = _previous_slice_values(sliced_df, keys, previous, total_before)
        result = lookup_join(result, carryover_df, [_SLICE, *keys])
        global_columns |= {
            name: coalesce(name, f"_forward.{name}") for name in previous
        }
        global_columns |= {
            name: col(name) + zeroifnull(f"_forward.{name}") for name in total_before
        }
    if following:
        result = lookup_join(
            result, _next_slice_values(sliced_df, keys, following), [_SLICE, *keys]
        )
        global_columns |= {
            name: when(col("_closes_key"), col(f"_back.{name}")).otherwise(col(name))
            for name in following
        }
    return result.withColumns(global_columns).drop(
        _SLICE, "_opens_key", "_closes_key", "_forward", "_back"
    )


def _previous_slice_values(
    sliced_df: DataFrame,
    keys: Sequence[str],
    previous: Mapping[str, Column],
    total_before: Mapping[str, Column],
) -> DataFrame:
    """For each slice, return the cumulative values of the last key in the previous slice."""
    end_values = {name: coalesce(value, name) for name, value in previous.items()}
    end_values |= {
        name: col(name) + zeroifnull(value) for name, value in total_before.items()
    }
    last_rows = _slice_boundary_rows(
        sliced_df.filter("_closes_key"), keys, end_values, max_by
    )
    running_window = Window.partitionBy(*keys).orderBy(_SLICE)
    running_values = {name: last(name, True).over(running_window) for name in previous}
    running_values |= {name: F.sum(name).over(running_window) for name in total_before}
    carryover_df = last_rows.select(
        _SLICE, *keys, struct(*alias_columns(running_values)).alias("_forward")
    )
    return carryover_df.withColumn(_SLICE, col(_SLICE) + 1)


def _next_slice_values(
    sliced_df: DataFrame, keys: Sequence[str], following: Mapping[str, Column]
) -> DataFrame:
    """For each slice, return the values of the first row in the next slice."""
    start_values = {"_back": struct(*alias_columns(following))}
    first_rows = _slice_boundary_rows(
        sliced_df.filter("_opens_key"), keys, start_values, min_by
    )
    return first_rows.withColumn(_SLICE, col(_SLICE) - 1)


def _slice_boundary_rows(
    key_boundaries: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return the minimum or maximum key of each slice, with its row's values."""
    boundary_row = agg_func(struct(*keys, *alias_columns(values)), struct(*keys))
    return (
        key_boundaries.groupBy(_SLICE)
        .agg(boundary_row.alias("_edge"))
        .select(_SLICE, "_edge.*")
    )
