"""Data quality rules, failure tagging and splitting into accepted and rejected rows.

A rule's condition is true when a row violates it. A condition that evaluates to NULL passes.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, isnull, lit, size

from sluicebox.functions.columns import (
    ColumnOrName,
    any_of,
    as_column,
    matching_condition_names,
)
from sluicebox.functions.text import has_control_characters
from sluicebox.functions.times import (
    reference_timestamp,
    utc_date,
    utc_hour,
    within_seconds,
)

FAILURE_REASONS = "_dq_failure_reasons"

# Blocking data quality dimensions, in the order they appear in the failure reasons.
DIMENSIONS = ("completeness", "validity", "accuracy", "consistency")


@dataclass(frozen=True)
class Rule:
    """A named check that belongs to a data quality dimension."""

    name: str
    dimension: str
    broken: Column


def rule_required(columns: Iterable[ColumnOrName]) -> Column:
    """Flag rows where any of the columns is NULL. Empty strings pass."""
    return any_of(isnull(column) for column in columns)


def rule_allowed_values(
    column: ColumnOrName, allowed_values: Iterable[object]
) -> Column:
    """Flag values that do not exactly match one of ``allowed_values``."""
    return ~as_column(column).isin(*allowed_values)


def rule_no_control_chars(columns: Iterable[ColumnOrName]) -> Column:
    """Flag rows where any column contains a C0 control character other than tab, LF or CR."""
    return any_of(has_control_characters(column) for column in columns)


def rule_implies(condition: Column, requirement: Column) -> Column:
    """Flag rows where ``condition`` is true but ``requirement`` is false."""
    return condition & ~requirement


def rule_in_range(column: ColumnOrName, bounds: tuple[int, int]) -> Column:
    """Flag values outside the inclusive ``bounds``."""
    return ~as_column(column).between(*bounds)


def rule_not_future(
    timestamp: ColumnOrName, tolerance_seconds: int, as_of: datetime | None = None
) -> Column:
    """Flag timestamps strictly more than ``tolerance_seconds`` after ``as_of`` (default: now)."""
    return ~within_seconds(reference_timestamp(as_of), timestamp, tolerance_seconds)


def rule_min_year(timestamp: ColumnOrName, year: int) -> Column:
    """Flag timestamps before the start of ``year`` in UTC."""
    return as_column(timestamp) < lit(datetime(year, 1, 1, tzinfo=timezone.utc))


def rule_partition_date(date: ColumnOrName, timestamp: ColumnOrName) -> Column:
    """Flag rows whose partition date differs from the timestamp's UTC date."""
    return as_column(date) != utc_date(timestamp)


def rule_partition_hour(hour: ColumnOrName, timestamp: ColumnOrName) -> Column:
    """Flag rows whose partition hour differs from the timestamp's UTC hour."""
    return as_column(hour) != utc_hour(timestamp)


def failure_reasons(rules: Iterable[Rule]) -> Column:
    """Return the distinct dimensions a row fails, in order of first appearance in ``rules``."""
    by_dimension: dict[str, list[Column]] = {}
    for rule in rules:
        by_dimension.setdefault(rule.dimension, []).append(rule.broken)
    return matching_condition_names(
        {name: any_of(checks) for name, checks in by_dimension.items()}
    )


def tag_failures(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `FAILURE_REASONS` column. Valid rows get an empty array, never NULL."""
    return rows.withColumn(FAILURE_REASONS, failure_reasons(rules))


def is_rejected(reasons: ColumnOrName = FAILURE_REASONS) -> Column:
    """Return whether a row has any failure reasons."""
    return size(reasons) > 0


def accepted_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that passed every rule, without the `FAILURE_REASONS` column."""
    return rows.filter(~is_rejected()).drop(FAILURE_REASONS)


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that failed at least one rule, including duplicates."""
    return rows.filter(is_rejected())


def format_reasons(reasons: ColumnOrName = FAILURE_REASONS) -> Column:
    """Format failure reasons for reports, e.g. ``validity+accuracy``; empty for accepted rows."""
    return array_join(reasons, "+")
