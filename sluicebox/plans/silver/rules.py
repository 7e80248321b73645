"""Data quality rules for change events, applied to the output of `staging.prepare`."""

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql.functions import col

from sluicebox.functions.times import SAFE_EPOCH_RANGE, from_epoch
from sluicebox.operators.quality import (
    Rule,
    rule_allowed_values,
    rule_implies,
    rule_in_range,
    rule_min_year,
    rule_no_control_chars,
    rule_not_future,
    rule_partition_date,
    rule_partition_hour,
    rule_required,
)
from sluicebox.plans.schemas import EVENT_ID
from sluicebox.plans.settings import Settings


# Cached because building the rules takes hundreds of JVM calls and streams need them every batch.
@lru_cache(maxsize=8)
def event_rules(settings: Settings) -> tuple[Rule, ...]:
    """Return the default rules, plus the strict rules if ``settings.strict`` is enabled."""
    return (
        *default_rules(settings),
        *(strict_rules(settings) if settings.strict else ()),
    )


def default_rules(settings: Settings) -> list[Rule]:
    """Return the nine rules that every event must pass."""
    event_time = event_timestamp()
    in_future = rule_not_future(
        event_time, settings.future_tolerance_seconds, settings.as_of
    )
    out_of_range = rule_in_range("timestamp", SAFE_EPOCH_RANGE)
    new_with_old_length = rule_implies(col("type") == "new", col("length_old") == 0)
    return [
        Rule("missing_event_id", "completeness", rule_required([EVENT_ID])),
        Rule("missing_title", "completeness", rule_required(["title"])),
        Rule("missing_wiki", "completeness", rule_required(["wiki"])),
        Rule("missing_meta_dt", "completeness", rule_required(["meta_dt"])),
        Rule(
            "bad_type", "validity", rule_allowed_values("type", settings.allowed_types)
        ),
        Rule("control_in_title", "validity", rule_no_control_chars(["title"])),
        Rule("new_with_old_length", "accuracy", new_with_old_length),
        Rule("bad_timestamp", "accuracy", out_of_range | in_future),
        Rule("wrong_date", "consistency", rule_partition_date("dt", event_time)),
    ]


def strict_rules(settings: Settings) -> list[Rule]:
    """Return the strict rules. ``future_meta_dt`` stops clock skew from advancing the watermark."""
    event_time = event_timestamp()
    missing_detail = rule_required(["id", "type", "timestamp", "_ingested_at"])
    future_meta_dt = rule_not_future(
        "meta_dt", settings.future_tolerance_seconds, settings.as_of
    )
    return [
        Rule("missing_detail", "completeness", missing_detail),
        Rule("control_in_user", "validity", rule_no_control_chars(["user"])),
        Rule("too_old", "accuracy", rule_min_year(event_time, settings.min_year)),
        Rule("future_meta_dt", "accuracy", future_meta_dt),
        Rule("wrong_hour", "consistency", rule_partition_hour("hour", event_time)),
    ]


def event_timestamp() -> Column:
    """Convert the raw epoch to a timestamp, even far outside the silver tables' year range."""
    return from_epoch("timestamp", SAFE_EPOCH_RANGE)
