"""Queries that train and score the models on an extract or a warehouse."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from sluicebox.plans.events import PAGE_KEY, PUBLICATION_ORDER, SIZE_COLUMNS
from sluicebox.plans.feeds import open_feed, valid_events_of_type
from sluicebox.plans.models.bots import score_accounts
from sluicebox.plans.models.reverts import score_edits
from sluicebox.plans.models.volume import forecast_volume

# Session config options for the training period, as (key, default) pairs.
FIRST_TRAINING_DAY = ("sluicebox.training.first_day", "2024-01-01")
LAST_TRAINING_DAY = ("sluicebox.training.last_day", "2024-01-23")

_MODEL_INPUT_COLUMNS = (*PAGE_KEY, *PUBLICATION_ORDER, "user", "bot", *SIZE_COLUMNS)


def bot_account_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unflagged bots: one row per account, with a bot score based on its behaviour.

    A quarter of the accounts are ``held_out`` from training for model evaluation.
    """
    feed = open_feed(spark, data_dir)
    return score_accounts(
        feed.valid("type", *_MODEL_INPUT_COLUMNS, where=isnotnull("user"))
    )


def revert_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each edit's revert probability, for prioritizing the patrol queue.

    Edits after `LAST_TRAINING_DAY` are ``held_out`` from training.
    """
    holdout_start = datetime.combine(
        _day(spark, LAST_TRAINING_DAY) + timedelta(days=1), time()
    )
    edits_df = valid_events_of_type(
        open_feed(spark, data_dir), "edit", *_MODEL_INPUT_COLUMNS
    )
    return score_edits(edits_df, holdout_start)


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast event volume as a baseline for detecting outages and spikes.

    Return the forecast and actual counts per wiki and hour of the week after `LAST_TRAINING_DAY`.
    """
    training_period = _day(spark, FIRST_TRAINING_DAY), _day(spark, LAST_TRAINING_DAY)
    return forecast_volume(
        open_feed(spark, data_dir).valid("wiki", "meta_dt"), *training_period
    )


def _day(spark: SparkSession, setting: tuple[str, str]) -> date:
    return date.fromisoformat(spark.conf.get(*setting))
