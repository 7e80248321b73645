"""Test the models for data leakage and for their behavior with limited training data."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from sluicebox.operators.scoring import fit_and_score
from sluicebox.plans.models.bots import score_accounts
from sluicebox.plans.models.reverts import score_edits
from sluicebox.plans.models.volume import forecast_volume
from tests.compare import assert_same_rows, rows
from tests.events import at, event, valid


def test_held_out_account_score_depends_on_edit_rate_not_bot_flag(spark):
    def make_account_events(user, id_suffix, is_bot, gap_seconds):
        return [
            event(
                f"{user}.{n}{id_suffix}",
                at(1, 0, n * gap_seconds),
                user=user,
                bot=is_bot,
            )
            for n in range(6)
        ]

    events = [
        row for n in range(20) for row in make_account_events(f"bot{n}", "f", True, 2)
    ]
    events += [
        row
        for n in range(20)
        for row in make_account_events(f"human{n}", "f", False, 5000)
    ]
    events += make_account_events("disguised", "0", False, 2) + make_account_events(
        "slandered", "3", True, 5000
    )
    events += make_account_events("unflagged", "f", None, 2)
    scored = {row.user: row for row in score_accounts(valid(spark, events)).collect()}
    assert scored["disguised"][1:3] == (False, True) and scored["unflagged"][1:3] == (
        None,
        False,
    )
    assert scored["disguised"].score == scored["unflagged"].score > 0.8
    assert scored["slandered"].score < 0.2


def test_edit_score_does_not_leak_future_events(spark):
    def make_page_events(title, day, user, is_reverted):
        edit = event(title, at(1, day=day), title=title, user=user)
        revert_fields = {"length_old": 120, "length_new": 100}
        revert = event(
            f"{title} undo", at(2, day=day), title=title, user="Bob", **revert_fields
        )
        return [edit, revert] if is_reverted else [edit]

    users = ["Ann", "~guest"]
    events = [
        row
        for n in range(40)
        for row in make_page_events(f"p{n}", 1, users[n % 2], n % 2)
    ]
    events += make_page_events("undone", 25, "~guest", True) + make_page_events(
        "stays", 25, "~guest", False
    )
    events += make_page_events("trusted", 25, "Ann", False) + [
        event("bare", user=None, bot=None, length=None)
    ]
    scored = {
        row[0]: row
        for row in score_edits(valid(spark, events), at(0, day=24)).collect()
    }
    assert (
        scored["undone"].reverted
        and scored["undone"].held_out
        and not scored["stays"].reverted
    )
    assert scored["undone"].score == scored["stays"].score > scored["trusted"].score
    assert 0 <= scored["bare"].score <= 1


def test_model_trained_on_sample_separates_close_feature_values(spark):
    labeled_df = spark.range(2000).selectExpr(
        "id",
        "0.75 + id / 8000 AS share",
        "share > 0.9 AS label",
        "id % 4 = 0 AS held_out",
    )
    scored = fit_and_score(
        labeled_df, "id", "label", "held_out", {"x": col("share")}, 500
    )
    assert scored.filter("held_out AND label <> (score > 0.5)").count() < 20


def test_single_class_training_data_falls_back_to_base_rate(spark):
    assert rows(score_accounts(valid(spark, [event("f")])), "score") == [
        (pytest.approx(1 / 3),)
    ]


def test_forecast_learns_seasonality_without_leaking_future_events(spark):
    events = [
        event(f"{day}.{n}", at(9, n, day=day)) for day in range(1, 15) for n in range(3)
    ]
    future_events = [
        event(f"later on {wiki}", at(5, day=15), wiki=wiki)
        for wiki in ("aawiki", "new")
    ]
    training_period = (date(2024, 1, 1), date(2024, 1, 14))
    forecast = forecast_volume(valid(spark, events + future_events), *training_period)
    nonzero_forecasts = rows(
        forecast.filter("forecast_count > 0"), "hour_start", "forecast_count"
    )
    assert nonzero_forecasts == [(at(9, day=day), 3) for day in range(15, 22)]
    nonzero_actuals = rows(forecast.filter("actual_count > 0"), "wiki", "hour_start")
    assert nonzero_actuals == [("aawiki", at(5, day=15))]
    training_only_forecast = forecast_volume(valid(spark, events), *training_period)
    assert_same_rows(
        forecast.drop("actual_count"), training_only_forecast.drop("actual_count")
    )
