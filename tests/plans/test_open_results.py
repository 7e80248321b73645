"""Test approximate and nondeterministic queries against exact results from DuckDB."""

import bisect
import math

import pandas as pd
import pytest

from sluicebox.plans.catalog import all_queries
from sluicebox.plans.definitions import SqlDefinitions
from tests.compare import row_multiset, to_records, rows, run_sql

# The dirty rows are random, so there is nothing in them for a model to learn.
on_ordinary_feed = pytest.mark.parametrize("extract", ["ordinary"], indirect=True)


@pytest.fixture
def query(spark, extract):
    return lambda name: all_queries()[name](spark, str(extract)).toArrow()


@pytest.fixture
def exact(extract):
    definitions = SqlDefinitions()
    names = ("silver_staging", "valid_events", "gold_edit_reverts")
    ctes = ", ".join(f"{name} AS (\n{definitions.statement(name)})" for name in names)
    return lambda sql: run_sql(f"WITH {ctes} {sql}", extract)


def area_under_curve(scored, label_col):
    held_out = scored.to_pandas().query("held_out").dropna(subset=[label_col])
    ranks = held_out.score.rank()[held_out[label_col].astype(bool)]
    positives = len(ranks)
    negatives = len(held_out) - len(ranks)
    return (ranks.sum() - positives * (positives + 1) / 2) / (positives * negatives)


def test_valid_stream_deduplicates_to_one_intact_accepted_row_per_event(query, exact):
    deduplicated = query("silver_valid_stream")
    passing = exact("FROM silver_staging WHERE _dq_failure_reasons = ''")
    accepted = passing.drop("_dq_failure_reasons")
    assert not row_multiset(deduplicated) - row_multiset(accepted)
    assert rows(deduplicated, "_event_id") == sorted(
        row_multiset(accepted, "_event_id")
    )


def test_review_sample_draws_source_rows_from_every_failure_combination(query, exact):
    sample = query("rejected_review_sample")
    staging = exact("FROM silver_staging")
    reason_counts = row_multiset(staging, "_dq_failure_reasons")
    stratum_sizes = {
        reasons: size for (reasons,), size in reason_counts.items() if reasons
    }
    expected = [
        (name, n + 1, size)
        for name, size in stratum_sizes.items()
        for n in range(min(size, 20))
    ]
    assert rows(sample, "_dq_failure_reasons", "pick", "stratum_rows") == sorted(
        expected
    )
    sampled_events = sample.drop(["pick", "stratum_rows"])
    assert not row_multiset(sampled_events) - row_multiset(
        staging, *sampled_events.column_names
    )


def test_sized_table_has_one_file_per_small_date_partition(query, exact):
    expected = exact("""
        SELECT dt, count(*) AS n, count(DISTINCT wiki), sum(length_new)::BIGINT, 1, count(*)
        FROM valid_events GROUP BY dt""")
    assert rows(query("write_sized_table")) == rows(expected)


def test_clustering_colocates_each_wiki_in_few_files(query, exact):
    report = query("cluster_by_wiki_time")
    expected = exact(
        """
        SELECT wiki, count(*), min(meta_dt), max(meta_dt) FROM valid_events GROUP BY 1"""
    )
    assert rows(report.drop(["files_touched", "table_files"])) == rows(expected)
    (num_files,) = set(report["table_files"].to_pylist())
    assert (
        num_files >= 8
        and sum(report["files_touched"].to_pylist()) < report.num_rows + num_files
    )


def test_approx_unique_editors_is_within_tolerance(query, exact):
    reference = exact("""
        SELECT wiki, period, min(if(period = 'all', dt, start)), count(*), count(DISTINCT "user")
        FROM (
            SELECT *, unnest(['day', 'week', 'all']) AS period,
                unnest([dt, date_trunc('week', dt)::DATE, NULL]) AS start
            FROM valid_events WHERE type = 'edit' AND "user" IS NOT NULL AND dt IS NOT NULL
        ) GROUP BY wiki, period, start""")
    for actual, expected in zip(
        rows(query("approx_unique_editors")), rows(reference), strict=True
    ):
        assert actual[:4] == expected[:4] and abs(actual[4] - expected[4]) <= max(
            2, 0.05 * expected[4]
        )


def test_approx_latency_percentiles_are_observed_values_within_rank_tolerance(
    query, exact
):
    reference = exact("""
        SELECT _producer_instance, dt, list_sort(list(_ingestion_latency_seconds))
        FROM valid_events WHERE _ingestion_latency_seconds IS NOT NULL GROUP BY ALL""")
    estimates = rows(query("approx_latency_percentiles"))
    for actual, (*group_key, values) in zip(estimates, rows(reference), strict=True):
        assert actual[:3] == (*group_key, len(values))
        tolerance = 0.005 * len(values) + 1
        for estimate, quantile in zip(actual[3:], (0.5, 0.95, 0.99), strict=True):
            min_rank = bisect.bisect_left(values, estimate) + 1
            max_rank = bisect.bisect(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_approx_hot_pages_is_within_error_bounds(query, exact):
    counts = row_multiset(
        exact("SELECT wiki, title FROM silver_staging WHERE wiki || title IS NOT NULL")
    )
    total = counts.total()
    estimates = {
        (wiki, title): estimate
        for wiki, title, estimate in rows(query("approx_hot_pages"))
    }
    assert (
        estimates.keys()
        >= {page for page, count in counts.items() if count >= total / 2000}
        > set()
    )
    for page, estimate in estimates.items():
        assert counts[page] >= total / 4000 >= abs(estimate - counts[page])


def test_approx_seen_events_has_no_false_negatives_and_few_false_positives(
    query, exact
):
    reference = exact("""
        SELECT _event_id, count(*),
            coalesce(_event_id IN (SELECT _event_id FROM recent_changes), false)
        FROM replayed_changes WHERE _event_id IS NOT NULL GROUP BY 1""")
    pairs = list(zip(rows(query("approx_seen_events")), rows(reference), strict=True))
    assert all(
        actual[:2] == expected[:2] and actual[2] >= expected[2]
        for actual, expected in pairs
    )
    unseen_id_flags = [actual[2] for actual, expected in pairs if not expected[2]]
    assert len(unseen_id_flags) > 100 and sum(unseen_id_flags) <= 0.02 * len(
        unseen_id_flags
    )


@on_ordinary_feed
def test_bot_classifier_meets_auc_threshold_on_held_out_accounts(query, exact):
    scored = query("bot_account_classifier")
    labels = exact("""
        SELECT "user", avg(bot::INT) > 0.5, right(min(_event_id), 1) IN ('0', '1', '2', '3')
        FROM valid_events WHERE "user" IS NOT NULL GROUP BY 1""")
    assert rows(scored.drop("score")) == rows(labels)
    assert all(0 <= row["score"] <= 1 for row in to_records(scored))
    assert area_under_curve(scored, "label") > 0.9


@on_ordinary_feed
def test_revert_model_meets_auc_threshold_on_held_out_edits(query, exact):
    scored = query("revert_risk_model")
    labels = exact("""
        SELECT _event_id, _event_id IN (SELECT _event_id FROM gold_edit_reverts),
            meta_dt >= '2024-01-24'
        FROM valid_events WHERE type = 'edit'""")
    assert rows(scored.drop("score")) == rows(labels)
    assert all(0 <= row["score"] <= 1 for row in to_records(scored))
    assert area_under_curve(scored, "reverted") > 0.75


@on_ordinary_feed
def test_forecast_outperforms_seasonal_naive_baseline(query, exact):
    counts = row_multiset(
        exact("SELECT wiki, date_trunc('hour', meta_dt) AS hour FROM valid_events")
    )
    start = pd.Timestamp("2024-01-01")
    end = pd.Timestamp("2024-01-24")
    training_counts = {
        key: count for key, count in counts.items() if start <= key[1] < end
    }
    forecast = rows(query("hourly_volume_forecast"))
    hours = pd.date_range(end, periods=168, freq="h").to_pydatetime()
    wikis = sorted({wiki for wiki, _ in training_counts})
    assert [row[:3] for row in forecast] == [
        (w, h, counts[w, h]) for w in wikis for h in hours
    ]
    actual = [row[2] for row in forecast]
    estimates = [row[3] for row in forecast]
    baseline = [
        counts[wiki, hour - pd.Timedelta(weeks=1)] for wiki, hour, *_ in forecast
    ]
    assert min(estimates) >= 0
    assert math.dist(estimates, actual) < 0.85 * math.dist(baseline, actual)
    assert sum(estimates) == pytest.approx(
        7 * sum(training_counts.values()) / 23, rel=0.1
    )
