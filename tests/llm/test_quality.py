"""Low-quality documents in these tests are generated by corrupting synthetic text."""

import numpy as np
import pytest
from pyarrow import parquet
from pyspark.sql.functions import lit

from sluicebox.llm.definitions import TEXT_STATISTICS_SQL
from sluicebox.llm.mcd import chi_square_quantile, fit_mcd, squared_mahalanobis_distance
from sluicebox.llm.quality import evaluate_quality
from sluicebox.llm.queries import document_quality
from sluicebox.llm.text_statistics import with_text_statistics
from tests.compare import assert_same_rows, physical_plan, rows, run_sql
from tests.llm.corpus import (
    assert_clashing_columns_untouched,
    documents,
    generate_text,
    with_clashing_columns,
)


def test_counts_words_covered_by_repeated_ngrams(spark):
    ngram = "a b c d e f g h"
    cases = {
        ngram: 0,
        f"{ngram} x {ngram}": 16,
        f"{ngram} i y {ngram} i z": 18,
        f"{ngram} x a b c d e f g": 0,
        "w " * 8: 0,
        "w " * 9: 9,
    }
    stats_df = with_text_statistics(documents(spark, cases))
    assert "Python" not in physical_plan(stats_df)
    assert dict(rows(stats_df, "text", "n_repeat_words")) == cases


def test_chi_square_quantiles_match_published_table():
    quantiles = [
        chi_square_quantile(*case) for case in ((0.975, 1), (0.5, 2), (0.99, 6))
    ]
    assert quantiles == pytest.approx([5.024, 1.386, 16.812], abs=1e-3)


def test_mcd_is_robust_to_outlier_cluster_that_biases_sample_covariance(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 360], [360, 400]])
    inliers = rng.multivariate_normal([0, 0], covariance, 7000)
    outliers = rng.normal([40, -40], 3, (3000, 2))
    samples = np.vstack([inliers, outliers]).round()
    data = [(0, point) for point in samples.tolist()] + [(1, [5.0, 5.0])] * 3
    points_df = spark.createDataFrame(data, "pool long, point array<double>")
    models_df = fit_mcd(points_df, dimensions=2, support=0.6)
    models = dict(models_df.collect())
    assert models[1] == ([5, 5], [1, 0, 1])
    a, b, c = models[0].inverse
    assert models[0].centre == pytest.approx([0, 0], abs=1)
    assert np.linalg.inv([[a, b], [b, c]]) == pytest.approx(covariance, rel=0.08)
    is_outlier = squared_mahalanobis_distance(2) > chi_square_quantile(0.9999, 2)
    assert 3000 <= points_df.join(models_df, "pool").filter(is_outlier).count() < 3010
    offset = outliers.mean(axis=0) - samples.mean(axis=0)
    assert offset @ np.linalg.inv(np.cov(samples.T)) @ offset < 3


def test_quality_is_evaluated_per_group(spark):
    def generate_tabular_text(seed):
        return generate_text(150, seed).replace(" ", " | ")

    cases = [(generate_text(150, n), "web", True) for n in range(60)]
    cases += [(generate_tabular_text(n), None, True) for n in range(60)]
    cases += [
        (generate_tabular_text(0), "web", False),
        (generate_text(150, 0), None, False),
        (None, "web", False),
    ]
    cases += [(generate_text(150, 1).upper(), "web", False)] * 2 + [
        (generate_text(19, 0), "web", False)
    ]
    texts, sources, expected = map(list, zip(*cases))
    docs_df = with_clashing_columns(documents(spark, texts, sources=sources))
    quality_df = evaluate_quality(
        with_text_statistics(docs_df.withColumn("kept", lit("old")))
    )
    assert_clashing_columns_untouched(quality_df)
    assert [is_kept for _, is_kept in rows(quality_df, "doc_id", "kept")] == expected


def test_distance_is_sensitive_to_one_extra_character(spark):
    counts = {"n_words": 1000, "n_distinct_words": 500, "n_lines": 50}
    counts |= dict.fromkeys(
        ["n_symbols", "n_capitals", "n_dup_lines", "n_repeat_words"], 0
    )
    constant_columns = {name: lit(count) for name, count in counts.items()}
    quality_df = evaluate_quality(
        spark.range(5000, 5060).toDF("word_chars").withColumns(constant_columns),
        groups=(),
    )
    distances = [
        distance for _, distance in rows(quality_df, "word_chars", "distance")[-20:]
    ]
    assert (np.diff(distances) > 0).all()


def test_small_group_falls_back_to_language_level_estimate(spark):
    texts = [generate_text(150, n) for n in range(60)] + [
        generate_text(150, n).upper() for n in range(3)
    ]
    docs_df = documents(spark, texts, sources=["web"] * 60 + ["shouting"] * 3)
    quality_df = evaluate_quality(with_text_statistics(docs_df))
    assert set(rows(quality_df, "source", "kept")) == {
        ("web", True),
        ("shouting", False),
    }


def test_statistics_match_sql_definition_and_predictions_match_labels(spark, corpus):
    quality_df = document_quality(spark, str(corpus))
    assert_same_rows(
        quality_df.drop("kept", "distance"), run_sql(TEXT_STATISTICS_SQL, corpus)
    )
    assert quality_df.filter("base_failed AND kept").isEmpty()
    if (corpus / "labels.parquet").exists():
        labels = dict(
            rows(parquet.read_table(corpus / "labels.parquet"), "doc_id", "quality")
        )
        predictions = rows(quality_df.filter("NOT base_failed"), "doc_id", "kept")
        keep_rates = [
            np.mean(
                [is_kept for doc_id, is_kept in predictions if labels.get(doc_id) == q]
            )
            for q in (0, 1)
        ]
        assert keep_rates[0] < 0.3 and keep_rates[1] > 0.95
