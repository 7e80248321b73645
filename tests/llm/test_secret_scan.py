"""Every credential in here is made up for the tests and was never valid."""

import hashlib
import re

import numpy as np
import pytest
from pyarrow import parquet

from sluicebox.llm.char_cnn import CharNetwork, Passage, encode_windows
from sluicebox.llm.definitions import PATTERN_COUNTS_SQL
from sluicebox.llm.queries import document_secrets
from sluicebox.llm.secret_examples import generate_synthetic_findings
from sluicebox.llm.secret_scan import find_secrets, redact_secrets, train_secret_model
from tests.compare import assert_same_rows, to_records, run_sql
from tests.llm.corpus import (
    assert_clashing_columns_untouched,
    documents,
    generate_text,
    read_stored_documents,
    table,
    with_clashing_columns,
)

HEX = "9f3c07e1b5a2d8460cfe71b3"
RANDOM = "q7ZkP2xVb9LmT4wRc8NyH3dJf6Gs"
KEYWORD = r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?"


@pytest.fixture(scope="module")
def background(spark):
    return documents(spark, [generate_text(60, n) for n in range(100)])


@pytest.fixture(scope="module")
def model(background):
    return train_secret_model(generate_synthetic_findings(background))


@pytest.fixture
def scan(spark, model):
    def scan_texts(*texts):
        result = (
            find_secrets(documents(spark, texts), model).orderBy("doc_id").collect()
        )
        return [
            [(s.kind, row.text[s.start : s.end]) for s in row.secrets] for row in result
        ]

    return scan_texts


def test_backpropagation_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = CharNetwork(
        *(layer.astype(np.float64) for layer in CharNetwork.untrained(rng))
    )
    passages = [Passage("key = ", RANDOM, ";"), Passage("é", "readme2", "")]
    labels = np.array([1, 0])

    def compute_loss():
        logits = network.logits(passages)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for layer, gradient in zip(
        network, network.gradients(encode_windows(passages)[1], labels)
    ):
        perturbation = 1e-8 * rng.normal(size=layer.shape)
        loss_before = compute_loss()
        layer += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_model_meets_recall_target_and_is_calibrated_on_holdout_data(background, model):
    holdout = generate_synthetic_findings(background, count=4000, seed=1).collect()
    probabilities = model.probabilities([Passage(*row[:3]) for row in holdout])
    is_secret = np.array([row.is_secret for row in holdout])
    assert np.mean(probabilities[is_secret] >= model.threshold) > 0.97
    assert np.mean(probabilities[~is_secret] >= model.threshold) < 0.03
    assert np.mean((probabilities - is_secret) ** 2) < 0.02


def test_higher_recall_target_lowers_threshold(background):
    findings_df = generate_synthetic_findings(background, count=2000)
    low_recall_model, high_recall_model = (
        train_secret_model(findings_df, recall, steps=10) for recall in (0.5, 0.99)
    )
    assert high_recall_model.threshold < low_recall_model.threshold == 0.5
    with pytest.raises(ValueError, match="at least four"):
        train_secret_model(findings_df.filter("is_secret"))


def test_patterns_match_left_to_right_and_short_matches_suppress_overlaps(scan):
    cases = {
        f'😀 Api_Key": "{HEX}"': [("assign", HEX), ("hex", HEX)],
        "token=secret =averylongword": [],
        "paſſword = averylongword": [],
        f"AKIA{'X' * 13} AKIA{'X' * 14} {'a' * 15}": [("access", f"AKIA{'X' * 14}")],
        None: [],
        "": [],
    }
    assert scan(*cases) == list(cases.values())


def test_model_uses_both_context_and_token_format(scan):
    long_text = generate_text(50_000, 0)
    assert scan(
        f"{long_text} Authorization: Bearer {RANDOM}",
        f"clone with ghp_{RANDOM} today",
        "the password is SummerOrder2024",
    ) == [
        [("model", RANDOM)],
        [("model", f"ghp_{RANDOM}")],
        [("model", "SummerOrder2024")],
    ]
    benign_texts = [
        f"sha256: {HEX.upper()}",
        "see SummerOrder2024",
        "ann@mail7.example.com",
    ]
    assert (
        scan(*benign_texts, "call getAccountHandler2 in /var/log/app_2024.txt")
        == [[]] * 4
    )


def test_redaction_merges_overlapping_findings_and_removes_all_secrets(spark, model):
    texts = [f"é token = '{HEX}-x' and {HEX}.", None, "plain", f"Bearer {RANDOM}"] * 2
    redacted_df = redact_secrets(with_clashing_columns(documents(spark, texts)), model)
    assert_clashing_columns_untouched(redacted_df)
    rescanned = find_secrets(redacted_df, model).orderBy("doc_id").collect()
    expected = [
        "é token = '[SECRET]' and [SECRET].",
        None,
        "plain",
        "Bearer [SECRET]",
    ] * 2
    assert [(row.text, row.secrets) for row in rescanned] == [
        (text, []) for text in expected
    ]


def test_counts_match_sql_definition_with_no_false_positives_in_prose(spark, corpus):
    docs = read_stored_documents(corpus)
    secrets_df = document_secrets(spark, str(corpus))
    assert_same_rows(
        secrets_df.drop("base_sha256", "spans"), run_sql(PATTERN_COUNTS_SQL, corpus)
    )
    for row in to_records(secrets_df):
        assert row["base_sha256"] == hashlib.sha256(row["spans"].encode()).hexdigest()
        for span in filter(None, row["spans"].split(",")):
            kind, start, end = span.split(":")
            value = docs[row["doc_id"]]["text"][int(start) : int(end)]
            if kind == "assign":
                value = value[re.match(KEYWORD, value).end() :]
            assert int(value, 16)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [
        f'😀 Api_Key": "{HEX}" password = tooshort',
        *(generate_text(60, n) for n in range(100)),
    ]
    parquet.write_table(table(texts), tmp_path / "documents.parquet")
    (row,) = to_records(document_secrets(spark, str(tmp_path)).filter("doc_id = 0"))
    assert (row["n_assign"], row["n_access"], row["n_hex"]) == (1, 0, 1)
    assert row["spans"] == "assign:2:37,hex:13:37"
    assert row["base_sha256"] == hashlib.sha256(b"assign:2:37,hex:13:37").hexdigest()
