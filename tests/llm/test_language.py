import itertools
import zlib

import numpy as np
import pytest
from pyarrow import parquet

from sluicebox.llm import crf
from sluicebox.llm.language import (
    fit_language_model,
    identify_language,
    train_language_model,
)
from sluicebox.llm.queries import document_languages
from tests.compare import assert_same_rows, to_records
from tests.llm.corpus import (
    SYLLABLES,
    assert_clashing_columns_untouched,
    documents,
    generate_text,
    read_stored_documents,
    table,
    with_clashing_columns,
)

LENGTHS = np.array([3, 0, 1, 5, 3])


@pytest.fixture(scope="module")
def model():
    return fit_language_model(
        {lang: [generate_text(3000, 0, lang)] for lang in SYLLABLES}, steps=30
    )


@pytest.fixture
def chains():
    rng = np.random.default_rng(0)
    return rng.normal(size=(LENGTHS.sum(), 3)), rng.normal(size=(3, 3))


def path_probabilities(scores, transitions):
    """Compute the probability of every label sequence for one chain by brute force."""
    paths = list(itertools.product(range(3), repeat=len(scores)))
    path_scores = [
        scores[range(len(path)), path].sum() + transitions[path[:-1], path[1:]].sum()
        for path in paths
    ]
    return dict(zip(paths, np.exp(path_scores) / np.exp(path_scores).sum()))


@pytest.mark.parametrize("block", [1, 2, 3, 256])
def test_marginals_match_brute_force(chains, block):
    scores, transitions = chains
    expected = [
        sum(
            p * np.eye(3)[list(path)]
            for path, p in path_probabilities(chain_scores, transitions).items()
        )
        for chain_scores in np.split(scores, np.cumsum(LENGTHS)[:-1])
    ]
    assert crf.compute_marginals(scores, LENGTHS, transitions, block) == pytest.approx(
        np.vstack(expected)
    )


@pytest.mark.parametrize("spread", [0.05, 100])
def test_long_chain_marginals_are_independent_of_block_size(spread):
    lengths = np.array([5000, 0, 256, 257, 1])
    scores = (
        np.random.default_rng(0)
        .normal(0, spread, (lengths.sum(), 4))
        .astype(np.float32)
    )
    transitions = 8 * np.eye(4, dtype=np.float32)
    expected = crf.compute_marginals(scores, lengths, transitions, block=lengths.max())
    assert crf.compute_marginals(scores, lengths, transitions) == pytest.approx(
        expected, abs=1e-4
    )


def test_gradients_match_finite_differences(chains):
    labels = np.arange(LENGTHS.sum()) ** 2 % 3
    split_indices = np.cumsum(LENGTHS)[:-1]

    def log_likelihood():
        sequences = zip(
            np.split(chains[0], split_indices), np.split(labels, split_indices)
        )
        return sum(
            np.log(path_probabilities(scores, chains[1])[tuple(true_labels)])
            for scores, true_labels in sequences
        )

    for values, gradient in zip(
        chains, crf.gradients(chains[0], LENGTHS, chains[1], labels)
    ):
        for index in np.ndindex(values.shape):
            baseline = log_likelihood()
            values[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_code_switched_text_is_split_into_language_spans(spark, model):
    text = f"{generate_text(30, 1, 'aa')} 42 {generate_text(10, 1, 'cc').upper()} {generate_text(20, 1, 'bb')}"
    (row,) = identify_language(documents(spark, [text]), model).collect()
    assert row.lang_spans == [("aa", 0, 30), ("cc", 31, 41), ("bb", 41, 61)]
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(0.5, abs=0.02))


def test_unknown_word_inherits_language_from_context(spark, model):
    texts = [
        f"{generate_text(5, 2, lang)} qqq {generate_text(5, 3, lang)}"
        for lang in SYLLABLES
    ]
    predictions = identify_language(documents(spark, texts), model).collect()
    assert [row.lang_spans for row in predictions] == [
        [(lang, 0, 11)] for lang in SYLLABLES
    ]


def test_long_text_is_scored_without_truncation(spark, model):
    docs = documents(
        spark,
        [f"{generate_text(20_000, 4, 'aa')} {generate_text(30_000, 4, 'bb')}"] * 2,
    )
    result = identify_language(with_clashing_columns(docs), model)
    assert_clashing_columns_untouched(result)
    assert (
        result.select("lang_pred", "score").collect()
        == [("bb", pytest.approx(0.6, 0.01))] * 2
    )


def test_training_includes_rare_language_despite_class_imbalance(spark):
    texts = [generate_text(50, 0, "aa")] * 3000 + [
        generate_text(50, 0, "cc"),
        "123",
        None,
    ]
    docs = documents(spark, texts, langs=["aa"] * 3000 + ["cc", "digits", "none"])
    assert train_language_model(docs, rows_per_language=5).languages == ["aa", "cc"]


def test_predicts_every_document_with_high_held_out_accuracy(spark, corpus):
    docs = read_stored_documents(corpus)
    predictions = to_records(document_languages(spark, str(corpus)))
    assert sorted(row["doc_id"] for row in predictions) == list(docs)
    for row in predictions:
        has_letter = any(map(str.isalpha, docs[row["doc_id"]]["text"] or ""))
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert (row["lang_pred"] != "und") == has_letter == (0 < row["score"] <= 1)
    is_correct = [
        row["lang_pred"] == docs[row["doc_id"]]["lang"]
        for row in predictions
        if row["held_out"]
    ]
    assert len(is_correct) < 100 or np.mean(is_correct) > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    langs = ["aa", "bb"] * 15
    texts = [generate_text(40, index, lang) for index, lang in enumerate(langs)]
    masked_langs = [
        "zz" if zlib.crc32(b"%d" % doc_id) % 3 == 1 else lang
        for doc_id, lang in enumerate(langs)
    ]
    for name, labels in (("true", langs), ("hidden", masked_langs)):
        (tmp_path / name).mkdir()
        parquet.write_table(
            table(texts, langs=labels), tmp_path / name / "documents.parquet"
        )
    assert_same_rows(
        *(document_languages(spark, str(folder)) for folder in tmp_path.iterdir())
    )
