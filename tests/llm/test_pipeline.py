"""The credential in here is made up for the test."""

from collections import Counter

import pytest

import corpus_pipeline
from sluicebox.llm.queries import near_duplicates
from sluicebox.sources.scratch import materialize
from tests.compare import to_records, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_untouched,
    documents,
    generate_text,
    with_clashing_columns,
)


def test_each_stage_processes_previous_stage_output(spark):
    langs = ["aa", "bb"] * 20
    texts = [generate_text(100, index, lang) for index, lang in enumerate(langs)]
    texts += [
        None,
        "123 456",
        texts[0].upper(),
        f"{generate_text(100, 'key')} token = 0a1b2c3d4e5f6a7b8c",
    ]
    sources = ["a", "b"] * 20 + ["a"] * 4
    docs = documents(spark, texts, langs=langs + [None] * 4, sources=sources)
    outputs = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, ""))
        outputs[name] = sorted(to_records(docs), key=lambda row: row["doc_id"])
    ids = {
        name: [row["doc_id"] for row in records] for name, records in outputs.items()
    }
    assert (
        ids["language_id"] == [*range(40), 42, 43]
        and outputs["language_id"][-1]["lang"] == "aa"
    )
    assert ids["simhash_near_dedup"] == ids["secret_scan"] == [*range(40), 43]
    *clean, redacted = outputs["secret_scan"]
    assert [row["text"] for row in clean] == texts[:40]
    assert redacted["text"].endswith("= [SECRET]") and redacted["n_chars"] == len(
        redacted["text"]
    )
    assert Counter(row["source"] for row in outputs["source_mixing"]) == {
        "a": 42,
        "b": 19,
    }
    assert ids["sentencepiece"] == ids["source_mixing"]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_edge_cases_and_duplicates_and_preserves_extra_columns(
    spark, name, stage
):
    count = len(EDGE_CASE_TEXTS)
    edge_cases = documents(
        spark,
        EDGE_CASE_TEXTS,
        langs=["aa", None] * (count // 2),
        sources=[None] * count,
    )
    docs = with_clashing_columns(
        edge_cases.union(edge_cases).union(documents(spark, ["no id"], ids=[None]))
    )
    result = stage(spark, docs, "")
    assert_clashing_columns_untouched(result)
    assert name == "sentencepiece" or result.dtypes == docs.dtypes


def test_deduplication_does_not_broadcast_fingerprint_variants(spark, variant_joins):
    docs = documents(
        spark, [generate_text(50, 1), generate_text(50, 2), generate_text(50, 1)]
    )
    assert rows(corpus_pipeline.keep_one_of_each_group(spark, docs, ""), "doc_id") == [
        (0,),
        (1,),
    ]
    assert variant_joins == ["SortMergeJoin"]


def test_language_filter_keeps_texts_with_letters_when_all_labels_are_null(spark):
    docs = documents(spark, ["word", "123", None], langs=[None] * 3)
    assert rows(corpus_pipeline.keep_identified_languages(spark, docs, ""), "text") == [
        ("word",)
    ]


def test_pipeline_outputs_at_most_two_copies_of_one_document_per_duplicate_group(
    spark, corpus
):
    result = to_records(corpus_pipeline.run(spark, str(corpus)))
    copy_counts = Counter(row["doc_id"] for row in result)
    component_ids = dict(
        rows(near_duplicates(spark, str(corpus)), "doc_id", "component_id")
    )
    assert bool(result) == bool(component_ids) and set(copy_counts.values()) <= {1, 2}
    assert len({component_ids[doc_id] for doc_id in copy_counts}) == len(copy_counts)
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"]) > 0 for row in result
    )
