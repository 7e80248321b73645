"""The damaged text and the credential in it are made up for the test."""

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from sluicebox.llm.fingerprints import with_fingerprint
from sluicebox.llm.language import fit_language_model, identify_language
from sluicebox.llm.mixing import mix_sources
from sluicebox.llm.near_duplicates import with_shingle_fingerprint
from sluicebox.llm.pieces import PieceModel, decode_pieces
from sluicebox.llm.queries import PIECE_VOCABULARY, WORD_VOCABULARY
from sluicebox.llm.token_files import read_token_files, write_token_files
from sluicebox.llm.tokenizer import JsonTokenizer, resolve_vocabulary_path
from sluicebox.sources.scratch import materialize
from tests.compare import rows
from tests.llm.corpus import generate_text

INVALID_UTF8 = b"kalu caf\xe9 mino token=0a1b2c3d4e5f6a7b8c pari \x80 suto\xf0"
DECODED_TEXT = INVALID_UTF8.decode(errors="replace")


@pytest.fixture
def twins(spark):
    """Return two documents: invalid UTF-8 and its equivalent with replacement characters."""
    binary_df = spark.createDataFrame(
        [(0, INVALID_UTF8), (1, DECODED_TEXT.encode())], "doc_id long, text binary"
    )
    metadata_columns = {
        "lang": lit("aa"),
        "source": lit("web"),
        "n_chars": lit(len(DECODED_TEXT)),
    }
    return materialize(
        binary_df.withColumns({"text": col("text").cast("string"), **metadata_columns})
    )


def labelled(docs):
    return identify_language(
        docs, fit_language_model({"aa": [generate_text(100, 0)]}, steps=1)
    )


@pytest.mark.parametrize(
    "operator",
    [with_fingerprint, lambda docs: with_shingle_fingerprint(docs, 3), labelled],
)
def test_invalid_utf8_gives_same_result_as_decoded_text(twins, operator):
    first, second = operator(twins).drop("doc_id", "text").collect()
    assert first == second


def test_token_files_store_same_ids_for_invalid_utf8_and_decoded_text(
    spark, twins, tmp_path
):
    write_token_files(
        twins, str(tmp_path), JsonTokenizer(resolve_vocabulary_path(WORD_VOCABULARY)), 1
    )
    first, second = read_token_files(spark, str(tmp_path)).select("ids").collect()
    assert first == second


def test_mix_sources_keeps_documents_with_invalid_utf8_source_name(twins):
    mix = mix_sources(
        twins.withColumn("source", col("text")), {DECODED_TEXT: 1}, "n_chars"
    )
    assert sorted(mix.select("doc_id", "copies").collect()) == [(0, 1), (1, 1)]


def test_pipeline_handles_invalid_utf8_end_to_end(spark, twins):
    docs = twins
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, ""))
    decoded = decode_pieces(docs, PieceModel(resolve_vocabulary_path(PIECE_VOCABULARY)))
    redacted = DECODED_TEXT.replace("0a1b2c3d4e5f6a7b8c", "[SECRET]")
    assert set(rows(decoded, "doc_id", "text")) == {(0, redacted)}
