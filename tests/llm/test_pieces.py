import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from sluicebox.llm.arrays import code_points
from sluicebox.llm.pieces import PieceModel, decode_pieces, encode_pieces
from sluicebox.llm.queries import PIECE_VOCABULARY, document_pieces
from sluicebox.llm.tokenizer import resolve_vocabulary_path
from sluicebox.llm.viterbi import NO_PIECE, ViterbiSegmenter
from tests.compare import rows
from tests.llm.corpus import (
    DETERMINISTIC_SETTINGS,
    assert_clashing_columns_untouched,
    documents,
    read_stored_documents,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_vocabulary_path(PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def model():
    return PieceModel(resolve_vocabulary_path(PIECE_VOCABULARY))


def test_unigram_viterbi_score_matches_brute_force():
    rng = random.Random(0)
    multi_char_pieces = (
        "".join(rng.choices("abc", k=rng.randint(2, 4))) for _ in range(30)
    )
    vocabulary = sorted({*"abc", *multi_char_pieces})
    scores = {piece: rng.uniform(-9, -1) for piece in vocabulary}

    def best_score(word):
        prefixes = filter(word.startswith, vocabulary)
        return max(
            (scores[piece] + best_score(word[len(piece) :]) for piece in prefixes),
            default=0,
        )

    words = ["".join(rng.choices("abc", k=rng.randint(0, 9))) for _ in range(200)]
    segmenter = ViterbiSegmenter(
        dict(zip(vocabulary, range(len(vocabulary)))),
        list(scores.values()),
        merged=False,
    )
    characters, lengths = code_points(pa.array(words))
    ends_by_word = np.split(
        segmenter.piece_ends(characters, lengths), np.cumsum(lengths)[:-1]
    )
    for word, piece_ends in zip(words, ends_by_word):
        pieces = [
            vocabulary[piece_id] for piece_id in piece_ends if piece_id != NO_PIECE
        ]
        assert "".join(pieces) == word
        assert sum(map(scores.get, pieces)) == pytest.approx(best_score(word))


@given(st.lists(st.text() | st.text(" -=ae\r\n▁é😀", max_size=60), max_size=5))
@DETERMINISTIC_SETTINGS
def test_encode_and_decode_match_sentencepiece(library, model, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_merges_match_sentencepiece_for_concatenated_pieces_and_tied_scores(
    library, model
):
    rng = random.Random(1)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(259, len(library))]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 5))) for _ in range(20_000)]
    texts += [character * count + "x" for character in " -=.a" for count in range(70)]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_document_pieces_match_sentencepiece_and_round_trip(spark, library, corpus):
    texts = {
        doc_id: row["text"] or ""
        for doc_id, row in read_stored_documents(corpus).items()
    }
    encoded = {doc_id: tuple(library.encode(text)) for doc_id, text in texts.items()}
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in encoded.items()]
    assert rows(document_pieces(spark, str(corpus))) == expected


def test_round_trip_fails_only_for_literal_whitespace_marker(spark, model):
    docs = with_clashing_columns(documents(spark, [" a ", "a▁b"]))
    encoded = encode_pieces(docs, model, verify=True)
    assert rows(encoded, "doc_id", "round_trip") == [(0, True), (1, False)]
    assert_clashing_columns_untouched(decode_pieces(encoded, model))


def test_decode_handles_null_special_and_invalid_ids(spark, library, model):
    hello_ids = library.encode("hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    cases = [
        None,
        [],
        [1, *hello_ids, 2],
        [None, -5, *hello_ids, 10**6],
        [lead_byte_id],
        [0],
    ]
    ids_df = spark.createDataFrame(list(enumerate(cases)), "n int, ids array<int>")
    texts = [row.text for row in decode_pieces(ids_df, model).orderBy("n").collect()]
    assert texts == [None, "", "hello", "hello", "�", library.decode([0])]
