import io
import zlib
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from sluicebox.llm.pieces import PieceModel, decode_pieces
from sluicebox.llm.queries import PIECE_VOCABULARY, WORD_VOCABULARY, stored_tokens
from sluicebox.llm.seekable import DamagedFileError, FrameReader, FrameWriter
from sluicebox.llm.token_files import (
    _resolve_file_system,
    read_token_files,
    write_token_files,
)
from sluicebox.llm.tokenizer import JsonTokenizer, resolve_vocabulary_path
from sluicebox.session import overriding
from tests.compare import rows
from tests.llm.corpus import (
    DETERMINISTIC_SETTINGS,
    documents,
    generate_text,
    read_stored_documents,
    with_clashing_columns,
)

CONTENTS = [b"first", b"", b"third" * 1000]
WORD_PARTS = [*"Jjs.,' \u030c", "<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_vocabulary_path(WORD_VOCABULARY))


@pytest.fixture(scope="module")
def tokenizer():
    return JsonTokenizer(resolve_vocabulary_path(WORD_VOCABULARY))


@pytest.fixture
def file() -> bytes:
    stream = io.BytesIO()
    writer = FrameWriter(stream)
    assert [writer.append(content) for content in CONTENTS] == [0, 1, 2]
    writer.finish()
    return stream.getvalue()


def encode_token_ids(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def test_frames_support_random_access_and_standard_zstd_decoding(file):
    reader = FrameReader(io.BytesIO(file))
    assert [reader.read(frame_index) for frame_index in (2, 1, 0)] == CONTENTS[::-1]
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        file, read_across_frames=True
    )
    assert zstd_reader.read() == b"".join(CONTENTS)


def test_corruption_is_detected_and_isolated_to_its_frame(file):
    # Deliberately corrupt the first frame.
    reader = FrameReader(io.BytesIO(file.replace(b"first", b"worst")))
    assert reader.read(2) == CONTENTS[2]
    with pytest.raises(DamagedFileError, match="checksum"):
        reader.read(0)
    for truncated in (file[:-1], file[-20:], b""):
        with pytest.raises(DamagedFileError):
            FrameReader(io.BytesIO(truncated))


@given(st.lists(st.text() | st.text("aΣé ́\t\n\x1c 's1.İ"), max_size=5))
@DETERMINISTIC_SETTINGS
def test_per_word_encoding_matches_reference_tokenizer(library, tokenizer, texts):
    actual = tokenizer.encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [encode_token_ids(library, text) for text in texts]


@given(st.lists(st.sampled_from(WORD_PARTS)).map("".join))
@DETERMINISTIC_SETTINGS
def test_reusing_encodings_across_word_variants_preserves_token_ids(
    library, tokenizer, text
):
    assert tokenizer.encode(pa.array([text])).to_pylist() == [
        encode_token_ids(library, text)
    ]


def test_alphabetic_added_token_is_case_sensitive(library, tmp_path):
    extended_tokenizer = Tokenizer.from_str(library.to_str())
    path = str(tmp_path / "extended.json")
    extended_tokenizer.add_special_tokens(["STOP"])
    extended_tokenizer.save(path)
    actual = JsonTokenizer(path).encode(pa.array(["STOP, stop."])).to_pylist()
    assert actual == [encode_token_ids(extended_tokenizer, "STOP, stop.")]


@pytest.mark.parametrize(
    "steps",
    [
        {},
        {"normalizer": normalizers.BertNormalizer()},
        {"normalizer": normalizers.NFKD()},
        {"pre_tokenizer": pre_tokenizers.BertPreTokenizer()},
        {
            "pre_tokenizer": pre_tokenizers.Split(
                Regex(r"\p{L}{1,5}|\S"), "removed", invert=True
            )
        },
    ],
)
def test_unicode_word_encoding_matches_full_tokenizer_pipeline(steps, tmp_path):
    reference_tokenizer = Tokenizer.from_file(resolve_vocabulary_path(WORD_VOCABULARY))
    path = str(tmp_path / "own")
    for name, step in steps.items():
        setattr(reference_tokenizer, name, step)
    reference_tokenizer.save(path)
    letters = filter(str.isalpha, map(chr, range(0x600)))
    texts = [f"{c} Ab{c}{c}e, {c}e{c}. 1{c}% {c}\u0301 lengthened{c}" for c in letters]
    actual = JsonTokenizer(path).encode(pa.array(texts)).to_pylist()
    assert actual == [encode_token_ids(reference_tokenizer, text) for text in texts]


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    text = "two  spaces\n and a line"
    actual = JsonTokenizer(path).encode(pa.array([text, None])).to_pylist()
    assert actual == [encode_token_ids(Tokenizer.from_file(path), text), []]


def test_token_files_round_trip_all_documents_in_order(spark, library, corpus):
    expected, offset = [], 0
    for doc_id, row in read_stored_documents(corpus).items():
        token_ids = np.array([*encode_token_ids(library, row["text"]), 1], "<u4")
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(token_ids.tobytes()))
        )
        offset += len(token_ids)
    assert rows(stored_tokens(spark, str(corpus))) == expected


def test_sentencepiece_token_files_decode_to_original_texts(spark, tmp_path):
    model = PieceModel(resolve_vocabulary_path(PIECE_VOCABULARY))
    docs_df = documents(spark, ["Ünï 😀\n", " x"])
    write_token_files(docs_df, str(tmp_path), model, end_id=2)
    decoded_df = decode_pieces(read_token_files(spark, str(tmp_path)), model)
    assert rows(decoded_df, "doc_id", "text") == rows(docs_df, "doc_id", "text")


def test_reads_only_requested_frames_from_committed_files(
    spark, library, tokenizer, tmp_path
):
    texts = [generate_text(30, n) for n in range(40)]
    output_dir = tmp_path / "token set [1]"
    docs_df = with_clashing_columns(
        documents(spark, texts, ids=[None, 1, 1, *range(3, 40)])
    )
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        write_token_files(
            docs_df, str(output_dir), tokenizer, end_id=70_000, tokens_per_file=500
        )
    *intact_files, last_file = sorted((output_dir / "tokens").iterdir())
    assert len(intact_files) > 2
    # Deliberately corrupt one file and simulate an orphan file left by a failed task.
    last_file.write_bytes(b"torn")
    (output_dir / "tokens" / "0000000-00000-lost.zst").write_bytes(b"torn")
    requested_ids_df = spark.createDataFrame(
        [(None,), (1,), (1,), (12,), (999,)], "id long"
    )
    actual = sorted(
        row.ids
        for row in read_token_files(spark, str(output_dir), requested_ids_df).collect()
    )
    assert actual == sorted(
        [*encode_token_ids(library, texts[n]), 70_000] for n in (0, 1, 2, 12)
    )
    with pytest.raises(PythonException, match="DamagedFileError"):
        read_token_files(spark, str(output_dir)).collect()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, str(output_dir), tokenizer, end_id=1)


def test_s3a_scheme_is_mapped_to_s3_for_arrow():
    with patch("sluicebox.llm.token_files.FileSystem") as mock_file_system:
        _resolve_file_system("s3a://example/tokens")
    mock_file_system.from_uri.assert_called_once_with("s3://example/tokens")
