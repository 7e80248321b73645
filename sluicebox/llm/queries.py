"""Queries that apply each corpus operator to the full ``documents`` table in a data directory."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from sluicebox.llm import pii, secret_scan
from sluicebox.llm.columns import text_or_empty, word_count
from sluicebox.llm.hamming import as_hex
from sluicebox.llm.language import identify_language, train_language_model
from sluicebox.llm.mixing import list_sources, mix_sources
from sluicebox.llm.near_duplicates import near_duplicate_groups
from sluicebox.llm.pieces import PieceModel, encode_pieces
from sluicebox.llm.quality import evaluate_quality
from sluicebox.llm.secret_examples import generate_synthetic_findings
from sluicebox.llm.sharding import assign_shards
from sluicebox.llm.text_statistics import with_text_statistics
from sluicebox.llm.token_files import read_token_files, write_token_files
from sluicebox.llm.tokenizer import JsonTokenizer, resolve_vocabulary_path
from sluicebox.sources.scratch import scratch_folder

SHARDS, RECORD_OVERHEAD_BYTES = 40, 16
WORD_VOCABULARY, END_ID = "word_bpe_49k.json", 1
PIECE_VOCABULARY = "piece_bpe_32k.model"
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_COPIES = 2

#: Spark config name and default for the pseudonym key. Anyone can reverse default-key pseudonyms.
PSEUDONYM_KEY_CONF = ("sluicebox.pii.secret", "for demonstration only")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards of roughly equal byte size.

    Documents are ordered by text checksum, so identical texts are adjacent and topics are mixed.
    """
    text = text_or_empty("text")
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("bytes").alias("law"),
    )
    return assign_shards(records, SHARDS, ["text_crc32", "doc_id"], "size").select(
        *records.columns, "shard", "slot", lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_documents(spark, data_dir)
    model = train_language_model(docs.filter(~held_out))
    return identify_language(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("lang_spans").cast("long").alias("n_spans"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through token files and return each document's offset and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    tokenizer = JsonTokenizer(resolve_vocabulary_path(WORD_VOCABULARY))
    write_token_files(read_documents(spark, data_dir), output_dir, tokenizer, END_ID)
    tokens = read_token_files(spark, output_dir, packed=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", as_hex("fingerprint"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text with total and per-kind PII counts."""
    docs = pii.pseudonymize(
        read_documents(spark, data_dir), spark.conf.get(*PSEUDONYM_KEY_CONF)
    )
    total = size("pii").cast("long").alias("n_pii")
    return docs.select(
        "doc_id",
        "text",
        total,
        *(_count_spans_of_kind(kind, "pii") for kind in pii.PII_KINDS),
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = PieceModel(resolve_vocabulary_path(PIECE_VOCABULARY))
    encoded = encode_pieces(read_documents(spark, data_dir), model, verify=True)
    return encoded.select("doc_id", "ids", "n_tokens", "round_trip")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the `weighted_mix`."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    return weighted_mix(read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics with its base rule and outlier check results."""
    docs = read_documents(spark, data_dir).select("doc_id", "lang", "source", "text")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = evaluate_quality(with_text_statistics(docs).drop("text"))
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus regex match counts and digest."""
    docs = read_documents(spark, data_dir)
    model = secret_scan.train_secret_model(generate_synthetic_findings(docs))
    pattern_spans = F.filter(
        "secrets", lambda span: span["kind"] != secret_scan.MODEL_KIND
    )
    return secret_scan.find_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *(
            _count_spans_of_kind(kind, "secrets")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
    )


def weighted_mix(docs: DataFrame) -> DataFrame:
    """Resample to 150% of the word count, cycling weights 5, 2, 1 over sources sorted by name."""
    weights = dict(zip(list_sources(docs), cycle(SOURCE_WEIGHTS)))
    return mix_sources(docs, weights, word_count("text"), MIX_SCALE, MAX_COPIES)


def _count_spans_of_kind(kind: str, spans_column: str) -> Column:
    matching_spans = F.filter(spans_column, lambda span: span["kind"] == kind)
    return size(matching_spans).cast("long").alias(f"n_{kind}")


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")
