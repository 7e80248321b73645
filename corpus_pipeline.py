"""Pipeline that turns raw documents into a tokenized training mix.

Each stage reads the output of the previous one, and its result is materialized as Parquet before
the next stage starts. All stages but the last preserve the ``documents`` schema. Extra columns pass
through regardless of their names, texts are never truncated, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, coalesce, col, struct

from sluicebox.llm import queries
from sluicebox.llm.language import identify_language, train_language_model
from sluicebox.llm.mixing import explode_copies
from sluicebox.llm.near_duplicates import drop_near_duplicates
from sluicebox.llm.pieces import PieceModel, encode_pieces
from sluicebox.llm.secret_examples import generate_synthetic_findings
from sluicebox.llm.secret_scan import redact_secrets, train_secret_model
from sluicebox.llm.tokenizer import resolve_vocabulary_path
from sluicebox.sources.scratch import materialize

#: Minimum fraction of a document's words in its dominant language. Any bilingual text meets it.
MIN_LANGUAGE_SHARE = 0.4


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are NULL or have no letters or no dominant language; fill in missing labels.

    The model is trained on the labelled documents. Without any, every text with a letter is kept.
    Duplicate rows are kept or dropped together, and ties between languages are broken by name.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    identified_df = identify_language(_with_document_struct(docs), model).filter(
        col("score") >= MIN_LANGUAGE_SHARE
    )
    labelled_doc = col("document").withField(
        "lang", coalesce("document.lang", "lang_pred")
    )
    return identified_df.select(labelled_doc.alias("document")).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    NULL and blank texts form one group. Identical rows are deduplicated, and NULL ids sort last.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. All rows are kept, including NULL texts."""
    model = train_secret_model(generate_synthetic_findings(docs))
    return redact_secrets(docs, model).withColumn(
        "n_chars", char_length("text").cast("long")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the mix weights, preserving ids and dropping those without words."""
    return explode_copies(queries.weighted_mix(_with_document_struct(docs))).select(
        "document.*"
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with token ``ids``, ``n_tokens`` and ``round_trip``. NULL yields no ids."""
    model = PieceModel(resolve_vocabulary_path(queries.PIECE_VOCABULARY))
    return encode_pieces(docs, model, verify=True).drop("text")


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields empty output."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _with_document_struct(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, plus the full row as a ``document`` struct they cannot overwrite."""
    return docs.select("doc_id", "text", "source", struct("*").alias("document"))
