"""Small synthetic corpora for tests."""

import random
from pathlib import Path

import pyarrow as pa
from hypothesis import HealthCheck, settings
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DETERMINISTIC_SETTINGS = settings(
    deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow]
)

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "aa": ["ka", "lu", "mi", "no", "pa", "ri", "su", "to"],
    "bb": ["sch", "ver", "ung", "ach", "ein", "tz", "ör", "ge"],
    "cc": ["ж", "до", "ми", "на", "про", "ст", "ка", "ль"],
}

# Column names the operators use internally, plus some that need quoting in SQL.
CLASHING_NAMES = (
    "_key _size _range _row _fields _salt _salts _point _pools _model _number _name _KEY_ "
    "key range id count label example bucket least root pool point model draw document a.b `"
).split()


def generate_text(num_words: int, seed: object, lang: str = "aa") -> str:
    """Generate ``num_words`` random words in a synthetic language, twelve per line."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "12 345 !!",
    "nul\x00inside non breaking \x1c\x85  İSTANBUL ẞ é é",
    "😀 𝒳 日本語のテキスト <|endoftext|> it's",
    "same text twice over",
    "same text twice over",
    "a b c d e f g h " * 5,
    "line\nline\r\nline\n\n \n \nline",
    "x" * 3000,
    generate_text(40_000, "long"),
]


def table(texts, ids=None, langs=None, sources=None) -> pa.Table:
    """Build a ``documents`` table. Defaults to ids from 0, one language and one source."""
    texts = list(texts)
    columns = [
        list(range(len(texts)) if ids is None else ids),
        texts,
        langs or ["aa"] * len(texts),
        sources or ["web"] * len(texts),
        [None if text is None else len(text) for text in texts],
    ]
    return pa.table(columns, SCHEMA)


def documents(spark: SparkSession, texts, **columns) -> DataFrame:
    return spark.createDataFrame(table(texts, **columns))


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("untouched") for name in CLASHING_NAMES})


def assert_clashing_columns_untouched(result: DataFrame) -> None:
    actual = result.toArrow()
    assert actual.num_rows and len(set(actual.column_names)) == len(actual.column_names)
    assert all(
        set(actual[name].to_pylist()) == {"untouched"} for name in CLASHING_NAMES
    )


def read_stored_documents(folder: Path) -> dict[int, dict]:
    """Read the documents in ``folder`` into a dict keyed by ``doc_id``, in ascending order."""
    rows = (
        parquet.read_table(folder / "documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row for row in rows}
