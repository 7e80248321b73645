"""Synthetic labelled findings to bootstrap the secret classifier before reviewed data exists.

All credentials are randomly generated in common formats. None is or was ever valid.
"""

import re
import string
from collections.abc import Callable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sluicebox.llm.samples import sample_excerpt, sample_per_label

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits

# Prefixes of widely used access token formats.
_TOKEN_PREFIXES = (
    "ghp_ gho_ github_pat_ glpat- sk- sk_live_ rk_live_ xoxb- xoxp- AIza ya29. npm_ pypi- hf_ SG."
).split()

# Vocabulary for generating setting, file, host and function names.
_NAME_WORDS = (
    "account admin api app backup build cache change client config data default docs example file "
    "get handler here home image index input job list local mail main manager name news order "
    "output page path report request server service set shop summer support test update user value "
    "version web winter your"
).split()

# Context templates for credentials. "|" marks where the value is inserted.
_SECRET_TEMPLATES = (
    "password = '|'",
    'PASSWORD="|"',
    "passwd: |",
    "pwd=|;",
    "the password is |",
    "passphrase: |",
    "DB_PASS=|",
    "--password |",
    '"secret": "|",',
    "client_secret=|&",
    "SECRET_KEY = '|'",
    "secret_access_key = |",
    'token = "|"',
    'TOKEN = "|"',
    "access_token=|",
    "api_key: |",
    "X-Api-Key: |",
    "private_key = |",
    "credentials: |",
    "auth: |",
    "Authorization: Bearer |",
    "Authorization: Basic |",
    "postgres://admin:|@db",
    "https://user:|@host",
)

# Context templates for high-entropy values that are not secrets.
_PUBLIC_TEMPLATES = (
    "commit |",
    "sha256: |",
    "md5sum |",
    'checksum = "|"',
    "ETag: |",
    "request_id=|",
    "trace id |",
    'integrity="sha384 |"',
    "data:image/png;base64,|",
    "order number |",
    "revision |",
)

# Context templates that fit any kind of value.
_NEUTRAL_TEMPLATES = (
    "|",
    "|",
    "|",
    '"|"',
    "(|)",
    "|,",
    "|.",
    "value = '|'",
    "see |",
    "info@|",
)


def generate_synthetic_findings(
    docs: DataFrame,
    count: int = 8000,
    max_passages: int = 1000,
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Generate synthetic credentials and hard negatives embedded in passages from the corpus.

    The output has the schema that `train_secret_model` expects. Up to ``max_passages`` short
    passages are sampled so that the model learns the prose and names specific to this corpus.
    """
    sample = sample_per_label(
        docs, lit("prose"), sample_excerpt(text, 120), max_passages
    )
    passages = sample.get("prose") or [" ".join(_NAME_WORDS)]
    corpus_words = re.findall(r"\b[a-z]{3,12}\b", " ".join(passages)) or _NAME_WORDS
    random, rows = Random(seed), []
    for i in range(count):
        words = random.choice([_NAME_WORDS, corpus_words])
        template, value = (_generate_secret if i % 2 else _generate_hard_negative)(
            random, words
        )
        passage = random.choice(passages)
        offset = random.randint(0, len(passage))
        prefix, suffix = template.split("|")
        before = passage[:offset] + random.choice(" \n") + prefix
        after = suffix + random.choice(" \n") + passage[offset:]
        rows.append((before, value, after, i % 2 == 1))
    table = pa.table(list(zip(*rows)), names=["before", "value", "after", "is_secret"])
    return docs.sparkSession.createDataFrame(table)


def _generate_secret(random: Random, words: Sequence[str]) -> tuple[str, str]:
    """Return a context template and a credential. Some formats count as secrets only in context."""
    random_string = _make_string_generator(random)
    standalone_secrets = [
        random.choice(_TOKEN_PREFIXES) + random_string(_BASE62, 20, 48),
        random.choice(["AKIA", "ASIA"])
        + random_string(string.ascii_uppercase + "234567", 16, 16),
        f"eyJ{random_string(_BASE62, 16, 30)}.eyJ{random_string(_BASE62, 20, 40)}.{random_string(_BASE62, 43, 43)}",
        random_string(_BASE62 + random.choice(["", "+/", "-_"]), 24, 64),
    ]
    contextual_secrets = [
        random_string(_BASE62, 12, 24),
        random_string(random.choice([_HEX, _HEX.upper()]), 20, 64),
        "".join(word.title() for word in random.choices(words, k=2))
        + random_string(string.digits, 2, 4),
    ]
    if random.random() < 0.5:
        return random.choice(_NEUTRAL_TEMPLATES), random.choice(standalone_secrets)
    return random.choice(_SECRET_TEMPLATES), random.choice(
        standalone_secrets + 2 * contextual_secrets
    )


def _generate_hard_negative(random: Random, words: Sequence[str]) -> tuple[str, str]:
    """Return a context template and a non-secret name, address, date, digest or placeholder."""
    random_string = _make_string_generator(random)
    first, *others = random.choices(words, k=random.randint(2, 4))
    number = random_string(string.digits, 1, 4)
    uuid = "-".join(random_string(_HEX, size, size) for size in (8, 4, 4, 4, 12))
    names = [
        first + "".join(word.title() for word in others) + random.choice(["", number]),
        "".join(word.title() for word in [first, *others])
        + random.choice(["", number]),
        random.choice("_-.").join([first, *others, number]),
        "_".join([first, *others, number]).upper(),
        f"{first}{number}.{others[0]}.{random.choice(['com', 'org', 'net', 'io', 'de'])}",
        f"//www.{first}.com/{'/'.join(others)}/{number}{random.choice(['', '.html', '.png'])}",
        f"/{first}/{'/'.join(others)}_{number}.{random.choice(['log', 'txt', 'py', 'json'])}",
        f"{first}-{random.randint(0, 20)}.{random.randint(0, 40)}.{number}-rc{number[0]}",
        f"{random.randint(1990, 2040)}-{random.randint(1, 12):02}-{random.randint(1, 28):02}T09",
        f"{first[:3].upper()}{random.choice(['-', ''])}{random_string(string.digits, 8, 20)}",
        f"{first}.{others[0].title()}",
        uuid,
    ]
    digests = [
        random_string(random.choice([_HEX, _HEX.upper()]), 12, 64),
        random_string(_BASE62, 16, 64),
        uuid,
    ]
    placeholders = [
        f"YOUR_{first.upper()}_KEY_{number}",
        f"settings.{first}.{others[0]}{number}",
        f"os.environ.get{first.title()}",
        random.choice("xX0") * random.randint(12, 32) + "0",
    ]
    category_draw = random.random()
    if category_draw < 0.65:
        return random.choice(_NEUTRAL_TEMPLATES), random.choice(names)
    if category_draw < 0.9:
        return random.choice(_PUBLIC_TEMPLATES), random.choice(digests)
    return random.choice(_SECRET_TEMPLATES), random.choice(placeholders)


def _make_string_generator(random: Random) -> Callable[[str, int, int], str]:
    """Return a function that generates a random string given an alphabet and length bounds."""
    return lambda alphabet, min_length, max_length: "".join(
        random.choices(alphabet, k=random.randint(min_length, max_length))
    )
