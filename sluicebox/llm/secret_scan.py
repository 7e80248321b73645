"""Detect credentials in text using regex patterns and a character-level CNN."""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, left, lit, right, struct

from sluicebox.functions.columns import quoted
from sluicebox.llm.char_cnn import (
    AFTER,
    BEFORE,
    CharNetwork,
    Passage,
    fit_network,
    sigmoid,
)
from sluicebox.llm.columns import text_or_empty
from sluicebox.llm.samples import sample_per_label
from sluicebox.llm.workers import with_arrow_columns

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
SECRET_PATTERNS = {
    "assign": (
        r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([\w+/.=-]+)",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
MODEL_KIND = "model"
SECRET_KINDS = (*SECRET_PATTERNS, MODEL_KIND)

# A candidate is a run of 12 or more token characters that is not a plain word or number.
_CANDIDATE_PATTERN = re.compile(r"[\w+/-][\w+/.-]{10,}[\w+/-]={0,2}", re.ASCII)
_MIXED_CHARS_PATTERN = r"[0-9][_+/.-]?[A-Za-z]|[A-Za-z][_+/.-]?[0-9]|[a-z][A-Z]"
_MAX_EXAMPLE_LENGTH = 400


class Finding(NamedTuple):
    """The span of a detected secret, as zero-based code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int
    probability: float


@dataclass(frozen=True)
class SecretModel:
    """A network, a linear calibration from its scores to log odds, and a probability threshold."""

    network: CharNetwork
    calibration: np.ndarray
    threshold: float

    def probabilities(self, passages: Sequence[Passage]) -> np.ndarray:
        """Return each passage's probability of being a secret, assuming the training class prior."""
        return sigmoid(np.polyval(self.calibration, self.network.logits(passages)))


def train_secret_model(
    findings: DataFrame,
    recall: float = 0.98,
    rows_per_label: int = 4000,
    steps: int = 400,
) -> SecretModel:
    """Train a secret classifier on at most ``rows_per_label`` findings per class.

    ``findings`` contains the ``value``, its ``before`` and ``after`` context, and the ``is_secret``
    label. Rows with a NULL value or label are dropped, examples are deduplicated, and values are
    truncated to 400 characters. A 25% holdout set is used to calibrate the scores and choose the
    threshold: 0.5, or lower if needed to reach an expected ``recall`` on unseen secrets from the
    same distribution.
    """
    passage = struct(
        right(text_or_empty("before"), lit(BEFORE)).alias("before"),
        left("value", lit(_MAX_EXAMPLE_LENGTH)).alias("value"),
        left(text_or_empty("after"), lit(AFTER)).alias("after"),
    )
    valid_df = findings.filter(isnotnull("value"))
    sample = sample_per_label(valid_df, col("is_secret"), passage, rows_per_label)
    if min(len(sample.get(label, [])) for label in (False, True)) < 4:
        raise ValueError("training needs at least four true and four false findings")
    passages = [Passage(*row) for row in sample[False] + sample[True]]
    labels = np.arange(len(passages)) >= len(sample[False])
    is_holdout = np.arange(len(passages)) % 4 == 0
    network = fit_network(
        list(compress(passages, ~is_holdout)), labels[~is_holdout], steps
    )
    scores = network.logits(list(compress(passages, is_holdout)))
    calibration = _platt_scaling(scores, labels[is_holdout])
    positive_probs = np.sort(
        sigmoid(np.polyval(calibration, scores[labels[is_holdout]]))
    )
    # An unseen secret scores below the k-th lowest of n with probability k / (n + 1).
    rank = max(math.floor((1 - recall) * (len(positive_probs) + 1)), 1)
    return SecretModel(network, calibration, min(0.5, positive_probs[:rank].max()))


def find_secrets(
    docs: DataFrame, model: SecretModel, text: str = "text", whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` column with every `Finding`, sorted by start, then `SECRET_KINDS` order.

    Each regex yields non-overlapping matches from left to right, with probability 1. The model
    scores every candidate not fully covered by those matches. Findings of different kinds may
    overlap. NULL or empty text has no findings. The full text is scanned, without a shuffle.
    Duplicate rows get identical findings regardless of text length, and empty input produces empty
    output. An existing ``secrets`` column is overwritten; all other columns are preserved.

    An ``assign`` finding spans the assigned value, or starts at the keyword if ``whole_matches``.
    """
    schema = "secrets array<struct<kind: string, start: long, end: long, probability: double>>"
    return with_arrow_columns(
        docs, partial(_find_secrets_batch, model, whole_matches), text, schema
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, text: str = "text", mark: str = "[SECRET]"
) -> DataFrame:
    """Replace each `find_secrets` span with ``mark``, merging overlaps. NULLs are preserved."""
    redact = partial(_redact_batch, model, mark)
    return with_arrow_columns(docs, redact, text, f"{quoted(text)} string")


def _find_secrets_batch(
    model: SecretModel, whole_matches: bool, texts: pa.Array
) -> list[pa.Array]:
    types = [pa.string(), pa.int64(), pa.int64(), pa.float64()]
    findings = _scan_texts(model, texts, whole_matches)
    return [pa.array(findings, pa.list_(pa.struct(zip(Finding._fields, types))))]


def _redact_batch(model: SecretModel, mark: str, texts: pa.Array) -> list[pa.Array]:
    findings = _scan_texts(model, texts)
    redacted = [
        _redact(text.as_py(), spans, mark)
        for text, spans in zip(texts, findings)
        if spans
    ]
    has_secret = pa.array(map(bool, findings), pa.bool_())
    return [pc.replace_with_mask(texts, has_secret, pa.array(redacted, texts.type))]


def _scan_texts(
    model: SecretModel, texts: pa.Array, whole_matches: bool = False
) -> list[list[Finding]]:
    findings: list[list[Finding]] = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for row, text in _iter_matching_texts(pattern, texts):
            findings[row] += [
                Finding(kind, *match.span(0 if whole_matches else match.lastindex), 1.0)
                for match in re.finditer(pattern, text, re.ASCII)
                if len(match[match.lastindex]) >= min_length
            ]
    locations, passages = [], []
    for row, text in _iter_matching_texts(_MIXED_CHARS_PATTERN, texts):
        for start, end in _iter_candidate_spans(text, findings[row]):
            locations.append((row, start, end))
            before = text[max(start - BEFORE, 0) : start]
            after = text[end : end + AFTER]
            passages.append(Passage(before, text[start:end], after))
    for (row, start, end), probability in zip(
        locations, model.probabilities(passages).tolist()
    ):
        if probability >= model.threshold:
            findings[row].append(Finding(MODEL_KIND, start, end, round(probability, 4)))
    return [
        sorted(spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind)))
        for spans in findings
    ]


def _iter_matching_texts(pattern: str, texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Iterate over matching (row index, text) pairs. Arrow prefilters much faster than ``re``."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


def _iter_candidate_spans(
    text: str, regex_findings: Sequence[Finding]
) -> Iterator[tuple[int, int]]:
    covered = np.zeros(len(text), bool)
    for finding in regex_findings:
        covered[finding.start : finding.end] = True
    for match in _CANDIDATE_PATTERN.finditer(text):
        if (
            re.search(_MIXED_CHARS_PATTERN, match[0])
            and not covered[match.start() : match.end()].all()
        ):
            yield match.span()


def _redact(text: str, findings: Sequence[Finding], mark: str) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], mark]
        cursor = max(cursor, finding.end)
    return "".join(parts) + text[cursor:]


def _platt_scaling(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic slope and intercept. Label smoothing keeps them finite on separable data."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.vander(scores, 2)
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design @ coefficients)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - probs))
    return coefficients
