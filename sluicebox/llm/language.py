"""Word-level language identification with a linear-chain conditional random field (CRF)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from sluicebox.llm import crf
from sluicebox.llm.arrays import (
    WordCache,
    lengths_to_offsets,
    lists_from,
    parent_indices_and_positions,
    split_words,
)
from sluicebox.llm.samples import sample_excerpt, sample_per_label
from sluicebox.llm.word_features import Spelling, feature_count, extract_features
from sluicebox.llm.workers import with_arrow_columns

UNDETERMINED = "und"

_RESULT_SCHEMA = (
    "lang_pred string, score double, "
    "lang_spans array<struct<lang: string, first_word: long, end_word: long>>"
)

# A lexicon holds the most frequent words in a language's sample, subject to a minimum count.
_LEXICON_WORDS, _LEXICON_MIN_COUNT = 2000, 3
# Sequences per training step, words per sequence, and mean length of a monolingual run.
_CHAINS_PER_STEP = 96
_CHAIN_WORDS = 64
_MEAN_RUN_WORDS = 30
_LEARNING_RATE, _SHRINKAGE = 0.15, 0.1


@dataclass
class LanguageModel:
    """A CRF with per-language feature weights and transition weights between languages."""

    languages: list[str]
    lexicons: list[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray
    memo: WordCache = field(default_factory=WordCache, repr=False)

    def label(self, texts: pa.Array) -> list[pa.Array]:
        """Compute the output columns of `identify_language` for a batch of texts."""
        words = split_words(texts)
        word_scores = self.memo.apply(self._describe, words.values)
        rows = word_scores.flatten().to_numpy().reshape(-1, len(self.languages) + 1)
        valid_indices = np.flatnonzero(rows[:, -1] * len(self.languages))
        offsets = np.searchsorted(valid_indices, words.bounds)
        lengths = np.diff(offsets)
        # The last column represents UNDETERMINED, which is used for texts with no labelled words.
        proportions = np.zeros((len(texts), len(self.languages) + 1))
        labels = np.zeros(0, np.int64)
        if len(valid_indices):
            marginals = crf.compute_marginals(
                rows.take(valid_indices, axis=0)[:, :-1], lengths, self.transitions
            )
            totals = np.add.reduceat(
                marginals, offsets[:-1][lengths > 0], dtype=np.float64
            )
            proportions[lengths > 0, :-1] = totals / totals.sum(axis=1, keepdims=True)
            labels = marginals.argmax(axis=1)
        names = pa.array([*self.languages, UNDETERMINED], pa.string())
        # Round off floating-point noise, which depends on the other texts in the batch.
        proportions = proportions.round(4)
        predictions = np.where(
            lengths > 0, proportions.argmax(axis=1), len(self.languages)
        )
        positions = valid_indices - np.repeat(words.bounds[:-1], lengths)
        spans = _labels_to_spans(names, labels, positions, offsets)
        return [names.take(predictions), pa.array(proportions.max(axis=1)), spans]

    def scores(
        self, word_indices: np.ndarray, feature_ids: np.ndarray, num_words: int
    ) -> np.ndarray:
        """Sum feature weights into an emission score for each word and language."""
        sums = np.zeros((num_words, len(self.languages)), np.float32)
        for language_idx, weights in enumerate(self.weights):
            sums[:, language_idx] = np.bincount(
                word_indices, weights[feature_ids], num_words
            )
        return sums

    def _describe(self, words: pa.Array) -> pa.Array:
        """Return each word's emission scores, followed by a flag for whether it contains a letter."""
        spelling = Spelling.of(words)
        scores = self.scores(*extract_features(spelling, self.lexicons), len(words))
        rows = np.column_stack([scores, spelling.lengths > 0])
        return pa.FixedSizeListArray.from_arrays(rows.ravel(), rows.shape[1])


def train_language_model(
    labelled_df: DataFrame,
    text: str = "text",
    label: str = "lang",
    rows_per_language: int = 1000,
    excerpt_chars: int = 600,
    steps_per_language: int = 15,
) -> LanguageModel:
    """Fit a model on excerpts from at most ``rows_per_language`` documents of each language.

    Rows with no label or no letters are dropped, and texts are deduplicated. If no rows remain,
    the model has no languages.
    """
    excerpt = sample_excerpt(text, excerpt_chars)
    valid_excerpt = when(excerpt.rlike(r"\p{L}"), excerpt)
    sample = sample_per_label(
        labelled_df, col(label).cast("string"), valid_excerpt, rows_per_language
    )
    return fit_language_model(sample, steps_per_language * len(sample))


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Predict each word's language and add ``lang_pred``, ``score`` and ``lang_spans`` columns.

    A text's words that contain a letter form one sequence, without truncation. ``lang_pred`` is the
    language with the highest expected proportion of those words, with ties broken alphabetically,
    and ``score`` is that proportion. Spans are monolingual runs, given as zero-based, end-exclusive
    word indices. If the text is NULL or has no letters, or the model has no languages, the result
    is ``und``, score 0 and no spans. No shuffle is needed. Duplicate rows get identical results, and
    empty input produces empty output. Only columns with the three output names are overwritten.
    """
    return with_arrow_columns(docs, model.label, text, _RESULT_SCHEMA)


def fit_language_model(
    texts_by_language: Mapping[str, Sequence[str]], steps: int, seed: int = 0
) -> LanguageModel:
    """Fit the CRF on per-language texts by maximizing the conditional likelihood with AdaGrad.

    Labels are per document, not per word, so code-switched sequences are built from monolingual runs.
    """
    languages = sorted(texts_by_language)
    corpora = [
        _extract_words_with_letters(texts_by_language[language])
        for language in languages
    ]
    lexicons = [_build_lexicon(corpus) for corpus in corpora]
    weights = np.zeros((len(languages), feature_count(lexicons)), np.float32)
    transitions = np.zeros((len(languages), len(languages)), np.float32)
    model = LanguageModel(languages, lexicons, weights, transitions)
    weight_accumulator = np.ones_like(weights)
    transition_accumulator = np.ones_like(transitions)
    lengths = np.full(_CHAINS_PER_STEP, _CHAIN_WORDS)
    rng = np.random.default_rng(seed)
    for _ in range(steps):
        batch_words, labels = _sample_code_switched_words(corpora, lengths.sum(), rng)
        word_indices, feature_ids = extract_features(Spelling.of(batch_words), lexicons)
        scores = model.scores(word_indices, feature_ids, len(batch_words))
        score_grad, transition_grad = crf.gradients(
            scores, lengths, transitions, labels
        )
        active_ids, inverse_indices = np.unique(feature_ids, return_inverse=True)
        weight_grad = np.array(
            [
                np.bincount(inverse_indices, column[word_indices])
                for column in score_grad.T
            ]
        )
        weight_grad -= _SHRINKAGE * weights[:, active_ids]
        weight_accumulator[:, active_ids] += weight_grad**2
        weights[:, active_ids] += (
            _LEARNING_RATE * weight_grad / np.sqrt(weight_accumulator[:, active_ids])
        )
        transition_accumulator += transition_grad**2
        transitions += transition_grad / np.sqrt(transition_accumulator)
    return model


def _extract_words_with_letters(texts: Sequence[str]) -> pa.Array:
    words = split_words(pa.array(texts, pa.string())).values
    return words.filter(Spelling.of(words).lengths > 0)


def _build_lexicon(words: pa.Array) -> np.ndarray:
    hashes, counts = np.unique(Spelling.of(words).hashes(), return_counts=True)
    top_indices = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
    return hashes[top_indices[counts[top_indices] >= _LEXICON_MIN_COUNT]]


def _sample_code_switched_words(
    corpora: Sequence[pa.Array], num_words: int, rng: np.random.Generator
) -> tuple[pa.Array, np.ndarray]:
    """Sample ``num_words`` words and their labels, in runs with a random language and start offset."""
    sizes = np.array([len(corpus) for corpus in corpora])
    run_lengths = np.bincount(np.cumsum(rng.random(num_words) < 1 / _MEAN_RUN_WORDS))
    run_indices, run_positions = parent_indices_and_positions(run_lengths)
    run_languages = rng.integers(len(corpora), size=len(run_lengths))
    labels = run_languages[run_indices]
    positions = (
        rng.integers(sizes[run_languages])[run_indices] + run_positions
    ) % sizes[labels]
    return (
        pa.concat_arrays(corpora).take(lengths_to_offsets(sizes)[labels] + positions),
        labels,
    )


def _labels_to_spans(
    names: pa.Array, labels: np.ndarray, positions: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Merge consecutive words with the same label into spans for each text."""
    is_boundary = np.diff(labels, prepend=-1, append=-1) != 0
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    first_indices = boundaries[:-1]
    last_indices = boundaries[1:] - 1
    spans = pa.StructArray.from_arrays(
        [
            names.take(labels[first_indices]),
            positions[first_indices],
            positions[last_indices] + 1,
        ],
        ["lang", "first_word", "end_word"],
    )
    return lists_from(spans, np.searchsorted(boundaries, offsets))
