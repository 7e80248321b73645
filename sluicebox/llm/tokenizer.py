"""Tokenize text using a Hugging Face ``tokenizers`` vocabulary file."""

import os
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sluicebox.llm.arrays import (
    WordCache,
    lengths_to_offsets,
    concatenate_lists,
    lists_from,
    split_words,
)

# Cache misses are expensive with this library, so use a larger word cache than elsewhere.
_MAX_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 2048
_WHITESPACE_PROBE = " It's one,\ttwo \r\n 34  fünf!\x0b'll\x0c. "
_PLAIN_PROBE = ("It Was so, THEN.", "it was so , then .")
# Latin, Greek and Cyrillic letters. Unicode normalization never composes two of them.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))


class TextEncoder(Protocol):
    """Interface for encoding texts as lists of token ids below ``vocabulary_size``."""

    vocabulary_size: int

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text. NULL is treated as an empty string."""


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class JsonTokenizer:
    """Produces the same ids as ``Tokenizer.encode`` without special tokens, truncation or padding.

    If the tokenizer discards whitespace, texts are encoded word by word and the results are cached.
    If it is also case-insensitive and splits on punctuation, ``Word,`` and ``word`` share a cache
    entry. Uncached alphabetic words are passed directly to the underlying model, because
    normalization and pre-tokenization would otherwise dominate the run time.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        per_word_ids = [
            token for word in _WHITESPACE_PROBE.split() for token in self._ids(word)
        ]
        self._memo = (
            WordCache(_MAX_CACHE_BYTES)
            if per_word_ids == self._ids(_WHITESPACE_PROBE)
            else None
        )
        self._spellings = _build_letter_normalization_map(self._tokenizer)
        self._letter = f"[{''.join(map(chr, self._spellings))}]"
        raw_ids, normalized_ids = map(self._ids, _PLAIN_PROBE)
        self._ignores_form = raw_ids == normalized_ids and bool(self._spellings)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text. NULL is treated as an empty string."""
        if self._memo is None:
            return pa.array(
                map(self._ids, texts.fill_null("").to_pylist()), pa.list_(pa.int32())
            )
        words = split_words(texts)
        dict_encoded = words.values.dictionary_encode()
        parts = split_words(self._plain(dict_encoded.dictionary))
        ids_by_part = self._memo.apply(self._encode_words, parts.values)
        ids_by_word = concatenate_lists(ids_by_part, parts.bounds).take(
            dict_encoded.indices
        )
        return concatenate_lists(ids_by_word, words.bounds)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _plain(self, words: pa.Array) -> pa.Array:
        """Lowercase ASCII letters in alphabetic words and split off a trailing comma or period."""
        if not self._ignores_form:
            return words
        spaced = pc.replace_substring(pc.replace_substring(words, ".", " ."), ",", " ,")
        is_simple = pc.match_substring_regex(words, f"^{self._letter}*[.,]?$")
        return pc.if_else(is_simple, pc.ascii_lower(spaced), words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if not self._spellings:
            return self._encode_in_full(words)
        is_alpha = pc.match_substring_regex(words, f"^{self._letter}+$")
        non_alpha_ids = self._encode_in_full(words.filter(pc.invert(is_alpha)))
        all_ids = pa.concat_arrays(
            [non_alpha_ids, self._encode_letters(words.filter(is_alpha))]
        )
        return all_ids.take(pc.sort_indices(pc.sort_indices(is_alpha)))

    def _encode_letters(self, words: pa.Array) -> pa.Array:
        normalized = (word.translate(self._spellings) for word in words.to_pylist())
        tokenized = map(self._tokenizer.model.tokenize, normalized)
        return pa.array(
            ([token.id for token in tokens] for tokens in tokenized),
            pa.list_(pa.int32()),
        )

    def _encode_in_full(self, words: pa.Array) -> pa.Array:
        ids, lengths = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            np.add.at(lengths, start + np.array(encoded.word_ids, np.int64), 1)
        return lists_from(np.array(ids, np.int32), lengths_to_offsets(lengths))


def _build_letter_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter that the tokenizer does not split on to its normalized form.

    The map is empty if normalization is not per-letter, or an added token could occur in a word.
    """
    added_tokens = (
        token.content.strip(".,")
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if any(content.isalpha() or not content for content in added_tokens):
        return {}
    letter_map = {}
    for letter in _LETTERS:
        parts = _pre_tokenize(tokenizer, f"a{letter}a")
        if len(parts) == 1 and len(parts[0]) > 2:
            letter_map[ord(letter)] = parts[0][1:-1]
    probe = "".join(map(chr, letter_map))
    return (
        letter_map
        if _pre_tokenize(tokenizer, probe) == [probe.translate(letter_map)]
        else {}
    )


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is None:
        return [text]
    return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
