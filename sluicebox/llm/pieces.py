"""SentencePiece encoding and decoding, using the library only to load the model file."""

from collections.abc import Iterable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from sluicebox.llm import arrays
from sluicebox.llm.viterbi import NO_PIECE, UNKNOWN_PIECE, ViterbiSegmenter
from sluicebox.llm.workers import with_arrow_columns

# SentencePiece's space marker, and its decoded text for the unknown token.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "

_NORMALIZER_PROBE = "ﬁ  Ａ\té "


class PieceModel:
    """A unigram or BPE model with byte fallback and no normalization except a leading space."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.vocabulary_size = len(ids)
        self._byte_ids = np.array([i for i in ids if model.is_byte(i)], np.int32)
        normalized = model.normalize(_NORMALIZER_PROBE).replace(SPACE_MARKER, " ")
        if len(self._byte_ids) != 256 or normalized != f" {_NORMALIZER_PROBE}":
            raise ValueError(f"{path} normalizes text or has no byte fallback")
        surfaces = [_piece_to_bytes(model, i) for i in ids]
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            surfaces[i].decode(): i
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        scores = [model.get_score(i) for i in ids]
        self._surfaces = pa.array(surfaces, pa.binary())
        self._opens_word = np.array(
            [model.id_to_piece(i).startswith(SPACE_MARKER) for i in ids]
        )
        self._inseparable = _unsplittable_byte_pairs(pieces)
        self._segmenter = ViterbiSegmenter(
            pieces, scores, merged=all(map(float.is_integer, scores))
        )
        self._memo = arrays.WordCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. NULL is treated as an empty string."""
        data, offsets = arrays.utf8_bytes(
            pc.replace_substring(texts, SPACE_MARKER, " ")
        )
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], 0x20)
        offsets = offsets + arrays.lengths_to_offsets(non_empty)
        # Split at boundaries that no piece can span, so words can be encoded independently.
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inseparable[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids_by_word = self._memo.apply(
            self._encode_words, arrays.strings_from_utf8(data, word_offsets)
        )
        return arrays.concatenate_lists(
            ids_by_word, np.searchsorted(word_offsets, offsets)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. See `decode_pieces`."""
        ids = id_lists.flatten().fill_null(NO_PIECE).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= self.vocabulary_size))
        data, token_offsets = arrays.utf8_bytes(self._surfaces.take(valid_ids))
        offsets = token_offsets[
            arrays.lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        starts, ends = offsets[:-1].copy(), offsets[1:]
        non_empty = starts < ends
        first_ids = ids[
            np.searchsorted(token_offsets, starts[non_empty], side="right") - 1
        ]
        starts[non_empty] += self._opens_word[first_ids]
        content = data.tobytes()
        texts = [
            content[start:end].decode(errors="replace")
            for start, end in zip(starts, ends)
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = arrays.utf8_bytes(words)
        piece_ends = self._segmenter.piece_ends(*arrays.code_points(words))
        is_lead_byte = data & 0xC0 != 0x80
        ids_by_byte = piece_ends[np.cumsum(is_lead_byte) - 1]
        needs_fallback = ids_by_byte == UNKNOWN_PIECE
        emits_token = needs_fallback | (is_lead_byte & (ids_by_byte != NO_PIECE))
        ids = np.where(needs_fallback, self._byte_ids[data], ids_by_byte)[emits_token]
        return arrays.lists_from(ids, arrays.lengths_to_offsets(emits_token)[offsets])


def encode_pieces(
    docs: DataFrame, model: PieceModel, text: str = "text", verify: bool = False
) -> DataFrame:
    """Tokenize each text without truncation, adding its SentencePiece ``ids`` and ``n_tokens``.

    Encoding is deterministic and needs no shuffle. NULL and empty texts produce no ids. Ties in
    merge score resolve to the leftmost merge, regardless of text or word length.

    With ``verify``, the ids are decoded and ``round_trip`` reports whether the result matches the
    input. It does unless the text contains the space marker U+2581, which decodes to a space.

    Empty input returns an empty result. Input columns are replaced only if they share a name with
    an output column.
    """
    schema = "ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return with_arrow_columns(docs, partial(_encode_batch, model, verify), text, schema)


def decode_pieces(df: DataFrame, model: PieceModel, ids: str = "ids") -> DataFrame:
    """Decode each array of token ids into a ``text`` column.

    A NULL array decodes to NULL and an empty array to an empty string. Control, NULL and
    out-of-vocabulary ids are skipped. Invalid UTF-8 sequences are replaced with U+FFFD.
    """
    return with_arrow_columns(df, partial(_decode_batch, model), ids, "text string")


def _encode_batch(model: PieceModel, verify: bool, texts: pa.Array) -> list[pa.Array]:
    ids = model.encode(texts)
    columns = [ids, ids.value_lengths().cast(pa.int64())]
    return (
        [*columns, pc.equal(model.decode(ids), texts.fill_null(""))]
        if verify
        else columns
    )


def _decode_batch(model: PieceModel, ids: pa.Array) -> list[pa.Array]:
    return [model.decode(ids)]


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    """Return the decoded bytes for a piece id."""
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    if model.is_control(piece_id):
        return b""
    return (
        UNKNOWN_TEXT if model.is_unknown(piece_id) else piece.replace(SPACE_MARKER, " ")
    ).encode()


def _unsplittable_byte_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table flagging byte pairs that can occur within a piece or UTF-8 character."""
    table = np.zeros((256, 256), bool)
    table[:, 0x80:0xC0] = True
    for first, second in {
        pair for piece in pieces for pair in pairwise(piece.encode())
    }:
        table[first, second] = True
    return table.ravel()
