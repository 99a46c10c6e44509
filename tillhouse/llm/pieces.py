"""Encode and decode text with a SentencePiece BPE model, using a prefix table instead of a merge queue.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of that pair's text. Each prefix therefore has exactly one possible last token: of the pieces that
an Aho-Corasick automaton matches ending there, the one compatible with the preceding token. The ids
are recovered by backtracking through the table. The library is only used to load and validate the model.
"""

import codecs
import math
from array import array
from functools import cache, lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import (
    append_derived_columns,
    to_flat_bytes,
    from_flat_bytes,
    python_values,
)
from tillhouse.llm.words import WordEncoder

# SentencePiece's space marker, and the surface form of its unknown piece.
SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "
_NO_MERGE_SCORE = -math.inf
# Normalisation, whitespace collapsing, a missing dummy prefix or a different model type all change this text's ids.
_PROBE_TEXT = "  The ﬁrst  Ａ café\n\tunbelievably 12345 \U0001f9ec <s> "

codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))


class PieceModel:
    """A BPE model with byte fallback, a dummy prefix and no normalisation."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self.end_id = processor.eos_id()
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        surfaces = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(
                    UNKNOWN_SURFACE.encode() if processor.is_unknown(piece_id) else b""
                )
            else:
                piece = piece.replace(SPACE_MARK, " ")
                surfaces.append(piece.encode())
                self._ids[piece], self._scores[piece] = piece_id, processor.get_score(
                    piece_id
                )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._opens_word = np.zeros(len(surfaces), bool)
        self._opens_word[
            [piece_id for piece, piece_id in self._ids.items() if piece[0] == " "]
        ] = True

        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._history = cache(self._merge_history)
        self._compatible = lru_cache(maxsize=1 << 18)(self._stay_apart)
        self._encoder = WordEncoder(
            lambda words: [self._encode_word(word) for word in words]
        )

        splits_at_spaces = not any(" " in piece.lstrip(" ") for piece in self._ids)
        is_supported = splits_at_spaces and len(self._byte_ids) == 256
        if not is_supported or self.encode(pa.array([_PROBE_TEXT])).to_pylist() != [
            processor.encode(_PROBE_TEXT, add_eos=True)
        ]:
            raise ValueError(
                "expected a BPE model with byte fallback, a dummy prefix and no normalisation"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids followed by the EOS id."""
        prefixed_texts = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, SPACE_MARK, " "), " "
        )
        data, offsets = to_flat_bytes(
            pc.if_else(pc.equal(texts, ""), "", prefixed_texts)
        )
        # Spaces only occur at the start of a piece, so words can be encoded independently.
        is_boundary = np.append(data == ord(" "), True)
        is_boundary[1:-1] &= data[:-1] != ord(" ")
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_flat_bytes(data, word_offsets).dictionary_encode()
        tokens, token_offsets = self._encoder.encode(
            words.dictionary.cast(pa.string()),
            words.indices.to_numpy(),
            np.searchsorted(word_offsets, offsets),
            self.end_id,
        )
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), tokens.view(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text, skipping control ids and replacing invalid UTF-8 bytes with U+FFFD."""
        tokens = ids.flatten().to_numpy()
        data, offsets = to_flat_bytes(self._surfaces.take(tokens))
        text_offsets = offsets[
            np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())])
        ]
        first_nonempty = np.searchsorted(offsets, text_offsets[:-1], "right") - 1
        has_prefix = np.append(self._opens_word[tokens], False)[first_nonempty].tolist()
        texts = python_values(from_flat_bytes(data, text_offsets))
        return [
            text[skip:].decode("utf-8", "replace_each_byte")
            for text, skip in zip(texts, has_prefix)
        ]

    def _encode_word(self, word: str) -> bytes:
        # last_token[n] is the last token of the first n + 1 characters, or None for an out-of-vocabulary character.
        last_token: list[str | None] = [None] * len(word)
        for end, piece in self._automaton.iter(word):
            if last_token[end] is None:
                prev = end - len(piece)
                if (
                    self._compatible(last_token[prev] or word[prev], piece)
                    if prev >= 0
                    else self._history(piece)
                ):
                    last_token[end] = piece
        ids, end = array("I"), len(word) - 1
        while end >= 0:
            if last_token[end] is None:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                )
                end -= 1
            else:
                ids.append(self._ids[last_token[end]])
                end -= len(last_token[end])
        return ids[::-1].tobytes()

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]] | None:
        """Return (next merge score, first symbol, last symbol) per step, or None if merges never form the piece."""
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, _NO_MERGE_SCORE)
                for left, right in zip(symbols, symbols[1:])
            ]
            if max(scores) == _NO_MERGE_SCORE:
                return None
            steps.append((max(scores), symbols[0], symbols[-1]))
            merge_idx = scores.index(max(scores))
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return [*steps, (_NO_MERGE_SCORE, piece, piece)]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check that no merge crosses the token boundary by replaying both merge histories by score, leftmost first."""
        if self._history(right) is None:
            return False
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (left_score, _, left_symbol), (right_score, right_symbol, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_score = self._scores.get(
                left_symbol + right_symbol, _NO_MERGE_SCORE
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE_SCORE:
                return True
            if left_score >= right_score:
                left_score, _, left_symbol = next(left_steps)
            else:
                right_score, right_symbol, _ = next(right_steps)


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    with_decoded: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add an ``ids`` column with the full text's token ids plus EOS. A null or empty text yields only EOS.

    ``with_decoded`` also adds ``decoded``, the round-tripped text, in the same pass. Rows are encoded
    independently without a shuffle, so document ids may be null or duplicated.
    """
    model = _broadcast_model(docs, model_path)

    def encode_batch(texts: pa.Array) -> list:
        ids = _load_model(model.value).encode(texts)
        return [ids, _load_model(model.value).decode(ids)] if with_decoded else [ids]

    return append_derived_columns(
        docs,
        text_column,
        encode_batch,
        "ids array<int>" + ", decoded string" * with_decoded,
    )


def decode_pieces(df: DataFrame, model_path: str, ids_column: str = "ids") -> DataFrame:
    """Decode token ids into a ``decoded`` column. Null lists yield empty strings; out-of-range ids raise an error."""
    model = _broadcast_model(df, model_path)
    return append_derived_columns(
        df,
        ids_column,
        lambda ids: [_load_model(model.value).decode(ids)],
        "decoded string",
    )


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())


@lru_cache(maxsize=1)
def _load_model(model: bytes) -> PieceModel:
    return PieceModel(model)
