"""Encode texts with two tokenizers, and link the tokens whose byte spans overlap.

A byte-level BPE and a SentencePiece model both end a token before a space that follows a visible
character. Texts are therefore split into words at those boundaries, and only words missing from the
task's cache are passed to the two tokenizers.
"""

import json
import os
from collections.abc import Callable
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillhouse.llm.batches import to_flat_bytes, from_flat_bytes, python_values
from tillhouse.llm.spill_counts import ID_BITS, encode_pair_keys

# When the word cache exceeds this size, the least frequently used half is evicted.
MEMORY_BYTES = 96 << 20
# The tokenizers are fastest when this many words are concatenated into one text.
WORDS_PER_CALL = 64

_SPACE_MARK = "▁"
_SEPARATORS = ",|;"


class Vocabulary:
    """A tokenizer for space-prefixed texts, with a mapping from token ids to bytes."""

    def __init__(
        self, token_bytes: list[bytes], encode: Callable[[list[str]], list[list[int]]]
    ):
        if len(token_bytes) > 1 << ID_BITS:
            raise ValueError(f"a vocabulary may have at most {1 << ID_BITS} tokens")
        self.token_bytes = pa.array(token_bytes, pa.large_binary())
        self.widths = np.array([len(token) for token in token_bytes])
        self._encode = encode

    @classmethod
    def byte_level(cls, tokenizer_json: str) -> "Vocabulary":
        """Load a byte-level BPE from JSON. Special token strings are encoded as plain text."""
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(
                "alignment needs a byte-level tokenizer with the standard split and no normaliser"
            )
        # Disable parallelism because Spark allocates one core to this task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(texts: list[str]) -> list[list[int]]:
            return [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]

        alphabet = _byte_alphabet()
        tokens = (
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(tokenizer.get_vocab_size())
        )
        return cls(
            [
                b"".join(alphabet.get(char) or char.encode() for char in token)
                for token in tokens
            ],
            encode,
        )

    @classmethod
    def sentence_piece(cls, model: bytes) -> "Vocabulary":
        """Load a SentencePiece model, which adds the leading space itself."""
        processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(len(processor))))
        if any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces):
            raise ValueError(
                "alignment needs a model whose pieces don't reach across words"
            )

        def encode(texts: list[str]) -> list[list[int]]:
            encoded = processor.encode([text[1:] for text in texts], num_threads=1)
            return [ids or [processor.piece_to_id(_SPACE_MARK)] for ids in encoded]

        def decode_piece(token_id: int, piece: str) -> bytes:
            return (
                bytes.fromhex(piece[3:-1])
                if processor.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )

        return cls(
            [decode_piece(token_id, piece) for token_id, piece in enumerate(pieces)],
            encode,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and a mask of the texts that round-trip losslessly."""
        encoded = self._encode(
            [text.decode(errors="replace") for text in python_values(texts)]
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int64)
        data, offsets = to_flat_bytes(self.token_bytes.take(ids))
        decoded = from_flat_bytes(data, offsets[np.cumsum([0, *map(len, encoded)])])
        return ids, pc.equal(decoded, texts).to_numpy(zero_copy_only=False)


class AlignmentResult(NamedTuple):
    """Per-text counts and groups (formatted as ``a1,a2|b1;a3|b2``), plus the concatenated pair keys of all links."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[bytes]
    links: np.ndarray


class TokenAligner:
    """Aligns whole texts using a bounded cache of per-word alignments."""

    def __init__(self, vocab_a: Vocabulary, vocab_b: Vocabulary):
        self._sides = (vocab_a, vocab_b)
        token_ids = range(max(len(vocab.widths) for vocab in self._sides))
        self._labels = pa.array(
            [f"{token_id}{sep}" for token_id in token_ids for sep in _SEPARATORS],
            pa.large_binary(),
        )
        self._words = pa.array([], pa.large_binary())
        self._entries = self._describe(self._words)
        self._uses = np.zeros(0, np.int64)

    def align(self, texts: pa.Array) -> AlignmentResult:
        """Align the two tokenizations of each text.

        A text has no tokens if it is empty, or if either tokenizer fails to round-trip it with a leading space.
        """
        words, offsets = _words(texts)
        cache_indices = self._rows_of(words)
        is_lossy = (
            _segment_sums(
                self._entries["links"]
                .is_null()
                .to_numpy(zero_copy_only=False)[cache_indices],
                offsets,
            )
            > 0
        )
        has_tokens = ~is_lossy & (pc.binary_length(texts).to_numpy() > 0)
        entries = self._entries.take(
            cache_indices[np.repeat(has_tokens, np.diff(offsets))]
        )
        offsets = np.concatenate([[0], np.cumsum(np.diff(offsets) * has_tokens)])
        self._forget_rare_words()

        n_a, n_b = (
            _segment_sums(entries[name].to_numpy(), offsets) for name in ("n_a", "n_b")
        )
        (links, link_offsets), (labels, label_offsets) = to_flat_bytes(
            entries["links"]
        ), to_flat_bytes(entries["groups"])
        n_links = np.diff(link_offsets[offsets]) // 8
        groups = [
            text[:-1]
            for text in python_values(from_flat_bytes(labels, label_offsets[offsets]))
        ]
        return AlignmentResult(
            n_a, n_b, n_a + n_b - n_links, n_links, groups, links.view(np.int64)
        )

    def _rows_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, adding missing entries and updating usage counts."""
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        cache_indices = encoded.indices.to_numpy()[num_cached:]
        entries = pa.concat_batches(
            [self._entries, self._describe(encoded.dictionary[num_cached:])]
        )
        usage_counts = np.bincount(cache_indices, minlength=len(entries))
        usage_counts[:num_cached] += self._uses
        self._words, self._entries, self._uses = (
            encoded.dictionary,
            entries,
            usage_counts,
        )
        return cache_indices

    def _forget_rare_words(self) -> None:
        while self._words.nbytes + self._entries.nbytes > MEMORY_BYTES:
            top_indices = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._words, self._entries, self._uses = (
                self._words.take(top_indices),
                self._entries.take(top_indices),
                self._uses[top_indices],
            )

    def _describe(self, words: pa.Array) -> pa.RecordBatch:
        """Build one alignment entry per word, null if either tokenizer fails to round-trip it."""
        encoded = [vocab.encode(_concat_words(words)) for vocab in self._sides]
        if all(is_lossless.all() for _, is_lossless in encoded):
            return self._link(words, *(ids for ids, _ in encoded))
        is_lossless = np.logical_and(*(vocab.encode(words)[1] for vocab in self._sides))
        words = words.filter(is_lossless)
        entries = self._link(
            words, *(vocab.encode(_concat_words(words))[0] for vocab in self._sides)
        )
        return entries.take(pa.array(np.cumsum(is_lossless) - 1, mask=~is_lossless))

    def _link(
        self, words: pa.Array, a_ids: np.ndarray, b_ids: np.ndarray
    ) -> pa.RecordBatch:
        """Build each word's links and groups. Links end at any token boundary, and groups at shared boundaries."""
        word_offsets = to_flat_bytes(words)[1]
        a_ends, b_ends = (
            np.cumsum(vocab.widths[ids])
            for vocab, ids in zip(self._sides, (a_ids, b_ids))
        )
        end_counts = np.bincount(np.concatenate([a_ends, b_ends]))
        link_ends = np.flatnonzero(end_counts)
        group_ends = np.flatnonzero(end_counts == 2)
        links = encode_pair_keys(
            b_ids[b_ends.searchsorted(link_ends)], a_ids[a_ends.searchsorted(link_ends)]
        )

        a_labels = len(_SEPARATORS) * a_ids + _SEPARATORS.index("|") * (
            end_counts[a_ends] == 2
        )
        b_labels = len(_SEPARATORS) * b_ids + _SEPARATORS.index(";") * (
            end_counts[b_ends] == 2
        )
        group_order = np.argsort(
            group_ends.searchsorted(np.concatenate([a_ends, b_ends])), kind="stable"
        )
        labels, label_offsets = to_flat_bytes(
            self._labels.take(np.concatenate([a_labels, b_labels])[group_order])
        )

        a_offsets, b_offsets, link_offsets = (
            ends.searchsorted(word_offsets, "right")
            for ends in (a_ends, b_ends, link_ends)
        )
        columns = {
            "n_a": np.diff(a_offsets).astype(np.int32),
            "n_b": np.diff(b_offsets).astype(np.int32),
            "links": from_flat_bytes(links, 8 * link_offsets),
            "groups": from_flat_bytes(labels, label_offsets[a_offsets + b_offsets]),
        }
        return pa.record_batch(columns)


def _byte_alphabet() -> dict[str, bytes]:
    """Map byte-level BPE characters to bytes. Visible Latin-1 bytes keep their code point; the rest start at U+0100."""
    extra_code_points = count(0x100)
    is_visible = [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
    return {
        chr(byte if is_visible[byte] else next(extra_code_points)): bytes([byte])
        for byte in range(256)
    }


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prefix each text with a space and split it. Return the words and each text's offset into them."""
    data, offsets = to_flat_bytes(texts)
    data = np.insert(data, offsets[:-1], ord(" "))
    offsets = offsets + np.arange(len(offsets))
    spaces = np.flatnonzero(data == ord(" "))
    is_boundary = _follows_non_whitespace(data, spaces)
    is_boundary[spaces.searchsorted(offsets[:-1])] = True
    word_offsets = np.append(spaces[is_boundary], len(data))
    return from_flat_bytes(data, word_offsets), word_offsets.searchsorted(offsets)


def _concat_words(words: pa.Array) -> pa.Array:
    """Concatenate words into fewer texts without changing how any word is tokenized."""
    data, offsets = to_flat_bytes(words)
    is_boundary = ~_follows_non_whitespace(data, offsets)
    is_boundary[::WORDS_PER_CALL] = is_boundary[-1] = True
    return from_flat_bytes(data, offsets[is_boundary])


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position follows a character known not to be whitespace.

    Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3, so any such character gives False.
    """
    last, second_last, third_last = (
        data.take(positions - lag, mode="clip") if len(data) else positions
        for lag in (1, 2, 3)
    )
    return (
        (last > ord(" "))
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])
