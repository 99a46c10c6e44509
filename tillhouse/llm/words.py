"""Dictionary-encode the words in a batch of texts, so that Python processes each distinct word only once."""

from collections.abc import Callable, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.batches import to_flat_bytes, python_values

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace.

    ``ids`` holds each word's index in ``vocabulary``, and ``owner`` the index of its text.
    ``counts`` holds the number of words per text, and ``bounds`` their cumulative offsets from 0.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        is_non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
        self.vocabulary = encoded.dictionary
        self.ids = ids[is_non_empty]
        self.owner = np.repeat(
            np.arange(len(texts)), pc.list_value_length(word_lists).to_numpy()
        )[is_non_empty]
        self.counts = np.bincount(self.owner, minlength=len(texts))
        self.bounds = np.concatenate([[0], np.cumsum(self.counts)])

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum the word weights of each text, given one weight per vocabulary entry."""
        return np.bincount(self.owner, weights[self.ids], len(self.counts))

    def entry_hashes(self) -> np.ndarray:
        """Return a 64-bit hash per vocabulary entry, followed by 0 for the padding id used by ``windows``."""
        words = python_values(self.vocabulary.cast(pa.binary()))
        return np.array([*map(xxhash.xxh3_64_intdigest, words), 0], np.uint64)

    def windows(
        self, size: int, pad_short: bool = False
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the start index of each n-gram of ``size`` words within a text, and one id array per position.

        With ``pad_short``, a shorter text with at least one word produces one padded n-gram.
        """
        remaining = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.ids))
        is_start = remaining >= size
        if pad_short:
            is_start[self.bounds[:-1][self.counts > 0]] = True
        starts = np.flatnonzero(is_start)
        remaining, pad_id = remaining[starts], len(self.vocabulary)
        columns = [
            np.where(
                remaining > offset, self.ids.take(starts + offset, mode="clip"), pad_id
            )
            for offset in range(size)
        ]
        return starts, columns


def exact_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine non-negative columns into one integer key per row, preserving row equality and sort order."""
    keys = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + column
    return keys


def hashed_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine unsigned columns into one well-mixed 64-bit hash per row."""
    keys = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        keys = (keys + column) * _HASH_MULTIPLIER
        keys ^= keys >> np.uint64(29)
    return keys * _HASH_MULTIPLIER


class WordEncoder:
    """Encodes texts word by word, using a bounded cache of token ids for short words."""

    MAX_ENTRIES = 400_000
    MAX_WORD_CHARS = 48

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]]):
        self._encode_words = encode_words
        self._known: dict[str, bytes] = {}

    def encode(
        self,
        vocabulary: pa.Array,
        word_ids: np.ndarray,
        text_offsets: np.ndarray,
        eos_id: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_id`` appended to each text, and the texts' offsets."""
        words = python_values(vocabulary)
        encoded = list(map(self._known.get, words))
        cache_misses = [index for index, tokens in enumerate(encoded) if tokens is None]
        for index, tokens in zip(
            cache_misses, self._encode_words([words[index] for index in cache_misses])
        ):
            encoded[index] = tokens
            if len(words[index]) <= self.MAX_WORD_CHARS:
                self._known[words[index]] = tokens
        if len(self._known) > self.MAX_ENTRIES:
            # Frequent words tend to be cached early, so keep the older half.
            self._known = dict(islice(self._known.items(), self.MAX_ENTRIES // 2))
        data, offsets = to_flat_bytes(
            pa.array(encoded, pa.large_binary()).take(word_ids)
        )
        offsets = offsets[text_offsets] // 4
        return np.insert(data.view("<u4"), offsets[1:], eos_id), offsets + np.arange(
            len(offsets)
        )
