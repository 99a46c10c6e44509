"""Pack tokenised documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

A histogram counts the partially filled sequences at each fill level. Each document is assigned to
the level that minimises the sum of squared counts. This keeps gaps of every size available, so that
later documents can fill them exactly.
"""

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillhouse.llm.batches import Columns, map_batches, slices
from tillhouse.llm.frames import quoted
from tillhouse.llm.words import WordEncoder, TokenizedTexts

# Number of tokens a task packs at a time, which bounds its memory usage.
BLOCK_TOKENS = 8_000_000
_PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
# A plain word consists of Latin-1 letters with optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([.,;:!?]*)")


class Piece(NamedTuple):
    document: int
    start: int
    length: int


class SumOfSquaresPacker:
    """Online bin packer. On insertion, a document is split only if it exceeds the sequence capacity."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.full: list[list[Piece]] = []
        self._counts = np.zeros(capacity + 1, np.int64)
        self._open: dict[int, list[list[Piece]]] = defaultdict(list)

    def add(self, doc_idx: int, num_tokens: int) -> None:
        for start in range(0, num_tokens, self.capacity):
            self._place(Piece(doc_idx, start, min(self.capacity, num_tokens - start)))

    def best_level(self, size: int) -> int:
        """Return the fill level to add ``size`` tokens to, or 0 for a new sequence. Ties go to the highest level."""
        source_counts = self._counts[: self.capacity - size + 1]
        delta = 2 * self._counts[size:] + 1
        delta[-1] = 0
        delta[1:] = np.where(
            source_counts[1:] > 0,
            delta[1:] - 2 * source_counts[1:] + 1,
            np.iinfo(np.int64).max,
        )
        return len(delta) - 1 - int(delta[::-1].argmin())

    def finish(self, min_gap: int | None) -> list[list[Piece]]:
        """Return all sequences, splitting the least filled ones to fill gaps of at least ``min_gap`` tokens."""
        levels = np.repeat(np.arange(self.capacity + 1), self._counts)
        open_sequences = [
            sequence for level in sorted(self._open) for sequence in self._open[level]
        ]
        if min_gap is None:
            return self.full + open_sequences
        gaps = np.where(self.capacity - levels >= min_gap, self.capacity - levels, 0)
        num_to_split = int(
            np.count_nonzero(np.cumsum(levels) <= gaps.sum() - np.cumsum(gaps))
        )
        pending = [
            piece for sequence in open_sequences[:num_to_split] for piece in sequence
        ]
        for sequence, gap in zip(
            open_sequences[num_to_split:], gaps[num_to_split:].tolist()
        ):
            while gap and pending:
                piece = pending.pop()
                if piece.length > gap:
                    pending.append(
                        Piece(piece.document, piece.start + gap, piece.length - gap)
                    )
                sequence.append(piece._replace(length=min(gap, piece.length)))
                gap -= sequence[-1].length
        return self.full + open_sequences[num_to_split:]

    def _place(self, piece: Piece) -> None:
        level = self.best_level(piece.length)
        sequence = self._open[level].pop() if level else []
        self._counts[level] -= level > 0
        sequence.append(piece)
        level += piece.length
        if level == self.capacity:
            self.full.append(sequence)
        else:
            self._open[level].append(sequence)
            self._counts[level] += 1


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    min_gap: int | None = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per packed piece: document id, ``start``, ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` and ``ids`` (little-endian unsigned 32-bit integers).

    Each document is encoded as its tokens followed by ``end_id``, so a null or empty text yields only
    that id. Every row is packed, even if its id is null or duplicated. The tokenizer must drop whitespace
    and never merge words across it. With ``min_gap=None``, documents that fit in a sequence are never split.

    No shuffle is needed: each task packs its own partition and assigns sequence ids from a separate range.
    Task retries are deterministic when the input is a stored table.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for doc_ids, documents in _token_blocks(
            batches, _load_word_encoder(definition.value), end_id
        ):
            packer = SumOfSquaresPacker(capacity)
            for doc_idx, tokens in enumerate(documents):
                packer.add(doc_idx, len(tokens))
            sequences = packer.finish(min_gap)
            for start in range(0, len(sequences), 512):
                rows = _piece_rows(
                    sequences[start : start + 512],
                    next_sequence_id + start,
                    doc_ids,
                    documents,
                )
                yield [list(column) for column in zip(*rows)]
            next_sequence_id += len(sequences)

    texts = docs.select(
        quoted(id_column).cast("long").alias("id"), quoted(text_column).alias("text")
    )
    return map_batches(
        texts, pack_partition, f"id long, {_PIECE_SCHEMA}"
    ).withColumnRenamed("id", id_column)


def _token_blocks(
    batches: Iterator[pa.RecordBatch], encoder: WordEncoder, end_id: int
) -> Iterator[tuple[list, list[np.ndarray]]]:
    doc_ids, documents, buffered_tokens = [], [], 0
    for batch in slices(batches, "text"):
        words = TokenizedTexts(batch["text"].fill_null(""))
        tokens, offsets = encoder.encode(
            words.vocabulary, words.ids, words.bounds, end_id
        )
        doc_ids += batch["id"].to_pylist()
        documents += np.split(tokens, offsets[1:-1])
        # Per-document object overhead uses about as much memory as 100 tokens.
        buffered_tokens += len(tokens) + 100 * len(batch)
        if buffered_tokens >= BLOCK_TOKENS:
            yield doc_ids, documents
            doc_ids, documents, buffered_tokens = [], [], 0
    if doc_ids:
        yield doc_ids, documents


def _piece_rows(
    sequences: list[list[Piece]],
    first_id: int,
    doc_ids: list,
    documents: list[np.ndarray],
) -> Iterator[tuple]:
    for sequence_id, sequence in enumerate(sequences, first_id):
        offset = 0
        for doc_idx, start, length in sequence:
            token_bytes = documents[doc_idx][start : start + length].tobytes()
            yield doc_ids[doc_idx], start, length, len(
                documents[doc_idx]
            ), sequence_id, offset, token_bytes
            offset += length


class WordTokenizer:
    """Tokenise individual words. Plain words bypass the library's text pipeline, which is slower than the model."""

    def __init__(self, definition: str):
        # Disable parallelism, since Spark allocates one core to this task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        text_encoding, *word_encodings = self._through_pipeline(
            [" one, two\n\tthree ", "one,", "two", "three"]
        )
        if text_encoding != b"".join(word_encodings):
            raise ValueError(
                "packing needs a tokenizer that drops white space and encodes each word on its own"
            )

        self._tokenize = self._tokenizer.model.tokenize
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
        }
        self._ending = lru_cache(maxsize=1024)(
            lambda punctuation: self._through_pipeline([punctuation])[0]
        )
        # Use the fast path only if its output matches the full pipeline, including for added tokens.
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [
            *added,
            _LETTERS,
            *(
                f"{letter}x{letter}{suffix}"
                for letter in _LETTERS
                for suffix in ("", ".", "?!")
            ),
        ]
        self._is_plain = _PLAIN_WORD_PATTERN.fullmatch
        if self(probes) != self._through_pipeline(probes):
            self._is_plain = lambda word: None

    def __call__(self, words: list[str]) -> list[bytes]:
        matches = list(map(self._is_plain, words))
        fallback_encodings = iter(
            self._through_pipeline(
                [word for word, match in zip(words, matches) if not match]
            )
        )
        return [
            self._plain(*match.groups()) if match else next(fallback_encodings)
            for match in matches
        ]

    def _plain(self, letters: str, punctuation: str) -> bytes:
        tokens = self._tokenize(letters.translate(self._spelling))
        return array("I", [token.id for token in tokens]).tobytes() + self._ending(
            punctuation
        )

    def _through_pipeline(self, words: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )


@lru_cache(maxsize=1)
def _load_word_encoder(definition: str) -> WordEncoder:
    return WordEncoder(WordTokenizer(definition))
