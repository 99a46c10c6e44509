"""Align the tokens of two tokenizers in each document, and weight each link by its corpus frequency.

Distilling a model into one with a different vocabulary requires both: which tokens cover the same
bytes, and how well a token from one tokenizer predicts the aligned token from the other.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from tillhouse.llm.batches import Columns, map_batches, slices
from tillhouse.llm.frames import quoted, stage
from tillhouse.llm.spill_counts import (
    RUN_SCHEMA,
    SpillBuffer,
    aggregate_document_counts,
)
from tillhouse.llm.token_links import TokenAligner, Vocabulary

# Bytes of text aligned per batch. Batching amortizes the cost of looking up cached words.
SLICE_BYTES = 4 << 20

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_DOCUMENT_FIELDS = {
    "place": "long",
    "id": "long",
    **dict.fromkeys(_COUNT_COLUMNS, "long"),
    "groups": "string",
}
# Each spill has one row per document and one per run. Columns of the other row type are null.
_SPILL_SCHEMA = ", ".join(
    ["spill long", *map(" ".join, _DOCUMENT_FIELDS.items()), RUN_SCHEMA]
)


def align_tokenizers(
    docs: DataFrame,
    byte_level_path: str,
    piece_model_path: str,
    render: Callable[[bytes], str] = bytes.decode,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ID, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups``.

    Tokenizer A is a byte-level BPE applied to the text with a leading space. Tokenizer B is a
    SentencePiece model, which adds that space itself. Neither uses special tokens. Tokens are split into
    ``groups`` at shared token boundaries and serialized as ``a1,a2|b1;a3|b2,b3``. This is several times
    the size of the text, so ``render`` can shrink it (to a digest, for example) before it is stored.

    Tokens with overlapping byte ranges are linked, and a link's count is the number of links between the
    same two token IDs across all rows. ``count_sum`` is the sum of a row's link counts. ``n_best`` is the
    number of its links that have the highest count for their B token ID, including ties.

    Text that is null, empty or does not round-trip byte for byte through both tokenizers has no tokens,
    so it yields zero counts and empty ``groups``. Text is never truncated. Document IDs are only passed
    through, so they may be null or duplicated, and every row is counted.
    """
    definitions = (
        Path(byte_level_path).read_text("utf-8"),
        Path(piece_model_path).read_bytes(),
    )
    texts = docs.select(
        quoted(id_column).cast("long").alias("id"), quoted(text_column).alias("text")
    )
    align_partition = partial(
        _align_and_spill,
        definitions=docs.sparkSession.sparkContext.broadcast(definitions),
        render=render,
    )
    spilled = stage(map_batches(texts, align_partition, _SPILL_SCHEMA))

    doc_counts = aggregate_document_counts(spilled.filter("radix IS NOT NULL"))
    joined = spilled.filter("radix IS NULL").join(
        doc_counts, ["spill", "place"], "left"
    )
    joined = joined.fillna(0, ["n_best", "count_sum"])
    return joined.select(
        joined["id"].alias(id_column), *_COUNT_COLUMNS, "n_best", "count_sum", "groups"
    )


def _align_and_spill(
    batches: Iterator[pa.RecordBatch],
    definitions: Broadcast,
    render: Callable[[bytes], str],
) -> Iterator[Columns]:
    spill_id = TaskContext.get().partitionId() << 32
    buffer = SpillBuffer()
    for chunk in slices(batches, "text", SLICE_BYTES):
        aligned = _build_aligner(*definitions.value).align(chunk["text"].fill_null(""))
        doc_indices = buffer.add(aligned.links, aligned.n_links)
        counts = [getattr(aligned, name) for name in _COUNT_COLUMNS]
        groups = [render(text) if text else "" for text in aligned.groups]
        yield [
            [spill_id] * len(chunk),
            doc_indices,
            chunk["id"],
            *counts,
            groups,
            *[pa.nulls(len(chunk))] * 3,
        ]
        if buffer.is_full:
            yield from _emit_runs(spill_id, buffer)
            spill_id, buffer = spill_id + 1, SpillBuffer()
    if buffer.documents:
        yield from _emit_runs(spill_id, buffer)


def _emit_runs(spill_id: int, buffer: SpillBuffer) -> Iterator[Columns]:
    if runs := list(buffer.runs()):
        yield [
            [spill_id] * len(runs),
            *[pa.nulls(len(runs))] * len(_DOCUMENT_FIELDS),
            *map(list, zip(*runs)),
        ]


@lru_cache(maxsize=1)
def _build_aligner(byte_level: str, piece_model: bytes) -> TokenAligner:
    return TokenAligner(
        Vocabulary.byte_level(byte_level), Vocabulary.sentence_piece(piece_model)
    )
