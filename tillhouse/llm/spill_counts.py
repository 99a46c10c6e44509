"""Count id pairs across a corpus with an external merge sort, and aggregate the counts per document.

1. A task buffers (pair, document) records. Each full buffer is sorted, partitioned by the low bits of
   the pairs' major id, and spilled as one zstd-compressed run per radix.
2. The runs of each radix are heap-merged level by level, about ``FAN_IN`` at a time. A run lists each
   pair once, so even a pair that occurs in every document causes no skew.
3. The final run is sorted by major id, so a single pass finds each major id's maximum count.
4. The totals are propagated back down the merge tree and joined to the postings of each spill.
"""

import heapq
from array import array
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tillhouse.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    pack_arrays,
    python_values,
    unpack_arrays,
)
from tillhouse.llm.frames import stage

ID_BITS = 20
RADIX_BITS = 6
# Spill a buffer once it reaches this many records (8 bytes each) or this many documents.
SPILL_RECORDS = 4_000_000
SPILL_DOCUMENTS = 100_000
FAN_IN = 128

RUN_SCHEMA = "radix int, pairs binary, postings binary"

_DOC_INDEX_BITS = 63 - 2 * ID_BITS
_READ_BATCH_ROWS = 1024
_TOTALS_SCHEMA = "spill long, radix int, totals binary"


def encode_pair_keys(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Pack each id pair into one integer key that sorts by radix, then major id, then minor id."""
    rotated = (major % (1 << RADIX_BITS)) << (
        ID_BITS - RADIX_BITS
    ) | major >> RADIX_BITS
    return rotated << ID_BITS | minor


class SpillBuffer:
    """Buffers the records of whole documents, each identified by its zero-based index (``place``)."""

    def __init__(self) -> None:
        self.documents = 0
        self._records: list[np.ndarray] = []

    @property
    def is_full(self) -> bool:
        return (
            sum(map(len, self._records)) >= SPILL_RECORDS
            or self.documents >= SPILL_DOCUMENTS
        )

    def add(self, pair_keys: np.ndarray, doc_sizes: np.ndarray) -> np.ndarray:
        """Append the pair keys of documents with the given sizes, and return the documents' indices."""
        doc_indices = self.documents + np.arange(len(doc_sizes))
        self._records.append(
            pair_keys << _DOC_INDEX_BITS | np.repeat(doc_indices, doc_sizes)
        )
        self.documents += len(doc_sizes)
        return doc_indices

    def runs(self) -> Iterator[tuple[int, bytes, bytes]]:
        """Flush the records as one ``RUN_SCHEMA`` row per radix, with pair counts and postings stored separately."""
        records, self._records = np.concatenate(self._records), []
        records.sort()
        radix_starts = records.searchsorted(
            np.arange(1, 1 << RADIX_BITS) << (63 - RADIX_BITS)
        )
        for radix, partition in enumerate(np.split(records, radix_starts)):
            if len(partition):
                starts, frequencies = _run_lengths(partition)
                pair_keys = partition[starts] >> _DOC_INDEX_BITS
                doc_indices = partition[starts] & ((1 << _DOC_INDEX_BITS) - 1)
                starts, doc_counts = _run_lengths(pair_keys)
                deltas = np.diff(doc_indices, prepend=0)
                deltas[starts] = doc_indices[starts]
                pair_counts = np.column_stack(
                    [pair_keys[starts], np.add.reduceat(frequencies, starts)]
                )
                yield radix, zstandard.compress(pair_counts.tobytes()), pack_arrays(
                    [doc_counts, deltas, frequencies]
                )


def aggregate_document_counts(runs: DataFrame) -> DataFrame:
    """Aggregate corpus-wide pair counts per document from a materialized table of ``spill`` and ``RUN_SCHEMA``.

    Returns one row per ``spill`` and ``place`` that has records. ``count_sum`` is the sum of those records'
    global pair counts, and ``n_best`` is how many of them have the maximum count for their major id.
    """
    totals = _compute_global_totals(runs, runs.select("spill").distinct().count())
    combined = runs.select("spill", "radix", "postings").unionByName(
        totals, allowMissingColumns=True
    )
    return map_groups(
        combined,
        ["spill"],
        _sum_by_document,
        "spill long, place long, n_best long, count_sum long",
    )


def _compute_global_totals(runs: DataFrame, num_spills: int) -> DataFrame:
    """Return each run's pairs with their global counts, flagging the maximum for each major id."""
    num_parents = max(1, -(-num_spills // FAN_IN))
    children = runs.select(
        "spill",
        "radix",
        "pairs",
        pmod(xxhash64("spill"), lit(num_parents)).alias("parent"),
    )
    merged = stage(
        map_groups(
            children,
            ["parent", "radix"],
            _merge_runs,
            "spill long, radix int, pairs binary",
        )
    )
    parent_totals = (
        _compute_global_totals(merged, num_parents)
        if num_parents > 1
        else map_batches(merged, _flag_max_counts, _TOTALS_SCHEMA)
    )
    combined = children.unionByName(
        parent_totals.withColumnRenamed("spill", "parent"), allowMissingColumns=True
    )
    return map_groups(combined, ["parent", "radix"], _propagate_totals, _TOTALS_SCHEMA)


def _merge_runs(runs: pa.Table) -> Columns:
    merged = array("q")
    for pair_key, entries in groupby(
        heapq.merge(*map(_iter_run_entries, python_values(runs["pairs"]))),
        itemgetter(0),
    ):
        merged.extend((pair_key, sum(count for _, count in entries)))
    return [
        [runs["parent"][0].as_py()],
        [runs["radix"][0].as_py()],
        [zstandard.compress(merged.tobytes())],
    ]


def _iter_run_entries(run: bytes) -> Iterator[list[int]]:
    """Yield a run's (pair, count) entries, decompressing one small batch at a time."""
    reader = zstandard.ZstdDecompressor().stream_reader(run)
    while chunk := reader.read(16 * _READ_BATCH_ROWS):
        yield from _entries(chunk).tolist()


def _flag_max_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        totals = []
        for run in python_values(batch["pairs"]):
            pair_keys, counts = _entries(zstandard.decompress(run)).T
            starts, lengths = _run_lengths(pair_keys >> ID_BITS)
            totals.append(
                pack_arrays(
                    [
                        pair_keys,
                        counts,
                        counts
                        == np.repeat(np.maximum.reduceat(counts, starts), lengths),
                    ]
                )
            )
        yield [batch["spill"], batch["radix"], totals]


def _propagate_totals(family: pa.Table) -> Columns:
    """Look up each child run's pairs in the totals of its merged parent run."""
    parent_totals = unpack_arrays(family["totals"].drop_null()[0].as_py())
    children = family.filter(family["pairs"].is_valid())
    totals = []
    for run in python_values(children["pairs"]):
        indices = parent_totals[0].searchsorted(
            _entries(zstandard.decompress(run))[:, 0]
        )
        totals.append(pack_arrays([column[indices] for column in parent_totals]))
    return [children["spill"].to_numpy(), children["radix"].to_numpy(), totals]


def _sum_by_document(spill: pa.Table) -> Columns:
    spill = spill.sort_by("radix")
    n_best, count_sum = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for postings, totals in zip(
        *(python_values(spill[name].drop_null()) for name in ("postings", "totals"))
    ):
        (doc_counts, deltas, frequencies), (_, counts, is_best) = unpack_arrays(
            postings
        ), unpack_arrays(totals)
        prefix_sums = np.cumsum(deltas)
        doc_indices = prefix_sums - np.repeat(
            (prefix_sums - deltas)[np.cumsum(doc_counts) - doc_counts], doc_counts
        )
        n_best, count_sum = (
            np.pad(sums, (0, max(0, doc_indices.max() + 1 - len(sums))))
            for sums in (n_best, count_sum)
        )
        np.add.at(n_best, doc_indices, frequencies * np.repeat(is_best, doc_counts))
        np.add.at(count_sum, doc_indices, frequencies * np.repeat(counts, doc_counts))
    doc_indices = np.flatnonzero(count_sum)
    return [
        np.full(len(doc_indices), spill["spill"][0].as_py()),
        doc_indices,
        n_best[doc_indices],
        count_sum[doc_indices],
    ]


def _entries(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64).reshape(-1, 2)


def _run_lengths(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values in a sorted array."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return starts, np.diff(starts, append=len(values))
