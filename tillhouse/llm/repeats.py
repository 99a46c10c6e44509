"""Exact substring deduplication across a corpus, without a global index.

A window is a substring of the minimum duplicate length. Identical windows have the same minimiser:
the lowest hash among their fixed-size n-grams. Texts are therefore split into snippets whose windows
share a minimiser, and only snippets with the same minimiser need to be compared. Identical snippets
are detected by counting rather than indexing. The rest are searched in bounded-size blocks using the
Burrows-Wheeler transform. A skewed minimiser with too many distinct snippets, such as one from a
common line, is split recursively using longer n-grams, up to the full window length.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from tillhouse.llm.batches import (
    Columns,
    to_flat_bytes,
    map_batches,
    map_groups,
    python_values,
    slices,
)
from tillhouse.llm.bwt import find_repeat_starts
from tillhouse.llm.frames import digest, let, quoted, stage
from tillhouse.operators.joins import salted_join_with_counts
from tillhouse.operators.parallel import shuffle_partitions

# Target size of an indexed block, and the snippet bytes per minimiser above which the key is treated as skewed.
BLOCK_BYTES = 256 << 10
CROWDED_BYTES = 512 << 10
MAX_SNIPPET_WINDOWS = 512
# Compute minimisers for this many windows at a time so the arrays fit in the CPU cache.
_CHUNK_WINDOWS = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate substrings, returning each row's id, ``n_bytes``, ``removed`` and ``kept_bytes``.

    ``removed`` holds maximal spans as start and exclusive end. A UTF-8 byte is removed if it is part of a
    ``min_bytes``-long substring that also occurs at another position, in the same text or a different one.
    All occurrences are removed, and a span boundary may split a multi-byte character. Null text is treated
    as empty. Duplicate rows count as repeats; rows with a null id are excluded from matching and left intact.
    """
    content = coalesce(quoted(text_column), lit("")).cast("binary")
    texts = docs.select(
        quoted(id_column).cast("long").alias("owner"), content.alias("bytes")
    )
    gram_sizes = sorted(
        {math.ceil(min_bytes * 0.4), math.ceil(min_bytes * 0.9), min_bytes}
    )
    ranges = _find_repeated_windows(
        texts.filter("owner IS NOT NULL"), min_bytes, gram_sizes
    )
    spans = struct("start", (col("stop") + min_bytes - 1).alias("end"))
    doc_spans = stage(
        ranges.groupBy("owner").agg(sort_array(collect_list(spans)).alias("spans"))
    )
    schema = "owner long, n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary"
    cleaned = map_batches(
        texts.join(doc_spans.hint("shuffle_hash"), "owner", "left"),
        _remove_spans_in_batches,
        schema,
    )
    return cleaned.withColumnRenamed("owner", id_column)


def _find_repeated_windows(
    texts: DataFrame, length: int, gram_sizes: Sequence[int]
) -> DataFrame:
    """Given texts ``(owner, bytes)``, return the offset ranges ``(owner, start, stop)`` where repeated windows start."""
    occurrences = _find_candidate_snippets(texts, length, gram_sizes[0])
    snippets = occurrences.groupBy("key", "snippet").agg(count("*").alias("copies"))
    snippets = stage(
        snippets.withColumns({"digest": digest("snippet"), "size": F.length("snippet")})
    )
    matches = snippets.filter("copies > 1").select(
        "digest", lit(0).alias("first"), col("size") - length + 1
    )

    # Duplicate snippets already match in full; they are indexed only so unique snippets can match against them.
    key_stats = snippets.groupBy("key").agg(
        F.sum("size").alias("load"), F.min("copies").alias("fewest")
    )
    is_skewed = (col("load") > CROWDED_BYTES) & lit(len(gram_sizes) > 1)
    key_stats = stage(
        key_stats.filter("fewest = 1").select("key", "load", is_skewed.alias("crowded"))
    )
    bytes_by_skew = dict(key_stats.groupBy("crowded").sum("load").collect())
    if False in bytes_by_skew:
        unskewed = snippets.join(
            key_stats.filter("NOT crowded").hint("shuffle_hash"), "key", "left_semi"
        )
        n_blocks = math.ceil(bytes_by_skew[False] / BLOCK_BYTES)
        block_id = pmod(xxhash64("key"), lit(n_blocks)).cast("int").alias("block")
        # Blocks are CPU-heavy for their size, so distribute them evenly over partitions that won't be coalesced.
        n_partitions = min(n_blocks, shuffle_partitions(texts.sparkSession))
        partitioned = unskewed.select(
            block_id, "digest", "snippet", "copies"
        ).repartitionById(n_partitions, "block")
        search_block = partial(_find_block_repeats, length=length)
        schema = "digest binary, first int, last int"
        matches = matches.union(
            map_groups(partitioned, ["block"], search_block, schema)
        )
    if True in bytes_by_skew:
        skewed = snippets.join(key_stats.filter("crowded"), "key", "left_semi")
        skewed = stage(
            skewed.select(col("digest").alias("owner"), col("snippet").alias("bytes"))
        )
        matches = matches.union(_find_repeated_windows(skewed, length, gram_sizes[1:]))

    matches = stage(matches.toDF("digest", "first", "last"))
    joined = salted_join_with_counts(
        occurrences, matches, "digest", "copies", ("owner", "start"), census=snippets
    )
    return joined.selectExpr("owner", "start + first AS start", "start + last AS stop")


def _find_candidate_snippets(
    texts: DataFrame, length: int, gram_size: int
) -> DataFrame:
    """Return ``owner, key, start, snippet, digest`` for snippets whose minimiser occurs more than once."""
    schema = f"owner {texts.schema['owner'].dataType.simpleString()}, key long, start int, windows short, uses byte"
    runs = stage(
        map_batches(
            texts, partial(_minimiser_runs, length=length, gram_size=gram_size), schema
        )
    )
    repeated_keys = stage(
        runs.groupBy("key").agg(F.sum("uses").alias("uses")).filter("uses > 1")
    )
    candidates = salted_join_with_counts(
        runs, repeated_keys, "key", "uses", ("owner", "start"), "left_semi"
    ).groupBy("owner")
    candidates = stage(
        candidates.agg(
            sort_array(collect_set(struct("start", "windows", "key"))).alias("runs")
        )
    )
    snippets = let(
        col("bytes"),
        lambda text: transform(
            "runs",
            lambda run: run.withField(
                "snippet",
                substring(text, run["start"] + 1, run["windows"] + length - 1),
            ),
        ),
    )
    occurrences = texts.join(candidates.hint("shuffle_hash"), "owner").select(
        "owner", inline(snippets)
    )
    return stage(
        occurrences.select(
            "owner", "key", "start", "snippet", digest("snippet").alias("digest")
        )
    )


def _minimiser_runs(
    batches: Iterator[pa.RecordBatch], length: int, gram_size: int
) -> Iterator[Columns]:
    """Split texts into runs of windows that share a minimiser. ``uses`` is 2 if it recurs within the run."""
    for batch in slices(batches, "bytes"):
        data, offsets = to_flat_bytes(batch["bytes"])
        # Windows that start after a text's last full window overlap the next text.
        bounds = np.concatenate([offsets, offsets[1:] - length + 1])
        chunks = []
        for chunk_start in range(0, len(data) - length + 1, _CHUNK_WINDOWS):
            keys, positions = _minimisers(
                data[chunk_start : chunk_start + _CHUNK_WINDOWS + length - 1],
                length,
                gram_size,
            )
            is_run_start = np.append(True, keys[1:] != keys[:-1])
            is_run_start[
                bounds[(bounds >= chunk_start) & (bounds < chunk_start + len(keys))]
                - chunk_start
            ] = True
            run_bounds = np.append(np.flatnonzero(is_run_start), len(keys))
            for long_run in np.flatnonzero(np.diff(run_bounds) > MAX_SNIPPET_WINDOWS):
                is_run_start[
                    run_bounds[long_run] : run_bounds[
                        long_run + 1
                    ] : MAX_SNIPPET_WINDOWS
                ] = True
            starts = np.flatnonzero(is_run_start)
            stops = np.append(starts[1:], len(keys))
            chunks.append(
                [
                    keys[starts],
                    chunk_start + starts,
                    stops - starts,
                    1 + (positions[starts] != positions[stops - 1]),
                ]
            )
        if chunks:
            keys, starts, window_counts, key_counts = map(np.concatenate, zip(*chunks))
            text_idx = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + length <= offsets[text_idx + 1]
            columns = (
                keys.view(np.int64),
                starts - offsets[text_idx],
                window_counts,
                key_counts,
            )
            yield [
                batch["owner"].take(text_idx[in_bounds]),
                *(pa.array(column[in_bounds]) for column in columns),
            ]


def _minimisers(
    data: np.ndarray, length: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and position of each window's lowest-hash ``gram_size``-byte n-gram, leftmost on ties."""
    powers, inverses, positions = _rolling_hash_tables(_CHUNK_WINDOWS + length)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[: len(data)], out=prefix_sums[1:])
    hashes = (prefix_sums[gram_size:] - prefix_sums[:-gram_size]) * inverses[
        : len(prefix_sums) - gram_size
    ]
    position_mask = np.uint64((1 << len(positions).bit_length()) - 1)
    minima = hashes & ~position_mask | positions[: len(hashes)]
    width = 1
    n_grams = length - gram_size + 1
    while width < n_grams:
        step = min(width, n_grams - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    min_positions = (minima & position_mask).view(np.int64)
    return hashes[min_positions], min_positions


@cache
def _rolling_hash_tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return powers of the base (from exponent 1) and its inverse (from 0) modulo 2 ** 64, and position indices."""
    inverses = np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    inverses[0] = 1
    return (
        np.cumprod(np.full(size, _HASH_BASE, np.uint64)),
        np.cumprod(inverses),
        np.arange(size, dtype=np.uint64),
    )


def _find_block_repeats(block: pa.Table, length: int) -> Columns:
    data, offsets = to_flat_bytes(block["snippet"].combine_chunks())
    in_unique_snippet = np.repeat(block["copies"].to_numpy() == 1, np.diff(offsets))
    is_repeat = find_repeat_starts(data, offsets, length) & in_unique_snippet
    # A range ends where the next window is not a repeat or belongs to another snippet.
    continues = np.append(is_repeat, False) & np.append(False, is_repeat)
    continues[offsets] = False
    starts = np.flatnonzero(is_repeat & ~continues[:-1])
    stops = np.flatnonzero(is_repeat & ~continues[1:]) + 1
    snippet_idx = np.searchsorted(offsets, starts, "right") - 1
    digests = block["digest"].combine_chunks().take(snippet_idx)
    return [
        digests,
        pa.array(starts - offsets[snippet_idx]),
        pa.array(stops - offsets[snippet_idx]),
    ]


def _remove_spans_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slices(batches, "bytes"):
        texts, spans = python_values(batch["bytes"]), batch["spans"].fill_null([])
        bounds = spans.offsets.to_numpy() - spans.offsets[0].as_py()
        starts, ends = (
            spans.flatten().field(name).to_numpy().tolist() for name in ("start", "end")
        )
        removed = [
            _merge_spans(starts[low:high], ends[low:high])
            for low, high in zip(bounds, bounds[1:])
        ]
        yield [
            batch["owner"],
            list(map(len, texts)),
            removed,
            list(map(_remove_spans, texts, removed)),
        ]


def _merge_spans(starts: list[int], ends: list[int]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in zip(starts, ends):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
