"""Find near-duplicate documents using an inverted index over MinHash signatures.

Each document is indexed under every (coordinate, value) pair of its signature. Two similar documents
collide in at least ``T`` of the ``K`` posting lists, so they must share one of their ``K - T + 1``
shortest lists (the prefix). Long posting lists, which come from boilerplate, are skipped, and
collisions are counted by comparing the signatures of documents that share a list. Documents with
enough collisions form candidate clusters, within which matches are verified on the full shingle sets.

Documents generated from the same template collide almost as often as near duplicates, which would
require comparing all pairs. Such an oversized group is treated as one cluster, and an exact prefix
filter on its rarest shingles selects the documents to verify against each other.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
)

from tillhouse.llm.batches import (
    Columns,
    to_flat_bytes,
    from_flat_bytes,
    map_batches,
    slices,
)
from tillhouse.llm.frames import quoted, stage
from tillhouse.llm.linking import components, link_within_groups, find_roots_by_search
from tillhouse.llm.prefix_filter import rare_element_groups
from tillhouse.llm.words import TokenizedTexts, exact_keys, hashed_keys
from tillhouse.operators.joins import salted_join_with_counts
from tillhouse.operators.sieve import apply_bloom_filter

# Limits on the number of documents and bytes of text that a task compares at a time.
BLOCK_DOCUMENTS = 1024
BLOCK_BYTES = 2 << 20


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    coordinates: int = 128,
    miss_rate: float = 1e-6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the minimum id in its connected
    component) and ``kept`` (whether that is the row's own id).

    A document's shingles are its distinct n-grams of ``shingle_words`` words, after ASCII lowercasing;
    a shorter text is a single shingle. Two documents match if their Jaccard similarity is at least
    ``similarity``. There are no false positives, and a pair exactly at the threshold is missed with
    probability at most ``miss_rate``. Rows with no words or a null id never match and are kept. Rows
    with the same id are treated as one document and get the same result. Texts are compared in full,
    without truncation.
    """
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    texts = docs.select(
        quoted(id_column).cast("long").alias("id"), quoted(text_column).alias("text")
    )
    signature_fn = partial(
        _compute_signatures, shingle_words=shingle_words, coordinates=coordinates
    )
    signatures = stage(
        map_batches(
            texts,
            signature_fn,
            "id long, n_shingles long, keys array<long>, code binary",
        )
    )
    valid_signatures = signatures.filter("id IS NOT NULL AND n_shingles > 0")

    min_matches = min_collisions(coordinates, similarity, miss_rate)
    prefixes = stage(_prefix_postings(valid_signatures, min_matches))
    codes = apply_bloom_filter(
        valid_signatures.select("id", col("code").alias("payload")), prefixes, "id"
    )
    cluster_fn = partial(_cluster_by_signature, needed=min_matches)
    clusters = components(
        link_within_groups(
            prefixes, codes, cluster_fn, BLOCK_DOCUMENTS, _link_to_anchors
        )
    )

    candidates = stage(
        apply_bloom_filter(texts, clusters, "id")
        .join(clusters.hint("shuffle_hash"), "id")
        .select(
            col("component").alias("group"),
            "id",
            greatest(octet_length("text"), lit(BLOCK_BYTES // BLOCK_DOCUMENTS))
            .cast("long")
            .alias("weight"),
            col("text").alias("payload"),
        )
    )
    groups = components(
        _verify_candidates(
            candidates, shingle_words, Fraction(similarity).limit_denominator()
        )
    )

    component = coalesce("component", "id")
    return signatures.join(groups, "id", "left").select(
        col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Deduplicate ``docs`` using ``near_duplicate_groups``, preserving all input columns."""
    groups = near_duplicate_groups(docs, id_column=id_column, **options)
    duplicate_ids = stage(groups.filter("NOT kept").select(quoted(id_column)))
    return docs.join(duplicate_ids.hint("shuffle_hash"), id_column, "left_anti").select(
        *map(quoted, docs.columns)
    )


def min_collisions(coordinates: int, similarity: float, miss_rate: float) -> int:
    """Return the highest collision threshold that satisfies ``miss_rate`` for a pair exactly at ``similarity``."""
    probabilities = (
        math.comb(coordinates, k)
        * similarity**k
        * (1 - similarity) ** (coordinates - k)
        for k in range(coordinates)
    )
    return max(1, sum(cdf <= miss_rate for cdf in accumulate(probabilities)))


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], shingle_words: int, coordinates: int
) -> Iterator[Columns]:
    multipliers = np.random.default_rng(0).integers(
        1 << 64, size=coordinates, dtype=np.uint64
    ) | np.uint64(1)
    for batch in slices(batches, "text"):
        texts = batch["text"].fill_null("")
        words = TokenizedTexts(pc.ascii_lower(texts))
        starts, columns = words.windows(shingle_words, pad_short=True)
        doc_idx = words.owner[starts]
        # Keys are prefixed with the document index, so each document's keys stay contiguous after sorting.
        is_distinct = np.diff(np.sort(exact_keys([doc_idx, *columns])), prepend=-1) != 0

        entry_hashes = words.entry_hashes()
        shingles = hashed_keys([entry_hashes[ids] for ids in columns])
        doc_starts = np.flatnonzero(np.diff(doc_idx, prepend=-1))
        min_hashes = np.zeros((coordinates, len(batch)), np.uint64)
        permuted = np.empty_like(shingles)
        for row, multiplier in zip(min_hashes, multipliers if len(shingles) else []):
            row[doc_idx[doc_starts]] = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), doc_starts
            )
        keys = hashed_keys([min_hashes.T.ravel(), np.tile(multipliers, len(batch))])
        # 16 bits per coordinate are enough to count collisions, since a false match only adds a candidate.
        codes = (keys >> np.uint64(48)).astype(np.uint16)
        offsets = np.arange(len(batch) + 1) * coordinates
        yield [
            batch["id"],
            np.bincount(doc_idx[is_distinct], minlength=len(batch)),
            pa.ListArray.from_arrays(offsets.astype(np.int32), keys.view(np.int64)),
            from_flat_bytes(codes, 2 * offsets),
        ]


def _prefix_postings(signatures: DataFrame, needed: int) -> DataFrame:
    """Index each document under its shortest posting lists. Singletons count toward the prefix but are omitted."""
    postings = signatures.select("id", explode("keys").alias("group"))
    lengths = stage(
        postings.groupBy("group").agg(count("*").alias("length")).filter("length > 1")
    )
    lists_agg = collect_set(struct("length", "group")).alias("lists")
    lists_by_doc = (
        salted_join_with_counts(postings, lengths, "group", "length", "id")
        .groupBy("id")
        .agg(lists_agg)
    )
    prefix = F.slice(sort_array("lists"), 1, size("lists") - needed + 1)
    return lists_by_doc.filter(size("lists") >= needed).select(
        explode(prefix["group"]).alias("group"),
        "id",
        lit(1).cast("long").alias("weight"),
        lit(0).alias("slack"),
    )


def _link_to_anchors(crowds: DataFrame) -> DataFrame:
    return crowds.select("anchor", "id")


def _verify_candidates(
    candidates: DataFrame, shingle_words: int, similarity: Fraction
) -> DataFrame:
    """Return verified edges that connect all similar documents within each candidate cluster."""
    payloads = candidates.select("id", "payload")
    cluster_fn = partial(
        _cluster_by_jaccard, shingle_words=shingle_words, similarity=similarity
    )

    def link_by_rare_shingles(oversized_groups: DataFrame) -> DataFrame:
        texts = apply_bloom_filter(payloads, oversized_groups, "id")
        docs = oversized_groups.select("id", "weight", "unsettled", "group").join(
            texts, "id"
        )
        schema = "id long, weight long, unsettled boolean, elements array<long>"
        shingle_sets = stage(
            map_batches(
                docs, partial(_shingle_sets, shingle_words=shingle_words), schema
            )
        )
        return link_within_groups(
            rare_element_groups(shingle_sets, similarity),
            texts,
            cluster_fn,
            BLOCK_BYTES,
        )

    members = candidates.drop("payload").distinct().withColumn("slack", lit(0))
    return link_within_groups(
        members, payloads, cluster_fn, BLOCK_BYTES, link_by_rare_shingles
    )


def _shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[Columns]:
    """Yield each document's distinct shingles, hashed together with its cluster id."""
    for batch in slices(batches, "payload"):
        words = TokenizedTexts(pc.ascii_lower(batch["payload"].fill_null("")))
        starts, columns = words.windows(shingle_words, pad_short=True)
        doc_idx, entry_hashes = words.owner[starts], words.entry_hashes()
        cluster_ids = batch["group"].to_numpy().view(np.uint64)[doc_idx]
        shingles = hashed_keys(
            [cluster_ids, *(entry_hashes[ids] for ids in columns)]
        ).view(np.int64)
        sets = [
            np.unique(hashes)
            for hashes in np.split(
                shingles, doc_idx.searchsorted(np.arange(1, len(batch)))
            )
        ]
        yield [batch["id"], batch["weight"], batch["unsettled"], sets]


def _cluster_by_signature(codes: pa.Array, needed: int) -> np.ndarray:
    signatures = to_flat_bytes(codes)[0].view(np.uint16).reshape(len(codes), -1)
    return find_roots_by_search(
        len(codes),
        lambda row, others: (signatures[others] == signatures[row]).sum(axis=1)
        >= needed,
    )


def _cluster_by_jaccard(
    texts: pa.Array, shingle_words: int, similarity: Fraction
) -> np.ndarray:
    """Cluster by exact Jaccard similarity, using diffs from the majority set, which are small for near duplicates."""
    num_docs = len(texts)
    words = TokenizedTexts(pc.ascii_lower(texts))
    starts, columns = words.windows(shingle_words, pad_short=True)
    shingles = np.unique(exact_keys(columns), return_inverse=True)[1]
    postings = np.sort(shingles * num_docs + words.owner[starts])
    shingles, doc_idx = np.divmod(
        postings[np.diff(postings, prepend=-1) != 0], num_docs
    )
    sizes = np.bincount(doc_idx, minlength=num_docs)

    is_common = 2 * np.bincount(shingles) > num_docs
    common_mask = is_common[shingles]
    is_missing = np.ones((is_common.sum(), num_docs), bool)
    is_missing[
        (np.cumsum(is_common) - 1)[shingles[common_mask]], doc_idx[common_mask]
    ] = False
    missing_shingles, missing_doc_idx = np.nonzero(is_missing)
    # Index the diffs both ways: documents per shingle and shingles per document.
    shingles, doc_idx = np.append(
        shingles[~common_mask], missing_shingles + len(is_common)
    ), np.append(doc_idx[~common_mask], missing_doc_idx)
    list_sizes = np.bincount(shingles)
    diff_sizes = np.bincount(doc_idx, minlength=num_docs)
    list_ends = np.cumsum(list_sizes)
    diffs_by_doc = np.split(
        shingles[np.argsort(doc_idx, kind="stable")], np.cumsum(diff_sizes)[:-1]
    )

    def is_similar(row: int, others: np.ndarray) -> np.ndarray:
        lengths = list_sizes[diffs_by_doc[row]]
        indices = np.repeat(
            list_ends[diffs_by_doc[row]] - np.cumsum(lengths), lengths
        ) + np.arange(lengths.sum())
        hamming = (
            diff_sizes[row]
            + diff_sizes[others]
            - 2 * np.bincount(doc_idx[indices], minlength=num_docs)[others]
        )
        size_sum = sizes[row] + sizes[others]
        return (
            similarity.denominator * (size_sum - hamming)
            >= similarity.numerator * (size_sum + hamming)
        ) & (size_sum > 0)

    return find_roots_by_search(num_docs, is_similar)
