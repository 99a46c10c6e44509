"""Find near-duplicate vectors using binary quantisation with an error bound (RaBitQ; Gao and Long, 2024).

Each unit vector is randomly rotated and encoded as its sign bits plus a correction factor: the inner
product of the vector and its code. The inner product of a code and another vector, divided by that
factor, is an unbiased estimate of their cosine similarity with a known error. Full vectors are fetched
and compared exactly only for candidate pairs whose confidence bound reaches the threshold.

Similarities are estimated within the buckets of cross-polytope LSH tables (Andoni et al., 2015), whose
shape and number depend on the vector count and the accepted miss rate. Each table shuffles another copy
of the codes, and cross-polytope LSH needs fewer tables than random hyperplanes. Oversized buckets are
split into blocks, and each pair of blocks is compared in a tile of bounded size. Buckets can be recomputed
from the codes, so each tile can independently skip pairs that already collided in an earlier table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    exists,
    forall,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.batches import (
    Columns,
    to_flat_bytes,
    from_flat_bytes,
    map_batches,
    map_groups,
    slices,
)
from tillhouse.llm.frames import quoted, stage
from tillhouse.llm.linking import components, explode_tiles, find_roots_by_union
from tillhouse.operators.joins import salted_join_with_counts

# Target bucket size, and the size above which a bucket is split into blocks.
BUCKET_VECTORS = 512
BLOCK_VECTORS = 1024
# Confidence bound in standard deviations: about one true pair in a million falls below it.
CONFIDENCE = 4.75
# Code lengths are a multiple of this many bits, so this many orthogonal axes always exist.
WORD_BITS = 64
# Number of random pairs sampled to estimate the hash collision probability.
TRIAL_PAIRS = 1 << 15

_CODE_SCHEMA = "id long, dimension int, buckets array<long>, signs binary, factor float, query binary, step float"
_TILE_KEYS = ("dimension", "table", "bucket", "low", "high")


@dataclass(frozen=True)
class Tables:
    """Cross-polytope LSH with ``count`` tables, each with ``frames`` random frames of ``axes`` orthogonal axes.

    Each frame hashes a vector to its nearest signed axis. A table combines these hashes into a bucket id.
    """

    count: int
    frames: int
    axes: int

    @classmethod
    def sized_for(cls, vectors: int, threshold: float, miss_rate: float) -> "Tables":
        if not miss_rate:
            return cls(count=1, frames=0, axes=1)
        num_buckets = max(2, vectors / BUCKET_VECTORS)
        frames = math.ceil(math.log(num_buckets, 2 * WORD_BITS))
        axes = min(WORD_BITS, math.ceil(num_buckets ** (1 / frames) / 2))
        collision_prob = min(
            _estimate_collision_probability(axes, threshold) ** frames, 1 - miss_rate
        )
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), frames, axes
        )

    def bucket(self, queries: np.ndarray, table: int) -> np.ndarray:
        """Return the bucket id of each int8-quantised vector in one table."""
        projections = queries @ _projection_axes(queries.shape[1], self)[table].astype(
            np.float64
        )
        hashes = _cross_polytope_hash(
            projections.reshape(len(queries), self.frames, self.axes)
        )
        return hashes @ (2 * self.axes) ** np.arange(self.frames)

    def buckets(self, queries: np.ndarray, num_tables: int) -> np.ndarray:
        """Return the bucket id of each int8-quantised vector (rows) in the first ``num_tables`` tables (columns)."""
        bucket_ids = [
            self.bucket(queries, table) for table in range(min(num_tables, self.count))
        ]
        return (
            np.array(bucket_ids, np.int64)
            .reshape(len(bucket_ids), len(queries))
            .T.copy()
        )


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-4,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the lowest id in its connected component) and ``kept``.

    Vectors are linked if their double-precision cosine similarity is at least ``threshold``. There are no
    false positives, and a pair exactly at the threshold is missed with a probability of about ``miss_rate``.
    Vectors that are null, empty or zero, contain a null or non-finite value, or have no id are never
    linked, nor are vectors of different dimensions. Repeated rows count as ordinary duplicates.

    A ``miss_rate`` of 0 guarantees full recall by comparing all block pairs using the worst-case error bound.
    This is quadratic, and intended for small tables or for measuring recall on a sample of a large one.
    """
    if not (0 < threshold <= 1 and 0 <= miss_rate < 1):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the miss rate from 0 to below 1"
        )
    vector = quoted(vector_column)
    # Floats are upcast inside the tasks, which is lossless and halves their shuffle size.
    if vectors.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    df = vectors.select(
        quoted(id_column).cast("long").alias("row_id"), vector.alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("row_id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    fingerprint = struct(
        *(xxhash64(lit(seed), "vector").alias(f"hash_{seed}") for seed in (1, 2))
    )
    df = df.withColumn("fingerprint", when(is_valid, fingerprint))
    distinct_df = stage(
        df.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min("row_id").alias("id"),
            F.count("*").alias("copies"),
            any_value("vector").alias("vector"),
        )
    )

    tables = Tables.sized_for(distinct_df.count(), threshold, miss_rate)
    codes_df = stage(
        map_batches(
            distinct_df.select("id", "vector"),
            partial(_encode, tables=tables),
            _CODE_SCHEMA,
        )
    )
    find_pairs = partial(
        _find_candidate_pairs,
        threshold=threshold,
        tables=tables,
        confidence=CONFIDENCE if miss_rate else math.inf,
    )
    pairs_df = map_groups(
        _assign_tiles(codes_df),
        _TILE_KEYS,
        find_pairs,
        "tile string, id long, place int, partners array<int>",
    )
    candidates_df = pairs_df.join(distinct_df.select("id", "copies", "vector"), "id")
    verify_pairs = partial(_verify_candidate_pairs, threshold=threshold)
    verified_df = stage(
        map_groups(
            candidates_df, ["tile"], verify_pairs, "id long, links long, root long"
        )
    )

    components_df = components(
        verified_df.select(col("root").alias("a"), col("id").alias("b"))
    )
    link_counts_df = verified_df.groupBy("id").agg(F.sum("links").alias("links"))
    clusters_df = distinct_df.select("fingerprint", "id", "copies").join(
        link_counts_df.join(components_df, "id"), "id", "left"
    )
    component_id = coalesce("component", "id", "row_id")
    return salted_join_with_counts(
        df, clusters_df, "fingerprint", "copies", "row_id", "left", census=distinct_df
    ).select(
        col("row_id").alias(id_column),
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("row_id")).alias("kept"),
    )


def quantise(
    unit_vectors: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rotated unit vectors, their packed sign bits and their correction factors."""
    rotated = unit_vectors @ _random_rotation(unit_vectors.shape[1], seed)
    return (
        rotated,
        np.packbits(rotated > 0, axis=1),
        np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1]),
    )


def estimate_cosines(
    signs: np.ndarray, factors: np.ndarray, rotated: np.ndarray
) -> np.ndarray:
    """Return unbiased cosine estimates for every encoded vector (rows) against every rotated vector (columns)."""
    scale = 1 / (factors * math.sqrt(rotated.shape[1]))
    return (
        (2 * np.unpackbits(signs, axis=1).astype(np.float32) - 1)
        * scale[:, None].astype(np.float32)
    ) @ rotated.T


def error_bounds(
    factors: np.ndarray, num_bits: int, cosine: float, confidence: float = CONFIDENCE
) -> np.ndarray:
    """Return, for each code, a bound on how much it can underestimate a true ``cosine``."""
    worst_case_error = (
        np.sqrt((1 - cosine**2) * np.maximum(1 - factors**2, 0)) / factors
    )
    return worst_case_error * min(1, confidence / math.sqrt(num_bits - 1))


@lru_cache(maxsize=8)
def _random_rotation(dimension: int, seed: int) -> np.ndarray:
    """Return a random isometry whose output dimension is rounded up to a multiple of 64."""
    return _random_axes(
        np.random.default_rng(seed),
        WORD_BITS * math.ceil(dimension / WORD_BITS),
        dimension,
    ).T


@lru_cache(maxsize=8)
def _projection_axes(dimension: int, tables: Tables) -> np.ndarray:
    """Return each table's axes as integer columns, so that products with int8-quantised vectors are exact."""
    rng = np.random.default_rng([1, dimension])
    axes = np.zeros((tables.count, dimension, tables.frames, tables.axes), np.int16)
    for table, frame in np.ndindex(tables.count, tables.frames):
        axes[table, :, frame] = np.rint(
            np.iinfo(np.int16).max * _random_axes(rng, dimension, tables.axes)
        )
    return axes.reshape(tables.count, dimension, tables.frames * tables.axes)


def _random_axes(rng: np.random.Generator, dimension: int, count: int) -> np.ndarray:
    """Sample a matrix with orthonormal columns uniformly at random."""
    q, r = np.linalg.qr(rng.normal(size=(dimension, count)))
    return q * np.sign(np.diag(r))


def _cross_polytope_hash(projections: np.ndarray) -> np.ndarray:
    """Return the index of the nearest signed axis, given the projections onto a frame's axes."""
    return np.concatenate([projections, -projections], axis=-1).argmax(axis=-1)


def _estimate_collision_probability(axes: int, cosine: float) -> float:
    """Return the Monte Carlo collision rate at this cosine, minus two standard errors. There is no closed form."""
    first, noise = np.random.default_rng(2).standard_normal(
        (2, TRIAL_PAIRS, WORD_BITS), np.float32
    )
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    noise -= first * np.sum(first * noise, axis=1, keepdims=True)
    second = cosine * first + math.sqrt(1 - cosine**2) * noise / np.linalg.norm(
        noise, axis=1, keepdims=True
    )
    collision_rate = float(
        np.mean(
            _cross_polytope_hash(first[:, :axes])
            == _cross_polytope_hash(second[:, :axes])
        )
    )
    return collision_rate - 2 * math.sqrt(
        collision_rate * (1 - collision_rate) / TRIAL_PAIRS
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(list_array)
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(list_array), -1)
    )


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    return from_flat_bytes(
        np.ascontiguousarray(matrix).ravel(),
        np.arange(len(matrix) + 1) * matrix.shape[1],
    )


def _encode(batches: Iterator[pa.RecordBatch], tables: Tables) -> Iterator[Columns]:
    for batch in slices(batches, "vector"):
        dimensions = pc.list_value_length(batch["vector"]).to_numpy()
        for dimension in np.unique(dimensions).tolist():
            sub_batch = batch.filter(dimensions == dimension)
            vectors = _rescale(_to_matrix(sub_batch["vector"]))
            unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            rotated, signs, factors = quantise(unit_vectors)
            # The query side of an estimate is quantised to one int8 per dimension.
            scales = np.abs(rotated).max(axis=1) / 127
            queries = np.rint(rotated / scales[:, None]).astype(np.int8)
            yield [
                sub_batch["id"],
                [dimension] * len(sub_batch),
                list(tables.buckets(queries, tables.count)),
                _to_binary_array(signs),
                factors.astype(np.float32),
                _to_binary_array(queries),
                scales.astype(np.float32),
            ]


def _assign_tiles(codes_df: DataFrame) -> DataFrame:
    bucketed_df = codes_df.select(
        "*", posexplode("buckets").alias("table", "bucket")
    ).drop("buckets")
    bucket_keys = ["dimension", "table", "bucket"]
    block_counts_df = bucketed_df.groupBy(*bucket_keys).agg(
        ceil(F.count("*") / BLOCK_VECTORS).alias("blocks")
    )
    blocked_df = bucketed_df.join(
        stage(block_counts_df.filter("blocks > 1")), bucket_keys, "left"
    ).fillna({"blocks": 1})
    blocked_df = blocked_df.withColumn("block", pmod(xxhash64("id"), col("blocks")))
    return (
        blocked_df.withColumn("tile", explode_tiles(col("block"), col("blocks")))
        .select("*", "tile.*")
        .drop("tile")
    )


def _find_candidate_pairs(
    tile: pa.Table, threshold: float, tables: Tables, confidence: float
) -> Columns:
    """Return one row per vector in a candidate pair, with the tile positions of its higher-id candidates."""
    tile = tile.sort_by("id")
    num_rows = len(tile)
    tile_key = {name: tile[name][0].as_py() for name in _TILE_KEYS}
    signs, queries = (
        to_flat_bytes(tile[name].combine_chunks())[0].reshape(num_rows, -1)
        for name in ("signs", "query")
    )
    factors = tile["factor"].to_numpy()
    scales = tile["step"].to_numpy()
    num_bits = queries.shape[1]
    rounding_error = scales.max() / 2 * math.sqrt(num_bits) / factors
    cutoffs = (
        threshold
        - error_bounds(factors, num_bits, threshold, confidence)
        - rounding_error
    )
    estimates = estimate_cosines(
        signs, factors, queries.view(np.int8) * scales[:, None]
    )
    left, right = np.nonzero(estimates >= cutoffs[:, None])

    # Deduplicate pairs: keep each only in the first table where it collides, and in the tile for its two blocks.
    blocks = tile["block"].to_numpy()
    keep_mask = (left < right) & (
        (blocks[left] != blocks[right]) | (tile_key["low"] == tile_key["high"])
    )
    left, right = left[keep_mask], right[keep_mask]
    earlier_buckets = np.zeros(num_rows, np.int64)
    for table in range(tile_key["table"]):
        if not len(endpoints := _unique_endpoints(left, right)):
            break
        earlier_buckets[endpoints] = tables.bucket(
            queries[endpoints].view(np.int8), table
        )
        keep_mask = earlier_buckets[left] != earlier_buckets[right]
        left, right = left[keep_mask], right[keep_mask]

    positions = _unique_endpoints(left, right)
    offsets = np.append(np.searchsorted(left, positions), len(left)).astype(np.int32)
    candidates = pa.ListArray.from_arrays(offsets, right.astype(np.int32))
    return [
        [repr(list(tile_key.values()))] * len(positions),
        tile["id"].to_numpy()[positions],
        positions.astype(np.int32),
        candidates,
    ]


def _unique_endpoints(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.bincount(np.append(left, right)))


def _verify_candidate_pairs(tile: pa.Table, threshold: float) -> Columns:
    """Verify candidate pairs by exact cosine, and return each linked vector's link count and component root."""
    tile = tile.sort_by("place")
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = _rescale(_to_matrix(tile["vector"]))
    left = np.repeat(
        np.arange(len(tile)), pc.list_value_length(tile["partners"]).to_numpy()
    )
    right = np.searchsorted(
        tile["place"].to_numpy(), pc.list_flatten(tile["partners"]).to_numpy()
    )
    norms = np.linalg.norm(vectors, axis=1)
    dot_products = [
        np.einsum("ij,ij->i", vectors[left[chunk]], vectors[right[chunk]])
        for chunk in np.array_split(
            np.arange(len(left)), 1 + len(left) * vectors.shape[1] // (1 << 20)
        )
    ]
    is_match = np.concatenate(dot_products) / (norms[left] * norms[right]) >= threshold
    left, right = left[is_match], right[is_match]
    link_counts = np.bincount(
        np.append(left, right), copies[np.append(right, left)], len(tile)
    ).astype(np.int64)
    return [
        ids[link_counts > 0],
        link_counts[link_counts > 0],
        ids[find_roots_by_union(len(tile), left, right)][link_counts > 0],
    ]
