"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

Rows are hash-partitioned into blocks of bounded size, each indexed by a cover tree. Anchor queries
run against the trees in batches, so each task holds one tree and one batch and emits only the top k
rows per query. A small subset of trees is searched first. Its results raise the lower bound of each
score window, so the remaining trees prune more and return very few rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from tillhouse.llm.batches import Columns, map_groups, pack_arrays, unpack_arrays
from tillhouse.llm.cover_tree import (
    MAX_SQUARED_LENGTH,
    CoverTree,
    QueryBatch,
    TopKSearch,
)
from tillhouse.llm.frames import quoted, stage
from tillhouse.operators.dedup import keep_first, top_n_per_key

TREE_VECTORS = 4096
BATCH_QUERIES = 4096

_QUERY_KEYS = ("anchor_id", "slot")
_INT64_LIMITS = np.iinfo(np.int64)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 5,
    window: tuple[float, float] = (0.8, 1.0),
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Each component is quantised to the integer ``floor(scale * x)``, and a row's score is its exact inner
    product with the anchor. Rows are ranked by descending score, with ties broken by lowest id. An anchor's
    positives are the top-ranked other rows with the same integer label. Each positive's negatives are the
    top-ranked rows with a different label whose score lies within ``window`` times the positive's score,
    inclusive. A positive that scores below zero therefore has none. The result matches a brute-force search.

    Rows are dropped if the id, label or vector is null, a component is null or non-finite, or the
    norm is large enough that scores could overflow a long. Shorter vectors are treated as zero-padded.
    Rows are deduplicated by id, keeping the one with the lowest label and then the lowest vector.
    """
    if num_positives < 1 or num_negatives < 1 or not 0 <= window[0] < window[1] <= 2:
        raise ValueError(
            "ask for at least one positive and one negative, in a window between 0 and 2"
        )
    quantised_df = stage(
        _quantise_vectors(
            vectors, is_anchor, scale, id_column, vector_column, label_column
        )
    )
    row_count, anchor_count = quantised_df.agg(
        F.count("*"), count_if("is_anchor")
    ).first()
    forest = _Forest.plant(quantised_df, row_count)
    anchors_df = quantised_df.filter("is_anchor").select(
        col("id").alias("anchor_id"), "label", "vector"
    )

    # Fetch one extra row, since an anchor may match itself.
    unbounded_df = anchors_df.withColumns(
        {"slot": lit(0), "low": lit(_INT64_LIMITS.min), "high": lit(_INT64_LIMITS.max)}
    )
    same_label_df = forest.search(
        unbounded_df, anchor_count, num_positives + 1, same_label=True
    ).filter("id != anchor_id")
    positives_df = _top_k_per_query(same_label_df, num_positives).selectExpr(
        "anchor_id", "rank AS slot", "id AS positive_id", "score AS best"
    )
    positives_df = stage(positives_df)

    score_bounds = {
        "low": -_floor_times(-col("best"), window[0]),
        "high": _floor_times(col("best"), window[1]),
    }
    bounded_df = positives_df.withColumns(score_bounds).join(anchors_df, "anchor_id")
    negatives_df = forest.search(
        bounded_df, anchor_count * num_positives, num_negatives, same_label=False
    )
    triplets_df = _top_k_per_query(negatives_df, num_negatives).join(
        positives_df, list(_QUERY_KEYS)
    )
    return triplets_df.selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "best AS positive_score",
        "score AS negative_score",
    )


@dataclass(frozen=True)
class _Forest:
    """A materialized table of serialized cover trees, numbered from 0, that together index every row."""

    trees: DataFrame
    size: int

    @classmethod
    def plant(cls, df: DataFrame, row_count: int) -> "_Forest":
        num_trees = max(1, math.ceil(row_count / TREE_VECTORS))
        partitioned_df = df.withColumn("tree", pmod(xxhash64("id"), lit(num_trees)))
        return cls(
            stage(
                map_groups(
                    partitioned_df, ["tree"], _build_tree, "tree long, caps binary"
                )
            ),
            num_trees,
        )

    def search(
        self, queries_df: DataFrame, query_count: int, count: int, same_label: bool
    ) -> DataFrame:
        """Return candidate rows with ``id`` and ``score``, a superset of each query's top ``count`` matches."""
        num_batches = max(1, math.ceil(query_count / BATCH_QUERIES))
        search_trees = partial(
            self._visit, batches=num_batches, count=count, same_label=same_label
        )
        num_probe_trees = math.isqrt(self.size)
        candidates_df = search_trees(queries_df, range(num_probe_trees))
        if num_probe_trees == self.size:
            return candidates_df
        candidates_df = stage(_top_k_per_query(candidates_df, count))
        cutoffs_df = candidates_df.filter(col("rank") == count).select(
            *_QUERY_KEYS, col("score").alias("floor")
        )
        narrowed_df = queries_df.join(cutoffs_df, list(_QUERY_KEYS), "left").withColumn(
            "low", greatest("low", "floor")
        )
        return candidates_df.drop("rank").unionByName(
            search_trees(narrowed_df, range(num_probe_trees, self.size))
        )

    def _visit(
        self,
        queries_df: DataFrame,
        tree_ids: range,
        batches: int,
        count: int,
        same_label: bool,
    ) -> DataFrame:
        batched_df = queries_df.withColumn(
            "batch", pmod(xxhash64("anchor_id"), lit(batches))
        )
        packed_df = map_groups(
            batched_df, ["batch"], _pack_queries, "batch long, queries binary"
        )
        trees_df = self.trees.filter(col("tree").between(tree_ids[0], tree_ids[-1]))
        tiles_df = trees_df.withColumn(
            "batch", _explode_range(range(batches))
        ).unionByName(
            packed_df.withColumn("tree", _explode_range(tree_ids)),
            allowMissingColumns=True,
        )
        search_tile = partial(_search_tile, count=count, same_label=same_label)
        return map_groups(
            tiles_df,
            ["tree", "batch"],
            search_tile,
            "anchor_id long, slot int, id long, score long",
        )


def _quantise_vectors(
    vectors: DataFrame,
    is_anchor: Column,
    scale: int,
    id_column: str,
    vector_column: str,
    label_column: str,
) -> DataFrame:
    scaled_df = vectors.select(
        quoted(id_column).cast("long").alias("id"),
        quoted(label_column).cast("long").alias("label"),
        transform(
            quoted(vector_column).cast("array<double>"), lambda x: x * scale
        ).alias("vector"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    # If any component is null or non-finite, the sum is null or fails the comparison.
    squared_norm_bound = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid_df = scaled_df.dropna(subset=["id", "label"]).filter(
        squared_norm_bound < MAX_SQUARED_LENGTH
    )
    quantised_df = valid_df.withColumn(
        "vector", transform("vector", lambda x: floor(x))
    )
    return keep_first(quantised_df, ["id"], "label", "vector", "is_anchor")


def _top_k_per_query(candidates_df: DataFrame, count: int) -> DataFrame:
    return top_n_per_key(
        candidates_df, _QUERY_KEYS, [desc("score"), "id"], count, "rank"
    )


def _floor_times(score: Column, ratio: float) -> Column:
    """Compute ``floor(score * ratio)`` exactly, using the decimal representation of ``ratio``."""
    numerator, denominator = Fraction(str(ratio)).as_integer_ratio()
    product = score.cast("decimal(19,0)") * numerator
    return call_function(
        "div", product - pmod(product, lit(denominator)), lit(denominator)
    )


def _explode_range(values: range) -> Column:
    return explode(sequence(lit(values[0]).cast("long"), lit(values[-1])))


def _build_tree(block: pa.Table) -> Columns:
    tree = CoverTree.build(
        *_to_numpy_columns(block, ["id", "label"]), _to_padded_matrix(block["vector"])
    )
    return [[block["tree"][0].as_py()], [pack_arrays(tree)]]


def _pack_queries(batch: pa.Table) -> Columns:
    queries = QueryBatch(
        _to_padded_matrix(batch["vector"]),
        *_to_numpy_columns(batch, ["label", "low", "high"])
    )
    return [
        [batch["batch"][0].as_py()],
        [pack_arrays([*_to_numpy_columns(batch, _QUERY_KEYS), *queries])],
    ]


def _search_tile(tile: pa.Table, count: int, same_label: bool) -> Columns:
    # With very few trees or batches, hash partitioning may leave one empty.
    if len(tile) < 2:
        return [[]] * 4
    tree_arrays, query_arrays = (
        unpack_arrays(tile[name].drop_null()[0].as_py()) for name in ("caps", "queries")
    )
    anchor_ids, slots, *query_arrays = query_arrays
    query_indices, ids, scores = TopKSearch(
        CoverTree(*tree_arrays), QueryBatch(*query_arrays), count, same_label
    ).run()
    return [anchor_ids[query_indices], slots[query_indices], ids, scores]


def _to_numpy_columns(table: pa.Table, column_names: Sequence[str]) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in column_names]


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the same length."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
