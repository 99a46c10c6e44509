"""Link similar rows without materialising all pairs in a group or loading a large group into one task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.batches import Columns, map_batches, map_groups
from tillhouse.llm.frames import freeing_shuffles, stage
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup

# Approximate number of links a task processes at a time (8 MB).
BLOCK_LINKS = 500_000

RootFinder = Callable[[pa.Array], np.ndarray]


def components(links: DataFrame) -> DataFrame:
    """Label each ``id`` in the links ``(a, b)`` with the lowest id in its connected component, as ``component``.

    Each iteration partitions the links into blocks and merges the connected nodes within each block.
    Only cross-block links carry over to the next iteration.
    """
    distinct_links = links.filter("a != b").select("a", "b").distinct()
    with freeing_shuffles(links.sparkSession):
        components_df = connected_components(distinct_links, _block_roots)
    return stage(components_df.select(col("node").alias("id"), "component"))


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    find_roots: RootFinder,
    block_weight: int,
    link_skewed_groups: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return links ``(a, b)`` with the same connected components as an all-pairs comparison within each group.

    ``members`` is a materialised table of ``group``, ``id``, ``weight`` and ``slack``. Rows with higher slack
    are more likely to link, and two rows with negative slack need not be compared. ``payloads`` maps each
    ``id`` to its ``payload``. ``find_roots`` takes an array of payloads and returns, for each one, the index
    of the first payload in its component.

    Each group is hash-partitioned into blocks of about ``block_weight``, and the row with the highest slack
    (the anchor) is replicated to every block. Rows connected to the anchor need no further comparison with
    each other, so a group of near duplicates takes one pass regardless of size. Only unresolved rows are
    then compared with other blocks. This is quadratic if they fill several blocks, so such groups are passed
    to ``link_skewed_groups`` instead, if provided, along with the ``anchor`` and ``unsettled`` columns.
    """
    groups = members.groupBy("group").agg(
        min_by("id", struct(-col("slack"), "id")).alias("anchor"),
        count("*").alias("size"),
        bit_xor(xxhash64("id")).alias("roster"),
        least(count("*"), ceil(F.sum("weight") / block_weight)).alias("blocks"),
    )
    # Deduplicate groups with identical members so they are compared only once.
    groups = (
        groups.filter("size > 1")
        .groupBy("anchor", "size", "roster", "blocks")
        .agg(F.min("group").alias("group"))
    )
    all_blocks = sequence(lit(0), col("blocks") - 1)
    assigned_block = array(_hash_block_id("blocks"))
    tile = explode(
        when(col("id") == col("anchor"), all_blocks).otherwise(assigned_block)
    )
    blocks = (
        members.join(groups, "group").withColumn("tile", tile).drop("size", "roster")
    )
    roots_df = stage(
        _find_roots_per_tile(
            blocks, payloads, find_roots, "weight", "slack", "anchor", "blocks"
        )
    )
    links = roots_df.select(col("root").alias("a"), col("id").alias("b"))

    multi_block_df = roots_df.filter("blocks > 1 AND id != anchor").withColumn(
        "unsettled", col("root") != col("anchor")
    )
    if multi_block_df.filter("unsettled").isEmpty():
        return links
    is_unresolved = col("unsettled")
    has_slack = col("slack") >= 0
    unresolved_groups = multi_block_df.groupBy("group").agg(
        when(
            bool_or(is_unresolved),
            (_weight(is_unresolved) > block_weight) & lit(bool(link_skewed_groups)),
        ).alias("is_crowd"),
        (_weight(has_slack) < _weight(is_unresolved)).alias("few_have_slack"),
    )
    unresolved_groups = stage(unresolved_groups.dropna())
    skew_flags = {
        row.is_crowd
        for row in unresolved_groups.select("is_crowd").distinct().collect()
    }
    multi_block_df = lookup(
        multi_block_df, {"group": unresolved_groups}, spread_by="id"
    )
    if True in skew_flags:
        links = links.union(link_skewed_groups(multi_block_df.filter("is_crowd")))
    if False in skew_flags:
        is_pivot = when(col("few_have_slack"), has_slack).otherwise(is_unresolved)
        tiles = _build_pivot_block_pairs(
            multi_block_df.filter("NOT is_crowd"), is_pivot, block_weight
        )
        links = links.union(
            _find_roots_per_tile(tiles, payloads, find_roots).select("root", "id")
        )
    return links


def explode_tiles(block: Column, num_blocks: Column) -> Column:
    """Generate one row per tile ``(low, high)``, pairing ``block`` with each of the first ``num_blocks`` blocks."""
    return explode(
        transform(
            sequence(lit(0), num_blocks - 1),
            lambda other: struct(
                least(block, other).alias("low"), greatest(block, other).alias("high")
            ),
        )
    )


def find_roots_by_search(
    size: int, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the lowest row index in each row's component, using graph traversal.

    ``is_linked(row, candidates)`` is only called with unvisited candidates.
    """
    roots = np.arange(size)
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            linked_mask = is_linked(frontier.pop(), unvisited)
            roots[unvisited[linked_mask]] = root
            frontier += unvisited[linked_mask].tolist()
            unvisited = unvisited[~linked_mask]
    return roots


def find_roots_by_union(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's component, using union-find on links given as two index arrays."""
    roots = np.arange(size)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _block_roots(links: DataFrame, attempt: int) -> DataFrame:
    """Partition the links into blocks and find each node's root within its block.

    Range partitioning on both endpoints colocates the links of a small group and splits those of a very large one.
    """
    blocks = links.repartitionByRange(1 + links.count() // BLOCK_LINKS, "a", "b")
    rank_columns = {
        f"rank_{endpoint}": xxhash64(endpoint, lit(attempt)) for endpoint in "ab"
    }
    return map_batches(
        blocks.withColumns(rank_columns),
        _find_block_components,
        "node long, offer long, rank long",
    )


def _find_block_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each id, its candidate root (the lowest-ranked id reachable within the block) and that root's rank."""
    batch_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if batch_arrays:
        endpoints, endpoint_ranks = np.hstack(batch_arrays).reshape(2, -1)
        ids, first_indices, inverse_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        rank_order = np.argsort(endpoint_ranks[first_indices])
        ids = ids[rank_order]
        ranks = endpoint_ranks[first_indices][rank_order]
        roots = find_roots_by_union(
            len(ids), *np.argsort(rank_order)[inverse_indices].reshape(2, -1)
        )
        yield [ids, ids[roots], ranks[roots]]


def _hash_block_id(blocks: str) -> Column:
    return pmod(xxhash64("id"), col(blocks))


def _weight(condition: Column) -> Column:
    return F.sum(when(condition, col("weight")).otherwise(0))


def _build_pivot_block_pairs(
    df: DataFrame, is_pivot: Column, block_weight: int
) -> DataFrame:
    """Assign pivot rows to the first blocks of their group and pair each of those blocks with every block.

    Every pair that still needs comparing includes a pivot row, so no pair is missed.
    """

    def count_blocks(condition: Column) -> Column:
        return least(count_if(condition), ceil(_weight(condition) / block_weight))

    block_counts = df.groupBy("group").agg(
        count_blocks(is_pivot).alias("first"), count_blocks(~is_pivot).alias("rest")
    )
    block = when(is_pivot, _hash_block_id("first")).otherwise(
        col("first") + _hash_block_id("rest")
    )
    num_paired_blocks = col("first") + when(is_pivot, col("rest")).otherwise(0)
    joined_df = df.join(stage(block_counts.filter("first > 0")), "group")
    return joined_df.select(
        "group", explode_tiles(block, num_paired_blocks).alias("tile"), "id", "slack"
    )


def _find_roots_per_tile(
    tiles: DataFrame, payloads: DataFrame, find_roots: RootFinder, *carried: str
) -> DataFrame:
    passthrough_columns = ["group", "id", *carried]

    def find_tile_roots(tile: pa.Table) -> Columns:
        tile = (
            tile.sort_by([("slack", "descending"), ("id", "ascending")])
            .combine_chunks()
            .to_batches()[0]
        )
        return [
            *(tile[name] for name in passthrough_columns),
            tile["id"].take(find_roots(tile["payload"])),
        ]

    schema = ", ".join(f"`{name}` long" for name in [*passthrough_columns, "root"])
    return map_groups(
        tiles.join(payloads, "id"), ["group", "tile"], find_tile_roots, schema
    )
