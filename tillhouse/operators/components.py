"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the neighbour ranked first by a reseeded hash. The graph shrinks
by a constant factor on average, so even a long chain needs only a logarithmic number of iterations.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup
from tillhouse.storage.workspace import materialize


def _neighbours(edges: DataFrame, attempt: int) -> DataFrame:
    min_hash_node = when(
        xxhash64("a", lit(attempt)) < xxhash64("b", lit(attempt)), col("a")
    ).otherwise(col("b"))
    candidates_df = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("offer")
    )
    return candidates_df.withColumn("rank", xxhash64("offer", lit(attempt)))


def connected_components(
    edges: DataFrame,
    get_candidates: Callable[[DataFrame, int], DataFrame] = _neighbours,
) -> DataFrame:
    """Return each ``node`` of the edges ``(a, b)`` with its ``component`` (minimum node id) and component ``size``.

    ``get_candidates`` takes an iteration's materialized edges and its number. For every ``node``, it returns connected
    nodes to merge into, as ``offer`` with a random ``rank``. Looking beyond direct neighbours saves iterations.
    """
    edges = materialize(edges.select("a", "b"))
    merge_mappings = []
    for attempt in count():
        targets_df = (
            get_candidates(edges, attempt)
            .groupBy("node")
            .agg(min_by("offer", "rank").alias("target"))
        )
        merge_mappings.append(materialize(targets_df))
        edges = materialize(_contract_edges(edges, merge_mappings[-1]))
        if edges.isEmpty():
            break

    roots_df = merge_mappings.pop()
    for mapping_df in reversed(merge_mappings):
        resolved_df = lookup(
            mapping_df, {"target": roots_df.toDF("target", "root")}, spread_by="node"
        )
        roots_df = resolved_df.select(
            "node", coalesce("root", "target").alias("target")
        )
    roots_df = materialize(roots_df) if merge_mappings else roots_df
    components_df = roots_df.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(roots_df, {"target": components_df}, spread_by="node").drop("target")


def _contract_edges(edges: DataFrame, targets_df: DataFrame) -> DataFrame:
    endpoint_lookups = {
        endpoint: targets_df.toDF(endpoint, f"to_{endpoint}") for endpoint in "ab"
    }
    remapped_df = lookup(edges, endpoint_lookups, spread_by=("a", "b")).filter(
        "to_a != to_b"
    )
    return remapped_df.select(
        least("to_a", "to_b").alias("a"), greatest("to_a", "to_b").alias("b")
    ).distinct()
