"""Level-wise mining of frequent itemsets of any size.

The intermediate table has a row per basket and frequent ``prefix``, with the ``tail`` of larger items
that could extend it. Counting is an ordinary aggregation, so unlike with FP-growth's conditional
trees, no task ever holds all baskets of a popular item.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
    posexplode,
    sort_array,
)

from tillhouse.operators.joins import lookup
from tillhouse.storage.workspace import materialize


def frequent_itemsets(basket_items_df: DataFrame, min_count: int) -> DataFrame:
    """Return every sorted set of two or more ``items`` found in at least ``min_count`` baskets, with its ``count``.

    ``basket_items_df`` must contain distinct, non-null ``basket`` and ``item`` values and is read several times.
    """
    prefixes_df = _extend_prefixes(_distinct_baskets(basket_items_df, min_count))
    itemsets_by_level = []
    while True:
        prefixes_df = materialize(prefixes_df)
        grouped_candidates = prefixes_df.select(
            "prefix", explode("tail").alias("item"), "weight"
        ).groupBy("prefix", "item")
        frequent_df = materialize(
            grouped_candidates.agg(F.sum("weight").alias("count")).filter(
                col("count") >= min_count
            )
        )
        itemsets_by_level.append(
            frequent_df.select(
                array_append("prefix", col("item")).alias("items"), "count"
            )
        )

        # A larger itemset requires two frequent extensions of the same prefix.
        extensions_df = (
            frequent_df.groupBy("prefix")
            .agg(collect_list("item").alias("allowed"))
            .filter("size(allowed) > 1")
        )
        if extensions_df.isEmpty():
            return reduce(DataFrame.unionByName, itemsets_by_level)
        pruned_df = lookup(
            prefixes_df, {"prefix": extensions_df}, spread_by="tail"
        ).filter("allowed IS NOT NULL")
        prefixes_df = _extend_prefixes(
            pruned_df.select(
                "prefix", array_intersect("tail", "allowed").alias("tail"), "weight"
            )
        )


def _distinct_baskets(basket_items_df: DataFrame, min_count: int) -> DataFrame:
    """Filter baskets to their frequent items and deduplicate them, counting identical baskets in ``weight``.

    This bounds the basket size: at most (rows / min_count) items can be frequent.
    """
    frequent_df = (
        basket_items_df.groupBy("item").count().filter(col("count") >= min_count)
    )
    filtered_df = lookup(
        basket_items_df, {"item": materialize(frequent_df)}, spread_by="basket"
    ).filter("count IS NOT NULL")
    baskets_df = filtered_df.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("tail")
    )
    weighted_df = (
        baskets_df.filter("size(tail) > 1")
        .groupBy("tail")
        .agg(count("*").alias("weight"))
    )
    return weighted_df.withColumn("prefix", F.slice("tail", 1, 0))


def _extend_prefixes(df: DataFrame) -> DataFrame:
    """Extend the prefix with each tail item except the last, keeping the items after it as the new tail."""
    exploded_df = df.select(
        "*",
        posexplode(expr("slice(tail, 1, greatest(size(tail) - 1, 0))")).alias(
            "at", "item"
        ),
    )
    return exploded_df.selectExpr(
        "array_append(prefix, item) AS prefix",
        "slice(tail, at + 2, size(tail)) AS tail",
        "weight",
    )
