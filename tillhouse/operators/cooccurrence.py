"""Exact item co-occurrence counts that avoid generating all pairs in very large baskets.

A walk-in account contains nearly the whole catalogue, and its pairs alone would outnumber all
others. But ``min_count - 1`` baskets alone cannot give a pair a support of ``min_count``, so
each item defers that many of its largest baskets (prefix filtering; Chaudhuri, Ganti and
Kaushik, ICDE 2006). Two items are never paired within a basket that both have deferred. Every
frequent pair still occurs in some other basket, and the deferred baskets are added to its count
afterwards by intersecting two short arrays.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.joins import lookup
from tillhouse.storage.workspace import checkpoint, materialize

LARGE_BASKET_SIZE = 64


def frequent_pairs(
    basket_items_df: DataFrame,
    min_count: int,
    large_basket_size: int = LARGE_BASKET_SIZE,
    min_overlap: Fraction = Fraction(0),
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_count`` baskets.

    ``basket_items_df`` must contain distinct, non-null ``basket`` and ``item`` values and is read several times.
    The result has the co-occurrence count in ``together`` and the item counts in ``count_a`` and
    ``count_b``. Baskets with more than ``large_basket_size`` items may be deferred, and are otherwise
    split into slices of that size; this setting never changes the result.

    ``min_overlap`` is the minimum Jaccard similarity of the two items' sets of baskets.
    Items whose counts differ too much to reach it are never paired.
    """
    large_baskets_df = (
        basket_items_df.groupBy("basket")
        .agg(count("*").alias("width"))
        .filter(col("width") > large_basket_size)
    )
    with_sizes_df = lookup(
        basket_items_df, {"basket": materialize(large_baskets_df)}, spread_by="item"
    )
    # Counting pairs by integer id is much faster than by string. Materialize the items to keep their ids stable.
    items_df = materialize(
        _frequent_items(with_sizes_df, min_count).withColumn(
            "code", monotonically_increasing_id()
        )
    )
    encoded_df = (
        lookup(
            with_sizes_df,
            {"item": items_df},
            spread_by="basket",
            census=basket_items_df,
        )
        .filter("count IS NOT NULL")
        .select(
            "basket",
            "code",
            "count",
            array_contains("set_aside", col("basket")).alias("is_set_aside"),
            size("set_aside").alias("slack"),
            ceil(coalesce("width", lit(1)) / large_basket_size).alias("slices"),
        )
    )
    candidates_df = checkpoint(
        _candidate_pairs(materialize(encoded_df), min_count, min_overlap)
    )

    item_lookups = {
        f"code_{side}": items_df.selectExpr(
            f"code AS code_{side}", f"struct(*) AS {side}"
        )
        for side in "xy"
    }
    union_count = col("x.count") + col("y.count") - col("together")
    return (
        lookup(candidates_df, item_lookups, spread_by=tuple(item_lookups))
        .withColumn(
            "together",
            col("paired") + size(array_intersect("x.set_aside", "y.set_aside")),
        )
        .filter(
            (col("together") >= min_count)
            & _meets_min_ratio(col("together"), union_count, min_overlap)
        )
        .selectExpr(
            "if(x.item < y.item, x, y) AS a",
            "if(x.item < y.item, y, x) AS b",
            "together",
        )
        .selectExpr(
            "a.item AS item_a",
            "b.item AS item_b",
            "together",
            "a.count AS count_a",
            "b.count AS count_b",
        )
    )


def _frequent_items(with_sizes_df: DataFrame, min_count: int) -> DataFrame:
    """Return the items in at least ``min_count`` baskets, each with the large baskets it defers."""
    counts_df = with_sizes_df.groupBy("item").count().filter(col("count") >= min_count)
    largest_df = top_n_per_key(
        with_sizes_df.filter("width IS NOT NULL"),
        ["item"],
        [desc("width"), "basket"],
        min_count - 1,
    )
    deferred_df = largest_df.groupBy("item").agg(
        collect_list("basket").alias("set_aside")
    )
    return counts_df.join(deferred_df, "item", "left").withColumn(
        "set_aside", coalesce("set_aside", array())
    )


def _meets_min_ratio(
    numerator: Column, denominator: Column, min_ratio: Fraction
) -> Column:
    return (
        numerator * min_ratio.denominator >= denominator * min_ratio.numerator
        if min_ratio
        else lit(True)
    )


def _candidate_pairs(
    encoded_df: DataFrame, min_count: int, min_overlap: Fraction
) -> DataFrame:
    """Return partial counts for the pairs that could reach ``min_count`` once deferred baskets are added."""
    all_slices = explode(sequence(lit(0), col("slices") - 1))
    left_df = (
        encoded_df.filter("NOT is_set_aside").withColumn("slice", all_slices).alias("x")
    )
    right_df = encoded_df.withColumn("slice", pmod(xxhash64("code"), "slices")).alias(
        "y"
    )
    return (
        left_df.join(right_df, ["basket", "slice"])
        .filter("y.is_set_aside OR x.code < y.code")
        .filter(
            _meets_min_ratio(
                least("x.count", "y.count"), greatest("x.count", "y.count"), min_overlap
            )
        )
        .groupBy(
            least("x.code", "y.code").alias("code_x"),
            greatest("x.code", "y.code").alias("code_y"),
        )
        .agg(
            count("*").alias("paired"),
            F.min(least("x.slack", "y.slack")).alias("slack"),
        )
        .filter(col("paired") + col("slack") >= min_count)
        .drop("slack")
    )
