"""Market basket analysis. A customer's basket is the set of products they have ever ordered.

All results are exact and include every customer, even accounts that buy nearly every product.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, try_divide

from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import frequent_pairs
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.storage.workspace import materialize

MIN_CUSTOMERS = 10


def product_affinity(
    orders: DataFrame, min_customers: int = MIN_CUSTOMERS
) -> DataFrame:
    """Return product pairs bought by at least ``min_customers`` customers, with their lift."""
    purchases = _distinct_purchases(orders)
    lift = (
        col("together").cast("double")
        * _count_buyers(purchases)
        / col("count_a")
        / col("count_b")
    )
    return frequent_pairs(purchases, min_customers).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("together").alias("customers"),
        col("count_a").alias("customers_a"),
        col("count_b").alias("customers_b"),
        lift.alias("lift"),
    )


def affinity_groups(
    orders: DataFrame,
    min_customers: int = MIN_CUSTOMERS,
    min_overlap: Fraction = Fraction(15, 100),
) -> DataFrame:
    """Group products into connected components, each identified by its lowest product id.

    Two products share an edge if they have at least ``min_customers`` buyers in common and a Jaccard
    similarity of at least ``min_overlap``. A product with no edges forms its own group.
    """
    purchases = _distinct_purchases(orders)
    edges = frequent_pairs(purchases, min_customers, min_overlap=min_overlap)
    components = connected_components(edges.selectExpr("item_a AS a", "item_b AS b"))
    return (
        purchases.selectExpr("item AS node")
        .distinct()
        .join(components, "node", "left")
        .selectExpr(
            "node AS product_id",
            "coalesce(component, node) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )


def frequent_product_sets(
    orders: DataFrame,
    min_customers: int = MIN_CUSTOMERS,
    min_support: Fraction = Fraction(5, 1000),
) -> DataFrame:
    """Return all itemsets of two or more products that meet both ``min_customers`` and ``min_support``."""
    purchases = _distinct_purchases(orders)
    buyer_count = _count_buyers(purchases)
    return frequent_itemsets(
        purchases, max(min_customers, math.ceil(buyer_count * min_support))
    ).select(
        col("items").alias("products"),
        size("items").alias("size"),
        col("count").alias("customers"),
        try_divide("count", lit(buyer_count)).alias("support"),
    )


def _distinct_purchases(orders: DataFrame) -> DataFrame:
    return materialize(
        orders.selectExpr("customer_id AS basket", "product_id AS item")
        .dropna()
        .distinct()
    )


def _count_buyers(purchases: DataFrame) -> int:
    return purchases.select("basket").distinct().count()
