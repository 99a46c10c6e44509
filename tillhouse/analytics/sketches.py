"""Approximate aggregations using mergeable sketches, and weighted sampling for audits."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    xxhash64,
)

from tillhouse.functions.orders import order_month
from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.heavy_hitters import heavy_hitters
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.quantiles import approx_quantiles

# 2^14 HyperLogLog buckets: at most 16 KB per sketch, with a standard error near 0.8%.
SKETCH_BITS = 14
PERCENTILES = (25, 50, 75, 90, 99)
# Enough counters to keep the error in a frequent key's count below 0.05% of all rows.
TRACKED_KEYS = 10_000


def customer_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order count and a mergeable HyperLogLog sketch of customer ids per region and month."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), SKETCH_BITS)
    return (
        orders.dropna(subset=["region", "customer_id", "order_date"])
        .groupBy("region", order_month())
        .agg(count("*").alias("orders"), sketch.alias("customers"))
    )


def roll_up_customers(sketches: DataFrame) -> DataFrame:
    """Sum orders and estimate distinct customers over a cube of region and month. Null marks a rolled-up column."""
    return sketches.cube("region", "month").agg(
        F.sum("orders").alias("orders"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("unique_customers"),
    )


def sales_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate order value percentiles per category. Each result is an actual order value, not interpolated."""
    category_quantiles = approx_quantiles(
        orders, ["category"], "sales", [percentile / 100 for percentile in percentiles]
    )
    return category_quantiles.selectExpr(
        "category", "count AS orders", "posexplode(quantiles) AS (at, sales_value)"
    ).select(
        "category",
        lit(list(percentiles))[col("at")].alias("percentile"),
        "orders",
        "sales_value",
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Return each column's non-null values whose estimated share of all rows is at least ``min_share``."""
    # Request twice as many keys as can reach min_share to allow for sketch error.
    top_k = 2 * math.ceil(1 / min_share)
    top_keys = heavy_hitters(
        df, {name: col(name) for name in columns}, top_k, max(TRACKED_KEYS, 10 * top_k)
    )
    common_type = "array<struct<key_value: string, estimated_rows: bigint>>"
    return (
        top_keys.unpivot(
            "total_rows",
            [col(name).cast(common_type).alias(name) for name in columns],
            "column_name",
            "top",
        )
        .select("column_name", inline("top"), "total_rows")
        .filter(
            col("key_value").isNotNull()
            & (col("estimated_rows") >= col("total_rows") * min_share)
        )
    )


def audit_sample(orders: DataFrame, per_region: int = 200, seed: int = 42) -> DataFrame:
    """Draw a sample stratified by region, weighting each row by the number of orders it represents.

    Orders are ranked by a seeded hash of their id, so the sample is independent of input partitioning.
    """
    sort_keys = [xxhash64(lit(seed), "order_id"), "order_id"]
    sample = top_n_per_key(
        orders.select("order_id", "region", "sales"), ["region"], sort_keys, per_region
    ).drop("position")
    region_counts = orders.groupBy("region").agg(count("*").alias("region_orders"))
    weight = col("region_orders") / least("region_orders", lit(per_region))
    return null_safe_join(sample, region_counts, ["region"]).withColumn(
        "weight", weight
    )
