"""The customer, product, region and date dimensions. Null is treated as a regular dimension member.

Segment and category are recorded per order, so a customer or product can have several. The deduplication
policy resolves this: ``last`` uses the latest ingested order, ``any`` an arbitrary order, and ``distinct``
keeps all variants. Only the first two are unique on their key and therefore safe to join to the fact table.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    lag,
    lead,
    max_by,
    month,
    quarter,
    row_number,
    year,
)

from tillhouse.functions.orders import value_segment
from tillhouse.operators.dedup import keep_any, keep_last
from tillhouse.operators.ordering import nulls_last, with_row_number
from tillhouse.storage.workspace import checkpoint

DedupPolicy = Literal["last", "any", "distinct"]
RegionOrder = Literal["alphabetical", "first_seen"]

PRODUCT_ATTRIBUTES = ("category", "sub_category")
_REGION_ORDERS = {"alphabetical": "region", "first_seen": "first_seq"}


def dim_customer(silver: DataFrame, policy: DedupPolicy = "last") -> DataFrame:
    """Build the customer dimension with each customer's value segment."""
    if policy == "last":
        # Aggregating the numeric value instead of its label keeps this a hash aggregation and avoids a sort.
        return silver.groupBy("customer_id").agg(
            _last_segment().alias("customer_segment")
        )
    return _build_dimension(silver, "customer_id", ["customer_segment"], policy)


def dim_product(silver: DataFrame, policy: DedupPolicy = "last") -> DataFrame:
    """Build the product dimension, taking category and sub-category from the same order."""
    return _build_dimension(silver, "product_id", PRODUCT_ATTRIBUTES, policy)


def dim_region(silver: DataFrame, order: RegionOrder = "alphabetical") -> DataFrame:
    """Build the region dimension with a 1-based ``region_id``, in code point (nulls last) or first-seen order."""
    return assign_region_ids(silver, region_id=order)


def assign_region_ids(silver: DataFrame, **sort_orders: RegionOrder) -> DataFrame:
    """Return the distinct regions with one consecutive id column for each named sort order."""
    regions = checkpoint(
        silver.groupBy("region").agg(F.min("ingest_seq").alias("first_seq"))
    )
    for id_column, order in sort_orders.items():
        regions = with_row_number(regions, nulls_last(_REGION_ORDERS[order]), id_column)
    return regions.select(
        "region", *[col(id_column).cast("int") for id_column in sort_orders]
    )


def dim_date(silver: DataFrame, padded: bool = False) -> DataFrame:
    """Return the distinct order dates with their date parts; ``padded`` adds zero-padded string columns."""
    date_parts = {"year": year, "month": month, "day": dayofmonth, "quarter": quarter}
    patterns = (
        {"year_text": "yyyy", "month_text": "MM", "day_text": "dd"} if padded else {}
    )
    return (
        silver.select("order_date")
        .distinct()
        .withColumns(
            {name: extract("order_date") for name, extract in date_parts.items()}
        )
        .withColumns(
            {
                name: date_format("order_date", pattern)
                for name, pattern in patterns.items()
            }
        )
    )


def build_surrogate_key_table(
    silver: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Assign a 1-based surrogate key to each distinct natural key, in code point order with nulls last."""
    return with_row_number(
        checkpoint(silver.select(natural_key).distinct()),
        nulls_last(natural_key),
        surrogate_key,
    )


def customer_history(silver: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of customer segments. ``valid_from`` is inclusive and ``valid_to`` exclusive."""
    return _history(silver, "customer_id", "customer_segment", _last_segment())


def product_history(silver: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of product categories, ignoring orders with a null category."""
    return _history(
        silver.filter("category IS NOT NULL"),
        "product_id",
        "category",
        max_by("category", "ingest_seq"),
    )


def _last_segment() -> Column:
    return value_segment(max_by("sales", "ingest_seq"))


def _history(
    silver: DataFrame, key: str, attribute: str, latest_value: Column
) -> DataFrame:
    """Build SCD Type 2 versions from each day's last order.

    Aggregating by day first limits each window partition to one row per date, even for skewed keys.
    """
    daily_values = (
        silver.dropna(subset=[key, "order_date"])
        .groupBy(key, col("order_date").alias("valid_from"))
        .agg(latest_value.alias(attribute))
    )
    window = Window.partitionBy(key).orderBy("valid_from")
    has_changed = ~col(attribute).eqNullSafe(lag(attribute).over(window))
    versions = daily_values.withColumn("changed", has_changed).filter("changed")
    return versions.select(
        key,
        row_number().over(window).alias("version"),
        attribute,
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
    ).withColumn("is_current", col("valid_to").isNull())


def _build_dimension(
    silver: DataFrame, key: str, attributes: Sequence[str], policy: DedupPolicy
) -> DataFrame:
    if policy == "last":
        variants = silver.groupBy(key, *attributes).agg(
            F.max("ingest_seq").alias("last_seq")
        )
        return keep_last(variants, [key], "last_seq").drop("last_seq")
    if policy == "any":
        return keep_any(silver.select(key, *attributes), [key])
    if policy == "distinct":
        return silver.select(key, *attributes).distinct()
    raise ValueError(f"policy must be last, any or distinct, not {policy!r}")
