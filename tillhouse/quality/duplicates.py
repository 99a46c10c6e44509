"""Detect duplicate orders, whether they share an order ID or were resubmitted under a new one.

A placeholder ID can account for a large share of all rows. To handle this skew, duplicates are found
with aggregations and lookup joins, never with collected lists or window functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, when, zeroifnull

from tillhouse.functions.money import to_cents
from tillhouse.functions.orders import concat_matching_names
from tillhouse.functions.parsing import finite
from tillhouse.model.silver import deduplicate_orders
from tillhouse.operators.joins import lookup
from tillhouse.schemas import ORDER_FIELDS
from tillhouse.storage.workspace import materialize

# Orders that match on these fields are treated as the same purchase.
PURCHASE_FIELDS = ("customer_id", "product_id", "order_date", "quantity", "sales")
_DETAIL_FIELDS = [name for name in ORDER_FIELDS if name != "order_id"]


def find_duplicate_orders(raw_df: DataFrame) -> DataFrame:
    """Summarize each duplicated order ID: row count, distinct versions and sales dropped by deduplication."""
    summary_cols = ["order_id", "copies", "kept_seq"]
    order_counts = raw_df.groupBy("order_id").agg(
        count("*").alias("copies"), F.min("ingest_seq").alias("kept_seq")
    )
    joined_df = lookup(
        raw_df,
        {"order_id": materialize(order_counts.filter("copies > 1"))},
        spread_by="ingest_seq",
    )
    versions = (
        joined_df.filter("copies IS NOT NULL")
        .withColumn(
            "dropped", when(col("ingest_seq") != col("kept_seq"), finite(col("sales")))
        )
        .groupBy(*summary_cols, *_DETAIL_FIELDS)
        .agg(F.sum(to_cents("dropped")).alias("cents"))
    )
    return versions.groupBy(*summary_cols).agg(
        count("*").alias("versions"),
        concat_matching_names(
            {name: _has_multiple_values(name) for name in _DETAIL_FIELDS}
        ).alias("differing_fields"),
        zeroifnull(F.sum("cents") / 100).alias("dropped_sales"),
    )


def find_resubmitted_orders(raw_df: DataFrame) -> DataFrame:
    """Return orders that duplicate an earlier purchase under a different ID, with the original order's ID."""
    candidates = materialize(
        deduplicate_orders(raw_df)
        .withColumns({name: finite(col(name)) for name in ("quantity", "sales")})
        .dropna(subset=list(PURCHASE_FIELDS))
        .select("ingest_seq", "order_id", *PURCHASE_FIELDS)
    )
    purchase_groups = candidates.groupBy(*PURCHASE_FIELDS).agg(
        F.min("ingest_seq").alias("original_seq"),
        min_by("order_id", "ingest_seq").alias("original_order_id"),
        count("*").alias("group_size"),
    )
    return (
        lookup(
            candidates,
            {PURCHASE_FIELDS: materialize(purchase_groups.filter("group_size > 1"))},
            spread_by="ingest_seq",
        )
        .filter("ingest_seq > original_seq")
        .select("order_id", "original_order_id", "customer_id", "sales", "group_size")
    )


def _has_multiple_values(col_name: str) -> Column:
    """Return an aggregate expression that is true if a column has multiple distinct values, counting null as a value."""
    return expr(
        f"min(`{col_name}`) != max(`{col_name}`) OR count(`{col_name}`) BETWEEN 1 AND count(*) - 1"
    )
