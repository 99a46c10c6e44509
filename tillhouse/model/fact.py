"""The sales fact table, with helpers for dimension joins, surrogate keys, sorting and previews."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillhouse.model.silver import ORDER_KEY, to_silver
from tillhouse.operators.joins import null_safe_join, lookup
from tillhouse.operators.ordering import nulls_last, top_n_rows, with_row_number
from tillhouse.schemas import FACT_COLUMNS


def fact_sales(silver: DataFrame) -> DataFrame:
    """Return one row per order, with natural keys and cleaned measures."""
    return silver.select(*FACT_COLUMNS)


def channel_fact(silver: DataFrame) -> DataFrame:
    """Build the fact table for a multi-channel star schema, retaining each order's channel."""
    return silver.select("channel", *FACT_COLUMNS)


def star_join(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Join the fact table to each dimension. ``dimensions`` maps a join key to a dimension unique on that key.

    No rows are dropped or duplicated, and a null key matches the dimension's null member.
    """
    return lookup(fact, dimensions, spread_by="order_id")


def with_surrogate_keys(
    fact: DataFrame, key_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace each natural key in the fact table with the surrogate key from its key table."""
    return star_join(fact, key_tables).drop(*key_tables)


def build_sorted_fact(fact: DataFrame) -> DataFrame:
    """Sort all orders by date, region and id (nulls last), and add a consecutive ``position``."""
    numbered = with_row_number(fact, nulls_last("order_date", "region", "order_id"))
    return numbered.select("position", *fact.columns).sortWithinPartitions("position")


def preview_fact(raw: DataFrame, count: int = 10) -> DataFrame:
    """Build fact rows for the ``count`` lowest raw order ids, nulls last. Only the ids are shuffled in full."""
    sort_keys = nulls_last(*ORDER_KEY)
    lowest_ids = broadcast(
        raw.select(*ORDER_KEY).distinct().orderBy(*sort_keys).limit(count)
    )
    return top_n_rows(
        fact_sales(to_silver(null_safe_join(raw, lowest_ids, ORDER_KEY, "left_semi"))),
        sort_keys,
        count,
    )
