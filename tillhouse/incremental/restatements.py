"""Reports that compare update messages with existing orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    expr,
    lag,
    last,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.functions.money import to_cents
from tillhouse.functions.orders import concat_matching_names
from tillhouse.model.silver import ORDER_KEY
from tillhouse.schemas import MEASURES

COMPARED_FIELDS = ("customer_id", "product_id", "region", "order_date", *MEASURES)


def change_log(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the cleaned orders in ``new_df`` that were inserted or modified, with their changed fields.

    An order's two versions are compared with a window function. This reuses the deduplication
    shuffle, which a null-safe join would not.
    """
    old_df, new_df = (
        df.select(*ORDER_KEY, *COMPARED_FIELDS) for df in (old_df, new_df)
    )
    versions_df = old_df.withColumn("is_new", lit(False)).union(
        new_df.withColumn("is_new", lit(True))
    )
    previous_version = lag(struct(*COMPARED_FIELDS)).over(
        Window.partitionBy(*ORDER_KEY).orderBy("is_new")
    )
    is_update = col("old").isNotNull()
    changed_fields = concat_matching_names(
        {name: expr(f"NOT `{name}` <=> old.`{name}`") for name in COMPARED_FIELDS}
    )
    return (
        versions_df.withColumn("old", previous_version)
        .filter("is_new")
        .select(
            "order_id",
            when(is_update, "update").otherwise("insert").alias("change"),
            when(is_update, changed_fields).alias("changed_fields"),
            col("old.sales").alias("old_sales"),
            col("sales").alias("new_sales"),
        )
        .filter("changed_fields IS NULL OR changed_fields != ''")
    )


def sales_by_as_of_and_current_category(
    history_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Aggregate orders and sales by product category as of the order date and by current category.

    This is an as-of join. Both sides are pre-aggregated to one row per product and day and then
    unioned, so even a best seller's window size is bounded by the number of days.
    """
    group_keys = ["product_id", "order_date"]
    categorized_df = history_df.dropna(subset=[*group_keys, "category"])
    categories_df = categorized_df.groupBy(*group_keys).agg(
        max_by("category", "ingest_seq").alias("category")
    )
    daily_sales_df = orders_df.groupBy(*group_keys).agg(
        count("*").alias("orders"), F.sum(to_cents("sales")).alias("cents")
    )

    # Undated orders sort first and get no as-of category. Within a day, the category row precedes the sales row.
    window = Window.partitionBy("product_id").orderBy(
        asc_nulls_first("order_date"), asc_nulls_first("orders")
    )
    latest_category = last("category", ignorenulls=True)
    return (
        categories_df.unionByName(daily_sales_df, allowMissingColumns=True)
        .withColumns(
            {
                "category_then": latest_category.over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "category_now": latest_category.over(
                    window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
        .filter("orders IS NOT NULL")
        .groupBy("category_then", "category_now")
        .agg(
            F.sum("orders").alias("orders"), (F.sum("cents") / 100).alias("total_sales")
        )
    )
