"""Product rankings by sales, margin and profit. Orders with a null product id are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from tillhouse.functions.money import safe_divide, sum_rounded_cents
from tillhouse.functions.orders import order_month
from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.ordering import top_n_rows, with_running_totals
from tillhouse.storage.workspace import checkpoint

# A product gets the first class whose bound exceeds the cumulative profit percentage of higher-ranked products.
ABC_BOUNDS = (("A", 80), ("B", 95))


def product_margins(orders: DataFrame) -> DataFrame:
    """Compute each product's margin (profit / sales), excluding products whose sales sum to 0."""
    sales, profit = col("sales"), col("profit")
    return (
        orders.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            sum_rounded_cents("sales").alias("sales"),
            sum_rounded_cents("profit").alias("profit"),
        )
        .filter(sales != 0)
        .select(
            "product_id",
            (sales / 100).alias("total_sales"),
            (profit / 100).alias("total_profit"),
            safe_divide(profit, sales).alias("margin"),
        )
    )


def top_margins(orders: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by margin, breaking ties by lowest product id."""
    return top_n_rows(product_margins(orders), [desc("margin"), "product_id"], count)


def best_sellers(orders: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` products by sales per region and month, with their share of the group's sales."""
    group_keys = ["region", "month"]
    product_sales = checkpoint(
        orders.dropna(subset=["region", "product_id", "order_date"])
        .groupBy("region", order_month(), "product_id")
        .agg(sum_rounded_cents("sales").alias("sales"))
    )
    totals = product_sales.groupBy(*group_keys).agg(
        F.sum("sales").alias("period_sales")
    )
    top_products = top_n_per_key(
        product_sales, group_keys, [desc("sales"), "product_id"], count
    )
    return top_products.join(totals, group_keys).select(
        *group_keys,
        "position",
        "product_id",
        (col("sales") / 100).alias("total_sales"),
        safe_divide(col("sales"), col("period_sales")).alias("share"),
    )


def abc_classes(orders: DataFrame) -> DataFrame:
    """Rank all products by profit and assign ABC classes by cumulative share of positive profit."""
    profit = col("profit")
    cumulative = col("cumulative")
    product_profits = checkpoint(
        orders.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(sum_rounded_cents("profit").alias("profit"))
    )
    positive_profit = when(profit > 0, profit)
    total_positive_profit = lit(product_profits.agg(F.sum(positive_profit)).first()[0])
    ranked = with_running_totals(
        product_profits,
        [profit.desc(), "product_id"],
        position=lit(1),
        cumulative=positive_profit,
    )
    classes = [
        when((cumulative - positive_profit) * 100 < total_positive_profit * bound, name)
        for name, bound in ABC_BOUNDS
    ]
    return ranked.select(
        "product_id",
        (profit / 100).alias("total_profit"),
        "position",
        when(profit > 0, safe_divide(cumulative, total_positive_profit)).alias(
            "cumulative_share"
        ),
        coalesce(*classes, lit("C")).alias("abc_class"),
    )
