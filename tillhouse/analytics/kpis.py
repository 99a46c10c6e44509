"""Dashboard KPIs.

Totals and margins are based on ``sales`` (the order amount), not on ``revenue``
(``sales`` multiplied by quantity).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_diff,
    expr,
    grouping,
    grouping_id,
    lit,
    max_by,
    posexplode,
    struct,
    zeroifnull,
)

from tillhouse.analytics.customers import CHURN_DAYS
from tillhouse.analytics.products import product_margins
from tillhouse.analytics.trends import growth_pct
from tillhouse.functions.money import (
    to_cents,
    mean,
    safe_divide,
    sum_rounded_cents,
    total,
)
from tillhouse.functions.orders import order_month, order_year
from tillhouse.storage.workspace import checkpoint

Grouping = Sequence[Column | str]

_HEADLINE_COLUMNS = "total_sales repeat_customer_pct avg_basket_size growth_pct top_product_margin churn_risk_pct".split()


def kpi_dashboard(orders: DataFrame, keep_missing_region: bool = False) -> DataFrame:
    """Compute total sales, mean profit per order and distinct customers for each region."""
    filtered_orders = (
        orders if keep_missing_region else orders.filter("region IS NOT NULL")
    )
    return filtered_orders.groupBy("region").agg(
        total("sales").alias("total_sales"),
        mean("profit").alias("avg_profit"),
        count_distinct("customer_id").alias("unique_customers"),
    )


def channel_kpis(orders: DataFrame) -> DataFrame:
    """Compute regional KPIs per channel, plus subtotals (null ``channel``) that count each customer once."""
    filtered_orders = orders.filter("region IS NOT NULL")
    grouping_sets = [["channel", "region"], ["region"]]
    # Aggregate amounts separately from distinct customers so the large shuffles carry only keys.
    totals = filtered_orders.groupBy("channel", "region").agg(
        count("*").alias("orders"),
        *[F.sum(to_cents(name)).alias(name) for name in ("sales", "profit")]
    )
    totals = totals.groupingSets(grouping_sets, "channel", "region").agg(
        grouping("channel").alias("level"),
        *[F.sum(name).alias(name) for name in ("orders", "sales", "profit")]
    )
    customer_channels = filtered_orders.groupBy("region", "customer_id").agg(
        collect_set(struct("channel")).alias("channels")
    )
    customer_rows = customer_channels.filter("customer_id IS NOT NULL").select(
        "region",
        posexplode(array_prepend("channels", struct(lit(None).alias("channel")))),
    )
    customer_rows = customer_rows.select(
        "region", "col.channel", (col("pos") == 0).cast("byte").alias("level")
    )
    combined = totals.unionByName(
        customer_rows.withColumn("is_customer", lit(True)), allowMissingColumns=True
    )
    return (
        combined.groupBy("channel", "region", "level")
        .agg(
            F.sum("orders").alias("orders"),
            (F.sum("sales") / 100).alias("total_sales"),
            (F.sum("profit") / F.sum("orders") / 100).alias("avg_profit"),
            count("is_customer").alias("unique_customers"),
        )
        .drop("level")
    )


def kpi_cube(orders: DataFrame) -> DataFrame:
    """Compute the dashboard KPIs over a cube of region, category and year.

    ``level`` is the grouping id: bits 4, 2 and 1 mark the rolled-up columns, which distinguishes a
    subtotal from a null in the data. Orders are pre-aggregated per customer before the cube expands them.
    """
    dimensions = ["region", "category", "year"]
    per_customer = orders.groupBy(
        "region", "category", order_year(), "customer_id"
    ).agg(
        count("*").alias("orders"),
        F.sum(to_cents("sales")).alias("sales"),
        F.sum(to_cents("profit")).alias("profit"),
    )
    cube = per_customer.cube(*dimensions).agg(
        grouping_id().cast("int").alias("level"),
        F.sum("orders").alias("orders"),
        (F.sum("sales") / 100).alias("total_sales"),
        (F.sum("profit") / F.sum("orders") / 100).alias("avg_profit"),
        count_distinct("customer_id").alias("unique_customers"),
    )
    return cube.select(
        "level", *dimensions, "orders", "total_sales", "avg_profit", "unique_customers"
    )


def basket_size(orders: DataFrame, by: Grouping = ()) -> DataFrame:
    """Compute order count, total units and average units per order."""
    counts = orders.groupBy(*by).agg(
        count("*").alias("orders"), F.sum("quantity").alias("units")
    )
    return counts.withColumn(
        "avg_basket_size", safe_divide(col("units"), col("orders"))
    )


def revenue_per_order(orders: DataFrame) -> DataFrame:
    """Compute order count, exact total revenue and revenue per order for each region."""
    total_revenue = zeroifnull(F.sum(col("revenue").cast("decimal(28,2)"))).cast(
        "decimal(38,2)"
    )
    return (
        orders.filter("region IS NOT NULL")
        .groupBy("region")
        .agg(count("*").alias("orders"), total_revenue.alias("total_revenue"))
        .withColumn(
            "revenue_per_order", safe_divide(col("total_revenue"), col("orders"))
        )
    )


def regional_profitability(orders: DataFrame) -> DataFrame:
    """Compute each region's profit, margin, share of all regions' profit and loss-making order count."""
    region_totals = checkpoint(
        orders.filter("region IS NOT NULL")
        .groupBy("region")
        .agg(
            sum_rounded_cents("sales").alias("sales"),
            sum_rounded_cents("profit").alias("profit"),
            count_if(col("profit") < 0).alias("loss_orders"),
        )
    )
    sales, profit = col("sales"), col("profit")
    return region_totals.select(
        "region",
        (sales / 100).alias("total_sales"),
        (profit / 100).alias("total_profit"),
        safe_divide(profit, sales).alias("margin"),
        safe_divide(profit, region_totals.agg(F.sum("profit")).scalar()).alias(
            "profit_share"
        ),
        "loss_orders",
    )


def refund_rates(orders: DataFrame, by: Grouping = ()) -> DataFrame:
    """Compute gross sales, refunded sales and the refund rate. Refunds are orders with negative sales."""
    sales = col("sales")
    totals = orders.groupBy(*by).agg(
        count("*").alias("orders"),
        count_if(sales < 0).alias("refunds"),
        total("sales", sales > 0).alias("gross_sales"),
        F.abs(total("sales", sales < 0)).alias("refunded_sales"),
    )
    return totals.withColumn(
        "refund_rate", safe_divide(col("refunded_sales"), col("gross_sales"))
    )


def headline_kpis(orders: DataFrame) -> DataFrame:
    """Return the six company-wide KPIs in one row. Aggregates ``orders`` three times: by month, customer and product."""
    top_margin = product_margins(orders).agg(
        F.max("margin").alias("top_product_margin")
    )
    partial_kpis = _aggregate_monthly_kpis(orders).unionByName(
        _aggregate_customer_kpis(orders), allowMissingColumns=True
    )
    return partial_kpis.unionByName(top_margin, allowMissingColumns=True).agg(
        *[F.max(name).alias(name) for name in _HEADLINE_COLUMNS]
    )


def _aggregate_monthly_kpis(orders: DataFrame) -> DataFrame:
    monthly_totals = orders.groupBy(order_month()).agg(
        count("*").alias("orders"),
        F.sum("quantity").alias("units"),
        sum_rounded_cents("sales").alias("sales"),
    )
    return monthly_totals.withColumn(
        "growth_pct", growth_pct(Window.orderBy("month"))
    ).agg(
        (zeroifnull(F.sum("sales")) / 100).alias("total_sales"),
        safe_divide(F.sum("units"), F.sum("orders")).alias("avg_basket_size"),
        max_by("growth_pct", "month").alias("growth_pct"),
    )


def _aggregate_customer_kpis(orders: DataFrame) -> DataFrame:
    """Compute the repeat customer and churn risk percentages.

    Pre-aggregating by last order date limits the unpartitioned window to one row per date.
    """
    customers = orders.groupBy("customer_id").agg(
        count("*").alias("orders"), F.max("order_date").alias("last")
    )
    daily_counts = customers.groupBy("last").agg(
        count("customer_id").alias("customers"),
        expr("count_if(customer_id IS NOT NULL AND orders > 1) AS repeats"),
    )
    at_risk = date_diff(F.max("last").over(Window.partitionBy()), "last") > CHURN_DAYS
    return daily_counts.withColumn("at_risk", at_risk.cast("long")).agg(
        safe_divide(100 * F.sum("repeats"), F.sum("customers")).alias(
            "repeat_customer_pct"
        ),
        expr(
            "100 * try_divide(sum(customers * at_risk), sum(if(last IS NULL, 0, customers))) AS churn_risk_pct"
        ),
    )
