"""Sales and customer time series. Orders without a valid date are excluded.

Every window runs over daily or monthly aggregates, so its partition size is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count_if,
    date_add,
    date_diff,
    explode,
    lag,
    lead,
    least,
    lit,
    months_between,
    sequence,
    when,
    year,
    zeroifnull,
)

from tillhouse.functions.money import to_cents, safe_divide, sum_rounded_cents
from tillhouse.functions.orders import order_month, order_year
from tillhouse.operators.joins import null_safe_join
from tillhouse.storage.workspace import checkpoint

# 52 whole weeks, so that a day is compared with the same weekday.
YEAR_AGO_DAYS = 364


def filter_with_region_and_date(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null region and order date."""
    return orders.filter("region IS NOT NULL AND order_date IS NOT NULL")


def fill_missing_days(
    daily_totals: DataFrame, amount_col: str, until: Column | None = None
) -> DataFrame:
    """Zero-fill missing days per region, from its first ``order_date`` through its last, or through ``until``."""
    next_order_date = lead("order_date").over(
        Window.partitionBy("region").orderBy("order_date")
    )
    fill_end_date = coalesce(
        next_order_date - 1, col("order_date") if until is None else until
    )
    return (
        daily_totals.withColumn("idle_days", date_diff(fill_end_date, "order_date"))
        .withColumn("offset", explode(sequence(lit(0), "idle_days")))
        .selectExpr(
            "region",
            "date_add(order_date, offset) AS day",
            f"if(offset = 0, {amount_col}, 0) AS {amount_col}",
        )
    )


def monthly_growth(orders: DataFrame, by: Sequence[str] = ("region",)) -> DataFrame:
    """Compute monthly sales and percent growth. Growth is null if the previous calendar month is missing or 0."""
    valid_orders = orders.dropna(subset=[*by, "order_date"])
    monthly_sales = valid_orders.groupBy(*by, order_month()).agg(
        sum_rounded_cents("sales").alias("sales")
    )
    growth = growth_pct(Window.partitionBy(*by).orderBy("month"))
    return monthly_sales.select(
        *by,
        "month",
        (col("sales") / 100).alias("total_sales"),
        growth.alias("growth_pct"),
    )


def growth_pct(month_window: WindowSpec) -> Column:
    """Return the percent change in ``sales`` from the previous calendar ``month``."""
    previous_sales = when(
        lag("month").over(month_window) == add_months("month", -1),
        lag("sales").over(month_window),
    )
    return 100 * safe_divide(col("sales") - previous_sales, previous_sales)


def growth_bridge(orders: DataFrame) -> DataFrame:
    """Break down each region's month-over-month change in sales by customer status.

    The change is ``new_sales`` (first month in the region) plus ``returning_sales`` (reactivated after
    a gap) plus ``retained_change`` (active in both months) minus ``lost_sales`` (previous month's sales
    to customers now inactive) plus ``anonymous_change`` (orders without a customer). A month
    without orders has a row if it follows one with orders, up to the latest month of any region.
    """
    grouped_orders = filter_with_region_and_date(orders).groupBy(
        "region", "customer_id", order_month()
    )
    customer_window = Window.partitionBy("region", "customer_id").orderBy("month")
    customer_months = grouped_orders.agg(
        F.sum(to_cents("sales")).alias("cents")
    ).withColumns(
        {
            "gap": months_between("month", lag("month").over(customer_window)),
            "before": lag("cents").over(customer_window),
            "stays": lead("month")
            .over(customer_window)
            .eqNullSafe(add_months("month", 1)),
        }
    )
    component_exprs = {
        "total_sales": "cents",
        "new_sales": "if(customer_id IS NOT NULL AND gap IS NULL, cents, 0)",
        "returning_sales": "if(customer_id IS NOT NULL AND gap > 1, cents, 0)",
        "retained_change": "if(customer_id IS NOT NULL AND gap = 1, cents - before, 0)",
        "leaving": "if(customer_id IS NOT NULL AND NOT stays, cents, 0)",
        "anonymous_change": "if(customer_id IS NULL, cents, 0)",
    }
    agg_exprs = [
        F.expr(f"sum({expr})").alias(name) for name, expr in component_exprs.items()
    ]
    monthly_totals = checkpoint(
        customer_months.groupBy("region", "month").agg(*agg_exprs)
    )
    next_month_adjustments = monthly_totals.selectExpr(
        "region",
        "add_months(month, 1) AS month",
        "leaving AS lost_sales",
        "-anonymous_change AS anonymous_change",
    ).filter(col("month") <= monthly_totals.agg(F.max("month")).scalar())
    metric_cols = [
        "total_sales",
        "new_sales",
        "returning_sales",
        "retained_change",
        "lost_sales",
        "anonymous_change",
    ]
    combined = monthly_totals.unionByName(
        next_month_adjustments, allowMissingColumns=True
    )
    return combined.groupBy("region", "month").agg(
        *[(zeroifnull(F.sum(name)) / 100).alias(name) for name in metric_cols]
    )


def daily_trend(orders: DataFrame) -> DataFrame:
    """Compute gap-filled daily sales per region, with 7-day moving average, year-to-date and prior-year sales."""
    daily_totals = (
        filter_with_region_and_date(orders)
        .groupBy("region", "order_date")
        .agg(F.sum(to_cents("sales")).alias("cents"))
    )
    day_window = Window.partitionBy("region").orderBy("day")
    ytd_window = Window.partitionBy("region", year("day")).orderBy("day")
    return fill_missing_days(daily_totals, "cents").select(
        "region",
        "day",
        (col("cents") / 100).alias("total_sales"),
        (F.sum("cents").over(day_window.rowsBetween(-6, 0)) / 700).alias("avg_7d"),
        (F.sum("cents").over(ytd_window) / 100).alias("ytd_sales"),
        (lag("cents", YEAR_AGO_DAYS).over(day_window) / 100).alias("sales_year_ago"),
    )


def rolling_active_customers(orders: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute exact daily and rolling distinct customer counts per region and trading day.

    Each visit starts an active interval that ends after ``window_days`` days or at the customer's next
    visit, whichever is first. A running sum of start (+1) and end (-1) events gives the distinct count
    without exploding each visit into ``window_days`` rows.
    """
    visits = (
        filter_with_region_and_date(orders)
        .select("region", "customer_id", col("order_date").alias("day"))
        .distinct()
    )
    next_visit = lead("day").over(
        Window.partitionBy("region", "customer_id").orderBy("day")
    )
    active_intervals = visits.select(
        "region",
        "day",
        least(next_visit, date_add("day", window_days)).alias("until"),
        col("customer_id").isNotNull().cast("int").alias("known"),
    )
    events = active_intervals.selectExpr(
        "region",
        "stack(2, day, true, known, until, false, -known) AS (day, is_visit, change)",
    )
    per_day = events.groupBy("region", "day").agg(
        bool_or("is_visit").alias("is_trading_day"),
        count_if(col("change") > 0).alias("daily_customers"),
        F.sum("change").alias("change"),
    )
    active_count = (
        F.sum("change")
        .over(Window.partitionBy("region").orderBy("day"))
        .alias(f"active_{window_days}d")
    )
    return (
        per_day.select("*", active_count)
        .filter("is_trading_day")
        .drop("is_trading_day", "change")
    )


def quarterly_pivot(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Pivot sales to one column per quarter, by year, region and the product dimension's category.

    Pre-aggregating by product prevents best-selling products from skewing the join.
    """
    quarter_filters = {
        f"q{quarter}": F.quarter("order_date") == quarter for quarter in range(1, 5)
    }
    per_product = (
        fact.filter("order_date IS NOT NULL")
        .groupBy(order_year(), "region", "product_id")
        .agg(
            *[
                F.sum(when(condition, to_cents("sales"))).alias(name)
                for name, condition in quarter_filters.items()
            ],
            F.sum(to_cents("sales")).alias("total_sales"),
        )
    )
    return (
        null_safe_join(
            per_product,
            dim_product.select("product_id", "category"),
            ["product_id"],
            "left",
        )
        .groupBy("year", "region", "category")
        .agg(
            *[
                (F.sum(name) / 100).alias(name)
                for name in [*quarter_filters, "total_sales"]
            ]
        )
    )
