"""Customer analytics: repeat purchases, churn risk, RFM scores, retention and segment transitions."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_diff,
    lit,
    months_between,
    unix_date,
)

from tillhouse.functions.money import to_cents, safe_divide, sum_rounded_cents
from tillhouse.functions.orders import order_month
from tillhouse.operators.ordering import exact_quantiles, with_previous_row
from tillhouse.storage.workspace import checkpoint

CHURN_DAYS = 90
SCORE_LEVELS = 5


def filter_with_customer_and_date(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null customer id and order date."""
    return orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")


def repeat_customers(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count customers and repeat customers (two or more orders), and compute the repeat percentage."""
    return (
        orders.filter("customer_id IS NOT NULL")
        .groupBy(*by, "customer_id")
        .count()
        .groupBy(*by)
        .agg(
            count("*").alias("customers"),
            count_if(col("count") > 1).alias("repeat_customers"),
        )
        .withColumn(
            "repeat_pct", safe_divide(100 * col("repeat_customers"), col("customers"))
        )
    )


def churn_risk(
    orders: DataFrame, threshold_days: int = CHURN_DAYS, as_of: Column | None = None
) -> DataFrame:
    """Compute days since each customer's last order and flag those above ``threshold_days``.

    Both values are null for customers with no dated orders. ``as_of`` defaults to the latest
    date across all orders, including those without a customer.
    """
    last_order_dates = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date")
    )
    if as_of is None:
        last_order_dates = checkpoint(last_order_dates)
        as_of = last_order_dates.agg(F.max("last_order_date")).scalar()
    return (
        last_order_dates.filter("customer_id IS NOT NULL")
        .withColumn("recency_days", date_diff(as_of, "last_order_date"))
        .withColumn("at_risk", col("recency_days") > threshold_days)
    )


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value per customer, each scored 1 to 5 by quintile.

    A score is 1 plus the number of quintile cutoffs the value exceeds, so four exact cutoffs per
    metric determine all scores and tied values get the same score.
    """
    customers = checkpoint(
        filter_with_customer_and_date(orders)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last"),
            count("*").alias("orders"),
            sum_rounded_cents("sales").alias("spend"),
        )
    )
    metrics = {
        "r_score": unix_date("last"),
        "f_score": col("orders"),
        "m_score": col("spend"),
    }
    unpivoted = customers.unpivot(
        "customer_id",
        [metric.alias(name) for name, metric in metrics.items()],
        "score",
        "merit",
    )
    quintiles = {
        f"cut_{level}": Fraction(level, SCORE_LEVELS)
        for level in range(1, SCORE_LEVELS)
    }
    metric_quantiles = exact_quantiles(
        unpivoted, "score", "merit", "customer_id", **quintiles
    )
    cutoffs = {name: values for name, *values in metric_quantiles.collect()}
    scores = [
        sum(
            ((metric > cutoff).cast("int") for cutoff in cutoffs.get(name, ())), lit(1)
        ).alias(name)
        for name, metric in metrics.items()
    ]
    return customers.select(
        "customer_id",
        date_diff(customers.agg(F.max("last")).scalar(), "last").alias("recency_days"),
        "orders",
        (col("spend") / 100).alias("total_sales"),
        *scores,
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers, sales and retention for cohorts defined by first order month."""
    customer_months = (
        filter_with_customer_and_date(orders)
        .groupBy("customer_id", order_month())
        .agg(F.sum(to_cents("sales")).alias("cents"))
    )
    activity = (
        customer_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort",
            months_between("month", "cohort").cast("int").alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            (F.sum("cents") / 100).alias("total_sales"),
        )
    )
    # Every member is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = (
        F.max("active_customers")
        .over(Window.partitionBy("cohort"))
        .alias("cohort_size")
    )
    return activity.select(
        "cohort", "months_since", cohort_size, "active_customers", "total_sales"
    ).withColumn("retention", safe_divide(col("active_customers"), col("cohort_size")))


def segment_transitions(orders: DataFrame) -> DataFrame:
    """Count segment transitions between each customer's consecutive orders, with the mean gap in days.

    Uses a global sort instead of a per-customer window, so a skewed key such as a walk-in account
    is spread across many tasks.
    """
    columns = ["customer_id", "order_date", "customer_segment"]
    orders_with_previous = with_previous_row(
        filter_with_customer_and_date(orders).select(*columns, "ingest_seq"),
        ["customer_id", "order_date", "ingest_seq"],
        columns,
    )
    transitions = (
        orders_with_previous.filter("previous.customer_id = customer_id")
        .withColumns(
            {
                "from_segment": col("previous.customer_segment"),
                "to_segment": col("customer_segment"),
            }
        )
        .groupBy("from_segment", "to_segment")
        .agg(
            count("*").alias("transitions"),
            avg(date_diff("order_date", "previous.order_date")).alias("avg_gap_days"),
        )
    )
    share = col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_segment")
    )
    return transitions.select(
        "from_segment",
        "to_segment",
        "transitions",
        share.alias("share"),
        "avg_gap_days",
    )
