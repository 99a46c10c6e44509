"""Detect outliers in order margins and anomalies in daily order volume."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count,
    date_add,
    explode,
    lag,
    lead,
    least,
    lit,
    log1p,
    percentile,
    sequence,
    sqrt,
    unix_date,
    weekday,
    when,
)

from tillhouse.analytics.trends import filter_with_region_and_date
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import exact_quantiles
from tillhouse.storage.workspace import checkpoint, materialize

# Lookback for the same-weekday baseline. The region must have orders on at least half of those days.
BASELINE_WEEKS = 8
# The expected volume of a zero-order day is the mean for its weekday over this many weeks before the gap.
LEVEL_WEEKS = 16


def find_margin_outliers(orders: DataFrame, iqr_multiplier: float = 3) -> DataFrame:
    """Return orders whose margin is over ``iqr_multiplier`` interquartile ranges outside their category's quartiles.

    Pass orders before defaults are applied: an imputed profit of 0 gives a meaningless margin.
    """
    margins = materialize(
        orders.filter("sales > 0 AND profit IS NOT NULL").selectExpr(
            "order_id", "category", "profit / sales AS margin"
        )
    )
    quartiles = exact_quantiles(
        margins, "category", "margin", "order_id", q1=Fraction(1, 4), q3=Fraction(3, 4)
    )
    margin = col("margin")
    q1 = col("q1")
    q3 = col("q3")
    return lookup(
        margins, {"category": materialize(quartiles)}, spread_by="order_id"
    ).filter(
        (margin < q1 - iqr_multiplier * (q3 - q1))
        | (margin > q3 + iqr_multiplier * (q3 - q1))
    )


def detect_volume_anomalies(
    orders: DataFrame,
    ratio_threshold: float = 2,
    z_threshold: float = 4,
    min_missed_orders: float = 12,
) -> DataFrame:
    """Flag days with zero (``silent``), ``low`` or ``high`` regional order volume, e.g. after an outage or duplicate load.

    Every day in a run of zero-order days is reported if the run's expected orders total at least
    ``min_missed_orders``. At the default, such a run occurs by chance a few times in a million. The effective
    threshold is higher when the baseline sample is small. A qualifying company-wide run applies to every region.

    A day with orders must differ from the baseline median by more than a factor of ``ratio_threshold`` and
    by more than ``z_threshold`` Poisson standard deviations. Regions are monitored up to the latest company-wide
    order date within a week of the previous one, which detects stalled feeds but ignores mistyped years.
    """
    daily_counts = checkpoint(
        filter_with_region_and_date(orders)
        .groupBy("region", "order_date")
        .agg(count("*").alias("orders"))
    )
    company_counts = daily_counts.groupBy(lit("").alias("region"), "order_date").agg(
        F.sum("orders").alias("orders")
    )
    previous_date = lag("order_date").over(
        Window.partitionBy("region").orderBy("order_date")
    )
    plausible_dates = company_counts.withColumn("previous", previous_date).filter(
        "order_date <= previous + 7"
    )
    end_date = lit(plausible_dates.agg(F.max("order_date")).first()[0]).cast("date")

    # Safe to collect: at most one value per calendar day.
    closed_days = [
        row.day
        for row in _find_zero_order_days(company_counts, end_date, min_missed_orders)
        .select("day")
        .collect()
    ]
    zero_order_days = _find_zero_order_days(
        daily_counts, end_date, min_missed_orders, lit(closed_days).cast("array<date>")
    )
    return zero_order_days.unionByName(
        _find_anomalous_days(daily_counts, ratio_threshold, z_threshold)
    )


def _find_zero_order_days(
    daily_counts: DataFrame,
    end_date: Column,
    min_missed_orders: float,
    closed_days: Column | None = None,
) -> DataFrame:
    """Return every day in statistically significant gaps between order dates, plus any ``closed_days`` in other gaps."""
    epoch_day = unix_date("order_date")
    region_window = Window.partitionBy("region").orderBy(epoch_day)
    lookback_window = region_window.rangeBetween(1 - 7 * LEVEL_WEEKS, 0)
    num_weeks = least(
        ceil((epoch_day - F.min(epoch_day).over(region_window) + 1) / 7),
        lit(LEVEL_WEEKS),
    )
    orders_by_weekday = [
        when(weekday("order_date") == day, col("orders")).otherwise(0)
        for day in range(7)
    ]
    gaps = daily_counts.select(
        "region",
        date_add("order_date", 1).alias("first"),
        least(lead("order_date").over(region_window) - 1, end_date).alias("last"),
        array(
            *[
                F.sum(orders).over(lookback_window) / num_weeks
                for orders in orders_by_weekday
            ]
        ).alias("usual"),
        F.sum("orders").over(lookback_window).alias("evidence"),
    ).filter(end_date.isNotNull() & (col("first") <= col("last")))

    gap_days = sequence("first", "last")
    expected_orders = aggregate(
        gap_days, lit(0.0), lambda acc, day: acc + col("usual")[weekday(day)]
    )
    # Negative log-probability of zero orders, allowing for uncertainty in a rate estimated from ``evidence`` orders.
    neg_log_prob = col("evidence") * log1p(expected_orders / col("evidence"))
    flagged_days = when(neg_log_prob >= min_missed_orders, gap_days)
    if closed_days is not None:
        flagged_days = flagged_days.otherwise(
            F.filter(closed_days, lambda day: day.between(col("first"), col("last")))
        )
    return gaps.withColumn("day", explode(flagged_days)).selectExpr(
        "region",
        "day",
        "0L AS orders",
        "usual[weekday(day)] AS usual_orders",
        "'silent' AS alert",
    )


def _find_anomalous_days(
    daily_counts: DataFrame, ratio_threshold: float, z_threshold: float
) -> DataFrame:
    weekday_window = Window.partitionBy("region", weekday("order_date")).orderBy(
        unix_date("order_date")
    )
    # The baseline excludes zero-order days; otherwise reopening after a closure would look like a spike.
    baseline_window = weekday_window.rangeBetween(-7 * BASELINE_WEEKS, -1)
    order_count = col("orders")
    baseline = col("usual_orders")
    has_enough_history = count(order_count).over(baseline_window) >= BASELINE_WEEKS / 2
    exceeds_ratio = (order_count * ratio_threshold < baseline) | (
        order_count > baseline * ratio_threshold
    )
    is_significant = F.abs(order_count - baseline) > z_threshold * sqrt(baseline + 1)
    return (
        daily_counts.withColumn(
            "usual_orders",
            when(
                has_enough_history, percentile(order_count, 0.5).over(baseline_window)
            ),
        )
        .filter(exceeds_ratio & is_significant)
        .withColumn("alert", when(order_count < baseline, "low").otherwise("high"))
        .withColumnRenamed("order_date", "day")
    )
