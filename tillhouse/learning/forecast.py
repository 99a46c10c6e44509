"""Forecast daily sales per region as a baseline level times weekday and seasonal factors.

The factors are fitted on company-wide order counts, which are far less noisy than a single region's
sales. The level is a weighted median, so it is robust to outliers such as a very large order or a
closure. The full history is used, with weights that decay exponentially with age.
"""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_add,
    date_diff,
    lit,
    percentile,
    pmod,
    posexplode,
    zeroifnull,
)

from tillhouse.analytics.trends import (
    YEAR_AGO_DAYS,
    filter_with_region_and_date,
    fill_missing_days,
)
from tillhouse.functions.money import total
from tillhouse.functions.parsing import finite

HORIZON_DAYS = 28
LEVEL_HALF_LIFE_DAYS = 21
PATTERN_HALF_LIFE_DAYS = 730
# Seasonality is estimated from a three-week window centred on the same day in each prior year.
SEASON_RADIUS = 10
SEASON_LIMITS = (0.5, 2.0)
# Pseudo-count added to the numerator and denominator to shrink each ratio towards 1 when data is sparse.
PRIOR_ORDERS = 20


def daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate order count and total sales by region and ``order_date``."""
    grouped = filter_with_region_and_date(orders).groupBy("region", "order_date")
    return grouped.agg(count("*").alias("orders"), total("sales").alias("sales"))


def forecast_sales(
    daily: DataFrame, cutoff: dt.date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast sales per region and ``day`` after the cutoff, using materialized ``daily_sales`` up to it."""
    if not 0 < horizon_days <= YEAR_AGO_DAYS - SEASON_RADIUS:
        raise ValueError(
            f"the horizon must be 1 to {YEAR_AGO_DAYS - SEASON_RADIUS} days"
        )
    history = daily.filter(col("order_date") <= cutoff)
    # Collects one row per day with orders, keyed by its offset from the cutoff.
    order_counts = dict(
        history.groupBy(date_diff("order_date", lit(cutoff)))
        .agg(F.sum("orders"))
        .collect()
    )
    weekday_factors = _weekday_factors(order_counts)
    season_factors = _season_factors(order_counts, horizon_days)
    factors = [
        weekday_factors[offset % 7] * season_factor
        for offset, season_factor in enumerate(season_factors, 1)
    ]

    days = _estimate_levels(history, cutoff, weekday_factors).select(
        "*", posexplode(lit(factors)).alias("index", "factor")
    )
    return days.select(
        "region",
        date_add(lit(cutoff), col("index") + 1).alias("day"),
        zeroifnull(finite(col("level") * col("factor"))).alias("forecast_sales"),
    )


def with_actuals(forecast: DataFrame, daily: DataFrame) -> DataFrame:
    """Join actual sales to the forecast, defaulting to 0 for days without orders."""
    actuals = daily.selectExpr("region", "order_date AS day", "sales")
    return forecast.join(actuals, ["region", "day"], "left").select(
        "region", "day", zeroifnull("sales").alias("actual_sales"), "forecast_sales"
    )


def _estimate_levels(
    history: DataFrame, cutoff: dt.date, weekday_factors: list[float]
) -> DataFrame:
    """Compute each region's weighted median of weekday-adjusted sales. Gaps after its first order count as 0."""
    offset = date_diff("day", lit(cutoff))
    adjusted_sales = col("sales") / lit(weekday_factors)[pmod(offset, lit(7))]
    weight = ceil(1e12 * F.pow(2, offset / LEVEL_HALF_LIFE_DAYS))
    filled_history = fill_missing_days(history, "sales", until=lit(cutoff))
    return filled_history.groupBy("region").agg(
        percentile(adjusted_sales, 0.5, weight).alias("level")
    )


def _weekday_factors(order_counts: Mapping[int, int]) -> list[float]:
    """Return each weekday's share of weighted orders, scaled to a mean of 1 and indexed by cutoff offset modulo 7."""
    totals = [float(PRIOR_ORDERS)] * 7
    for offset, orders in order_counts.items():
        totals[offset % 7] += orders * 2 ** (offset / PATTERN_HALF_LIFE_DAYS)
    return [7 * orders / sum(totals) for orders in totals]


def _season_factors(order_counts: Mapping[int, int], horizon_days: int) -> list[float]:
    """Return the prior-year ratio of order volume around each forecast day to the level at the cutoff date."""
    observed, expected = [float(PRIOR_ORDERS)] * horizon_days, float(PRIOR_ORDERS)
    first_day = min(order_counts, default=0)
    decay = 2 ** (-1 / LEVEL_HALF_LIFE_DAYS)
    weighted_orders = weighted_days = 0.0
    for day in range(first_day, 0):
        weighted_orders = weighted_orders * decay + order_counts.get(day, 0)
        weighted_days = weighted_days * decay + 1
        if day % YEAR_AGO_DAYS == 0 and day - first_day >= LEVEL_HALF_LIFE_DAYS:
            weight = 2 ** (day / PATTERN_HALF_LIFE_DAYS)
            expected += (
                weight * (2 * SEASON_RADIUS + 1) * weighted_orders / weighted_days
            )
            for step in range(horizon_days):
                window = range(
                    day + step + 1 - SEASON_RADIUS, day + step + 2 + SEASON_RADIUS
                )
                observed[step] += weight * sum(
                    order_counts.get(offset, 0) for offset in window
                )
    min_factor, max_factor = SEASON_LIMITS
    return [min(max(orders / expected, min_factor), max_factor) for orders in observed]
