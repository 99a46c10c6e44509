"""Estimate an order's profit from its product's average margin and the discount implied by its price.

Product margins are smoothed towards the category margin, and category margins towards the global
margin, so rare, unseen and null products and categories also get an estimate. The effect of a
discount on margin is a pooled within-product least-squares slope. Fitting uses only aggregations.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    ln,
    regr_sxx,
    regr_sxy,
    try_divide,
    zeroifnull,
)

from tillhouse.functions.parsing import finite
from tillhouse.operators.joins import lookup
from tillhouse.operators.quantiles import approx_quantiles
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.storage.workspace import materialize

# Margins are winsorized at these quantiles so that data entry errors don't skew the means.
MARGIN_QUANTILES = (0.01, 0.99)
# Smoothing weight of the parent group's margin, expressed as a number of orders.
PRIOR_ORDERS = 3
# Cap on the deviation from the product's mean log price. Any excess is not treated as a discount.
MAX_PRICE_GAP = 1.0


@dataclass(frozen=True)
class ProfitModel:
    """Global, per-category and per-product margin statistics fitted on the training orders."""

    lowest: float
    median: float
    highest: float
    price_slope: float
    categories: DataFrame
    products: DataFrame

    def estimate(self, orders: DataFrame) -> DataFrame:
        """Add ``estimated_profit``, which depends on an order's product, category and sales only."""
        base_margin = _smoothed_margin(
            "product", _smoothed_margin("category", lit(self.median))
        )
        price_gap = _clip(
            zeroifnull(_log_price() - col("usual_log_price")),
            -MAX_PRICE_GAP,
            MAX_PRICE_GAP,
        )
        margin = _clip(
            base_margin + self.price_slope * price_gap, self.lowest, self.highest
        )
        enriched = lookup(
            orders,
            {"category": self.categories, "product_id": self.products},
            spread_by="order_id",
        )
        estimate = zeroifnull(finite(col("sales") * margin))
        return enriched.select(*orders.columns, estimate.alias("estimated_profit"))


def fit_profit_model(train_df: DataFrame) -> ProfitModel:
    """Fit the model on materialized orders with a known profit. Without usable rows, all margins are 0."""
    margins = train_df.withColumn(
        "margin", finite(try_divide("profit", "sales"))
    ).filter("margin IS NOT NULL")
    lower_quantile, upper_quantile = MARGIN_QUANTILES
    summary = approx_quantiles(
        margins, [], "margin", [lower_quantile, 0.5, upper_quantile]
    ).first()
    min_margin, median, max_margin = summary.quantiles if summary else [0.0] * 3
    winsorized = margins.withColumn(
        "margin", _clip(col("margin"), min_margin, max_margin)
    )

    margin, log_price = col("margin"), _log_price()
    product_stats = winsorized.groupBy("product_id").agg(
        *_margin_sums("product"),
        avg(log_price).alias("usual_log_price"),
        regr_sxx(margin, log_price).alias("price_spread"),
        regr_sxy(margin, log_price).alias("joint_spread"),
    )
    category_stats = winsorized.groupBy("category").agg(*_margin_sums("category"))
    categories, products = run_in_parallel(
        train_df.sparkSession, materialize, [category_stats, product_stats]
    )

    # Adding 1 regularizes the slope towards 0 when price variance is low.
    slope = products.agg(
        zeroifnull(F.sum("joint_spread") / (F.sum("price_spread") + 1))
    ).first()[0]
    return ProfitModel(
        min_margin,
        median,
        max_margin,
        slope,
        categories,
        products.drop("price_spread", "joint_spread"),
    )


def _margin_sums(prefix: str) -> list[Column]:
    return [
        F.sum("margin").alias(f"{prefix}_sum"),
        count("*").alias(f"{prefix}_orders"),
    ]


def _smoothed_margin(prefix: str, prior: Column) -> Column:
    return (zeroifnull(f"{prefix}_sum") + PRIOR_ORDERS * prior) / (
        zeroifnull(f"{prefix}_orders") + PRIOR_ORDERS
    )


def _log_price() -> Column:
    return ln(F.abs("sales"))


def _clip(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))
