"""Entry points that train models on the order history in a data directory and evaluate them on a holdout period."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.analytics.customers import CHURN_DAYS, filter_with_customer_and_date
from tillhouse.learning import churn, clusters, forecast, profit, recommendations
from tillhouse.learning.holdout import cutoff_date
from tillhouse.model.inputs import read_cleaned_orders, materialize_orders
from tillhouse.model.silver import MEASURE_DEFAULTS, deduplicate_orders, parse_values
from tillhouse.operators.literals import literal_rows
from tillhouse.sources import tables
from tillhouse.storage.lake import Lake
from tillhouse.storage.workspace import checkpoint, materialize

logger = logging.getLogger(__name__)

TEST_DAYS = 90


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchase behaviour instead of fixed thresholds on a single order."""
    return clusters.cluster_customers(
        clusters.build_customer_features(read_cleaned_orders(spark, data_dir))
    )


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of not ordering for 90 days, and evaluate on the last 90 days."""
    orders = filter_with_customer_and_date(
        materialize_orders(spark, data_dir, "customer_id", "order_date")
    )
    predictions = churn.predict_churn(orders, cutoff_date(orders, CHURN_DAYS))
    lake = Lake.scratch(spark)
    saved_predictions = lake.table("gold", "churn_predictions").write(predictions)
    metrics = churn.churn_quality(saved_predictions)
    _write_metrics(lake, "churn_quality", metrics._asdict() if metrics else {})
    return saved_predictions


def regional_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each region's four-week daily sales forecast against the last four weeks of actuals."""
    daily = checkpoint(forecast.daily_sales(read_cleaned_orders(spark, data_dir)))
    return forecast.with_actuals(
        forecast.forecast_sales(daily, cutoff_date(daily, forecast.HORIZON_DAYS)), daily
    )


def profit_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate profit for orders where it is missing, and for the last 90 days of orders as a test set."""
    parsed = parse_values(
        deduplicate_orders(tables.order_records(spark, data_dir))
    ).fillna({"sales": MEASURE_DEFAULTS["sales"]})
    orders = materialize(
        parsed.select(
            "order_id", "product_id", "category", "order_date", "sales", "profit"
        )
    )
    is_holdout = col("order_date") > cutoff_date(orders, TEST_DAYS)
    has_profit = col("profit").isNotNull()
    model = profit.fit_profit_model(orders.filter(has_profit & ~is_holdout))
    return model.estimate(orders.filter(~has_profit | is_holdout)).drop(
        "product_id", "category", "order_date"
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per customer, and evaluate on the last 90 days."""
    orders = materialize_orders(
        spark, data_dir, "customer_id", "product_id", "order_date"
    ).dropna()
    is_holdout = col("order_date") > cutoff_date(orders, TEST_DAYS)
    predictions = recommendations.recommend(orders.filter(~is_holdout))
    outcomes = recommendations.with_outcomes(predictions, orders.filter(is_holdout))
    lake = Lake.scratch(spark)
    saved_outcomes = lake.table("gold", "recommendations").write(outcomes)
    _write_metrics(
        lake,
        "recommendation_quality",
        {"hit_rate": recommendations.hit_rate(saved_outcomes)},
    )
    return saved_outcomes


def _write_metrics(
    lake: Lake, table_name: str, metrics: Mapping[str, float | None]
) -> None:
    """Write a model's holdout metrics to a gold table alongside its predictions."""
    table = lake.table("gold", table_name)
    table.write(
        literal_rows(
            lake.spark, metrics.items(), "measure string, value double"
        ).coalesce(1)
    )
    logger.info("%s: %s, stored in %s", table_name, metrics, table.path)
