"""Churn prediction: the probability that a customer places no order within the prediction horizon.

The model is trained on a customer snapshot from one horizon before the cutoff, where labels are
already known, and then scores the snapshot as of the cutoff.
"""

import datetime as dt
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_diff,
    lit,
    log1p,
    sqrt,
    when,
)

from tillhouse.analytics.customers import CHURN_DAYS
from tillhouse.operators.ordering import with_running_totals
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.storage.workspace import checkpoint


class ChurnMetrics(NamedTuple):
    """Evaluation metrics for the period after the cutoff, including a recency-only baseline."""

    area_under_roc: float
    recency_area_under_roc: float
    mean_probability: float
    churned_share: float


def predict_churn(
    orders_df: DataFrame, cutoff: dt.date, horizon_days: int = CHURN_DAYS
) -> DataFrame:
    """Return ``churn_probability`` and the ``churned`` label (no later order) per customer as of the cutoff.

    Every row in ``orders_df`` must have a customer and a date. Orders after the cutoff only affect ``churned``.
    """
    training_cutoff = cutoff - dt.timedelta(days=horizon_days)
    history_df = orders_df.filter(col("order_date") <= cutoff)
    training_df = checkpoint(
        _with_label(_build_customer_snapshot(history_df, training_cutoff, horizon_days))
    )
    customers_df = _build_customer_snapshot(orders_df, cutoff, horizon_days)

    total_count, churned_count = training_df.agg(
        count("*"), count_if("churned")
    ).first()
    if 0 < churned_count < total_count:
        # Fit logistic regression with Newton's method, which needs a few passes where L-BFGS needs dozens.
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, maxIter=10, tol=0.01
        )
        model = regression.fit(training_df.withColumn("features", _feature_vector()))
        customers_df = model.transform(
            customers_df.withColumn("features", _feature_vector())
        )
        probability = col("prediction")
    else:
        # Fall back to the smoothed base rate when the training data does not contain both classes.
        probability = lit((churned_count + 1) / (total_count + 2))
    return customers_df.select(
        "customer_id", "recency_days", "churned", probability.alias("churn_probability")
    )


def churn_quality(predictions_df: DataFrame) -> ChurnMetrics | None:
    """Evaluate stored predictions against their labels. Return None unless both classes are present."""
    labelled_df = _with_label(predictions_df)
    mean_probability, churn_rate = labelled_df.agg(
        avg("churn_probability"), avg("label")
    ).first()
    if churn_rate in (None, 0, 1):
        return None

    score_cols = ["churn_probability", "recency_days"]
    aucs = run_in_parallel(
        predictions_df.sparkSession,
        lambda score_col: area_under_roc(predictions_df, score_col),
        score_cols,
    )
    return ChurnMetrics(*aucs, mean_probability, churn_rate)


def area_under_roc(predictions_df: DataFrame, score_col: str) -> float:
    """Compute the exact ROC AUC: the fraction of churned/retained pairs ranked correctly, with ties counting half."""
    churned = col("churned")
    counts_df = predictions_df.groupBy(score_col).agg(
        count_if(churned).alias("gone"), count_if(~churned).alias("loyal")
    )
    cumulative_df = with_running_totals(
        checkpoint(counts_df), [score_col], loyal_so_far=col("loyal")
    )
    return cumulative_df.selectExpr(
        "sum(gone * (loyal_so_far - loyal / 2)) / sum(gone) / sum(loyal)"
    ).first()[0]


def _build_customer_snapshot(
    orders_df: DataFrame, as_of: dt.date, horizon_days: int
) -> DataFrame:
    """Return point-in-time features for customers seen by ``as_of``, with ``churned`` true if no later order exists."""
    age = col("age")
    past_order_age = when(age >= 0, age)
    return (
        orders_df.withColumn("age", date_diff(lit(as_of), "order_date"))
        .groupBy("customer_id")
        .agg(
            F.min(past_order_age).alias("recency_days"),
            F.max(past_order_age).alias("tenure_days"),
            count(past_order_age).alias("orders"),
            count_if(past_order_age < horizon_days).alias("recent_orders"),
            count_if(past_order_age < 365).alias("yearly_orders"),
            (F.min(age) >= 0).alias("churned"),
        )
        .filter("orders > 0")
    )


def _with_label(customers_df: DataFrame) -> DataFrame:
    return customers_df.withColumn("label", col("churned").cast("double"))


def _feature_vector() -> Column:
    # Expected number of orders since the customer's last one, given their historical order rate.
    missed_orders = (
        col("recency_days")
        * col("orders")
        / (col("tenure_days") - col("recency_days") + 30)
    )
    features = [
        "recency_days",
        "tenure_days",
        "orders",
        "recent_orders",
        "yearly_orders",
        missed_orders,
    ]
    return array_to_vector(
        array(*[log1p(feature) for feature in features], sqrt("recency_days"))
    )
