"""Test that the models beat simple baselines on held-out orders without data leakage.

The edge-case orders in `awkward_dir` are random and contain no signal. For that dataset, only the
output rows and the values that do not depend on training are checked.
"""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support import assert_same_rows, records, run_sql, tuples
from tillhouse.catalog import with_shared_definitions
from tillhouse.learning import (
    churn,
    clusters,
    forecast,
    profit,
    queries,
    recommendations,
)
from tillhouse.model.silver import to_silver


@pytest.fixture(scope="module", params=["shop_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def has_patterns(data_dir, shop_dir):
    return data_dir == shop_dir


@pytest.fixture(scope="module")
def orders(data_dir) -> pd.DataFrame:
    statement = """
        SELECT o.order_id, o.customer_id, o.product_id, o.region, o.order_date::TIMESTAMP AS order_date,
          o.quantity, o.sales, p.profit
        FROM history_orders o JOIN parsed_rows p USING (ingest_seq)"""
    return run_sql(data_dir, with_shared_definitions(statement)).to_pandas()


def split(
    orders: pd.DataFrame, holdout_days: int
) -> tuple[pd.Timestamp, pd.DataFrame, pd.DataFrame]:
    cutoff = orders.order_date.max() - pd.Timedelta(days=holdout_days)
    return (
        cutoff,
        orders[orders.order_date <= cutoff],
        orders[orders.order_date > cutoff],
    )


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    return (
        scores.rank()[is_positive].sum() - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative)


def assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array([points[labels == label].mean(axis=0) for label in range(5)])


def converged_cost(points: np.ndarray, seed: int) -> float:
    labels = assign_clusters(
        points, np.random.default_rng(seed).choice(points, 5, replace=False)
    )
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            assign_clusters(points, cluster_means(points, labels)),
            labels,
        )
    return ((points - cluster_means(points, labels)[labels]) ** 2).sum()


def test_cluster_inertia_is_close_to_best_of_ten_kmeans_runs(spark, data_dir, orders):
    result = (
        queries.customer_clusters(spark, data_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )

    valid_orders = orders.dropna(subset=["customer_id", "order_date"])
    by_customer = valid_orders.groupby("customer_id")
    recency = (valid_orders.order_date.max() - by_customer.order_date.max()).dt.days
    expected = np.column_stack(
        [
            recency,
            by_customer.size(),
            by_customer.sales.mean(),
            by_customer.quantity.mean(),
        ]
    )
    np.testing.assert_allclose(result[list(clusters.FEATURES)], expected, atol=1e-9)

    log_features = np.log1p(expected.clip(min=0))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = result.cluster.to_numpy()
    centroids = cluster_means(points, labels)
    assert set(labels) == set(range(5))
    assert (assign_clusters(points, centroids) == labels).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() <= 1.25 * min(
        converged_cost(points, seed) for seed in range(10)
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_one_cluster_per_customer_profile_when_at_most_k_profiles(spark, kinds):
    rows = [
        {"customer_id": f"C{profile}-{i}", "sales": 10.0**profile}
        for profile in range(kinds)
        for i in range(4)
    ]
    result_df = clusters.cluster_customers(
        clusters.build_customer_features(to_silver(records(spark, *rows)))
    )
    assert (
        len(set(tuples(result_df, "cluster")))
        == len(set(tuples(result_df, "cluster", "avg_sales")))
        == kinds
    )


def test_churn_probabilities_meet_recency_baseline_auc_and_are_calibrated(
    spark, data_dir, orders, has_patterns
):
    predictions_df = queries.churn_model(spark, data_dir)
    result = predictions_df.toPandas().set_index("customer_id").sort_index()

    cutoff, train, holdout = split(orders.dropna(subset=["customer_id"]), 90)
    recency = (cutoff - train.groupby("customer_id").order_date.max()).dt.days
    assert result.recency_days.to_dict() == recency.to_dict()
    assert list(result.churned) == list(~result.index.isin(holdout.customer_id))

    auc = area_under_roc(result.churn_probability, result.churned)
    assert result.churn_probability.between(0, 1).all()
    assert churn.churn_quality(predictions_df).area_under_roc == pytest.approx(
        auc, abs=0.005
    )
    if has_patterns:
        assert auc >= area_under_roc(result.recency_days, result.churned)
        assert abs(result.churn_probability.mean() - result.churned.mean()) < 0.05


def test_orders_after_the_cutoff_do_not_influence_churn_probabilities(spark):
    start = dt.date(2025, 1, 1)
    cutoff = dt.date(2025, 9, 1)
    rows = [
        {
            "customer_id": f"C{customer}",
            "order_date": str(start + dt.timedelta(days=day)),
        }
        for customer in range(40)
        for day in range(customer, 60 + 8 * customer, 25)
    ]
    all_orders_df = to_silver(records(spark, *rows))
    train_df = all_orders_df.where(col("order_date") <= cutoff)
    assert_same_rows(
        *(
            churn.predict_churn(df, cutoff).drop("churned")
            for df in (all_orders_df, train_df)
        )
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, orders, has_patterns):
    result = queries.regional_sales_forecast(spark, data_dir).toPandas()

    valid_orders = orders.dropna(subset=["region", "order_date"])
    cutoff, train, _ = split(valid_orders, 28)
    daily_sales = (
        valid_orders.pivot_table("sales", "order_date", "region", "sum")
        .asfreq("D")
        .fillna(0)[sorted(set(train.region))]
    )
    actual = daily_sales[daily_sales.index > cutoff]
    last_week = daily_sales[daily_sales.index <= cutoff].tail(7)

    np.testing.assert_allclose(
        result.pivot(index="day", columns="region", values="actual_sales"),
        actual,
        atol=1e-6,
    )
    assert np.isfinite(result.forecast_sales).all()
    if has_patterns:
        naive_error = np.abs(np.tile(last_week, (4, 1)) - actual.to_numpy()).sum()
        assert (
            result.forecast_sales - result.actual_sales
        ).abs().sum() < 0.9 * naive_error


def test_forecast_captures_weekly_seasonality_and_ignores_future_data_and_outlier(
    spark,
):
    cutoff = dt.date(2026, 3, 3)
    days = [cutoff + dt.timedelta(days=offset) for offset in range(-139, 29)]
    rows = [
        ("West", day, *((3000, 300.0) if day.weekday() == 5 else (1000, 100.0)))
        for day in days
    ]
    daily_sales_df = spark.createDataFrame(
        rows, "region string, order_date date, orders long, sales double"
    ).withColumn(
        "sales", when(col("order_date") >= cutoff, 1e9).otherwise(col("sales"))
    )
    for day, sales in tuples(
        forecast.forecast_sales(daily_sales_df, cutoff), "day", "forecast_sales"
    ):
        assert sales == pytest.approx(300 if day.weekday() == 5 else 100, rel=0.01)


def test_profit_estimates_beat_global_margin_baseline(
    spark, data_dir, orders, has_patterns
):
    result = queries.profit_estimator(spark, data_dir).toPandas()

    cutoff, train, _ = split(orders, 90)
    expected_orders = orders[orders.profit.isna() | (orders.order_date > cutoff)]
    assert sorted(result.order_id.fillna(-1)) == sorted(
        expected_orders.order_id.fillna(-1)
    )
    assert np.isfinite(result.estimated_profit).all()

    if has_patterns:
        labelled_train = train.dropna(subset=["profit"])
        holdout = result.dropna(subset=["profit"])
        baseline_error = (
            (
                holdout.profit
                - holdout.sales
                * labelled_train.profit.sum()
                / labelled_train.sales.sum()
            )
            .abs()
            .sum()
        )
        assert (
            holdout.profit - holdout.estimated_profit
        ).abs().sum() < 0.5 * baseline_error


def test_unseen_products_fall_back_to_category_then_global_margin(spark):
    garden_orders = [{"product_id": f"G{i % 4}", "profit": 10.0} for i in range(60)]
    kitchen_orders = [
        {"product_id": f"K{i % 4}", "category": "Kitchen", "profit": 30.0}
        for i in range(60)
    ]
    unseen_df = records(
        spark,
        {"product_id": "new", "category": "Kitchen", "profit": 9999.0},
        {"product_id": None, "category": None},
        {"sales": 0.0},
    )
    estimates_df = profit.fit_profit_model(
        records(spark, *garden_orders, *kitchen_orders)
    ).estimate(unseen_df)
    category_estimate, global_estimate, zero_sales_estimate = (
        row[1] for row in tuples(estimates_df, "order_id", "estimated_profit")
    )
    assert category_estimate == pytest.approx(30, abs=2)
    assert 10 <= global_estimate <= 30
    assert zero_sales_estimate == 0


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, data_dir, orders, has_patterns
):
    recommendations_df = queries.product_recommendations(spark, data_dir)
    result = recommendations_df.toPandas().sort_values("position")

    _, train, holdout = split(orders.dropna(subset=["customer_id", "product_id"]), 90)
    train_purchases, holdout_purchases = (
        subset.groupby("customer_id").product_id.agg(set).to_dict()
        for subset in (train, holdout)
    )
    buyer_counts = train.groupby("product_id").customer_id.nunique()
    popular_products = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )

    recommended_by_customer = (
        result.groupby("customer_id").product_id.agg(list).to_dict()
    )
    hits = baseline_hits = 0
    for customer, purchased in train_purchases.items():
        candidates = [
            product for product in popular_products if product not in purchased
        ]
        recommended = recommended_by_customer.get(customer, [])
        assert (
            len(set(recommended) & set(candidates))
            == len(recommended)
            == min(5, len(candidates))
        )
        hits += bool(set(recommended) & holdout_purchases.get(customer, set()))
        baseline_hits += bool(
            set(candidates[:5]) & holdout_purchases.get(customer, set())
        )
    assert hits == result[result.bought_later].customer_id.nunique()
    assert recommendations.hit_rate(recommendations_df) == pytest.approx(
        hits / len(recommended_by_customer)
    )
    if has_patterns:
        assert hits > 1.2 * baseline_hits


def test_recommends_held_out_product_from_same_customer_group(spark):
    # Each group of 30 customers shares six products, with one product held out per customer.
    def get_product_id(customer: int, offset: int) -> str:
        return f"P{customer // 30}-{(customer + offset) % 6}"

    purchases = [
        {"customer_id": f"C{customer}", "product_id": get_product_id(customer, offset)}
        for customer in range(120)
        for offset in range(5)
    ]
    recommendations_df = recommendations.recommend(records(spark, *purchases), count=1)
    assert dict(tuples(recommendations_df, "customer_id", "product_id")) == {
        f"C{customer}": get_product_id(customer, 5) for customer in range(120)
    }


def test_recommends_remaining_products_when_customer_bought_nearly_all(
    spark, spread_out
):
    walk_in_orders = [
        {"customer_id": "walk-in", "product_id": f"P{i:02d}"} for i in range(40)
    ]
    other_orders = [
        {"customer_id": "C1", "product_id": product}
        for product in ("P00", "rare-1", "rare-2")
    ]
    result_df = recommendations.recommend(
        records(spark, *walk_in_orders, *other_orders)
    )
    assert tuples(
        result_df.where("customer_id = 'walk-in'"), "position", "product_id"
    ) == [(1, "rare-1"), (2, "rare-2")]
    assert result_df.where("customer_id = 'C1'").count() == 5
