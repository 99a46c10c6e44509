"""Test the reports against hand-calculated results on a small set of orders."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.support import records, tuples
from tillhouse.analytics import queries
from tillhouse.learning.churn import area_under_roc
from tillhouse.model import queries as model
from tillhouse.operators.literals import literal_rows

FIELDS = (
    "customer_id",
    "product_id",
    "region",
    "order_date",
    "quantity",
    "sales",
    "profit",
    "category",
)
ORDERS = [
    ("A", "P1", "West", "2026-01-01", 1.0, 100.0, 20.0, "Garden"),
    ("B", "P2", "West", "2026-01-02", 3.0, 50.0, 10.0, "Garden"),
    (None, "P1", "West", "2026-01-02", 1.0, 10.0, 2.0, "Tools"),
    ("C", "P1", "West", "2026-03-20", 2.0, 40.0, 8.0, "Tools"),
    ("D", "P3", "East", "2026-03-31", 1.0, 30.0, 6.0, "Garden"),
    ("D", "P3", "East", "2026-04-02", 1.0, -30.0, -9.0, "Garden"),
    ("C", "P4", None, "2026-04-02", 5.0, 600.0, 60.0, None),
]
JANUARY, FEBRUARY, MARCH, APRIL = (dt.date(2026, month, 1) for month in (1, 2, 3, 4))


def write_data_dir(spark, data_dir, orders) -> str:
    records(spark, *orders).write.parquet(f"{data_dir}/order_records.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = write_data_dir(
        spark,
        tmp_path_factory.mktemp("worked"),
        [dict(zip(FIELDS, order)) for order in ORDERS],
    )
    return lambda query, *columns, where="true": tuples(
        query(spark, data_dir).filter(where), *columns
    )


def test_repeat_customers_are_counted_per_region(report):
    assert report(queries.repeat_customer_pct, "region", "repeat_pct") == [
        ("East", 100),
        ("West", 0),
        (None, 0),
    ]


def test_basket_size_is_units_per_order(report):
    assert report(
        queries.avg_basket_size, "region", "avg_basket_size", where="region IS NOT NULL"
    ) == [
        ("East", 1),
        ("West", 1.75),
    ]


def test_top_product_margin_breaks_ties_by_lowest_id_and_excludes_zero_sales(report):
    assert report(queries.top_product_margin, "position", "product_id", "margin") == [
        (1, "P1", 0.2),
        (2, "P2", 0.2),
        (3, "P4", 0.1),
    ]


def test_churn_risk_requires_more_than_90_inactive_days(report):
    assert report(
        queries.churn_risk_proxy, "customer_id", "recency_days", "at_risk"
    ) == [
        ("A", 91, True),
        ("B", 90, False),
        ("C", 0, False),
        ("D", 0, False),
    ]


def test_revenue_and_profit_exclude_null_region_and_avoid_division_by_zero(report):
    assert report(queries.revenue_per_order) == [
        ("East", 2, Decimal(0), 0),
        ("West", 4, Decimal(340), 85),
    ]
    assert report(queries.regional_profitability) == [
        ("West", 200, 40, 0.2, 40 / 37, 0),
        ("East", 0, -3, None, -3 / 37, 1),
    ]


def test_preview_returns_lowest_order_ids(report):
    assert report(model.preview_rows, "position", "order_id", "revenue")[:2] == [
        (1, 1, 100),
        (2, 2, 150),
    ]


def test_headline_kpis_aggregate_across_all_regions(report):
    assert report(queries.dashboard_headline_kpis)[0] == pytest.approx(
        (800, 50, 2, 100 * 500 / 70, 0.2, 25)
    )


def test_kpi_cube_distinguishes_null_region_from_subtotal(report):
    columns = ("level", "orders", "total_sales", "unique_customers")
    rows = report(
        queries.kpi_cube, *columns, where="level IN (3, 7) AND region IS NULL"
    )
    assert rows == [(3, 1, 600, 1), (7, 7, 800, 4)]


def test_rfm_scores_increase_with_percentile_rank(report):
    assert report(
        queries.customer_rfm_scores, "customer_id", "r_score", "f_score", "m_score"
    ) == [
        ("A", 1, 1, 3),
        ("B", 2, 1, 2),
        ("C", 3, 3, 4),
        ("D", 3, 3, 1),
    ]


def test_cohort_retention_is_tracked_monthly(report):
    cohorts = [row[:3] for row in report(queries.cohort_retention)]
    assert cohorts == [(JANUARY, 0, 2), (MARCH, 0, 2), (MARCH, 1, 2)]


def test_daily_sales_trend_zero_fills_days_without_orders(report):
    assert report(
        queries.daily_sales_trend,
        "day",
        "total_sales",
        "avg_7d",
        "ytd_sales",
        where="region = 'East'",
    ) == [
        (dt.date(2026, 3, 31), 30, 30 / 7, 30),
        (APRIL, 0, 30 / 7, 30),
        (dt.date(2026, 4, 2), -30, 0, 0),
    ]


def test_rolling_active_customers_expire_after_30_days(report):
    daily_counts = report(queries.rolling_active_customers, where="region = 'West'")
    assert [row[2:] for row in daily_counts] == [(1, 1), (1, 2), (1, 1)]


def test_refund_rate_is_refunded_sales_over_gross_sales(report):
    columns = ("orders", "refunds", "gross_sales", "refunded_sales", "refund_rate")
    assert report(queries.refund_rates, *columns, where="category = 'Garden'") == [
        (4, 1, 180, 30, 1 / 6)
    ]


def test_category_change_creates_new_product_history_version(report):
    assert report(
        model.dim_product_history,
        "version",
        "valid_from",
        "category",
        where="product_id = 'P1'",
    ) == [
        (1, JANUARY, "Garden"),
        (2, dt.date(2026, 1, 2), "Tools"),
    ]


def test_growth_bridge_reconciles_including_months_without_orders(report):
    columns = ("month", "total_sales", "new_sales", "lost_sales", "anonymous_change")
    assert report(
        queries.regional_growth_bridge, *columns, where="region = 'West'"
    ) == [
        (JANUARY, 160, 150, 0, 10),
        (FEBRUARY, 0, 0, 150, -10),
        (MARCH, 40, 40, 0, 0),
        (APRIL, 0, 0, 40, 0),
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.regional_growth,
        queries.top_product_margin,
        queries.regional_profitability,
        queries.dashboard_headline_kpis,
        queries.top_products_by_region,
        queries.customer_rfm_scores,
    ],
)
def test_total_sales_includes_very_large_amounts(spark, tmp_path, query):
    data_dir = write_data_dir(spark, tmp_path, [{"sales": 1e32}, {"sales": 5.0}])
    assert tuples(query(spark, data_dir), "total_sales") == [(pytest.approx(1e32),)]


def test_area_under_roc_distinguishes_close_scores(spark):
    scores = [(0.50001, False), (0.50002, True), (0.50003, True), (0.50003, False)]
    assert (
        area_under_roc(
            literal_rows(spark, scores, "score double, churned boolean"), "score"
        )
        == 2.5 / 4
    )
