"""Tests that approximate results stay within their stated error bounds."""

import pytest

from tests.support import assert_same_rows, run_sql, tuples
from tillhouse.analytics import queries, sketches
from tillhouse.catalog import with_shared_definitions


@pytest.fixture(params=["shop_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir: str, sql: str) -> list[tuple]:
    return tuples(run_sql(data_dir, with_shared_definitions(sql)))


def test_rolled_up_customer_counts_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT region, date_trunc('month', order_date)::DATE AS month, count(*), count(DISTINCT customer_id)
        FROM history_orders WHERE region IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY CUBE (region, month)"""
    estimates = tuples(queries.approx_unique_customers(spark, data_dir))
    expected = exact(data_dir, sql)
    assert [row[:3] for row in estimates] == [row[:3] for row in expected]
    for (*_, estimate), (*_, exact_count) in zip(estimates, expected):
        assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_percentiles_are_input_values_within_rank_error_bound(spark, data_dir):
    orders = exact(data_dir, "SELECT category, sales FROM history_orders")
    result = tuples(queries.approx_sales_quantiles(spark, data_dir))
    assert len(result) == len({category for category, _ in orders}) * len(
        sketches.PERCENTILES
    )
    for category, percentile, count, value in result:
        values = [
            sales for order_category, sales in orders if order_category == category
        ]
        assert count == len(values)
        assert value in values
        assert (
            sum(sales < value for sales in values)
            <= (percentile / 100 + 0.001) * count + 1
        )
        assert (
            sum(sales <= value for sales in values)
            >= (percentile / 100 - 0.001) * count - 1
        )


def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_values(
    spark, data_dir
):
    sql = """
        SELECT name, value, count(*)
        FROM (SELECT customer_id, product_id, order_id::VARCHAR AS order_id FROM order_records)
        UNPIVOT (value FOR name IN (customer_id, product_id, order_id)) GROUP BY ALL"""
    counts = {(name, value): count for name, value, count in exact(data_dir, sql)}
    ((row_count,),) = exact(data_dir, "SELECT count(*) FROM order_records")
    result = tuples(queries.approx_dominant_keys(spark, data_dir))

    assert {key for key, count in counts.items() if count >= 0.003 * row_count} <= {
        row[:2] for row in result
    }
    for name, value, estimate, total_rows in result:
        assert total_rows == row_count
        assert counts[name, value] >= 0.001 * row_count
        assert abs(estimate - counts[name, value]) <= 0.001 * row_count


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS key"
    )
    df = spark.range(0, 600_000, 1, 90).selectExpr(key_expr)
    estimates = dict(
        tuples(
            sketches.find_heavy_hitters(df, ["key"], min_share=0.002),
            "key_value",
            "estimated_rows",
        )
    )
    assert estimates == pytest.approx({"-1": 200_000, "-2": 1600}, abs=600)


def test_nulls_count_toward_total_but_are_never_heavy_hitters(spark):
    df = spark.range(0, 10, 1, 20).selectExpr(
        "string(NULL) AS absent", "if(id < 4, 'é', NULL) AS sparse"
    )
    assert tuples(sketches.find_heavy_hitters(df, df.columns)) == [
        ("sparse", "é", 4, 10)
    ]


def test_audit_sample_is_uniform_and_weights_sum_to_region_size(spark, data_dir):
    sql = """
        SELECT order_id, region, sales, count(*) OVER (PARTITION BY region),
          row_number() OVER (PARTITION BY region ORDER BY ingest_seq)
        FROM history_orders"""
    orders = {order_id: rest for order_id, *rest in exact(data_dir, sql)}
    sample = tuples(queries.audit_order_sample(spark, data_dir))
    assert all(orders[order_id][:3] == rest for order_id, *rest, _ in sample)
    for region, size in {(region, size) for region, _, size, _ in orders.values()}:
        region_sample = [row for row in sample if row[1] == region]
        assert (
            len({row[0] for row in region_sample})
            == len(region_sample)
            == min(size, 200)
        )
        assert sum(row[-1] for row in region_sample) == pytest.approx(size)
        assert (
            size <= 200
            or 0.4 * size
            <= sum(orders[row[0]][-1] for row in region_sample) / 200
            <= 0.6 * size
        )


def test_audit_sample_depends_on_seed_not_partitioning(spark):
    orders = spark.range(1000).selectExpr(
        "id AS order_id", "string(id % 2) AS region", "1d AS sales"
    )
    sample = sketches.audit_sample(orders, 20)
    assert_same_rows(sketches.audit_sample(orders.repartition(7), 20), sample)
    assert tuples(sketches.audit_sample(orders, 20, seed=1)) != tuples(sample)
