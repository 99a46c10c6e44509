"""Test silver and gold against hand-calculated results on a small dataset with synthetic data quality issues."""

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import records, tuples
from tillhouse.analytics.kpis import kpi_dashboard
from tillhouse.analytics.trends import monthly_growth
from tillhouse.model import dimensions, fact, queries
from tillhouse.model.bronze import to_bronze
from tillhouse.model.silver import to_silver
from tillhouse.operators.literals import literal_rows
from tillhouse.quality.gates import Gates
from tillhouse.schemas import ORDER_FEED_SCHEMA, ORDER_RECORDS_SCHEMA
from tillhouse.sources import tables

FEED = [
    (1, "1", "C1", "P1", "West", "2026-01-05", "2", "500", "50", "Garden", "Hoses"),
    (2, "2", "C1", "P1", "West", "2026-02-05", "1", "1000", "100", "Garden", "Tools"),
    (3, "3", "C2", "P2", "East", "2026-04-01", "", "1000.01", None, "Kitchen", "Jars"),
    (4, "4", "C3", "P2", "East", "2026-02-30", "3", "abc", "10", "Kitchen", None),
    (5, "4", "C3", "P2", "East", "2026-02-28", "3", "900", "90", "Toys", "Kites"),
    (6, "5", "", "P3", "East", "2026-01-09", "0", "500.01", "20", "Toys", "Kites"),
    (7, "6", "C4", "P3", None, "2026-01-10", "1", "-40", "-4", "Toys", "Kites"),
    (8, None, "C5", "P1", "West", "2026-04-11", "2", "NaN", "30", "Garden", "Hoses"),
    (9, "", "C6", "P1", "West", "2026-04-12", "2", "700", "70", "Garden", "Hoses"),
]


@pytest.fixture
def feed(spark):
    return literal_rows(spark, FEED, ORDER_FEED_SCHEMA).repartition(3)


@pytest.fixture
def silver(feed):
    return to_silver(feed)


def test_clean_orders_produce_expected_silver_rows_and_kpis(spark):
    orders = [
        (
            1,
            1001,
            "C001",
            "P101",
            "West",
            "2026-01-01",
            2,
            500,
            80,
            "Furniture",
            "Chair",
        ),
        (
            2,
            1002,
            "C002",
            "P102",
            "South",
            "2026-01-02",
            1,
            1200,
            220,
            "Technology",
            "Laptop",
        ),
        (
            3,
            1003,
            "C001",
            "P103",
            "West",
            "2026-01-03",
            3,
            300,
            45,
            "Office Supplies",
            "Paper",
        ),
        (
            4,
            1004,
            "C003",
            "P101",
            "North",
            "2026-01-04",
            2,
            700,
            110,
            "Furniture",
            "Chair",
        ),
    ]
    silver = to_silver(literal_rows(spark, orders, ORDER_RECORDS_SCHEMA))
    assert tuples(silver, "order_id", "revenue", "customer_segment") == [
        (1001, 1000, "Low Value"),
        (1002, 1200, "High Value"),
        (1003, 900, "Low Value"),
        (1004, 1400, "Medium Value"),
    ]
    assert tuples(kpi_dashboard(silver)) == [
        ("North", 700, 110, 1),
        ("South", 1200, 220, 1),
        ("West", 800, 62.5, 1),
    ]


def test_bronze_preserves_values_and_adds_single_ingestion_timestamp(feed):
    start_time = dt.datetime.now(dt.UTC)
    bronze = to_bronze(feed)
    assert set(tuples(bronze.drop("ingestion_ts"))) == set(FEED)
    ((ingestion_ts,),) = set(tuples(bronze, "ingestion_ts"))
    assert start_time <= ingestion_ts <= dt.datetime.now(dt.UTC)


def test_silver_keeps_first_duplicate_even_if_invalid_and_fills_defaults(silver):
    assert tuples(
        silver,
        "ingest_seq",
        "quantity",
        "sales",
        "profit",
        "revenue",
        "customer_segment",
    ) == [
        (1, 2, 500, 50, Decimal("1000.00"), "Low Value"),
        (2, 1, 1000, 100, Decimal("1000.00"), "Medium Value"),
        (3, 1, 1000.01, 0, Decimal("1000.01"), "High Value"),
        (4, 3, 0, 10, Decimal("0.00"), "Low Value"),
        (6, 0, 500.01, 20, Decimal("0.00"), "Medium Value"),
        (7, 1, -40, -4, Decimal("-40.00"), "Low Value"),
        (8, 2, 0, 30, Decimal("0.00"), "Low Value"),
    ]
    assert tuples(silver.filter("order_date IS NULL"), "ingest_seq") == [(4,)]


def test_silver_supports_keep_last_and_rejects_unknown_policy(feed):
    assert [seq for (seq,) in tuples(to_silver(feed, keep="last"), "ingest_seq")] == [
        1,
        2,
        3,
        5,
        6,
        7,
        9,
    ]
    with pytest.raises(ValueError, match="keep"):
        to_silver(feed, keep="newest")


def test_dedup_any_keeps_one_complete_input_row_per_order(spark, awkward_dir):
    deduplicated = queries.dedup_any(spark, awkward_dir)
    raw = tables.order_records(spark, awkward_dir)
    assert deduplicated.exceptAll(raw).isEmpty()
    assert tuples(deduplicated, "order_id") == tuples(raw.select("order_id").distinct())


def test_kpis_sum_sales_include_imputed_profits_and_exclude_null_regions(silver):
    assert tuples(kpi_dashboard(silver)) == [
        ("East", 1500.02, 10, 2),
        ("West", 1500, 60, 2),
    ]
    assert (None, -40, -4, 1) in tuples(kpi_dashboard(silver, keep_missing_region=True))


def test_monthly_growth_is_null_after_month_without_orders(silver):
    west_growth = monthly_growth(silver).filter("region = 'West'").orderBy("month")
    assert [row.growth_pct for row in west_growth.collect()] == [None, 100, None]


def test_quality_gates_are_reported_independently(silver):
    assert Gates().check(silver) == [
        ("min_rows", 7, 1000, False),
        ("positive_total", 3000.02, 0, True),
    ]
    assert [
        gate.passed for gate in Gates(min_orders=1).check(silver.filter("sales <= 0"))
    ] == [True, False]
    assert [gate.passed for gate in Gates(min_orders=7).check(silver)] == [True, True]


def test_dimensions_take_all_attributes_from_last_order_including_nulls(silver):
    assert ("C1", "Medium Value") in tuples(dimensions.dim_customer(silver))
    assert set(tuples(dimensions.dim_product(silver))) == {
        ("P1", "Garden", "Hoses"),
        ("P2", "Kitchen", None),
        ("P3", "Toys", "Kites"),
    }


@pytest.mark.parametrize(
    ("build", "members", "variants"),
    [(dimensions.dim_customer, 6, 7), (dimensions.dim_product, 3, 5)],
)
def test_dimension_policies_select_one_distinct_row_per_key(
    silver, build, members, variants
):
    distinct_rows = tuples(build(silver, "distinct"))
    assert len(distinct_rows) == variants
    for policy in ("last", "any"):
        selected_rows = tuples(build(silver, policy))
        assert set(selected_rows) <= set(distinct_rows)
        assert len({row[0] for row in selected_rows}) == len(selected_rows) == members


def test_region_ids_follow_alphabetical_or_first_seen_order(silver):
    assert set(tuples(dimensions.dim_region(silver))) == {
        ("East", 1),
        ("West", 2),
        (None, 3),
    }
    assert set(tuples(dimensions.dim_region(silver, "first_seen"))) == {
        ("West", 1),
        ("East", 2),
        (None, 3),
    }


def test_dim_date_derives_calendar_attributes(silver):
    dates = tuples(dimensions.dim_date(silver, padded=True))
    assert len(dates) == 7
    assert (dt.date(2026, 4, 1), 2026, 4, 1, 2, "2026", "04", "01") in dates
    assert (None,) * 8 in dates


def test_customer_history_sorts_late_arriving_orders_by_order_date(spark):
    orders = [
        ("2026-01-01", 100.0),
        ("2026-03-01", 100.0),
        ("2026-02-01", 100.0),
        ("2026-02-01", 2000.0),
    ]
    silver = to_silver(
        records(spark, *({"order_date": day, "sales": sales} for day, sales in orders))
    )
    assert tuples(
        dimensions.customer_history(silver),
        "version",
        "customer_segment",
        "valid_to",
        "is_current",
    ) == [
        (1, "Low Value", dt.date(2026, 2, 1), False),
        (2, "High Value", dt.date(2026, 3, 1), False),
        (3, "Low Value", None, True),
    ]


def test_star_join_preserves_row_count_and_matches_null_keys(silver):
    dimensions_by_key = {
        "customer_id": dimensions.dim_customer(silver),
        "region": dimensions.dim_region(silver),
    }
    joined = fact.star_join(fact.fact_sales(silver), dimensions_by_key)
    assert (
        joined.count()
        == joined.dropna(subset=["customer_segment", "region_id"]).count()
        == 7
    )


def test_sorted_export_preserves_row_order_when_read_in_filename_order(
    spark, awkward_dir, spread_out
):
    exported = queries.fact_sorted_export(spark, awkward_dir)
    part_files = sorted(path.removeprefix("file://") for path in exported.inputFiles())
    positions = [
        position
        for path in part_files
        for position in pq.read_table(path)["position"].to_pylist()
    ]
    assert len(part_files) > 1
    assert positions == list(range(1, exported.count() + 1))


def test_region_id_ordering_holds_at_low_and_high_cardinality(spark, spread_out):
    silver = to_silver(
        records(spark, *({"region": region} for region in ["b", None, "a", "B"]))
    )
    assert tuples(dimensions.dim_region(silver)) == [
        ("B", 1),
        ("a", 2),
        ("b", 3),
        (None, 4),
    ]

    regions = spark.range(6000).selectExpr(
        "format_string('R%04d', 3000 - id % 3000) AS region", "id AS ingest_seq"
    )
    region_ids = dimensions.assign_region_ids(
        regions, by_name="alphabetical", by_arrival="first_seen"
    )
    assert tuples(region_ids) == [
        (f"R{number:04d}", number, 3001 - number) for number in range(1, 3001)
    ]
