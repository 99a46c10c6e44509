"""Test that data quality checks detect faults injected into otherwise uniform order data."""

import datetime as dt

from pyspark.sql.functions import col

from tests.steady_shop import generate_uniform_orders
from tests.support import records, tuples
from tillhouse.model.silver import to_silver
from tillhouse.quality import outliers, totals, values


def test_volume_alerts_flag_outage_duplicate_load_and_stalled_region(spark):
    orders = to_silver(generate_uniform_orders(spark, 21_000, days=70))
    outage_day = dt.date(2025, 10, 10)
    duplicate_day = dt.date(2025, 10, 20)
    last_day = dt.date(2025, 11, 9)
    is_harbour = col("region") == "Harbour"
    day = col("order_date")
    filtered = orders.filter(~(is_harbour & (day == outage_day) & (col("sales") > 150)))
    filtered = filtered.filter(~((col("region") == "Hillside") & (day == last_day)))
    duplicates = orders.filter(is_harbour & (day == duplicate_day))
    assert tuples(
        outliers.detect_volume_anomalies(filtered.union(duplicates).union(duplicates)),
        "region",
        "day",
        "alert",
    ) == [
        ("Harbour", outage_day, "low"),
        ("Harbour", duplicate_day, "high"),
        ("Hillside", last_day, "silent"),
    ]


def test_low_volume_region_is_flagged_throughout_closure_and_on_global_outage(spark):
    # Each region has five orders a day, so a single day without orders in one region is treated as noise.
    orders = to_silver(generate_uniform_orders(spark, 3000, days=200))
    closure_days = [
        dt.date(2025, 12, 1) + dt.timedelta(days=offset) for offset in range(60)
    ]
    outage_day = dt.date(2025, 11, 3)
    day = col("order_date")
    is_closed = (col("region") == "Harbour") & day.isin(
        *closure_days, dt.date(2025, 10, 15)
    )
    # Neither a mistyped year nor a one-off misspelled region should raise an alert.
    typos = [
        {"region": "Harbour", "order_date": "9025-01-01"},
        {"region": "harbor", "order_date": "2025-11-10"},
    ]
    typo_orders = to_silver(records(spark, *typos))
    alerts = outliers.detect_volume_anomalies(
        orders.filter(~is_closed & (day != outage_day)).union(typo_orders)
    )
    assert tuples(alerts, "region", "day") == [
        ("Harbour", day) for day in [outage_day, *closure_days]
    ] + [
        ("Hillside", outage_day),
        ("Old Town", outage_day),
    ]


def test_standardize_labels_maps_only_known_variants_and_is_idempotent(spark):
    known = records(
        spark,
        *(
            {"region": region}
            for region in ["West", "West", " west", "ÎLE", "île", "Ile", None]
        ),
    )
    orders = known.union(records(spark, {"region": "WEST"}))
    result = values.standardize_labels(orders, values.build_label_mapping(known))
    assert [region for (region,) in tuples(result, "region")] == [
        "Ile",
        "WEST",
        *["West"] * 3,
        "ÎLE",
        "ÎLE",
        None,
    ]
    assert tuples(
        values.standardize_labels(result, values.build_label_mapping(known))
    ) == tuples(result)


def test_null_key_is_orphan_only_if_dimension_has_no_null_member(spark):
    fact = records(
        spark, {}, {"customer_id": None}, {"customer_id": "new"}, {"customer_id": "new"}
    )
    dim = records(spark, {}, {"customer_id": None})
    orphans = [(order_id, "customer_id", "new", 100) for order_id in (3, 4)]
    assert tuples(totals.find_orphan_keys(fact, dim, "customer_id")) == orphans
    assert tuples(totals.find_orphan_keys(fact, dim.dropna(), "customer_id")) == [
        *orphans,
        (2, "customer_id", None, 100),
    ]


def test_margin_equal_to_upper_iqr_bound_is_not_an_outlier(spark):
    profits = [1.0] * 4 + [2.0] * 4 + [5.0, 5.5]
    orders = records(spark, *({"sales": 8.0, "profit": profit} for profit in profits))
    assert tuples(outliers.find_margin_outliers(orders), "margin", "q1", "q3") == [
        (5.5 / 8, 1 / 8, 2 / 8)
    ]
