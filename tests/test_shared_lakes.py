"""Tests for multichannel lakes and for customer erasure from lakes built with non-default options."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import records, tuples
from tillhouse import cli
from tillhouse.operators.literals import literal_rows
from tillhouse.plans import queries
from tillhouse.plans.channels import build_multichannel_lake, monthly_orders
from tillhouse.plans.erasure import erase_inactive_customers
from tillhouse.plans.recipes import UnknownRecipeError
from tillhouse.plans.star_build import FACT_AND_KPIS, StarBuild, star_tables
from tillhouse.quality.gates import Gates
from tillhouse.schemas import FILE_LINES_SCHEMA, ORDER_FIELDS
from tillhouse.sources.queries import scan_csv_inferred
from tillhouse.storage.lake import Lake

AS_OF = dt.date(2026, 4, 1)
INACTIVE_CUSTOMER_ORDER = {"customer_id": "gone", "order_date": "2024-03-09"}


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def archive(spark, **files: list[str]):
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return literal_rows(spark, rows, FILE_LINES_SCHEMA)


def read_stored_customer_ids(lake: Lake) -> set[str]:
    rows = [
        row
        for path in Path(lake.root).rglob("part-*")
        for row in pq.read_table(path).to_pylist()
    ]
    return {row["customer_id"] for row in rows if "customer_id" in row}


def test_channels_share_dimensions_but_not_orders_and_rerun_overwrites(spark, lake):
    shop_df = records(
        spark,
        {},
        {"order_id": 1, "sales": 7.0},
        {"customer_id": "C2", "region": "East"},
    )
    branch_lines = [
        "Order_ID,customer_id,region,sales",
        "1,C1,West,2000",
        "2,cut short",
    ]
    build_multichannel_lake(
        lake,
        {"old": shop_df},
        {"older": archive(spark, a=["sales", "1,2"])},
        gates=None,
    )
    result = build_multichannel_lake(
        lake,
        {"shop": shop_df},
        {"branch": archive(spark, b=branch_lines)},
        gates=Gates(min_orders=3),
    )

    assert tuples(lake.table("quarantine", "malformed_lines").read()) == [
        ("branch", "b", 3, "2,cut short")
    ]
    assert tuples(lake.silver.read(), "channel", "order_id") == [
        ("branch", "1"),
        ("shop", "1"),
        ("shop", "3"),
    ]
    assert tuples(result.gold["dim_customer"]) == [
        ("C1", "High Value"),
        ("C2", "Low Value"),
    ]
    assert tuples(result.gold["dim_region"]) == [("East", 1), ("West", 2)]
    assert tuples(lake.gold.live().read("kpi_dashboard")) == [
        ("branch", "West", 1, 2000, 0, 1),
        ("shop", "East", 1, 100, 10, 1),
        ("shop", "West", 1, 100, 10, 1),
        (None, "East", 1, 100, 10, 1),
        (None, "West", 2, 2100, 5, 1),
    ]


def test_erasure_preserves_same_order_id_in_other_channel(spark, lake):
    # Customer "moved" is inactive in the web channel but still active in the shop channel.
    web_df = records(
        spark,
        {**INACTIVE_CUSTOMER_ORDER, "region": "North"},
        {**INACTIVE_CUSTOMER_ORDER, "order_id": None},
        {**INACTIVE_CUSTOMER_ORDER, "customer_id": "moved"},
    )
    duplicates = [{"order_id": 1}, {"order_id": 1, **INACTIVE_CUSTOMER_ORDER}]
    shop_df = records(
        spark,
        {"region": "North"},
        {"order_id": None, "customer_id": "moved"},
        *duplicates,
    )
    gold_tables = star_tables(region_order="first_seen", padded_dates=True)
    build_multichannel_lake(
        lake, {"web": web_df, "shop": shop_df}, {}, gold_tables, gates=None
    )

    assert erase_inactive_customers(lake, AS_OF) == 1
    assert tuples(monthly_orders(lake.read_tables(gold_tables))) == [
        ("shop", 1, "2026", "01", "West", 1, 1),
        ("shop", 2, "2026", "01", "North", 1, 2),
        ("web", 1, "2024", "03", "West", 1, 1),
    ]
    assert (
        read_stored_customer_ids(lake) == {"C1", "moved"}
        and "channel" in lake.gold.live().read("kpi_dashboard").columns
    )


def test_repeated_erasures_preserve_region_order_columns_and_policy(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), "csv")
    later_inactive_order = {
        "customer_id": "fading",
        "order_date": "2025-06-01",
        "region": "South",
    }
    raw_df = records(
        spark,
        {**INACTIVE_CUSTOMER_ORDER, "region": "North"},
        {"region": "West"},
        later_inactive_order,
        {"region": "East", "sales": 700.0},
    )
    StarBuild(
        raw_df,
        lake,
        star_tables("distinct", "first_seen", padded_dates=True),
        gates=None,
    ).run()
    for as_of in ("2026-04-01", "2026-10-01"):
        assert (
            cli.main(
                ["erase", "--lake", lake.root, "--format", "csv", "--as-of", as_of]
            )
            == 0
        )
    stored_tables = lake.read_tables(star_tables())
    assert tuples(stored_tables["dim_region"]) == [("East", 2), ("West", 1)]
    assert tuples(stored_tables["dim_date"], "year_text", "month_text", "day_text") == [
        ("2026", "01", "05")
    ]
    assert tuples(stored_tables["dim_customer"]) == [
        ("C1", "Low Value"),
        ("C1", "Medium Value"),
    ]


def test_erasure_adds_no_dimensions_and_purges_older_builds(spark, lake):
    for gold_tables in (star_tables(), FACT_AND_KPIS):
        StarBuild(
            records(spark, INACTIVE_CUSTOMER_ORDER, {}), lake, gold_tables, gates=None
        ).run()
    erase_inactive_customers(lake, AS_OF)
    assert [name for name in star_tables() if lake.gold.live().has(name)] == list(
        FACT_AND_KPIS
    )
    assert read_stored_customer_ids(lake) == {"C1"}


def test_erasure_fails_before_writing_if_table_cannot_be_rebuilt(spark, lake):
    custom_tables = {"buyers": lambda silver_df: silver_df.select("customer_id")}
    StarBuild(
        records(spark, INACTIVE_CUSTOMER_ORDER, {}), lake, custom_tables, gates=None
    ).run()
    with pytest.raises(UnknownRecipeError, match="buyers"):
        erase_inactive_customers(lake, AS_OF)
    assert lake.bronze.read().count() == 2
    assert erase_inactive_customers(
        lake, AS_OF, gold_tables=custom_tables
    ) == 1 and read_stored_customer_ids(lake) == {"C1"}


def test_csv_values_use_types_inferred_per_file(spark, tmp_path):
    lines = archive(
        spark,
        a=[" Id ,Price", "0017,1", "2,2.5", "cut"],
        b=["id", "0017", '"W,7"', '""'],
        c=['"bad', "1"],
    )
    lines.write.parquet(f"{tmp_path}/branch_csv_lines.parquet")
    assert set(tuples(scan_csv_inferred(spark, str(tmp_path)))) == {
        ("a", 2, 1, "id", "bigint", 17, None, None),
        ("a", 2, 2, "price", "double", None, 1.0, None),
        ("a", 3, 1, "id", "bigint", 2, None, None),
        ("a", 3, 2, "price", "double", None, 2.5, None),
        ("b", 2, 1, "id", "string", None, None, "0017"),
        ("b", 3, 1, "id", "string", None, None, "W,7"),
        ("b", 4, 1, "id", "string", None, None, None),
    }


def test_csv_lake_publish_preserves_types(spark, tmp_path):
    west_lines = [
        f"{i},C{i % 4},P1,West,2026-01-0{1 + i % 9},2,10.25,1,a,b" for i in range(999)
    ]
    edge_case_lines = [
        'W-1,,P1,"East, far",2026-02-30,n/a,0.125,,a,b',
        "0,C9,P1,North,2026-03-01,1,5,1,a,b",
        "cut,short",
    ]
    archive(
        spark, a=[",".join(ORDER_FIELDS), *west_lines, *edge_case_lines]
    ).write.parquet(f"{tmp_path}/order_csv_lines.parquet")
    assert set(tuples(queries.csv_lake_publish(spark, str(tmp_path)))) == {
        ("East, far", 1, 0.125, 0.0, 0, 1, Decimal("0.13"), None),
        ("West", 2, 10239.75, 1.0, 4, 999, Decimal("20479.50"), dt.date(2026, 1, 9)),
    }
