"""Test that erasure shuffles only candidate rows for deletion, even with broadcast joins disabled."""

import datetime as dt

import pytest

from tests.support import records, tuples
from tillhouse.operators import joins
from tillhouse.operators.literals import literal_rows
from tillhouse.plans import erasure
from tillhouse.plans.star_build import FACT_AND_KPIS, StarBuild
from tillhouse.storage.lake import Lake


def test_erasure_joins_only_affected_rows_and_recovers_from_failure_before_gold(
    spark, tmp_path, spread_out, monkeypatch
):
    lake = Lake(spark, str(tmp_path))
    join_row_counts = []
    original_lookup = joins.lookup
    inactive_order = {"customer_id": "gone", "order_date": "2024-03-09"}
    active_orders = [{"customer_id": f"C{i}"} for i in range(300)]
    raw_df = records(
        spark,
        inactive_order,
        {**inactive_order, "order_id": None},
        {"order_id": 1},
        {"order_id": None},
        *active_orders,
    )
    StarBuild(raw_df, lake, FACT_AND_KPIS, gates=None).run()

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            joins,
            "lookup",
            lambda df, *args: join_row_counts.append(df.count())
            or original_lookup(df, *args),
        )
        patch.setattr(erasure, "_release", lambda *_: 1 / 0)
        erasure.erase_inactive_customers(lake, dt.date(2026, 4, 1))
    assert join_row_counts == [2, 2, 2]

    assert erasure.erase_inactive_customers(lake, dt.date(2026, 4, 1)) == 1
    for fact_df in lake.read_tables(["fact_sales"]).values():
        assert tuples(fact_df, "order_id") == [
            (order_id,) for order_id in range(5, 305)
        ]


def test_split_by_keys_handles_mismatched_key_types(spark, spread_out):
    keys_df = literal_rows(spark, [(1,)], "id int")
    matched_df, unmatched_df = joins.split_by_keys(
        spark.range(3), keys_df, "id", spread_by="id"
    )
    assert (tuples(matched_df), tuples(unmatched_df)) == ([(1,)], [(0,), (2,)])
