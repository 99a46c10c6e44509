"""Test that incremental updates produce the same tables regardless of batching, replays or retries after failure."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from tests.support import assert_same_rows, messages, records, run_sql, tuples
from tillhouse import cli
from tillhouse.catalog import get_reference_sql
from tillhouse.incremental import queries
from tillhouse.incremental.monthly_fact import MonthlyFact
from tillhouse.incremental.orders import AppendOnlySilver, CorrectedFact
from tillhouse.incremental.products import ProductDimension
from tillhouse.sources.tables import order_records, order_updates

BATCH_FILTERS_BY_DATE = [
    "batch_date <= '2026-04-01'",
    "batch_date BETWEEN '2026-04-02' AND '2026-04-04'",
    "batch_date > '2026-04-04'",
]
BATCH_FILTERS_BY_SEQ = [
    "update_seq < 300000",
    "update_seq BETWEEN 300000 AND 600000",
    "update_seq > 600000",
]


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


@pytest.mark.parametrize(
    ("query", "table_type", "parts"),
    [
        (queries.silver_incremental_append, AppendOnlySilver, BATCH_FILTERS_BY_DATE),
        (queries.fact_upsert_corrections, CorrectedFact, BATCH_FILTERS_BY_SEQ[::-1]),
        (queries.dim_product_upsert, ProductDimension, BATCH_FILTERS_BY_SEQ),
    ],
)
def test_batched_updates_with_replay_match_full_rebuild(
    spark, awkward_dir, tmp_path, query, table_type, parts
):
    table_type(spark, str(tmp_path)).load(order_records(spark, awkward_dir))
    initial_files = list_data_files(tmp_path)
    for batch_filter in [parts[0], parts[1], parts[0], parts[2]]:
        table_type(spark, str(tmp_path)).update(
            order_updates(spark, awkward_dir).filter(batch_filter)
        )
    assert_same_rows(
        table_type(spark, str(tmp_path)).read(),
        run_sql(awkward_dir, get_reference_sql(query)),
    )
    assert initial_files < list_data_files(tmp_path)


def test_failed_merge_leaves_previous_fact_version_readable(spark, tmp_path):
    fact = CorrectedFact(spark, str(tmp_path))
    fact.load(records(spark, {}))
    correction_df = messages(spark, {"order_id": 1, "sales": 7.0})
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        fact.update(
            correction_df.withColumn(
                "region", raise_error(col("region")).cast("string")
            )
        )
    assert tuples(fact.read(), "sales", "update_seq") == [(100, None)]
    fact.update(correction_df)
    assert tuples(fact.read(), "sales", "update_seq") == [(7, 1)]


def test_backfill_rewrites_only_affected_month_partitions(spark, tmp_path):
    fact = MonthlyFact(spark, str(tmp_path))
    fact.load(
        records(spark, *({"order_date": f"2026-0{month}-15"} for month in (1, 2, 3)))
    )
    march_partition = tmp_path / "fact_sales" / "month=2026-03-01"
    initial_files = list_data_files(march_partition)

    updates_df = messages(
        spark,
        {"order_id": 1, "order_date": "2026-02-01"},
        {"order_id": 9, "order_date": "unknown"},
    )
    assert fact.update(updates_df) == {dt.date(2026, 1, 1), dt.date(2026, 2, 1), None}
    assert fact.update(updates_df) == set()
    orders_by_month = dict(tuples(fact.monthly_totals(), "month", "orders"))
    assert orders_by_month == {dt.date(2026, 2, 1): 2, dt.date(2026, 3, 1): 1, None: 1}
    assert list_data_files(march_partition) == initial_files


@pytest.mark.parametrize("kind", ["fact", "monthly-fact"])
def test_cli_loads_history_once_and_preserves_earlier_updates(spark, tmp_path, kind):
    records(spark, {}, {}).write.parquet(str(tmp_path / "history"))
    command = [
        "update",
        kind,
        "--output",
        str(tmp_path / "table"),
        "--history",
        str(tmp_path / "history"),
    ]
    for seq in (1, 2):
        batch_path = str(tmp_path / f"batch-{seq}")
        messages(
            spark, {"update_seq": seq, "order_id": seq, "sales": 7.0}
        ).write.parquet(batch_path)
        assert cli.main([*command, "--messages", batch_path]) == 0
    assert tuples(
        cli.UPDATED_TABLES[kind](spark, str(tmp_path / "table")).read(), "sales"
    ) == [(7,), (7,)]
