"""Erase inactive customers from every layer of a lake.

The customers to erase are derived from silver, so it is rewritten last. An interrupted erasure is safe
to rerun: it restores any partially written layer from ``pending/`` and selects the same customers.
Quarantined lines are retained because they have no parseable customer ID.
"""

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_diff, lit

from tillhouse.operators.joins import semi_join, split_by_keys
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.operators.sieve import apply_bloom_filter
from tillhouse.operators.task_size import bounded_tasks
from tillhouse.plans.recipes import (
    GoldTableBuilders,
    save_gold_builders,
    load_gold_builders,
    load_order_key,
)
from tillhouse.storage.lake import BRONZE_TABLE, SILVER_TABLE, Lake
from tillhouse.storage.releases import SLOTS
from tillhouse.storage.rewrites import StagedRewrite
from tillhouse.storage.tables import Table
from tillhouse.storage.workspace import materialize

RETENTION_DAYS = 365


class IncompleteErasureError(Exception):
    """Raised when a stored table still contains an erased customer."""


def find_inactive_customers(
    orders: DataFrame, as_of: dt.date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return customers whose latest order is older than ``retention_days``, excluding those with no dated orders."""
    last_order_dates = (
        orders.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("latest"))
    )
    return last_order_dates.filter(
        date_diff(lit(as_of), "latest") > retention_days
    ).select("customer_id")


def erase_inactive_customers(
    lake: Lake,
    as_of: dt.date,
    retention_days: int = RETENTION_DAYS,
    gold_tables: GoldTableBuilders | None = None,
) -> int:
    """Delete inactive customers and their orders, rebuild gold, verify, and return the erased customer count.

    All other copies of their orders are also removed from bronze, so a rebuild cannot restore them. Both
    gold releases are replaced, tables left over from older releases are purged too, and quality gates are
    skipped. The order key, gold table builders and builder options come from the lake's build metadata.
    Pass ``gold_tables`` only if some tables were built with custom functions.
    """
    live_release = lake.gold.live()
    order_key = load_order_key(lake)
    gold_tables = (
        (gold_tables or load_gold_builders(live_release)) if live_release else {}
    )
    bronze_rewrite = StagedRewrite(
        lake.bronze, Table(lake.spark, lake.path("pending", BRONZE_TABLE))
    )
    silver_rewrite = StagedRewrite(
        lake.silver, Table(lake.spark, lake.path("pending", SILVER_TABLE))
    )
    bronze_rewrite.resume()
    silver_rewrite.resume()
    stored_tables = lake.read_tables(gold_tables)
    with bounded_tasks(stored_tables[BRONZE_TABLE]):
        customers = materialize(
            find_inactive_customers(stored_tables[SILVER_TABLE], as_of, retention_days)
        )
        if customers.isEmpty():
            return 0
        erased_df, retained_df = split_by_keys(
            stored_tables[SILVER_TABLE],
            customers,
            "customer_id",
            spread_by="ingest_seq",
        )
        bronze_rewrite.run(
            _exclude_erased_from_bronze(
                stored_tables[BRONZE_TABLE],
                customers,
                materialize(erased_df.select(*order_key)),
            )
        )
        silver = silver_rewrite.stage(retained_df)

        if live_release:
            gold = {name: builder(silver) for name, builder in gold_tables.items()}
            for _ in SLOTS:
                gold = _release(lake, gold, gold_tables)
        for stale_table in lake.gold.leftovers(gold_tables):
            _erase_from_table(stale_table, customers)
        silver_rewrite.commit()
        verify_erased(lake.read_tables(gold_tables), customers)
    return customers.count()


def verify_erased(tables: Mapping[str, DataFrame], customers: DataFrame) -> None:
    """Raise ``IncompleteErasureError`` listing any tables that still contain one of the given customers."""
    failed_tables = [
        name for name, df in tables.items() if _contains_any_customer(df, customers)
    ]
    if failed_tables:
        raise IncompleteErasureError(
            f"erased customers remain in {', '.join(failed_tables)}"
        )


def _contains_any_customer(df: DataFrame, customers: DataFrame) -> bool:
    if "customer_id" not in df.columns:
        return False
    return (
        not df.select("customer_id").distinct().join(customers, "customer_id").isEmpty()
    )


def _erase_from_table(table: Table, customers: DataFrame) -> None:
    df = table.read()
    if _contains_any_customer(df, customers):
        retained_df = materialize(
            df.join(customers, "customer_id", "left_anti").select(df.columns)
        )
        table.write_once(retained_df, f"erasure-{uuid.uuid4().hex}")


def _release(
    lake: Lake, gold: Mapping[str, DataFrame], gold_tables: GoldTableBuilders
) -> dict[str, DataFrame]:
    release = lake.gold.stage(f"erasure-{uuid.uuid4().hex}")
    written_dfs = run_in_parallel(
        lake.spark, lambda name: release.write(name, gold[name]), gold
    )
    save_gold_builders(release, gold_tables)
    lake.gold.commit(release)
    return dict(zip(gold, written_dfs))


def _exclude_erased_from_bronze(
    bronze: DataFrame, customers: DataFrame, erased_keys: DataFrame
) -> DataFrame:
    """Return bronze without the rows that match an erased customer or an erased order key."""
    key_cols = tuple(erased_keys.columns)
    if ("order_id", "string") in erased_keys.dtypes:
        # Silver converts a text feed's empty order IDs to null, so match both forms in bronze.
        erased_keys = erased_keys.union(
            erased_keys.filter("order_id IS NULL").withColumn("order_id", lit(""))
        )
    _, unmatched_df = split_by_keys(
        bronze, customers, "customer_id", spread_by="ingest_seq"
    )
    # Few orders have a duplicate under another customer. Find them by key alone so that removing them needs no shuffle.
    duplicate_keys = materialize(
        semi_join(
            erased_keys,
            apply_bloom_filter(unmatched_df.select(*key_cols), erased_keys, *key_cols),
            key_cols,
        )
    )
    return split_by_keys(
        unmatched_df, duplicate_keys, key_cols, spread_by="ingest_seq"
    )[1]
