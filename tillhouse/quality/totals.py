"""Reconcile totals between layers and measure the impact of join fan-out and orphan keys."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.money import to_cents, total
from tillhouse.functions.parsing import finite
from tillhouse.operators.joins import anti_join, lookup
from tillhouse.operators.literals import literal_rows
from tillhouse.storage.workspace import materialize

# In each rule, the first line item must equal the sum of the other two.
RECONCILIATION_RULES = (
    ("bronze", "duplicates", "silver"),
    ("silver", "no_region", "dashboard"),
)


class ReconciliationError(Exception):
    """Raised when row counts or sales totals do not reconcile between two layers."""


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, dashboard: DataFrame
) -> DataFrame:
    """Return row counts and sales from typed bronze through the KPI table, raising if they do not reconcile.

    Each line item is computed independently; deriving one from the others would make the check pass trivially.
    """
    bronze_sales = bronze.select("ingest_seq", finite(col("sales")).alias("sales"))
    # The KPI table has no order count, so count the silver orders that have a region.
    dashboard_order_count = (
        silver.filter("region IS NOT NULL").agg(F.count("*")).scalar()
    )
    line_items = {
        "bronze": _row_count_and_sales(bronze_sales),
        "duplicates": _row_count_and_sales(
            bronze_sales.join(silver, "ingest_seq", "left_anti")
        ),
        "silver": _row_count_and_sales(silver),
        "no_region": _row_count_and_sales(silver.filter("region IS NULL")),
        "dashboard": dashboard.agg(total("total_sales").alias("total_sales")).select(
            dashboard_order_count, "total_sales"
        ),
    }
    rows = reduce(
        DataFrame.union,
        [metrics.select(lit(name), "*") for name, metrics in line_items.items()],
    ).collect()
    _assert_reconciled({name: (count, sales) for name, count, sales in rows})
    return literal_rows(
        bronze.sparkSession, rows, "line string, row_count bigint, total_sales double"
    )


def measure_join_fanout(
    orders: DataFrame, dimension: str, join_key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return a one-row summary of how joining to a dimension's distinct rows would inflate the fact totals.

    The metrics are derived from per-key dimension row and order counts, so the join is never executed.
    """
    dim_rows = orders.groupBy(join_key, *attributes).agg(
        F.count("*").alias("orders"), F.sum(to_cents("sales")).alias("cents")
    )
    key_stats = dim_rows.groupBy(join_key).agg(
        F.count("*").alias("tuples"),
        F.sum("orders").alias("orders"),
        F.sum("cents").alias("cents"),
    )
    metrics = key_stats.selectExpr(
        "sum(tuples) AS dim_rows",
        "count(*) AS dim_keys",
        "count_if(tuples > 1) AS repeated_keys",
        "sum(orders) AS fact_rows",
        "sum(cents) / 100 AS fact_sales",
        "sum(orders * tuples) AS joined_rows",
        "sum(cents * tuples) / 100 AS joined_sales",
    )
    return metrics.fillna(0).select(lit(dimension).alias("dimension"), "*")


def find_orphan_keys(fact: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    """Return the orders that an inner join to the dimension would drop, each with its unmatched key."""
    missing_keys = materialize(
        anti_join(fact.select(join_key).distinct(), dimension, [join_key]).withColumn(
            "_lacks", lit(True)
        )
    )
    orphans = lookup(fact, {join_key: missing_keys}, spread_by="order_id").filter(
        "_lacks"
    )
    return orphans.select(
        "order_id",
        lit(join_key).alias("key_column"),
        col(join_key).cast("string").alias("key_value"),
        "sales",
    )


def _row_count_and_sales(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*"), total("sales"))


def _assert_reconciled(line_items: dict[str, tuple[int, float]]) -> None:
    for source, *components in RECONCILIATION_RULES:
        counts, amounts = zip(*(line_items[name] for name in (source, *components)))
        # Allow half a cent, or a relative tolerance when amounts are too large for a double to resolve that.
        tolerance = max(0.005, 1e-12 * max(map(abs, amounts)))
        if counts[0] != sum(counts[1:]) or not math.isclose(
            amounts[0], sum(amounts[1:]), rel_tol=0, abs_tol=tolerance
        ):
            detail = ", ".join(
                f"{name} = {line_items[name]}" for name in (source, *components)
            )
            raise ReconciliationError(
                f"{source} is not {' plus '.join(components)}: {detail}"
            )
