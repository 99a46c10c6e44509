"""The sales fact table, partitioned by month. A backfill overwrites only the affected partitions."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, lit, when
from pyspark.sql.types import DateType, LongType

from tillhouse.functions.money import total
from tillhouse.functions.orders import order_month
from tillhouse.incremental.orders import resolve_upserts
from tillhouse.model.silver import (
    ORDER_KEY,
    clean_orders,
    deduplicate_orders,
    to_silver,
)
from tillhouse.operators.joins import null_safe_join, semi_join
from tillhouse.schemas import FACT_COLUMNS, order_schema
from tillhouse.storage.tables import Table, is_in_dates
from tillhouse.storage.workspace import materialize

_SCHEMA = order_schema(*FACT_COLUMNS, update_seq=LongType(), month=DateType())


class MonthlyFact:
    """A plain partitioned table that any engine can read. Orders without a date go in the null partition.

    The overwrite is not atomic: Spark deletes and renames one partition at a time. A reader can see a mix
    of old and new partitions, and a backfill interrupted between two partitions is completed by rerunning
    it. If the application crashes between a delete and its rename, that partition must be restored from
    Spark's staging directory. ``CorrectedFact`` does not have this limitation.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = Table(spark, f"{root}/fact_sales")

    def load(self, raw_df: DataFrame) -> None:
        """Run the initial load from raw records. No-op if already loaded."""
        history_df = to_silver(raw_df).withColumn(
            "update_seq", lit(None).cast("bigint")
        )
        self._table.write_once(
            _with_month(history_df), "history", partition_by=["month"]
        )

    def update(self, messages_df: DataFrame) -> set[dt.date | None]:
        """Upsert the latest message for each order and return the months that were overwritten."""
        existing_df = self.read()
        incoming_df = _with_month(
            clean_orders(deduplicate_orders(messages_df, "last", "update_seq"))
        )
        matched_df = semi_join(
            existing_df.select(*ORDER_KEY, "update_seq", "month"),
            messages_df,
            ORDER_KEY,
        )
        changes_df = materialize(resolve_upserts(incoming_df, matched_df))

        months = array(
            "month",
            when(col("replaced").isNull(), col("month")).otherwise(
                col("replaced.month")
            ),
        )
        affected_months = {
            row[0] for row in changes_df.select(explode(months)).distinct().collect()
        }
        if affected_months:
            affected_df = existing_df.filter(is_in_dates("month", affected_months))
            unchanged_df = null_safe_join(
                affected_df, changes_df.select(*ORDER_KEY), ORDER_KEY, "left_anti"
            )
            self._table.replace_dates(
                unchanged_df.unionByName(changes_df.drop("replaced")),
                "month",
                affected_months,
            )
        return affected_months

    def read(self) -> DataFrame:
        """Return the stored orders."""
        return self._table.read(_SCHEMA)

    def monthly_totals(self) -> DataFrame:
        """Return the order count and total sales for each month."""
        return (
            self.read()
            .groupBy("month")
            .agg(count("*").alias("orders"), total("sales").alias("total_sales"))
        )


def _with_month(orders_df: DataFrame) -> DataFrame:
    return orders_df.select(*FACT_COLUMNS, "update_seq", order_month())
