"""Streaming aggregates over orders that may be duplicated, corrected or late.

When a message replaces an order's stored version, the old version must be retracted from the totals,
which Spark's streaming aggregations don't support. Each job therefore keeps its orders in a table,
converts each micro-batch into signed deltas and upserts only the affected aggregate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, window, zeroifnull
from pyspark.sql.types import StructType, TimestampType

from tillhouse.functions.money import (
    BALANCE_TYPE,
    as_balance,
    balance_sum,
    balance_value,
)
from tillhouse.incremental.kpis import KPI_FIELDS, KpiLedger
from tillhouse.incremental.orders import OrderVersions, to_signed_deltas
from tillhouse.model.silver import ORDER_KEY
from tillhouse.operators.joins import null_safe_join, lookup
from tillhouse.schemas import order_schema
from tillhouse.storage.batches import KeyedTable
from tillhouse.storage.workspace import materialize
from tillhouse.streaming.job import StreamJob


class LiveKpis(StreamJob):
    """Maintains regional KPIs based on each order's latest message."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._orders = OrderVersions(self.log, "orders", KPI_FIELDS, "last")
        self._kpis = KpiLedger(self.log)

    def process(self, df: DataFrame, batch: int) -> None:
        self._kpis.post(to_signed_deltas(self._orders.merge(df, batch)), batch)

    def read(self) -> DataFrame:
        return self._kpis.current()


class HourlySales(StreamJob):
    """Aggregates orders and sales by region and UTC hour of ``sent_at``, using each order's earliest message.

    Windows never close, so an order counts toward its event-time hour no matter how late it arrives.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        order_fields = order_schema(
            "order_id", "region", "sales", sent_at=TimestampType()
        )
        hourly_schema = StructType.fromDDL(
            f"region string, hour_start timestamp, orders bigint, sales {BALANCE_TYPE}"
        )
        self._orders = OrderVersions(self.log, "orders", order_fields, "first")
        self._hours = KeyedTable(
            self.log, "hourly_sales", hourly_schema, ["region", "hour_start"]
        )

    def process(self, df: DataFrame, batch: int) -> None:
        deltas_df = (
            to_signed_deltas(self._orders.merge(df, batch))
            .dropna(subset=["region", "sent_at"])
            .select(
                "region",
                window("sent_at", "1 hour")["start"].alias("hour_start"),
                col("sign").alias("orders"),
                as_balance(col("sign") * col("sales")).alias("sales"),
            )
        )
        grouped = deltas_df.unionByName(self._hours.matching(deltas_df)).groupBy(
            *self._hours.keys
        )
        self._hours.upsert(
            grouped.agg(
                F.sum("orders").alias("orders"), balance_sum("sales").alias("sales")
            ),
            batch,
        )

    def read(self) -> DataFrame:
        hourly_df = self._hours.read().filter("orders > 0")
        return hourly_df.select(
            "region",
            "hour_start",
            "orders",
            balance_value("sales").alias("total_sales"),
        )


class LiveCustomers(StreamJob):
    """Maintains each customer's current segment and running totals, using each order's earliest message."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        order_fields = order_schema(
            "order_id", "customer_id", "order_date", "sales", "customer_segment"
        )
        customer_schema = StructType.fromDDL(
            "customer_id string, update_seq bigint, customer_segment string, "
            f"orders bigint, sales {BALANCE_TYPE}, order_date date"
        )
        self._orders = OrderVersions(self.log, "orders", order_fields, "first")
        self._customers = KeyedTable(
            self.log, "dim_customer", customer_schema, ["customer_id"]
        )

    def process(self, df: DataFrame, batch: int) -> None:
        changes_df = self._orders.merge(df, batch)
        existing_df = self._customers.matching(changes_df)
        stale_keys_df = changes_df.select("replaced.customer_id").dropna()
        if not stale_keys_df.isEmpty():
            existing_df = self._recounted(existing_df, stale_keys_df, changes_df)
        summary_df = (
            _to_customer_summaries(changes_df)
            .unionByName(existing_df)
            .filter("customer_id IS NOT NULL")
            .groupBy("customer_id")
            .agg(
                F.max("update_seq").alias("update_seq"),
                max_by("customer_segment", "update_seq").alias("customer_segment"),
                zeroifnull(F.sum("orders")).alias("orders"),
                balance_sum("sales").alias("sales"),
                F.max("order_date").alias("order_date"),
            )
        )
        self._customers.upsert(summary_df, batch)

    def read(self) -> DataFrame:
        renamed_cols = [
            balance_value("sales").alias("total_sales"),
            col("order_date").alias("last_order_date"),
        ]
        customers_df = self._customers.read().filter("orders > 0")
        return customers_df.select(
            "customer_id", "customer_segment", "orders", *renamed_cols
        )

    def _recounted(
        self, existing_df: DataFrame, stale_keys_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        """Replace the summaries of customers who had an order retracted with their remaining orders.

        The latest date and segment can't be retracted, so they must be recomputed. A placeholder row
        per customer resets the summary if no orders remain.
        """
        join_keys = ["customer_id"]
        stale_keys_df = materialize(stale_keys_df.distinct())
        lookups = {"customer_id": stale_keys_df.withColumn("has_lost", lit(True))}
        customer_orders_df = lookup(
            self._orders.read(), lookups, spread_by="order_id"
        ).filter("has_lost")
        remaining_df = null_safe_join(
            customer_orders_df, changes_df, ORDER_KEY, "left_anti"
        )
        unaffected_df = null_safe_join(
            existing_df, stale_keys_df, join_keys, "left_anti"
        )
        return unaffected_df.unionByName(
            _to_customer_summaries(remaining_df)
        ).unionByName(stale_keys_df, allowMissingColumns=True)


def _to_customer_summaries(df: DataFrame) -> DataFrame:
    sales = as_balance(col("sales")).alias("sales")
    return df.select(
        "customer_id",
        "update_seq",
        "customer_segment",
        lit(1).alias("orders"),
        sales,
        "order_date",
    )
