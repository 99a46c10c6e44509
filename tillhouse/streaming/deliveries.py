"""Quality and lateness checks for daily deliveries. A micro-batch may contain several deliveries or part of one."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.types import DateType, LongType, StructType

from tillhouse.model.silver import ORDER_KEY, clean_orders
from tillhouse.operators.dedup import keep_first
from tillhouse.quality.gates import Gates
from tillhouse.schemas import (
    ORDER_UPDATES_SCHEMA,
    SILVER_COLUMNS,
    extend_schema,
    order_schema,
)
from tillhouse.storage.batches import AppendTable, KeyedTable
from tillhouse.storage.tables import is_in_dates
from tillhouse.streaming.job import MessageJob

DAILY_GATES = Gates(min_orders=100)
ALLOWED_DELAY = dt.timedelta(hours=24)

_GATE_LOG_SCHEMA = "batch_date date, messages bigint, orders bigint, total_sales double, passed boolean, checked_in bigint"


class DeliveryValidator(MessageJob):
    """Validates each ``batch_date`` independently, accepting its orders or quarantining all its messages.

    If more of a delivery arrives in a later micro-batch, the whole delivery is revalidated and the
    new result supersedes the previous one.
    """

    def __init__(
        self, spark: SparkSession, root: str, gates: Gates = DAILY_GATES
    ) -> None:
        super().__init__(spark, root)
        schema = order_schema(
            *SILVER_COLUMNS,
            update_seq=LongType(),
            batch_date=DateType(),
            checked_in=LongType()
        )
        self._gates = gates
        self._inbox = AppendTable(self.log, "inbox", ORDER_UPDATES_SCHEMA)
        self._gate_log = KeyedTable(
            self.log, "gate_log", StructType.fromDDL(_GATE_LOG_SCHEMA), ["batch_date"]
        )
        self._accepted = AppendTable(self.log, "accepted", schema)
        self._quarantine = AppendTable(
            self.log,
            "quarantine",
            extend_schema(ORDER_UPDATES_SCHEMA, checked_in=LongType()),
        )

    def process(self, df: DataFrame, batch: int) -> None:
        messages_df = self._whole_deliveries(self._inbox.write(df, batch)).withColumn(
            "checked_in", lit(batch)
        )
        orders_df = clean_orders(
            keep_first(messages_df, ["batch_date", *ORDER_KEY], "update_seq")
        )

        counts_df = messages_df.groupBy("batch_date", "checked_in").agg(
            count("*").alias("messages")
        )
        metrics_df = counts_df.join(
            orders_df.groupBy("batch_date").agg(*self._gates.measures()), "batch_date"
        )
        results_df = self._gate_log.upsert(
            metrics_df.withColumn("passed", self._gates.passed()), batch
        )
        passed = is_in_dates(
            "batch_date",
            [row.batch_date for row in results_df.filter("passed").collect()],
        )
        self.write_together(
            batch,
            (self._accepted, orders_df.filter(passed)),
            (self._quarantine, messages_df.filter(~passed)),
        )

    def read(self) -> DataFrame:
        """Return the quality gate log: one row per delivery, with a running total of accepted orders."""
        running_total = F.sum(when(col("passed"), col("orders")).otherwise(0)).over(
            Window.orderBy("batch_date")
        )
        return (
            self._gate_log.read()
            .drop("checked_in")
            .withColumn("accepted_so_far", running_total)
        )

    def accepted(self) -> DataFrame:
        """Return the cleaned orders from deliveries that passed validation."""
        return self._from_latest_check(self._accepted)

    def quarantined(self) -> DataFrame:
        """Return the raw messages from deliveries that failed validation."""
        return self._from_latest_check(self._quarantine)

    def _whole_deliveries(self, incoming_df: DataFrame) -> DataFrame:
        """Union the incoming messages with previously received messages from the same deliveries."""
        existing_dates = [
            row.batch_date for row in self._gate_log.matching(incoming_df).collect()
        ]
        if not existing_dates:
            return incoming_df
        return incoming_df.unionByName(
            self._inbox.read().filter(is_in_dates("batch_date", existing_dates))
        )

    def _from_latest_check(self, table: AppendTable) -> DataFrame:
        # The gate log has one row per calendar day, so it is small enough to broadcast.
        gate_log_df = broadcast(self._gate_log.read())
        return (
            table.read()
            .join(gate_log_df, ["batch_date", "checked_in"], "left_semi")
            .drop("checked_in")
        )


class LateMessageRouter(MessageJob):
    """Routes messages to the ``late`` or ``on_time`` table. Assumes deliveries arrive in date order.

    A message is late if it was sent more than ``allowed_delay`` before its delivery's high-water mark,
    the latest ``sent_at`` of all earlier deliveries. A Spark watermark would silently drop it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        allowed_delay: dt.timedelta = ALLOWED_DELAY,
    ) -> None:
        super().__init__(spark, root)
        self._allowed_micros = allowed_delay // dt.timedelta(microseconds=1)
        self._marks = AppendTable(
            self.log,
            "high_marks",
            StructType.fromDDL("batch_date date, latest timestamp"),
        )
        self.on_time = AppendTable(self.log, "on_time", ORDER_UPDATES_SCHEMA)
        self.late = AppendTable(
            self.log,
            "late",
            extend_schema(ORDER_UPDATES_SCHEMA, seconds_behind=LongType()),
        )

    def process(self, df: DataFrame, batch: int) -> None:
        incoming_df = self.stage(df)
        event_times_df = incoming_df.selectExpr(
            "batch_date", "sent_at AS latest"
        ).unionByName(self._marks.latest())
        daily_df = self._marks.write(
            event_times_df.groupBy("batch_date").agg(F.max("latest").alias("latest")),
            batch,
        )
        prior_window = Window.orderBy("batch_date").rowsBetween(
            Window.unboundedPreceding, -1
        )
        # Small enough to broadcast: one row per calendar day.
        high_water_df = broadcast(
            daily_df.select(
                "batch_date", F.max("latest").over(prior_window).alias("high_mark")
            )
        )

        lag_micros = unix_micros("high_mark") - unix_micros("sent_at")
        messages_df = incoming_df.join(high_water_df, "batch_date").withColumn(
            "behind", lag_micros
        )
        is_late = coalesce(col("behind") > self._allowed_micros, lit(False))
        late_df = messages_df.filter(is_late).withColumn(
            "seconds_behind", expr("behind div 1000000")
        )
        self.write_together(
            batch, (self.late, late_df), (self.on_time, messages_df.filter(~is_late))
        )

    def read(self) -> DataFrame:
        """Return the full late messages, with their lag behind the high-water mark in seconds."""
        return self.late.read()
