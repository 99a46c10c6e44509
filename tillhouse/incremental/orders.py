"""Order tables maintained incrementally from update messages. Order ids are matched with null-safe equality."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import DateType, LongType, StructType

from tillhouse.model.silver import (
    ORDER_KEY,
    clean_orders,
    deduplicate_orders,
    to_silver,
)
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.joins import null_safe_join
from tillhouse.schemas import FACT_COLUMNS, SILVER_COLUMNS, extend_schema, order_schema
from tillhouse.storage.batches import BatchLog, BucketedKeyedTable
from tillhouse.storage.workspace import materialize

KeepPolicy = Literal["first", "last"]


def resolve_upserts(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    keep: KeepPolicy = "last",
    sequence_col: str = "update_seq",
) -> DataFrame:
    """Return incoming orders that are new or supersede their stored version, which is added as ``replaced``.

    Versions are ordered by ``sequence_col``. A stored order with a null sequence comes from the initial
    load and precedes every message.
    """
    versions_df = existing_df.select(
        *ORDER_KEY, struct(*existing_df.columns).alias("replaced")
    )
    new_seq = col(sequence_col)
    old_seq = col(f"replaced.{sequence_col}")
    supersedes = (
        (old_seq.isNull() | (new_seq > old_seq))
        if keep == "last"
        else new_seq < old_seq
    )
    return null_safe_join(incoming_df, versions_df, ORDER_KEY, "left").filter(
        col("replaced").isNull() | supersedes
    )


def filter_new_orders(incoming_df: DataFrame, table: BucketedKeyedTable) -> DataFrame:
    """Return incoming orders whose ids are not in the table. Stored ids are shuffled only if they match."""
    return null_safe_join(
        incoming_df,
        materialize(table.matching(incoming_df).select(*ORDER_KEY)),
        ORDER_KEY,
        "left_anti",
    )


def to_signed_deltas(changes_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Expand each change into delta rows: ``sign`` 1 for the new values, and -1 for any replaced values."""
    fields = changes_df.schema["replaced"].dataType.names
    addition = struct(*fields, lit(1).alias("sign"))
    retraction = col("replaced").withField("sign", lit(-1))
    return changes_df.select(
        *passthrough_cols, inline(array(addition, retraction))
    ).filter("sign IS NOT NULL")


class OrderVersions:
    """The current version of each order, backed by a batch log. Each change records the version it replaced."""

    def __init__(
        self, log: BatchLog, name: str, schema: StructType, keep: KeepPolicy = "last"
    ) -> None:
        version_schema = extend_schema(schema, update_seq=LongType())
        self.columns = version_schema.names
        self.winner = keep
        self._nothing_replaced = lit(None).cast(version_schema)
        self.table = BucketedKeyedTable(
            log, name, extend_schema(version_schema, replaced=version_schema), ORDER_KEY
        )

    def load(self, orders_df: DataFrame, batch_id: int) -> DataFrame:
        """Write the cleaned order history and return it as inserts, with ``replaced`` set to null."""
        history_df = orders_df.withColumns(
            {"update_seq": lit(None).cast("bigint"), "replaced": self._nothing_replaced}
        )
        return self.table.upsert(history_df, batch_id)

    def merge(self, messages_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate, clean and upsert raw messages, and return the resulting changes."""
        incoming_df = clean_orders(
            deduplicate_orders(messages_df, self.winner, "update_seq")
        ).select(*self.columns)
        return self.table.upsert(
            resolve_upserts(incoming_df, self.matching(messages_df), self.winner),
            batch_id,
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the current version of each order whose id appears in ``df``."""
        return self.table.matching(df).drop("replaced")

    def read(self) -> DataFrame:
        """Return the current version of every order."""
        return self.table.read().drop("replaced")


class CorrectedFact:
    """The sales fact table, in which an order's latest message overwrites its entire row."""

    def __init__(
        self, spark: SparkSession, root: str, columns: Sequence[str] = FACT_COLUMNS
    ) -> None:
        self._log = BatchLog(spark, root)
        self._orders = OrderVersions(self._log, "fact_sales", order_schema(*columns))

    def load(self, raw_df: DataFrame) -> None:
        """Run the initial load from raw records. No-op if already loaded."""
        self._log.apply(
            lambda batch_id: self._orders.load(to_silver(raw_df), batch_id), batch=0
        )

    def update(self, messages_df: DataFrame) -> None:
        """Merge raw messages. Duplicate or stale messages are ignored, and an interrupted merge has no effect."""
        self._log.apply(lambda batch_id: self._orders.merge(messages_df, batch_id))

    def read(self) -> DataFrame:
        """Return one row per order, with the ``update_seq`` of its source message, if any."""
        return self._orders.read()


class AppendOnlySilver:
    """An append-only silver table: updates insert new orders and never modify existing ones."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._log = BatchLog(spark, root)
        schema = order_schema(*SILVER_COLUMNS, loaded_batch=DateType())
        self._orders = BucketedKeyedTable(self._log, "cleaned_sales", schema, ORDER_KEY)

    def load(self, raw_df: DataFrame) -> None:
        """Run the initial load from raw records. No-op if already loaded."""
        history_df = to_silver(raw_df).withColumn(
            "loaded_batch", lit(None).cast("date")
        )
        self._log.apply(
            lambda batch_id: self._orders.upsert(history_df, batch_id), batch=0
        )

    def update(self, messages_df: DataFrame) -> None:
        """Append new orders from one or more daily batches, with a single lookup of the stored ids."""
        earliest_df = keep_first(messages_df, ORDER_KEY, "batch_date", "update_seq")
        new_df = clean_orders(
            filter_new_orders(earliest_df, self._orders)
        ).withColumnRenamed("batch_date", "loaded_batch")
        self._log.apply(lambda batch_id: self._orders.upsert(new_df, batch_id))

    def read(self) -> DataFrame:
        """Return one row per order, with the ``loaded_batch`` that added it (null for the initial load)."""
        return self._orders.read()
