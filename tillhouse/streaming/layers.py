"""Streaming jobs that maintain the bronze, silver and enriched order tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit, min_by, struct
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from tillhouse.model.dimensions import PRODUCT_ATTRIBUTES
from tillhouse.model.silver import ORDER_KEY, clean_orders
from tillhouse.operators.joins import lookup, prefilter_by_key_ranges, semi_join
from tillhouse.schemas import ORDER_FIELDS, SILVER_COLUMNS, order_schema, build_schema
from tillhouse.sources.csv_files import with_line_numbers
from tillhouse.sources.csv_records import parse_records
from tillhouse.storage.batches import AppendTable, BucketedKeyedTable
from tillhouse.streaming.job import MessageJob, StreamJob


class BronzeIngest(StreamJob):
    """Ingests each landing CSV line exactly once, appending parsed records to bronze and the rest to ``malformed``.

    Expects a stream from ``csv_files.watch_lines``. Fields are mapped using each file's header,
    or by position if ``by_position`` is set.
    """

    def __init__(
        self, spark: SparkSession, root: str, by_position: bool = False
    ) -> None:
        super().__init__(spark, root)
        self._by_position = by_position
        string_fields = dict.fromkeys(["file_name", *ORDER_FIELDS], StringType())
        malformed_schema = build_schema(
            file_name=StringType(), line_no=LongType(), line=StringType()
        )
        self.bronze = AppendTable(
            self.log,
            "retail_sales",
            build_schema(**string_fields, ingestion_ts=TimestampType()),
        )
        self.malformed = AppendTable(self.log, "malformed_lines", malformed_schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df, malformed_df = parse_records(
            with_line_numbers(batch_df), self._by_position
        )
        bronze_df = parsed_df.withColumn("ingestion_ts", current_timestamp())
        self.write_together(
            batch_id, (self.bronze, bronze_df), (self.malformed, malformed_df)
        )

    def read(self) -> DataFrame:
        return self.bronze.read()


class SilverDedup(StreamJob):
    """Deduplicates and cleans orders, keeping each order's earliest message even if it arrives late.

    ``dropDuplicates`` would keep the first to arrive instead. The earliest message seen so far is held in
    Spark's state store, so batch cost is independent of the silver table's size. State never expires.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = _with_update_seq(order_schema(*SILVER_COLUMNS))
        self.silver = BucketedKeyedTable(self.log, "cleaned_sales", schema, ORDER_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        earliest = min_by(struct("update_seq", *ORDER_FIELDS), "update_seq").alias(
            "earliest"
        )
        return clean_orders(
            stream.groupBy(*ORDER_KEY).agg(earliest).select("earliest.*")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.silver.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.silver.read()


class EnrichedOrders(MessageJob):
    """Appends each message exactly once, enriched with dimension attributes and a ``known_order`` flag.

    The flag is true if the order exists in the fact table. Null join keys never match, because a
    null id can represent many unrelated entities.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dim_customer: DataFrame,
        dim_product: DataFrame,
        fact: DataFrame,
    ) -> None:
        super().__init__(spark, root)
        known_orders = fact.select("order_id", lit(True).alias("known_order"))
        self._sources = {
            "customer_id": dim_customer,
            "product_id": dim_product,
            "order_id": known_orders,
        }
        schema = order_schema(
            "order_id",
            "customer_id",
            "product_id",
            "customer_segment",
            *PRODUCT_ATTRIBUTES,
            known_order=BooleanType()
        )
        self.enriched = AppendTable(
            self.log, "enriched_orders", _with_update_seq(schema)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return super().prepare(stream.select("update_seq", *self._sources))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        messages = self.stage(batch_df)
        non_null_by_key = {key: messages.dropna(subset=key) for key in self._sources}
        lookups = {
            key: semi_join(
                prefilter_by_key_ranges(table, non_null_by_key[key], key),
                non_null_by_key[key],
                [key],
            )
            for key, table in self._sources.items()
        }
        self.enriched.write(
            lookup(messages, lookups, spread_by="update_seq").fillna(
                {"known_order": False}
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.enriched.read()


def _with_update_seq(schema: StructType) -> StructType:
    return StructType([*build_schema(update_seq=LongType()), *schema])
