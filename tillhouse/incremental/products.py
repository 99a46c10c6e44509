"""A product dimension with stable surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, zeroifnull
from pyspark.sql.types import BooleanType, LongType

from tillhouse.incremental.orders import filter_new_orders
from tillhouse.model.dimensions import PRODUCT_ATTRIBUTES, dim_product
from tillhouse.model.silver import ORDER_KEY, deduplicate_orders
from tillhouse.operators.ordering import with_row_number
from tillhouse.schemas import order_schema
from tillhouse.storage.batches import BatchLog, BucketedKeyedTable, KeyedTable
from tillhouse.storage.workspace import checkpoint

_ORDER_COLUMNS = ("order_id", "product_id", *PRODUCT_ATTRIBUTES)


class ProductDimension:
    """Products with the attributes of their latest order (SCD Type 1). Redelivered orders are ignored."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._log = BatchLog(spark, root)
        orders_schema = order_schema(*_ORDER_COLUMNS, ingest_seq=LongType())
        self._orders = BucketedKeyedTable(self._log, "orders", orders_schema, ORDER_KEY)
        products_schema = order_schema(
            *_ORDER_COLUMNS[1:], product_key=LongType(), is_new=BooleanType()
        )
        self._products = KeyedTable(
            self._log, "dim_product", products_schema, ["product_id"]
        )

    def load(self, raw_df: DataFrame) -> None:
        """Load products from the raw order history, assigning keys in product id order. No-op if already loaded."""

        def write_tables(batch_id: int) -> None:
            orders_df = self._orders.upsert(
                deduplicate_orders(raw_df), batch_id
            ).filter("product_id IS NOT NULL")
            products_df = with_row_number(
                checkpoint(dim_product(orders_df)), ["product_id"], "product_key"
            )
            self._products.upsert(
                products_df.withColumn("is_new", lit(False)), batch_id
            )

        self._log.apply(write_tables, batch=0)

    def update(self, messages_df: DataFrame) -> None:
        """Apply a batch of messages. New products get the next surrogate keys, in order of first sale."""

        def write_tables(batch_id: int) -> None:
            earliest_df = deduplicate_orders(
                messages_df, "first", "update_seq"
            ).withColumnRenamed("update_seq", "ingest_seq")
            orders_df = self._orders.upsert(
                filter_new_orders(earliest_df, self._orders), batch_id
            )
            self._products.upsert(
                self._keyed(orders_df.filter("product_id IS NOT NULL")), batch_id
            )

        self._log.apply(write_tables)

    def read(self) -> DataFrame:
        """Return one row per product; ``is_new`` marks those added after the initial load."""
        return self._products.read().select(
            "product_id", "product_key", *PRODUCT_ATTRIBUTES, "is_new"
        )

    def _keyed(self, orders_df: DataFrame) -> DataFrame:
        attributes_df = orders_df.groupBy("product_id").agg(
            F.min("ingest_seq").alias("first_seq"),
            max_by(struct(*PRODUCT_ATTRIBUTES), "ingest_seq").alias("last"),
        )
        keys_df = self._products.matching(orders_df).drop(*PRODUCT_ATTRIBUTES)
        products_df = checkpoint(
            attributes_df.select("product_id", "first_seq", "last.*").join(
                keys_df, "product_id", "left"
            )
        )

        max_key = self._products.read().agg(zeroifnull(F.max("product_key"))).scalar()
        new_df = with_row_number(
            products_df.filter("product_key IS NULL"), ["first_seq"]
        ).withColumns({"product_key": max_key + col("position"), "is_new": lit(True)})
        return products_df.filter("product_key IS NOT NULL").unionByName(
            new_df.drop("position")
        )
