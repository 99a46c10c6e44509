"""Read cleaned orders from a data directory, the input to most ready-to-run queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.silver import clean_orders, deduplicate_orders, to_silver
from tillhouse.sources import tables
from tillhouse.storage.workspace import materialize


def read_cleaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order history as lazily evaluated silver rows."""
    return to_silver(tables.order_records(spark, data_dir))


def materialize_orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the given silver columns to avoid repeating deduplication on each use."""
    return materialize(read_cleaned_orders(spark, data_dir).select(*columns))


def read_updated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the latest update message for each order."""
    return clean_orders(
        deduplicate_orders(tables.order_updates(spark, data_dir), "last", "update_seq")
    )
