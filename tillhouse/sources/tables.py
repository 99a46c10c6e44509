"""Readers that load raw Parquet tables and conform them to their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import with_running_totals
from tillhouse.storage.workspace import checkpoint, materialize


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw orders table and validate required fields. Strings are preserved and numeric types are widened.

    If ``ingest_seq`` is missing, arrival order is derived from the file path and row index.
    """
    df = spark.read.parquet(path)
    # Reading with an explicit schema alone would silently fill missing fields with nulls.
    require_fields(df.schema, schemas.TEXT_ORDER_SCHEMA)
    string_fields = {
        field.name: field
        for field in schemas.TEXT_ORDER_SCHEMA
        if (field.name, "string") in df.dtypes
    }
    target_schema = StructType(
        [string_fields.get(field.name, field) for field in schemas.TYPED_ORDER_SCHEMA]
    )
    numbered = df if "ingest_seq" in df.columns else _with_ingest_seq(df)
    return numbered.to(
        StructType([schemas.ORDER_FEED_SCHEMA["ingest_seq"], *target_schema])
    )


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of update messages after validating required fields."""
    require_fields(spark.read.parquet(path).schema, schemas.ORDER_UPDATES_SCHEMA)
    return spark.read.schema(schemas.ORDER_UPDATES_SCHEMA).parquet(path)


def require_fields(actual: StructType, expected: StructType) -> None:
    """Raise a ``ValueError`` listing the missing fields if any expected field is absent."""
    missing = [name for name in expected.names if name not in actual.names]
    if missing:
        raise ValueError(f"the input lacks the fields {', '.join(missing)}")


def order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed but uncleaned order history; ``ingest_seq`` is the arrival order."""
    return _read(spark, data_dir, "order_records", schemas.ORDER_RECORDS_SCHEMA)


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an order history with all order fields as strings; ``ingest_seq`` is the arrival order."""
    return _read(spark, data_dir, "order_feed", schemas.ORDER_FEED_SCHEMA)


def order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read daily batches of new, resent and corrected orders; ``update_seq`` identifies a message."""
    return _read(spark, data_dir, "order_updates", schemas.ORDER_UPDATES_SCHEMA)


def order_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived CSV order files, one row per line, with the ten fields in their standard order."""
    return _read(spark, data_dir, "order_csv_lines", schemas.FILE_LINES_SCHEMA)


def branch_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived branch CSV files, one row per line. Each file has its own header."""
    return _read(spark, data_dir, "branch_csv_lines", schemas.FILE_LINES_SCHEMA)


def _with_ingest_seq(df: DataFrame) -> DataFrame:
    with_metadata = df.selectExpr(
        "*", "_metadata.file_path AS _path", "_metadata.row_index AS _index"
    )
    file_row_counts = checkpoint(
        with_metadata.groupBy("_path").agg(count("*").alias("_size"))
    )
    end_offsets = materialize(
        with_running_totals(file_row_counts, ["_path"], _end=col("_size"))
    )
    with_offsets = lookup(with_metadata, {"_path": end_offsets}, spread_by="_index")
    return with_offsets.withColumn("ingest_seq", expr("_end - _size + _index + 1"))


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
