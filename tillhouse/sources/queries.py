"""Ready-to-run ingestion queries for the CSV archives in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.sources import csv_records, tables
from tillhouse.storage.lake import Lake
from tillhouse.storage.workspace import materialize


def scan_csv_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV order files with all fields as strings, so invalid values are preserved until silver."""
    return csv_records.text_records(tables.order_csv_lines(spark, data_dir))


def scan_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV order files with the typed schema and quarantine invalid lines."""
    lake = Lake.scratch(spark)
    parsed = lake.bronze.write(
        csv_records.typed_records(tables.order_csv_lines(spark, data_dir))
    )
    rejects = parsed.filter(col("status") != csv_records.OK)
    lake.table("quarantine", "unfit_lines").write(
        rejects.select("file_name", "line_no", "status", "raw_line")
    )
    return parsed.drop("raw_line")


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each branch file's column types from all its values to detect schema drift."""
    return csv_records.infer_column_types(tables.branch_csv_lines(spark, data_dir))


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the branch files without a schema, casting each value to its column's inferred type."""
    return csv_records.parse_inferred_values(tables.branch_csv_lines(spark, data_dir))


def branch_feed_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate branch files with different headers into one bronze table and quarantine invalid lines."""
    lake = Lake.scratch(spark)
    parsed = materialize(
        csv_records.records_by_header(tables.branch_csv_lines(spark, data_dir))
    )
    lake.table("quarantine", "unfit_lines").write(
        parsed.filter("NOT fits").select("file_name", "line_no", "raw_line")
    )
    return lake.bronze.write(parsed.filter("fits").drop("fits", "raw_line"))
