"""Ingest a folder of CSV files for the star schema build, and report on the stored tables."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillhouse.functions.money import total
from tillhouse.model.fact import star_join
from tillhouse.operators.ordering import with_row_number
from tillhouse.schemas import ORDER_FIELDS
from tillhouse.sources.csv_files import read_lines, read_records
from tillhouse.sources.csv_records import parse_records, cast_numeric_fields
from tillhouse.storage.lake import Lake
from tillhouse.storage.workspace import materialize

DIMENSION_KEYS = {
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_region": "region",
}


def read_csv_orders(
    folder: str,
    lake: Lake,
    by_position: bool = False,
    line_end: str | None = None,
    multiline: bool = False,
    bare_quotes: bool = False,
) -> DataFrame:
    """Read the folder's records as raw string-typed orders, in file and line order. Malformed lines are quarantined.

    With ``bare_quotes``, a quote inside an unquoted value is treated as a literal. ``multiline`` implies this
    and also allows line breaks in quoted values.
    """
    lines_df = (
        read_records(lake.spark, folder)
        if multiline
        else read_lines(lake.spark, folder, line_end)
    )
    records_df, malformed_df = parse_records(
        lines_df, by_position, bare_quotes or multiline
    )
    lake.table("quarantine", "malformed_lines").write(malformed_df)
    return records_df


def cast_and_number_orders(records_df: DataFrame) -> DataFrame:
    """Cast string records to their declared types and add a consecutive ``position`` in ingest order."""
    typed_df = materialize(
        cast_numeric_fields(records_df).select("ingest_seq", *ORDER_FIELDS)
    )
    return with_row_number(typed_df, ["ingest_seq"]).select("position", *ORDER_FIELDS)


def aggregate_star_sales(gold_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the dimensions and aggregate orders and sales by region, customer segment and product category."""
    joined_df = star_join(
        gold_tables["fact_sales"],
        {key: gold_tables[name] for name, key in DIMENSION_KEYS.items()},
    )
    return joined_df.groupBy("region_id", "customer_segment", "category", "region").agg(
        count("*").alias("orders"), total("sales").alias("total_sales")
    )


def sub_categories_by_layer(
    bronze_df: DataFrame, silver_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Summarize bronze records, silver orders and sales, and product dimension rows per sub-category."""
    tagged_dfs = [
        bronze_df.selectExpr("sub_category", "1 AS records"),
        silver_df.selectExpr("sub_category", "1 AS orders", "sales"),
        products_df.selectExpr("sub_category", "1 AS products"),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
        .groupBy("sub_category")
        .agg(
            count("records").alias("records"),
            count("orders").alias("orders"),
            total("sales").alias("total_sales"),
            count("products").alias("products"),
        )
    )
