"""Ready-to-run queries that build individual bronze, silver and gold tables from a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.model import dimensions, fact
from tillhouse.model.bronze import to_bronze
from tillhouse.model.inputs import read_cleaned_orders, materialize_orders
from tillhouse.model.silver import ORDER_KEY, deduplicate_orders, to_silver
from tillhouse.operators.dedup import keep_last_with_count
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.sources import tables
from tillhouse.storage.lake import Lake
from tillhouse.storage.workspace import materialize

# A fixed ingestion timestamp keeps the bronze table deterministic across runs.
FEED_LOAD_TIME = dt.datetime(2026, 4, 1, tzinfo=dt.UTC)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw feed to bronze unchanged, adding an ingestion timestamp."""
    feed = tables.read_raw(spark, tables.table_path(data_dir, "order_feed"))
    return Lake.scratch(spark).bronze.write(to_bronze(feed, FEED_LOAD_TIME))


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the raw text feed: deduplicate, cast types, fill defaults, and derive revenue and segment."""
    return Lake.scratch(spark).silver.write(
        to_silver(tables.order_feed(spark, data_dir))
    )


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first ingested record of each order, so that resends are ignored."""
    return deduplicate_orders(tables.order_records(spark, data_dir), "first")


def dedup_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders, keeping an arbitrary record for each."""
    return deduplicate_orders(tables.order_records(spark, data_dir), "any")


def dedup_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest version of each order, so that corrections apply, and count its versions."""
    return keep_last_with_count(
        tables.order_records(spark, data_dir), ORDER_KEY, "ingest_seq", "versions"
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, with the segment of each customer's last order."""
    return _write_gold(
        "dim_customer", dimensions.dim_customer(read_cleaned_orders(spark, data_dir))
    )


def dim_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every segment in which each customer has ordered."""
    return dimensions.dim_customer(read_cleaned_orders(spark, data_dir), "distinct")


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's segment, with validity dates."""
    return _write_gold(
        "dim_customer_history",
        dimensions.customer_history(read_cleaned_orders(spark, data_dir)),
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with the category and sub-category of each product's last order."""
    return _write_gold(
        "dim_product", dimensions.dim_product(read_cleaned_orders(spark, data_dir))
    )


def dim_product_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every category and sub-category under which each product was sold."""
    return dimensions.dim_product(read_cleaned_orders(spark, data_dir), "distinct")


def dim_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each product's category, with validity dates."""
    return _write_gold(
        "dim_product_history",
        dimensions.product_history(read_cleaned_orders(spark, data_dir)),
    )


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension with consecutive ids, in alphabetical and in first-seen order."""
    orders = read_cleaned_orders(spark, data_dir)
    regions = dimensions.assign_region_ids(
        orders, region_id="alphabetical", first_seen_id="first_seen"
    )
    return _write_gold("dim_region", regions)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the dates on which orders were placed."""
    return _write_gold(
        "dim_date",
        dimensions.dim_date(read_cleaned_orders(spark, data_dir), padded=True),
    )


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: one row per order, with natural keys, cleaned measures and revenue."""
    return _write_gold(
        "fact_sales", fact.fact_sales(read_cleaned_orders(spark, data_dir))
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the fact table and its dimensions into one wide table without duplicating rows."""
    fact_columns = [
        "order_id",
        "customer_id",
        "product_id",
        "region",
        "order_date",
        "sales",
    ]
    orders = materialize_orders(
        spark, data_dir, *fact_columns, "ingest_seq", *dimensions.PRODUCT_ATTRIBUTES
    )
    builders = {
        "customer_id": dimensions.dim_customer,
        "product_id": dimensions.dim_product,
        "region": dimensions.dim_region,
        "order_date": dimensions.dim_date,
    }
    dimension_tables = run_in_parallel(
        spark, lambda build: materialize(build(orders)), builders.values()
    )
    return fact.star_join(
        orders.select(*fact_columns), dict(zip(builders, dimension_tables))
    ).drop("month", "day")


def fact_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate customer, product and region surrogate keys, and write the fact with these replacing natural keys."""
    key_names = {
        "customer_id": "customer_key",
        "product_id": "product_key",
        "region": "region_id",
    }
    orders = materialize_orders(spark, data_dir, "order_id", *key_names, "sales")
    lake = Lake.scratch(spark)

    def write_key_table(column: str) -> DataFrame:
        return lake.table("gold", f"{key_names[column]}s").write(
            dimensions.build_surrogate_key_table(orders, column, key_names[column])
        )

    keyed_fact = fact.with_surrogate_keys(
        orders, dict(zip(key_names, run_in_parallel(spark, write_key_table, key_names)))
    )
    return lake.table("gold", "fact_sales_keyed").write(
        keyed_fact.select(
            "order_id",
            "customer_key",
            "product_key",
            col("region_id").cast("int"),
            "sales",
        )
    )


def fact_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all orders sorted by date with consecutive row numbers. File name order matches row order."""
    orders = read_cleaned_orders(spark, data_dir).select(
        "order_id", "order_date", "region", "sales"
    )
    return (
        Lake.scratch(spark)
        .table("exports", "sales_ledger")
        .write(fact.build_sorted_fact(orders))
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the fact table in key order."""
    return fact.preview_fact(tables.order_records(spark, data_dir))


def _write_gold(table_name: str, df: DataFrame) -> DataFrame:
    return Lake.scratch(df.sparkSession).table("gold", table_name).write(df)
