"""Ready-to-run jobs that load a data directory's order history and then apply its update messages."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.incremental import restatements
from tillhouse.incremental.monthly_fact import MonthlyFact
from tillhouse.incremental.orders import AppendOnlySilver, CorrectedFact
from tillhouse.incremental.products import ProductDimension
from tillhouse.model.inputs import read_cleaned_orders, read_updated_orders
from tillhouse.operators.literals import literal_rows
from tillhouse.operators.task_size import bounded_tasks
from tillhouse.sources.tables import order_records, order_updates
from tillhouse.storage.tables import is_in_dates
from tillhouse.storage.workspace import materialize, make_unique_path

WITHDRAWN_DAY = dt.date(2026, 4, 10)


def silver_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new orders from the daily batches to the silver table, leaving existing orders unchanged."""
    silver = AppendOnlySilver(spark, make_unique_path(spark, "silver"))
    silver.load(order_records(spark, data_dir))
    silver.update(order_updates(spark, data_dir))
    return silver.read()


def fact_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected orders into the fact table, keeping the latest message per order."""
    fact = CorrectedFact(spark, make_unique_path(spark, "fact"))
    fact.load(order_records(spark, data_dir))
    fact.update(order_updates(spark, data_dir))
    return fact.read()


def fact_month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the fact table by month, overwrite partitions affected by updates, and return monthly totals."""
    fact = MonthlyFact(spark, make_unique_path(spark, "monthly-fact"))
    fact.load(order_records(spark, data_dir))
    affected_months = fact.update(order_updates(spark, data_dir))
    return fact.monthly_totals().withColumn(
        "touched", is_in_dates("month", affected_months)
    )


def dim_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge updates into the product dimension, assigning the next surrogate keys to new products."""
    products = ProductDimension(spark, make_unique_path(spark, "products"))
    products.load(order_records(spark, data_dir))
    products.update(order_updates(spark, data_dir))
    return products.read()


def fact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that the updates insert or modify, to explain restated figures."""
    return restatements.change_log(
        read_cleaned_orders(spark, data_dir), read_updated_orders(spark, data_dir)
    )


def point_in_time_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming sales by product category as of the order date and by current category."""
    return restatements.sales_by_as_of_and_current_category(
        read_cleaned_orders(spark, data_dir), read_updated_orders(spark, data_dir)
    )
