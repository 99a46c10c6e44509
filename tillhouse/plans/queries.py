"""End-to-end jobs. Each reads a data directory and writes to a new lake in the shared directory."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tillhouse.analytics.kpis import channel_kpis
from tillhouse.functions.parsing import blank_to_null
from tillhouse.model.inputs import materialize_orders
from tillhouse.model.silver import to_silver
from tillhouse.operators.literals import literal_rows
from tillhouse.plans import publishing
from tillhouse.plans.channels import build_multichannel_lake, monthly_orders
from tillhouse.plans.csv_build import (
    DIMENSION_KEYS,
    read_csv_orders,
    aggregate_star_sales,
)
from tillhouse.plans.erasure import erase_inactive_customers
from tillhouse.plans.star_build import (
    FACT_AND_KPIS,
    BuildResult,
    StarBuild,
    star_tables,
    table_totals,
)
from tillhouse.quality.gates import Gates
from tillhouse.schemas import ORDER_FIELDS, SILVER_COLUMNS
from tillhouse.sources import tables
from tillhouse.sources.csv_files import write_landing_files
from tillhouse.storage import files
from tillhouse.storage.lake import BRONZE_TABLE, SILVER_TABLE, Lake
from tillhouse.storage.workspace import checkpoint, make_unique_path

DATABASE = "tillhouse"
CSV_DATABASE = "tillhouse_csv"
# The day after the order history ends.
ERASURE_DATE = dt.date(2026, 4, 1)
_KPI_SCHEMA = (
    "region string, total_sales double, avg_profit double, unique_customers bigint"
)


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze, silver and the quality-gated star schema from the raw feed, and list the tables written."""
    return (
        StarBuild(tables.order_feed(spark, data_dir), Lake.scratch(spark))
        .run()
        .inventory()
    )


def fact_kpi_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze, silver, fact and KPI tables without dimensions, and return the stored KPIs."""
    result = StarBuild(
        tables.order_feed(spark, data_dir), Lake.scratch(spark), FACT_AND_KPIS
    ).run()
    return (
        result.gold["kpi_dashboard"]
        if result.passed
        else literal_rows(spark, [], _KPI_SCHEMA)
    )


def csv_to_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived CSV files into a CSV lake, and aggregate sales from the stored star schema."""
    lake = Lake.scratch(spark, "csv")
    gold_tables = {
        name: star_tables()[name] for name in [*DIMENSION_KEYS, "fact_sales"]
    }
    result = StarBuild(
        _ingest_csv_orders(lake, data_dir),
        lake,
        gold_tables,
        Gates(regional_sales_only=False),
    ).run()
    if result.passed:
        return aggregate_star_sales(result.gold)
    attribute_schema = (
        "region_id int, customer_segment string, category string, region string"
    )
    return literal_rows(
        spark, [], f"{attribute_schema}, orders bigint, total_sales double"
    )


def star_build_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a build partway through gold, resume it, and return the KPIs and fact row count per region."""
    raw_df = tables.order_records(spark, data_dir)
    lake = Lake.scratch(spark)
    interrupted_build = StarBuild(raw_df, lake)
    interrupted_build.stage_gold(["dim_customer", "dim_region", "fact_sales"])

    result = StarBuild(raw_df, lake, load_id=interrupted_build.load_id).run()
    if not result.passed:
        return literal_rows(spark, [], f"{_KPI_SCHEMA}, fact_rows bigint")
    fact_counts = (
        result.gold["fact_sales"].groupBy("region").agg(count("*").alias("fact_rows"))
    )
    return result.gold["kpi_dashboard"].join(fact_counts, "region")


def gated_gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the history and then the latest daily batch as full loads, reporting gate results and live totals after each."""
    updates = tables.order_updates(spark, data_dir)
    latest_batch = updates.filter(
        col("batch_date") == lit(updates.agg(F.max("batch_date")).first()[0])
    )
    loads = [
        tables.order_records(spark, data_dir),
        latest_batch.selectExpr("update_seq AS ingest_seq", *ORDER_FIELDS),
    ]

    lake, load_results = Lake.scratch(spark), []
    for load_no, raw_df in enumerate(loads, start=1):
        result = StarBuild(raw_df, lake, FACT_AND_KPIS).run()
        order_count, total_sales = (gate.observed for gate in result.gates)
        load_results.append(
            (load_no, int(order_count), total_sales, result.passed, *_live_totals(lake))
        )
    schema = "load_no int, orders bigint, total_sales double, passed boolean, live_orders bigint, live_sales double"
    return literal_rows(spark, load_results, schema)


def publish_managed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bronze, silver, fact and KPI tables to the session catalog, and return each table's totals."""
    location = publishing.new_database_location(spark, DATABASE)
    published_tables = publishing.publish_tables(
        tables.order_records(spark, data_dir), DATABASE, location
    )
    # Checkpoint the result because the next publish overwrites the tables.
    return checkpoint(
        reduce(
            DataFrame.unionByName,
            [table_totals(name, df) for name, df in published_tables.items()],
        )
    )


def gold_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the small gold tables as single, sorted CSV files, and read the KPI file back."""
    orders = materialize_orders(
        spark,
        data_dir,
        "ingest_seq",
        "customer_id",
        "region",
        "order_date",
        "sales",
        "profit",
    )
    # CSV can't distinguish empty strings from null, so treat them as the same region.
    orders = orders.withColumn("region", blank_to_null(col("region")))
    gold = {name: star_tables()[name](orders) for name in publishing.SMALL_TABLES}
    return publishing.export_small_tables(
        spark, gold, make_unique_path(spark, "exports")
    )["kpi_dashboard"]


def silver_csv_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw amounts to CSV, including duplicates, then overwrite with the cleaned orders and read them back."""
    raw_df = tables.order_records(spark, data_dir)
    export_table = Lake.scratch(spark, "csv").silver
    export_table.write(raw_df.select("order_id", "sales"))
    return export_table.write(to_silver(raw_df).select(*SILVER_COLUMNS))


def all_channel_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four order histories into one star schema, and return per-channel and overall KPIs."""
    channels = {
        reader.__name__: reader(spark, data_dir)
        for reader in (tables.order_records, tables.order_feed)
    }
    archives = {
        reader.__name__: reader(spark, data_dir)
        for reader in (tables.order_csv_lines, tables.branch_csv_lines)
    }
    result = build_multichannel_lake(Lake.scratch(spark), channels, archives)
    return (
        result.gold["kpi_dashboard"]
        if result.passed
        else channel_kpis(result.silver.limit(0))
    )


def csv_lake_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, publish and export a CSV lake, then join the exported KPIs to regional totals of the published fact table."""
    lake = Lake.scratch(spark, "csv")
    gold_tables = {
        name: star_tables()[name] for name in [*publishing.SMALL_TABLES, "fact_sales"]
    }
    if (
        not StarBuild(_ingest_csv_orders(lake, data_dir), lake, gold_tables)
        .run()
        .passed
    ):
        kpi_schema = _KPI_SCHEMA.replace("region string", "region string, position int")
        return literal_rows(
            spark,
            [],
            f"{kpi_schema}, orders bigint, total_revenue decimal(38,2), last_order_date date",
        )
    fact_df = publishing.publish_lake(
        lake, CSV_DATABASE, publishing.new_database_location(spark, CSV_DATABASE)
    )["fact_sales"]
    exported_kpis = publishing.export_lake(lake, make_unique_path(spark, "exports"))[
        "kpi_dashboard"
    ]
    region_totals = fact_df.groupBy("region").agg(
        count("*").alias("orders"),
        zeroifnull(F.sum(col("revenue").cast("decimal(28,2)")))
        .cast("decimal(38,2)")
        .alias("total_revenue"),
        F.max("order_date").alias("last_order_date"),
    )
    # Checkpoint the result because the next publish overwrites the tables.
    return checkpoint(exported_kpis.join(region_totals, "region"))


def inactive_customer_erasure(
    spark: SparkSession, data_dir: str, as_of: dt.date = ERASURE_DATE
) -> DataFrame:
    """Build a lake, erase customers inactive for over a year, and return each table's row count before and after."""
    lake = Lake.scratch(spark)
    result = StarBuild(tables.order_records(spark, data_dir), lake, gates=None).run()
    before_df = checkpoint(
        result.inventory().selectExpr("table_name", "row_count AS rows_before")
    )
    erase_inactive_customers(lake, as_of)
    stored_tables = lake.read_tables(star_tables())
    after_df = BuildResult(
        stored_tables.pop(BRONZE_TABLE),
        stored_tables.pop(SILVER_TABLE),
        [],
        stored_tables,
    ).inventory()
    after_df = after_df.selectExpr(
        "table_name", "row_count AS rows_after", "total_sales AS sales_after"
    )
    return before_df.join(after_df, "table_name")


def cross_channel_erasure(
    spark: SparkSession, data_dir: str, as_of: dt.date = ERASURE_DATE
) -> DataFrame:
    """Erase customers inactive in both channels of a shared lake, preserving its original build options."""
    lake = Lake.scratch(spark)
    gold_tables = star_tables(region_order="first_seen", padded_dates=True)
    channels = {
        reader.__name__: reader(spark, data_dir)
        for reader in (tables.order_records, tables.order_feed)
    }
    build_multichannel_lake(lake, channels, {}, gold_tables, gates=None)
    erase_inactive_customers(lake, as_of)
    return monthly_orders(lake.read_tables(gold_tables))


def _ingest_csv_orders(lake: Lake, data_dir: str) -> DataFrame:
    """Write the archived CSV files to the lake's landing zone, and read them as raw orders."""
    landing_dir = lake.path("landing", "orders")
    files.make_folder(lake.spark, landing_dir)
    write_landing_files(tables.order_csv_lines(lake.spark, data_dir), landing_dir)
    return read_csv_orders(landing_dir, lake, by_position=True, line_end="\n")


def _live_totals(lake: Lake) -> tuple[int | None, float | None]:
    """Return the fact table's row count and the KPI table's total sales for the live release."""
    live_release = lake.gold.live()
    if live_release is None:
        return None, None
    fact_totals, kpi_totals = reduce(
        DataFrame.union,
        [table_totals(name, live_release.read(name)) for name in FACT_AND_KPIS],
    ).collect()
    return fact_totals.row_count, kpi_totals.total_sales
