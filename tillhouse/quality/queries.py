"""Ready-to-run data quality checks and audits for the raw orders in a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.kpis import kpi_dashboard
from tillhouse.model.dimensions import PRODUCT_ATTRIBUTES
from tillhouse.model.inputs import (
    read_cleaned_orders,
    materialize_orders,
    read_updated_orders,
)
from tillhouse.model.silver import deduplicate_orders, parse_values, to_silver
from tillhouse.quality import duplicates, outliers, totals, values
from tillhouse.quality.gates import Gates
from tillhouse.sources import tables
from tillhouse.storage.lake import Lake
from tillhouse.storage.workspace import materialize


def quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw feed, run both quality gates and report their results."""
    return Gates().report(to_silver(tables.order_feed(spark, data_dir)))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, invalid and distinct values in each column of the raw feed before cleaning."""
    return values.profile_columns(tables.order_feed(spark, data_dir))


def cleaning_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every value that silver replaces with a default or null, so it can be fixed upstream."""
    audit_df = values.replaced_values(tables.order_feed(spark, data_dir))
    return Lake.scratch(spark).table("audit", "replaced_values").write(audit_df)


def label_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants of regions and categories to a canonical label, so they aggregate together."""
    return values.build_label_mapping(
        deduplicate_orders(tables.order_records(spark, data_dir))
    )


def standardized_kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional KPIs with each region's spelling variants merged into one row."""
    orders = materialize_orders(
        spark, data_dir, "order_id", "customer_id", "region", "sales", "profit"
    )
    return kpi_dashboard(
        values.standardize_labels(
            orders, values.build_label_mapping(orders, ["region"]), ["region"]
        )
    )


def duplicate_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicated order IDs and the fields that differ between their rows."""
    return duplicates.find_duplicate_orders(tables.order_records(spark, data_dir))


def resubmitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates resubmitted under a new ID, which deduplication by order ID misses."""
    return duplicates.find_resubmitted_orders(tables.order_records(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and the KPI table, and reconcile their row counts and sales against the raw data."""
    lake = Lake.scratch(spark)
    bronze = tables.order_records(spark, data_dir)
    silver = lake.silver.write(to_silver(bronze))
    return totals.reconcile_layers(
        bronze, silver, lake.table("gold", "kpi_dashboard").write(kpi_dashboard(silver))
    )


def dimension_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much totals would be inflated by joining dimensions with non-unique join keys."""
    columns = [
        "customer_id",
        "customer_segment",
        "product_id",
        *PRODUCT_ATTRIBUTES,
        "sales",
    ]
    orders = materialize_orders(spark, data_dir, *columns)
    return totals.measure_join_fanout(
        orders, "dim_customer", "customer_id", ["customer_segment"]
    ).unionByName(
        totals.measure_join_fanout(
            orders, "dim_product", "product_id", PRODUCT_ATTRIBUTES
        )
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List updated orders that have no match in the historical dimensions, with each orphaned foreign key."""
    key_cols = ["customer_id", "product_id", "region", "order_date"]
    history_df = materialize_orders(spark, data_dir, *key_cols)
    updated_df = materialize(
        read_updated_orders(spark, data_dir).select("order_id", *key_cols, "sales")
    )
    return reduce(
        DataFrame.union,
        [
            totals.find_orphan_keys(updated_df, history_df.select(key).distinct(), key)
            for key in key_cols
        ],
    )


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List days when a region had no orders, or a volume far from its baseline for that weekday."""
    return outliers.detect_volume_anomalies(read_cleaned_orders(spark, data_dir))


def margin_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose margin is an outlier within their category."""
    return outliers.find_margin_outliers(
        parse_values(deduplicate_orders(tables.order_records(spark, data_dir)))
    )
