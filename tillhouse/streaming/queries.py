"""Entry points that replay a data directory's archives through each streaming job, with a restart midway."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.dimensions import PRODUCT_ATTRIBUTES, dim_customer, dim_product
from tillhouse.model.inputs import materialize_orders
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.sources import tables
from tillhouse.storage.workspace import materialize, make_unique_path
from tillhouse.streaming.aggregates import HourlySales, LiveCustomers, LiveKpis
from tillhouse.streaming.deliveries import DeliveryValidator, LateMessageRouter
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.layers import BronzeIngest, EnrichedOrders, SilverDedup
from tillhouse.streaming.replay import replay_files, replay_messages


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV order files into bronze as they land, processing each line exactly once."""
    job = BronzeIngest(spark, make_unique_path(spark, "stream"), by_position=True)
    return replay_files(
        job, tables.order_csv_lines(spark, data_dir), make_unique_path(spark, "landing")
    )


def stream_silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate order messages continuously into silver."""
    return _replay_updates(
        SilverDedup(spark, make_unique_path(spark, "stream")), data_dir
    )


def stream_kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the regional KPI table up to date as orders are resent and corrected."""
    return _replay_updates(LiveKpis(spark, make_unique_path(spark, "stream")), data_dir)


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and sales by region and hour sent, handling duplicate and late messages."""
    return _replay_updates(
        HourlySales(spark, make_unique_path(spark, "stream")), data_dir
    )


def stream_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's current segment and running totals from the order stream."""
    return _replay_updates(
        LiveCustomers(spark, make_unique_path(spark, "stream")), data_dir
    )


def stream_enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming message with customer and product dimensions built from historical orders."""
    keys = ["ingest_seq", "order_id", "customer_id", "product_id"]
    orders = materialize_orders(spark, data_dir, *keys, "sales", *PRODUCT_ATTRIBUTES)
    customers, products = run_in_parallel(
        spark, lambda build: materialize(build(orders)), [dim_customer, dim_product]
    )
    return _replay_updates(
        EnrichedOrders(
            spark, make_unique_path(spark, "stream"), customers, products, orders
        ),
        data_dir,
    )


def stream_batch_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run acceptance checks on each daily delivery and quarantine deliveries that fail."""
    return _replay_updates(
        DeliveryValidator(spark, make_unique_path(spark, "stream")), data_dir
    )


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages that lag the stream by more than a day to a table for backfilling."""
    late_messages = _replay_updates(
        LateMessageRouter(spark, make_unique_path(spark, "stream")), data_dir
    )
    return late_messages.select(
        "update_seq", "batch_date", "order_id", "sent_at", "seconds_behind"
    )


def _replay_updates(job: StreamJob, data_dir: str) -> DataFrame:
    return replay_messages(
        job,
        tables.order_updates(job.spark, data_dir),
        make_unique_path(job.spark, "landing"),
    )
