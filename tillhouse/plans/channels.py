"""A single star schema for multiple sales channels, which share customers and products but never orders."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, struct

from tillhouse.analytics.kpis import channel_kpis
from tillhouse.model.fact import channel_fact, star_join
from tillhouse.model.silver import blanks_to_null
from tillhouse.operators.joins import null_safe_join
from tillhouse.plans.star_build import (
    BuildResult,
    GoldTableBuilders,
    StarBuild,
    star_tables,
)
from tillhouse.quality.gates import Gates
from tillhouse.schemas import ORDER_FIELDS
from tillhouse.sources.csv_records import records_by_header
from tillhouse.storage.lake import BRONZE_TABLE, Lake
from tillhouse.storage.workspace import materialize

CHANNEL_ORDER_KEY = ("channel", "order_id")


def build_multichannel_lake(
    lake: Lake,
    tables: Mapping[str, DataFrame],
    archives: Mapping[str, DataFrame],
    gold_builders: GoldTableBuilders | None = None,
    gates: Gates | None = Gates(),
) -> BuildResult:
    """Build a Parquet lake from raw order tables and archived CSV lines, both keyed by channel name.

    Fields are mapped by each file's header, and malformed lines are quarantined with their
    channel. Channels are ingested in the given order, and the last takes precedence when customer or product
    attributes conflict. ``gold_builders`` defines the dimensions and defaults to ``star_tables()``.
    """
    channels = [*tables, *archives]
    feeds = [
        _to_order_feed(df, lit(name), channels, lit(""), col("ingest_seq"))
        for name, df in tables.items()
    ]
    if archives:
        parsed = [
            records_by_header(lines_df).withColumn("channel", lit(name))
            for name, lines_df in archives.items()
        ]
        parsed = materialize(reduce(DataFrame.unionByName, parsed))
        malformed_df = parsed.filter("NOT fits").select(
            "channel", "file_name", "line_no", col("raw_line").alias("line")
        )
        lake.table("quarantine", "malformed_lines").write(malformed_df)
        feeds.append(
            _to_order_feed(
                parsed.filter("fits"),
                col("channel"),
                channels,
                col("file_name"),
                col("line_no"),
            )
        )
    gold_tables = {
        **(gold_builders or star_tables()),
        "fact_sales": channel_fact,
        "kpi_dashboard": channel_kpis,
    }
    return StarBuild(
        reduce(DataFrame.union, feeds),
        lake,
        gold_tables,
        gates,
        order_key=CHANNEL_ORDER_KEY,
    ).run()


def monthly_orders(lake_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count orders and their bronze rows per channel, region and month, in a multichannel lake with padded dates."""
    bronze_counts_df = (
        blanks_to_null(lake_tables[BRONZE_TABLE])
        .groupBy(*CHANNEL_ORDER_KEY)
        .agg(count("*").alias("copies"))
    )
    joined_df = star_join(
        lake_tables["fact_sales"],
        {"region": lake_tables["dim_region"], "order_date": lake_tables["dim_date"]},
    )
    month_cols = [col("year_text").alias("year"), col("month_text").alias("month")]
    return (
        null_safe_join(joined_df, bronze_counts_df, CHANNEL_ORDER_KEY)
        .groupBy("channel", "region_id", *month_cols, "region")
        .agg(count("*").alias("orders"), F.sum("copies").alias("bronze_rows"))
    )


def _to_order_feed(
    df: DataFrame,
    channel: Column,
    channels: list[str],
    file_name: Column,
    row_number: Column,
) -> DataFrame:
    """Cast the order fields to strings and add an ingest sequence that orders rows across channels."""
    channel_index = array_position(lit(channels), channel).alias("turn")
    ingest_seq = struct(
        channel_index,
        file_name.alias("file_name"),
        row_number.cast("long").alias("number"),
    )
    fields = [col(name).cast("string") for name in ORDER_FIELDS]
    return df.select(channel.alias("channel"), ingest_seq.alias("ingest_seq"), *fields)
