"""Command-line interface: ``python -m tillhouse <command>``."""

import argparse
import datetime as dt
import inspect
import logging
import sys
import uuid
from collections.abc import Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import all_queries
from tillhouse.incremental.kpis import DailyKpis
from tillhouse.incremental.monthly_fact import MonthlyFact
from tillhouse.incremental.orders import AppendOnlySilver, CorrectedFact
from tillhouse.incremental.products import ProductDimension
from tillhouse.incremental.star import DailyStar, withdrawal_report
from tillhouse.model.dimensions import DedupPolicy, RegionOrder
from tillhouse.model.silver import KeepStrategy
from tillhouse.plans.csv_build import read_csv_orders
from tillhouse.plans.erasure import RETENTION_DAYS, erase_inactive_customers
from tillhouse.plans.publishing import (
    export_lake,
    create_release_views,
    publish_lake,
    publish_tables,
)
from tillhouse.plans.star_build import FACT_AND_KPIS, StarBuild, star_tables
from tillhouse.quality.gates import Gates
from tillhouse.schemas import CSV_BRONZE_SCHEMA
from tillhouse.session import create_session
from tillhouse.sources.csv_files import watch_lines
from tillhouse.sources.tables import read_messages, read_raw
from tillhouse.storage.lake import Lake
from tillhouse.storage.releases import validate_load_id
from tillhouse.storage.tables import FORMAT_OPTIONS, Table
from tillhouse.streaming.aggregates import HourlySales, LiveCustomers, LiveKpis
from tillhouse.streaming.deliveries import DeliveryValidator, LateMessageRouter
from tillhouse.streaming.job import watch_messages
from tillhouse.streaming.layers import BronzeIngest, SilverDedup

logger = logging.getLogger(__name__)

EXIT_GATE_FAILED = 3
FORMATS = sorted(FORMAT_OPTIONS)
UPDATED_TABLES = {
    "silver": AppendOnlySilver,
    "fact": CorrectedFact,
    "monthly-fact": MonthlyFact,
    "kpis": DailyKpis,
    "products": ProductDimension,
    "star": DailyStar,
}
STREAMS = {
    "bronze": (BronzeIngest, watch_lines),
    "silver": (SilverDedup, watch_messages),
    "kpis": (LiveKpis, watch_messages),
    "hourly": (HourlySales, watch_messages),
    "customers": (LiveCustomers, watch_messages),
    "gates": (DeliveryValidator, watch_messages),
    "late": (LateMessageRouter, watch_messages),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    if arguments.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    return arguments.run(create_session(arguments.master), arguments) or 0


def _build(spark: SparkSession, arguments: argparse.Namespace) -> int:
    if arguments.database and arguments.format != "parquet":
        sys.exit("--database needs layers in Parquet")
    lake = Lake(spark, arguments.output, arguments.format)
    load_id = validate_load_id(arguments.load_id or uuid.uuid4().hex)
    logger.info("starting load %s", load_id)
    is_resumed = arguments.input_format == "csv" and lake.bronze.holds(load_id)
    raw_df = (
        lake.bronze.read(CSV_BRONZE_SCHEMA)
        if is_resumed
        else _read_raw_orders(lake, arguments)
    )
    star = star_tables(
        arguments.dimension_policy, arguments.region_order, arguments.padded_dates
    )
    result = StarBuild(
        raw_df,
        lake,
        gold_tables=FACT_AND_KPIS if arguments.no_dimensions else star,
        gates=Gates(arguments.min_orders),
        keep=arguments.keep,
        date_format=arguments.date_format,
        ingestion_ts=arguments.ingestion_ts,
        load_id=load_id,
    ).run()
    if result.passed and arguments.database:
        create_release_views(lake.gold.live(), result.gold, arguments.database)
    _show(result.inventory())
    for gate in result.gates:
        if not gate.passed:
            print(f"gold was not replaced: {gate}", file=sys.stderr)
    return 0 if result.passed else EXIT_GATE_FAILED


def _read_raw_orders(lake: Lake, arguments: argparse.Namespace) -> DataFrame:
    if arguments.input_format == "parquet":
        return read_raw(lake.spark, arguments.input)
    quote_options = {
        "multiline": arguments.multiline,
        "bare_quotes": arguments.bare_quotes,
    }
    return read_csv_orders(
        arguments.input, lake, arguments.by_position, **quote_options
    )


def _open_existing_lake(spark: SparkSession, arguments: argparse.Namespace) -> Lake:
    lake = Lake(spark, arguments.lake, arguments.format)
    if lake.gold.live() is None:
        sys.exit(f"{arguments.lake} has no live gold tables")
    return lake


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if arguments.lake:
        table_names = publish_lake(
            _open_existing_lake(spark, arguments),
            arguments.database,
            arguments.location,
        )
    else:
        table_names = publish_tables(
            _read_raw_orders(Lake.scratch(spark), arguments),
            arguments.database,
            arguments.location,
        )
    for name in table_names:
        print(f"{arguments.database}.{name}")


def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for name in export_lake(_open_existing_lake(spark, arguments), arguments.output):
        print(f"{arguments.output}/{name}/{name}.csv")


def _erase(spark: SparkSession, arguments: argparse.Namespace) -> None:
    erased_count = erase_inactive_customers(
        _open_existing_lake(spark, arguments), arguments.as_of, arguments.retention_days
    )
    print(f"erased {erased_count} customers")


def _update(spark: SparkSession, arguments: argparse.Namespace) -> None:
    table = UPDATED_TABLES[arguments.table](spark, arguments.output)
    table.load(read_raw(spark, arguments.history))
    table.update(read_messages(spark, arguments.messages))


def _withdraw(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _show(withdrawal_report(DailyStar(spark, arguments.star), arguments.batch_date))


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job_class, read_stream = STREAMS[arguments.job]
    stream_df = read_stream(
        spark, arguments.landing, files_per_batch=arguments.files_per_batch
    )
    job_class(spark, arguments.output).start(
        stream_df, arguments.interval
    ).awaitTermination()


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result_df = all_queries()[arguments.name](spark, arguments.data)
    if arguments.output:
        Table(spark, arguments.output, arguments.format).create(result_df)
    else:
        _show(result_df)


def _show(df: DataFrame) -> None:
    df.show(50, truncate=40)


def _parse_timestamp(text: str) -> dt.datetime:
    timestamp = dt.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Turn raw retail orders into reporting tables."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, description: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=description, description=description)
        subparser.set_defaults(run=handler)
        return subparser

    def add_input_options(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument("--input-format", choices=FORMATS, default="parquet")
        subparser.add_argument(
            "--by-position",
            action="store_true",
            help="ignore the names in the CSV files' headers",
        )
        subparser.add_argument(
            "--bare-quotes",
            action="store_true",
            help="a quote in an unquoted CSV value is text",
        )
        subparser.add_argument(
            "--multiline",
            action="store_true",
            help="that, and quoted values may hold line breaks",
        )

    def add_format_option(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--format",
            choices=FORMATS,
            default="parquet",
            help="the format of the lake's layers",
        )

    build = add_command(
        "build",
        _build,
        f"build bronze, silver and gold; exits with {EXIT_GATE_FAILED} if a gate fails",
    )
    build.add_argument(
        "--input",
        required=True,
        help="a Parquet table of raw orders or a folder of CSV files",
    )
    add_input_options(build)
    build.add_argument("--output", required=True, help="the lake's root folder")
    add_format_option(build)
    build.add_argument(
        "--no-dimensions",
        action="store_true",
        help="write only the fact and the KPI table to gold",
    )
    build.add_argument(
        "--keep",
        choices=get_args(KeepStrategy),
        default="first",
        help="which copy of an order survives",
    )
    build.add_argument(
        "--dimension-policy", choices=get_args(DedupPolicy), default="last"
    )
    build.add_argument(
        "--region-order", choices=get_args(RegionOrder), default="alphabetical"
    )
    build.add_argument(
        "--padded-dates",
        action="store_true",
        help="add zero-padded text parts to the date dimension",
    )
    build.add_argument(
        "--date-format",
        help="the Spark datetime pattern of order_date, if not yyyy-MM-dd",
    )
    build.add_argument("--min-orders", type=int, default=Gates().min_orders)
    build.add_argument(
        "--ingestion-ts",
        type=_parse_timestamp,
        help="the load time, in UTC unless it says otherwise",
    )
    build.add_argument(
        "--database", help="a catalog database whose views follow the live gold tables"
    )
    build.add_argument("--load-id", help="give a stopped build's id to resume it")

    publish = add_command(
        "publish",
        _publish,
        "save bronze, silver, the fact and the KPIs as catalog tables",
    )
    source = publish.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--input", help="a Parquet table of raw orders or a folder of CSV files"
    )
    source.add_argument("--lake", help="the root folder of a built lake")
    add_input_options(publish)
    add_format_option(publish)
    publish.add_argument("--database", required=True)
    publish.add_argument(
        "--location", help="where to create the database if it is absent"
    )

    export = add_command(
        "export",
        _export,
        "write the KPIs and the region and date dimensions as single CSV files",
    )
    export.add_argument("--lake", required=True, help="the root folder of a built lake")
    add_format_option(export)
    export.add_argument("--output", required=True)

    erase = add_command(
        "erase",
        _erase,
        "delete long-inactive customers and their orders from every layer of a lake",
    )
    erase.add_argument("--lake", required=True, help="the root folder of a built lake")
    add_format_option(erase)
    erase.add_argument("--as-of", required=True, type=dt.date.fromisoformat)
    erase.add_argument("--retention-days", type=int, default=RETENTION_DAYS)

    update = add_command(
        "update", _update, "apply update messages to a stored table, without a rebuild"
    )
    update.add_argument("table", choices=UPDATED_TABLES)
    update.add_argument(
        "--history",
        required=True,
        help="a Parquet table of typed raw orders, loaded only once",
    )
    update.add_argument(
        "--messages", required=True, help="a Parquet table of update messages"
    )
    update.add_argument("--output", required=True, help="the table's folder")

    withdraw = add_command(
        "withdraw",
        _withdraw,
        "take one daily batch out of a stored star, keeping the later ones",
    )
    withdraw.add_argument(
        "--star", required=True, help="the folder that 'update star' writes to"
    )
    withdraw.add_argument("--batch-date", required=True, type=dt.date.fromisoformat)

    stream = add_command(
        "stream", _stream, "run a streaming job on the files that land in a folder"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--landing",
        required=True,
        help="CSV files for bronze, else Parquet files of messages",
    )
    stream.add_argument(
        "--output", required=True, help="the folder for the job's tables and progress"
    )
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, stop once caught up"
    )
    stream.add_argument("--files-per-batch", type=int)

    query = add_command("query", _query, "run a ready-made query on a data folder")
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument(
        "--data", required=True, help="the folder with the raw Parquet tables"
    )
    query.add_argument(
        "--output",
        help="write the result to this new folder instead of showing its first rows",
    )
    query.add_argument("--format", choices=FORMATS, default="parquet")

    add_command("list", None, "list the ready-made queries")
    return parser
