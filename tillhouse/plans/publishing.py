"""Publish lake layers as catalog tables for SQL and as single CSV files for BI tools."""

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, when

from tillhouse.functions.parsing import finite
from tillhouse.model.bronze import to_bronze
from tillhouse.model.silver import to_silver
from tillhouse.operators.ordering import nulls_last
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.plans.star_build import FACT_AND_KPIS
from tillhouse.schemas import CLEANED_TYPES
from tillhouse.storage import files
from tillhouse.storage.lake import SILVER_TABLE, Lake
from tillhouse.storage.releases import Release
from tillhouse.storage.tables import Table
from tillhouse.storage.workspace import checkpoint

# Gold tables that don't grow with order volume, mapped to the sort column of their export.
SMALL_TABLES = {
    "kpi_dashboard": "region",
    "dim_region": "region_id",
    "dim_date": "order_date",
}


def publish_tables(
    raw_df: DataFrame, database: str, location: str | None = None
) -> dict[str, DataFrame]:
    """Save the bronze, silver, fact and KPI tables as managed tables, and return them from the catalog.

    A missing database is created at ``location``, which defaults to the session's warehouse directory.
    """
    quoted_db = _ensure_database(raw_df.sparkSession, database, location)
    bronze = _save(quoted_db, "retail_sales", to_bronze(raw_df))
    silver = _save(quoted_db, "silver_sales", to_silver(bronze))
    gold = run_in_parallel(
        raw_df.sparkSession,
        lambda name: _save(quoted_db, name, FACT_AND_KPIS[name](silver)),
        FACT_AND_KPIS,
    )
    return {
        "retail_sales": bronze,
        "silver_sales": silver,
        **dict(zip(FACT_AND_KPIS, gold)),
    }


def publish_lake(
    lake: Lake, database: str, location: str | None = None
) -> dict[str, DataFrame]:
    """Publish the stored layers of a Parquet or CSV lake as managed tables. See ``publish_tables``."""
    if lake.gold.live() is None:
        raise LookupError(f"{lake.root} has no live gold tables")
    tables = lake.read_tables(FACT_AND_KPIS)
    tables["silver_sales"] = tables.pop(SILVER_TABLE)
    quoted_db = _ensure_database(lake.spark, database, location)
    return dict(
        zip(
            tables,
            run_in_parallel(
                lake.spark, lambda name: _save(quoted_db, name, tables[name]), tables
            ),
        )
    )


def export_lake(lake: Lake, output_dir: str) -> dict[str, DataFrame]:
    """Export the small live gold tables of a Parquet or CSV lake. See ``export_small_tables``."""
    live_release = lake.gold.live()
    if live_release is None:
        raise LookupError(f"{lake.root} has no live gold tables")
    gold = {
        name: live_release.table(name).read_typed(CLEANED_TYPES)
        for name in SMALL_TABLES
        if live_release.has(name)
    }
    return export_small_tables(lake.spark, gold, output_dir)


def new_database_location(spark: SparkSession, database: str) -> str:
    """Return a unique path in the session's warehouse directory for a database not yet in the catalog.

    A session-scoped catalog leaves its table files behind, and Spark refuses to create tables over them.
    """
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{database}-{uuid.uuid4().hex[:8]}.db"


def create_release_views(
    release: Release, table_names: Iterable[str], database: str
) -> None:
    """Register a release's Parquet tables as persistent catalog views without copying data."""
    if release.file_format != "parquet":
        raise ValueError("only Parquet tables carry the types that a view needs")
    quoted_db = _ensure_database(release.spark, database)
    for name in table_names:
        source = f"parquet.{_quote_identifier(release.table(name).path)}"
        release.spark.sql(
            f"CREATE OR REPLACE VIEW {quoted_db}.{_quote_identifier(name)} AS SELECT * FROM {source}"
        )


def export_small_tables(
    spark: SparkSession, gold: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Export each gold table listed in ``SMALL_TABLES`` as a single CSV file, and read the files back."""
    names = [name for name in SMALL_TABLES if name in gold]
    exported_dfs = run_in_parallel(
        spark,
        lambda name: export_csv_file(
            gold[name], output_dir, name, [SMALL_TABLES[name]]
        ),
        names,
    )
    return dict(zip(names, exported_dfs))


def export_csv_file(
    df: DataFrame, output_dir: str, name: str, order: Sequence[str]
) -> DataFrame:
    """Overwrite ``<output_dir>/<name>/<name>.csv`` with the sorted rows, and read it back with a ``position`` column.

    The rows are computed in parallel, but a single task writes the file. Store large tables as CSV directories instead.
    """
    spark, df = df.sparkSession, checkpoint(df)
    table = Table(spark, f"{output_dir}/{name}", "csv")
    formatted_doubles = {
        name: _format_plain_decimal(name)
        for name, data_type in df.dtypes
        if data_type == "double"
    }
    table.write(
        df.coalesce(1)
        .sortWithinPartitions(*nulls_last(*order))
        .withColumns(formatted_doubles)
    )
    (part_file,) = [
        file for file in files.list_names(spark, table.path) if file.startswith("part-")
    ]
    files.rename(
        spark, f"{table.path}/{part_file}", f"{table.path}/{table.single_file}"
    )
    # A single task reads the file from the start, so the generated IDs are consecutive row numbers.
    return table.read(df.schema).select(
        (monotonically_increasing_id() + 1).cast("int").alias("position"), "*"
    )


def _save(quoted_db: str, name: str, df: DataFrame) -> DataFrame:
    df.write.saveAsTable(f"{quoted_db}.{name}", format="parquet", mode="overwrite")
    return df.sparkSession.table(f"{quoted_db}.{name}")


def _format_plain_decimal(col_name: str) -> Column:
    """Format a double column in plain decimal notation. By default, Spark writes ten million as 1.0E7."""
    formatted = expr(f"format_number(`{col_name}`, '0.0##########')")
    return when(F.abs(finite(col(col_name))) >= 1e7, formatted).otherwise(
        col(col_name).cast("string")
    )


def _ensure_database(
    spark: SparkSession, database: str, location: str | None = None
) -> str:
    """Create the database if it doesn't exist, and return its name quoted for SQL."""
    location_clause = f"LOCATION {_quote_string_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {location_clause}"
    )
    return _quote_identifier(database)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
