"""Helpers for comparing Spark results with DuckDB and for building small inputs."""

import datetime as dt
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.literals import literal_rows
from tillhouse.schemas import ORDER_RECORDS_SCHEMA, ORDER_UPDATES_SCHEMA

RAW_TABLES = (
    "order_records",
    "order_feed",
    "order_updates",
    "order_csv_lines",
    "branch_csv_lines",
)

MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

DEFAULT_ORDER = {
    "order_id": 1,
    "customer_id": "C1",
    "product_id": "P1",
    "region": "West",
    "order_date": "2026-01-05",
    "quantity": 1.0,
    "sales": 100.0,
    "profit": 10.0,
    "category": "Garden",
    "sub_category": "Hoses",
}


def records(spark: SparkSession, *orders: dict) -> DataFrame:
    """Build raw typed orders in ingestion order, with sequential order IDs unless overridden."""
    rows = [
        {**DEFAULT_ORDER, "ingest_seq": seq, "order_id": seq, **order}
        for seq, order in enumerate(orders, 1)
    ]
    return literal_rows(
        spark,
        [[row[name] for name in ORDER_RECORDS_SCHEMA.names] for row in rows],
        ORDER_RECORDS_SCHEMA,
    )


def messages(spark: SparkSession, *orders: dict) -> DataFrame:
    """Build one daily batch of update messages, with sequential `update_seq` values unless overridden."""
    envelope = {
        "batch_date": dt.date(2026, 4, 1),
        "sent_at": dt.datetime(2026, 4, 1, 9, tzinfo=dt.UTC),
    }
    rows = [
        {**DEFAULT_ORDER, **envelope, "update_seq": seq, **order}
        for seq, order in enumerate(orders, 1)
    ]
    return literal_rows(
        spark,
        [[row[name] for name in ORDER_UPDATES_SCHEMA.names] for row in rows],
        ORDER_UPDATES_SCHEMA,
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL against the raw tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in RAW_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order that tolerates floating-point rounding errors."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for left, right in zip(tuples(actual), tuples(expected)):
        assert all(map(_values_equal, left, right)), f"{left} != {right}"


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        value for value in row if not isinstance(value, float) and value is not None
    ]
    null_mask = [value is None for value in row]
    doubles = [value for value in row if isinstance(value, float)]
    rounded_doubles = [
        (True, 0) if math.isnan(value) else (False, round(value, 4))
        for value in doubles
    ]
    return null_mask, exact_values, rounded_doubles


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
