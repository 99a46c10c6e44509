"""Silver layer: one typed row per order, with defaults, revenue and a value segment.

Deduplication runs before cleaning and compares the raw ids. Casting first would turn all
unparseable ids into null and merge distinct orders.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StringType

from tillhouse.functions.money import revenue
from tillhouse.functions.orders import value_segment
from tillhouse.functions.parsing import blank_to_null, finite, parse_date, parse_number
from tillhouse.operators.dedup import keep_any, keep_first, keep_last
from tillhouse.schemas import MEASURES, ORDER_FIELDS

KeepStrategy = Literal["first", "last", "any"]

ORDER_KEY = ("order_id",)
# Default values for missing or invalid measures.
MEASURE_DEFAULTS = {"quantity": 1.0, "sales": 0.0, "profit": 0.0}


def to_silver(
    bronze_df: DataFrame,
    keep: KeepStrategy = "first",
    date_format: str | None = None,
    key: Sequence[str] = ORDER_KEY,
) -> DataFrame:
    """Deduplicate and clean raw orders whose measures are either strings or numbers."""
    df = (
        blanks_to_null(bronze_df)
        if _is_string_column(bronze_df, "sales")
        else bronze_df
    )
    return clean_orders(deduplicate_orders(df, keep, key=key), date_format)


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Convert blank order fields to null, since a text feed can't distinguish empty from missing."""
    return df.withColumns(
        {
            name: blank_to_null(col(name))
            for name in ORDER_FIELDS
            if _is_string_column(df, name)
        }
    )


def deduplicate_orders(
    df: DataFrame,
    keep: KeepStrategy = "first",
    sequence_col: str = "ingest_seq",
    key: Sequence[str] = ORDER_KEY,
) -> DataFrame:
    """Keep the first, the last or an arbitrary row for each order. All null ids count as one order."""
    if keep == "any":
        return keep_any(df, key)
    if keep in ("first", "last"):
        return (keep_first if keep == "first" else keep_last)(df, key, sequence_col)
    raise ValueError(f"keep must be first, last or any, not {keep!r}")


def clean_orders(df: DataFrame, date_format: str | None = None) -> DataFrame:
    """Parse values, fill defaults and derive revenue and segment. No rows are dropped."""
    return enrich_orders(fill_defaults(parse_values(df, date_format)))


def parse_values(df: DataFrame, date_format: str | None = None) -> DataFrame:
    """Parse the measures as finite numbers and ``order_date`` as a date. Invalid values become null."""
    measures = {
        name: (parse_number if _is_string_column(df, name) else finite)(col(name))
        for name in MEASURES
    }
    return df.withColumns(
        {**measures, "order_date": parse_date(col("order_date"), date_format)}
    )


def fill_defaults(df: DataFrame) -> DataFrame:
    """Replace null measures with their defaults. Zeros and negative values are preserved."""
    return df.withColumns(
        {
            name: coalesce(name, lit(default))
            for name, default in MEASURE_DEFAULTS.items()
        }
    )


def enrich_orders(df: DataFrame) -> DataFrame:
    """Add ``revenue`` and ``customer_segment``, which despite its name classifies the individual order."""
    return df.withColumns(
        {"revenue": revenue(), "customer_segment": value_segment(col("sales"))}
    )


def _is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)
