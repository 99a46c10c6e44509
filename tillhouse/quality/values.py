"""Column-level data quality checks for missing values, invalid values and inconsistent labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    min_by,
    struct,
    when,
)

from tillhouse.functions.parsing import (
    blank_to_null,
    fold_label,
    parse_date,
    parse_number,
)
from tillhouse.model.silver import MEASURE_DEFAULTS, blanks_to_null, deduplicate_orders
from tillhouse.operators.joins import null_safe_join, lookup
from tillhouse.operators.literals import literal_rows
from tillhouse.schemas import MEASURES, ORDER_FIELDS
from tillhouse.storage.workspace import checkpoint, materialize

LABEL_COLUMNS = ("region", "category", "sub_category")
_PARSERS = {**dict.fromkeys(MEASURES, parse_number), "order_date": parse_date}


def profile_columns(feed: DataFrame) -> DataFrame:
    """Return missing, invalid and distinct counts and the most frequent value for each field of a text feed.

    Values are grouped first, so each distinct value is parsed and measured only once.
    """
    name = col("column_name")
    value = col("value")
    count = col("count")
    unpivoted = feed.unpivot([], list(ORDER_FIELDS), "column_name", "text")
    value_counts = unpivoted.groupBy(
        name, blank_to_null(col("text")).alias("value")
    ).count()
    # Ensure every field has an output row even if the feed is empty.
    placeholder_rows = literal_rows(
        feed.sparkSession,
        [(field, None, 0) for field in ORDER_FIELDS],
        value_counts.schema,
    )

    is_unparseable = coalesce(
        *[
            when(name == field, parse(value).isNull())
            for field, parse in _PARSERS.items()
        ]
    )
    is_present = value.isNotNull()
    return (
        value_counts.unionByName(placeholder_rows)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(~is_present, count)).alias("missing"),
            F.sum(when(is_present & is_unparseable, count).otherwise(0)).alias(
                "invalid"
            ),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            F.min(when(is_present, struct((-count).alias("rarity"), value)))[
                "value"
            ].alias("top_value"),
            F.max(when(is_present, count)).alias("top_count"),
        )
    )


def replaced_values(feed: DataFrame) -> DataFrame:
    """Return one row per value that cleaning replaces in a text feed's orders, with the reason and replacement."""
    replacements = [
        when(
            parse(col(field)).isNull(),
            struct(
                lit(field).alias("column_name"),
                col(field).alias("raw_value"),
                when(col(field).isNull(), "missing")
                .otherwise("invalid")
                .alias("reason"),
                lit(MEASURE_DEFAULTS.get(field)).cast("double").alias("replacement"),
            ),
        )
        for field, parse in _PARSERS.items()
    ]
    orders = deduplicate_orders(blanks_to_null(feed))
    return orders.select("ingest_seq", inline(array(*replacements))).filter(
        "column_name IS NOT NULL"
    )


def build_label_mapping(
    orders: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Map each label to its most frequent case or padding variant, breaking ties by the lowest value."""
    label_counts = checkpoint(
        orders.unpivot([], list(columns), "column_name", "raw_value")
        .filter("raw_value IS NOT NULL")
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("orders"))
        .withColumn("folded", fold_label(col("raw_value")))
    )
    group_keys = ["column_name", "folded"]
    most_frequent = min_by("raw_value", struct(-col("orders"), "raw_value"))
    standard_labels = label_counts.groupBy(*group_keys).agg(
        most_frequent.alias("standard_value")
    )
    return null_safe_join(label_counts, standard_labels, group_keys).drop("folded")


def standardize_labels(
    orders: DataFrame, mapping: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Standardize labels using a mapping from ``build_label_mapping``, leaving unmapped labels unchanged."""
    corrections = materialize(mapping.filter("raw_value != standard_value"))
    lookup_tables = {
        name: corrections.filter(col("column_name") == name)
        .select("raw_value", "standard_value")
        .toDF(name, f"_{name}")
        for name in columns
    }
    standardized_columns = {name: coalesce(f"_{name}", name) for name in columns}
    return (
        lookup(orders, lookup_tables, spread_by="order_id")
        .withColumns(standardized_columns)
        .select(orders.columns)
    )
