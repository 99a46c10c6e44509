"""Schemas for the input data and the stored order tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_TYPED_FIELDS = {
    "order_id": LongType(),
    "customer_id": StringType(),
    "product_id": StringType(),
    "region": StringType(),
    "order_date": StringType(),
    "quantity": DoubleType(),
    "sales": DoubleType(),
    "profit": DoubleType(),
    "category": StringType(),
    "sub_category": StringType(),
}
_TEXT_FIELDS = dict.fromkeys(_TYPED_FIELDS, StringType())

REVENUE_TYPE = DecimalType(18, 2)
_SILVER_FIELDS = _TYPED_FIELDS | {
    "order_date": DateType(),
    "revenue": REVENUE_TYPE,
    "customer_segment": StringType(),
}

ORDER_FIELDS = tuple(_TYPED_FIELDS)
MEASURES = ("quantity", "sales", "profit")
SILVER_COLUMNS = tuple(_SILVER_FIELDS)
FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "region",
    "order_date",
    *MEASURES,
    "revenue",
)

TEXT_ORDER_SCHEMA = build_schema(**_TEXT_FIELDS)
TYPED_ORDER_SCHEMA = build_schema(**_TYPED_FIELDS)

ORDER_FEED_SCHEMA = build_schema(ingest_seq=LongType(), **_TEXT_FIELDS)
ORDER_RECORDS_SCHEMA = build_schema(ingest_seq=LongType(), **_TYPED_FIELDS)
ORDER_UPDATES_SCHEMA = build_schema(
    update_seq=LongType(),
    batch_date=DateType(),
    sent_at=TimestampType(),
    **_TYPED_FIELDS
)
CSV_BRONZE_SCHEMA = build_schema(
    ingest_seq=LongType(),
    file_name=StringType(),
    line_no=LongType(),
    **_TEXT_FIELDS,
    ingestion_ts=TimestampType()
)
FILE_LINES_SCHEMA = build_schema(
    file_name=StringType(), line_no=IntegerType(), line=StringType()
)

# CSV layers don't preserve types. These cover the columns that a build adds or casts; the rest are strings.
INGEST_METADATA_TYPES = {
    "ingest_seq": LongType(),
    "line_no": LongType(),
    "ingestion_ts": TimestampType(),
}
CLEANED_TYPES = (
    INGEST_METADATA_TYPES
    | {name: _SILVER_FIELDS[name] for name in ("order_date", *MEASURES, "revenue")}
    | dict.fromkeys(("region_id", "year", "month", "day", "quarter"), IntegerType())
    | {
        "total_sales": DoubleType(),
        "avg_profit": DoubleType(),
        "unique_customers": LongType(),
    }
)


def extend_schema(schema: StructType, **extra_fields: DataType) -> StructType:
    """Return a new schema with the extra fields appended."""
    return StructType([*schema, *build_schema(**extra_fields)])


def order_schema(*columns: str, **extra_fields: DataType) -> StructType:
    """Build a schema of the given silver columns with their cleaned types, followed by any extra fields."""
    return build_schema(
        **{name: _SILVER_FIELDS[name] for name in columns}, **extra_fields
    )
