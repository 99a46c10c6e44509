"""Bronze layer: every raw row exactly as received, with an ingestion timestamp."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.schemas import ORDER_FEED_SCHEMA
from tillhouse.sources.tables import require_fields


def to_bronze(raw: DataFrame, ingestion_ts: dt.datetime | None = None) -> DataFrame:
    """Validate that the order fields and ``ingest_seq`` exist, and add the same ingestion timestamp to every row."""
    require_fields(raw.schema, ORDER_FEED_SCHEMA)
    return raw.withColumn("ingestion_ts", lit(ingestion_ts or dt.datetime.now(dt.UTC)))
