"""Synthetic garden shop orders with a uniform distribution, no anomalies and deterministic counts."""

from pyspark.sql import DataFrame, SparkSession

DEPOTS = ("Harbour", "Hillside", "Old Town")


def generate_uniform_orders(
    spark: SparkSession, num_rows: int = 1500, customers: int = 250, days: int = 50
) -> DataFrame:
    """Generate orders from 2025-09-01 onwards, evenly distributed across days, depots and 64 products."""
    depot_literals = ", ".join(f"'{depot}'" for depot in DEPOTS)
    return spark.range(num_rows).selectExpr(
        "id AS ingest_seq",
        "id * 7 AS order_id",
        f"concat('gardener-', id * {customers} div {num_rows}) AS customer_id",
        "concat('article-', hex(id * 5 % 64)) AS product_id",
        f"array({depot_literals})[id % {len(DEPOTS)}] AS region",
        f"string(DATE'2025-09-01' + int(id * {days} div {num_rows})) AS order_date",
        "double(1 + bit_count(id)) AS quantity",
        "12.5d * (1 + id % 97) AS sales",
        "1.25d * (1 + id % 97) AS profit",
        "'Garden' AS category",
        "if(id % 2 = 0, 'Seeds', 'Hoses') AS sub_category",
    )
