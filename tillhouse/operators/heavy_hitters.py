"""Approximate the most frequent column values in a single pass, without shuffling by those values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, spark_partition_id

from tillhouse.operators.parallel import MERGE_GROUPS


def heavy_hitters(
    df: DataFrame, columns: Mapping[str, Column], count: int, num_counters: int
) -> DataFrame:
    """Return one row with ``total_rows`` and, per named column, an array of its top ``count`` ``(item, count)`` pairs.

    The error in a count is at most about ``4 * total_rows / num_counters``. An empty
    input returns no rows.
    """
    count, num_counters = lit(count), lit(num_counters)
    sketches_df = df.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        F.count("*").alias("total_rows"),
        *[
            call_function("approx_top_k_accumulate", column, num_counters).alias(name)
            for name, column in columns.items()
        ],
    )
    # Without a grouping key, an empty partition would emit an untyped sketch, which Spark can't merge.
    merged_df = sketches_df.groupBy(lit(True).alias("_all")).agg(
        F.sum("total_rows").alias("total_rows"),
        *[
            call_function("approx_top_k_combine", col(name), num_counters).alias(name)
            for name in columns
        ],
    )
    top_k_cols = [
        call_function("approx_top_k_estimate", col(name), count).alias(name)
        for name in columns
    ]
    return merged_df.select("total_rows", *top_k_cols)
