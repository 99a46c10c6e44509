"""Approximate quantiles using two-level aggregation, so that no task reads every partial summary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from tillhouse.operators.parallel import MERGE_GROUPS

# Each group of tasks emits this many evenly spaced quantiles.
QUANTILE_GRID_SIZE = 2000
_ACCURACY = 5000


def approx_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, fractions: Sequence[float]
) -> DataFrame:
    """Return ``count`` and ``quantiles`` (one observed value per fraction) for each group with non-null values.

    The rank error is less than 0.1% of the count.
    """
    grid = expr(
        f"array({', '.join(f'{(step + 0.5) / QUANTILE_GRID_SIZE}d' for step in range(QUANTILE_GRID_SIZE))})"
    )
    summaries_df = df.groupBy(
        *group_cols, (spark_partition_id() % MERGE_GROUPS).alias("_group")
    ).agg(
        F.count(value_col).alias("_weight"),
        percentile_approx(value_col, grid, _ACCURACY).alias("_values"),
    )
    # The constant key avoids a global aggregation, which would return a row for empty input.
    keys = [*group_cols, "_all"]
    points_df = summaries_df.select(
        *group_cols,
        lit(True).alias("_all"),
        "_weight",
        explode("_values").alias("_value"),
    )
    group_window = Window.partitionBy(*keys)
    cumulative_df = points_df.withColumns(
        {
            "_reached": F.sum("_weight").over(group_window.orderBy("_value")),
            "_total": F.sum("_weight").over(group_window),
        }
    )
    quantiles = [
        F.min(when(col("_reached") >= col("_total") * fraction, col("_value")))
        for fraction in fractions
    ]
    count = expr(f"max(_total) div {QUANTILE_GRID_SIZE}").alias("count")
    return (
        cumulative_df.groupBy(*keys)
        .agg(count, array(*quantiles).alias("quantiles"))
        .drop("_all")
    )
