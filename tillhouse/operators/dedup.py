"""Deduplication and top-N selection per key. Null counts as one key, and selected rows are kept intact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    first,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from tillhouse.operators.parallel import MERGE_GROUPS, shuffle_partitions

# Up to this rank, Spark applies a row_number filter before the shuffle as well as after it.
WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
# With at most this many rows from each upstream task, a single task can rank a key cheaply.
SMALL_ROW_COUNT = 16


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``count`` rows per key in the given order, ranked from 1 in ``rank_col``.

    Each task emits at most ``count`` rows per key, so a hot key's rows never all land in one partition.
    For larger counts, rows are first ranked and limited within groups of tasks before the final ranking.
    """

    def rank_and_limit(df: DataFrame, *extra_keys: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys, *extra_keys).orderBy(*order))
        return df.withColumn(rank_col, rank).filter(f"`{rank_col}` <= {count}")

    if count > SMALL_ROW_COUNT:
        uses_group_limit = count <= int(
            rows.sparkSession.conf.get(WINDOW_GROUP_LIMIT_SETTING)
        )
        num_groups = (
            MERGE_GROUPS if uses_group_limit else shuffle_partitions(rows.sparkSession)
        )
        rows = rank_and_limit(
            rows.withColumn("_group", spark_partition_id() % num_groups), "_group"
        ).drop("_group", rank_col)
    return rank_and_limit(rows)


def keep_first(rows: DataFrame, keys: Sequence[str], *sequence: str) -> DataFrame:
    """Keep the row with the lowest sequence values for each key."""
    return top_n_per_key(rows, keys, sequence, 1, "_rank").drop("_rank")


def keep_last(rows: DataFrame, keys: Sequence[str], *sequence: str) -> DataFrame:
    """Keep the row with the highest sequence values for each key."""
    return top_n_per_key(
        rows, keys, [desc(name) for name in sequence], 1, "_rank"
    ).drop("_rank")


def keep_any(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep an arbitrary row for each key. The choice may differ between runs."""
    # Faster than dropDuplicates. Spark 4.1 also fails to plan an exceptAll on a dropDuplicates result.
    return (
        rows.groupBy(*keys)
        .agg(first(struct(*rows.columns)).alias("_any"))
        .select("_any.*")
    )


def keep_last_with_count(
    rows: DataFrame, keys: Sequence[str], sequence: str, count_col: str
) -> DataFrame:
    """Deduplicate like ``keep_last`` and add each key's row count as ``count_col``."""
    last_row = max_by(struct(*rows.columns), sequence).alias("_last")
    return (
        rows.groupBy(*keys)
        .agg(last_row, F.count("*").alias(count_col))
        .select("_last.*", count_col)
    )
