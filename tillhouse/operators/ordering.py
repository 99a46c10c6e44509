"""Global row numbers, running totals and lag values, without a single-partition window.

Rows are sorted into range partitions ("blocks") and checkpointed. Each block then needs only
one carry value from the preceding blocks. Only those values, at most ``MAX_BLOCKS``, are
collected and broadcast. The sort key must be unique, or ties are ordered nondeterministically.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, IntegerType, LongType

from tillhouse.operators.literals import literal_rows
from tillhouse.operators.parallel import shuffle_partitions
from tillhouse.schemas import build_schema
from tillhouse.storage.workspace import checkpoint, materialize

SortOrder = Sequence[Column | str]

# Also the maximum number of files that sort correctly by name with Spark's five-digit part numbers.
MAX_BLOCKS = 100_000
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_MASK = (1 << 33) - 1


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last. Strings sort by code point."""
    return [asc_nulls_last(name) for name in columns]


def with_row_number(
    df: DataFrame, order: SortOrder, name: str = "position"
) -> DataFrame:
    """Add consecutive row numbers starting at 1. Output partitions and their rows follow that order."""
    blocks = _sort_into_partitions(df, order)
    row_counts = _collect_partition_summaries(blocks, F.count("*"))
    offsets = dict(zip(row_counts, accumulate(row_counts.values(), initial=1)))
    with_offsets_df = _join_carry_values(blocks, offsets, LongType())
    return with_offsets_df.select(
        *df.columns, (col("_carry") + col("_row")).alias(name)
    )


def top_n_rows(
    df: DataFrame, order: SortOrder, count: int, name: str = "position"
) -> DataFrame:
    """Return the first ``count`` rows in the given order, ranked from 1. Each task emits at most that many."""
    return (
        df.orderBy(*order)
        .limit(count)
        .select(row_number().over(Window.orderBy(*order)).alias(name), "*")
    )


def exact_quantiles(
    df: DataFrame, group: str, value: str, tiebreaker: str, **fractions: Fraction
) -> DataFrame:
    """Compute each named quantile per group, as the value at position ceil(fraction x n) of its n sorted values.

    Spark's exact percentile holds a whole group in one task; this uses a distributed sort.
    """
    ranked_df = with_row_number(
        df.select(group, value, tiebreaker), [group, value, tiebreaker]
    )
    group_bounds_df = ranked_df.groupBy(group).agg(
        F.min("position").alias("first"), F.count("*").alias("size")
    )
    target_positions = [
        struct(
            lit(name).alias("quantile"),
            expr(
                f"first + (size * {fraction.numerator} - 1) div {fraction.denominator}"
            ).alias("position"),
        )
        for name, fraction in fractions.items()
    ]
    # Materialize the target positions so Spark sees how few there are and doesn't reshuffle the ranked rows.
    matched_df = ranked_df.join(
        materialize(group_bounds_df.select(inline(array(*target_positions)))),
        "position",
    )
    return matched_df.groupBy(group).agg(
        *[
            F.max(when(col("quantile") == name, col(value))).alias(name)
            for name in fractions
        ]
    )


def with_running_totals(
    df: DataFrame, order: SortOrder, **amounts: Column
) -> DataFrame:
    """Add a running total for each named amount, including the current row."""
    blocks = _sort_into_partitions(df, order)
    sums = struct(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
    carry_values, running_sums = {}, dict.fromkeys(amounts)
    for block_id, block_sums in _collect_partition_summaries(blocks, sums).items():
        carry_values[block_id] = running_sums
        running_sums = {
            name: _null_safe_add(running_sums[name], block_sums[name])
            for name in amounts
        }

    block_window = (
        Window.partitionBy("_block")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (
            zeroifnull(col("_carry")[name])
            + zeroifnull(F.sum(amount).over(block_window))
        ).alias(name)
        for name, amount in amounts.items()
    ]
    sums_type = blocks.agg(sums).schema[0].dataType
    return _repartition_by_block(
        _join_carry_values(blocks, carry_values, sums_type)
    ).select(*df.columns, *totals)


def with_previous_row(
    df: DataFrame, order: SortOrder, columns: Sequence[str], name: str = "previous"
) -> DataFrame:
    """Add a struct with the given columns from the previous row, or null for the first row."""
    blocks = _sort_into_partitions(df, order)
    values = struct(*columns)
    last_rows = _collect_partition_summaries(blocks, max_by(values, "_row"))
    carry_values = dict(
        zip(last_rows, [None, *(row.asDict() for row in last_rows.values())])
    )
    previous = coalesce(
        lag(values).over(Window.partitionBy("_block").orderBy("_row")), "_carry"
    )
    values_type = build_schema(
        **{column: df.schema[column].dataType for column in columns}
    )
    return _repartition_by_block(
        _join_carry_values(blocks, carry_values, values_type)
    ).select(*df.columns, previous.alias(name))


def _sort_into_partitions(df: DataFrame, order: SortOrder) -> DataFrame:
    # Range boundaries come from sampling, so checkpoint the blocks before anything depends on them.
    position_cols = {
        "_block": spark_partition_id(),
        "_row": monotonically_increasing_id().bitwiseAND(_ROW_MASK),
    }
    if shuffle_partitions(df.sparkSession) > MAX_BLOCKS:
        sorted_df = df.repartitionByRange(MAX_BLOCKS, *order).sortWithinPartitions(
            *order
        )
    else:
        sorted_df = df.orderBy(*order)
    return checkpoint(sorted_df.withColumns(position_cols))


def _collect_partition_summaries(blocks: DataFrame, agg_expr: Column) -> dict:
    return dict(
        sorted(blocks.groupBy("_block").agg(agg_expr).collect(), key=lambda row: row[0])
    )


def _join_carry_values(
    blocks: DataFrame, carry_values: dict, data_type: DataType
) -> DataFrame:
    schema = build_schema(_block=IntegerType(), _carry=data_type)
    # Safe to broadcast: there is one row per block, regardless of data size.
    return blocks.join(
        broadcast(literal_rows(blocks.sparkSession, carry_values.items(), schema)),
        "_block",
    )


def _repartition_by_block(blocks: DataFrame) -> DataFrame:
    """Repartition to one block per task. The window's hash partitioning would distribute blocks unevenly."""
    return blocks.repartitionById(
        min(shuffle_partitions(blocks.sparkSession), MAX_BLOCKS), "_block"
    )


def _null_safe_add(left, right):
    return right if left is None else left if right is None else left + right
