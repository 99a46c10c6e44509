"""Null-safe joins, and skew joins that salt hot keys across many tasks."""

from collections.abc import Mapping, Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.heavy_hitters import heavy_hitters
from tillhouse.operators.parallel import shuffle_partitions
from tillhouse.operators.sieve import apply_bloom_filter, split_by_bloom_filter

JoinKey = str | tuple[str, ...]

# Maximum number of counters in Spark's frequent-items sketch.
MAX_COUNTERS = 1_000_000
# Maximum key ranges in a scan filter, and the number of lowest and of highest keys collected to choose them.
KEY_RANGES, END_KEYS = 32, 500
# A key with fewer rows fits comfortably in one task, regardless of its share of the data.
MIN_HOT_ROWS = 20_000
# Below this size on disk, joining a table directly is faster than building a Bloom filter for it.
MIN_BLOOM_FILTER_TABLE_BYTES = 16 << 20


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the keys using null-safe equality. The result keeps the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(table: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter ``table`` to the keys that occur in ``rows``.

    Use this before joining a small batch to a large table: if the batch's keys are small
    enough for Spark to broadcast, the table is scanned but never shuffled.
    """
    return null_safe_join(table, rows.select(*keys).distinct(), keys, "left_semi")


def bucketed_semi_join(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Like ``semi_join``, for a table that is bucketed by the join key.

    A null-safe join hashes an expression other than the key, so it would shuffle the table despite
    the bucketing. This uses a plain equi-join instead and handles null keys separately.
    """
    # If the keys stayed partitioned by the key itself, Spark would shuffle a table with fewer buckets to match.
    keys_df = rows.select(struct(key).alias("_keys")).distinct()
    matched_df = table.join(keys_df, col(key) == col("_keys")[key], "left_semi")
    return matched_df.union(table.filter(col(key).isNull() & _has_null_key(rows, key)))


def bucketed_anti_join(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` that ``bucketed_semi_join`` excludes."""
    candidates_df = table.filter(col(key).isNotNull() | ~_has_null_key(rows, key))
    return candidates_df.join(
        rows.select(col(key).alias("_key")), col(key) == col("_key"), "left_anti"
    )


def prefilter_by_key_ranges(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter a stored table to key ranges covering all keys of ``rows``, enabling Parquet predicate pushdown.

    The keys are covered by a few ranges, and files and pages outside them are skipped. On a table
    sorted by the key, a recent batch therefore costs the same regardless of history size, even if it also
    corrects some old rows. Only integer and string keys enable pruning.
    """
    if dict(table.dtypes)[key] not in ("bigint", "int", "string"):
        return table
    key_col = col(key)
    keys_df = rows.select(key).distinct()
    lowest_df, highest_df = (
        keys_df.orderBy(order).limit(END_KEYS)
        for order in (key_col.asc(), key_col.desc())
    )
    boundary_keys = {row[0] for row in lowest_df.union(highest_df).collect()}
    ranges = _enclosing_ranges(
        sorted(boundary_keys - {None}), are_all=len(boundary_keys) < 2 * END_KEYS
    )
    # With a long IN list, Parquet would use only its minimum and maximum for data skipping.
    range_filter = reduce(
        or_, (key_col.between(low, high) for low, high in ranges), lit(False)
    )
    return table.filter(
        range_filter | key_col.isNull() if None in boundary_keys else range_filter
    )


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large table with a Bloom filter on the keys of ``rows``, so a later join sorts or shuffles less."""
    return (
        table
        if _estimated_bytes(table) < MIN_BLOOM_FILTER_TABLE_BYTES
        else apply_bloom_filter(table, rows, *keys)
    )


def anti_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of a small batch whose keys are missing from a large table."""
    return null_safe_join(
        rows, semi_join(table.select(*keys), rows, keys), keys, "left_anti"
    )


def lookup(
    rows: DataFrame,
    tables: Mapping[JoinKey, DataFrame],
    spread_by: JoinKey,
    census: DataFrame | None = None,
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Left-join each table on its key column(s) using null-safe equality.

    A table within Spark's broadcast threshold is broadcast. A larger one needs a shuffle, in which
    a hot key such as a walk-in account or a best seller would send all its rows to one task. Hot keys
    are therefore salted by ``spread_by``, which should vary within a key, and only their lookup rows are
    replicated for each salt.

    Detecting hot keys takes one pass over the key columns of ``census``, which defaults to ``rows``.
    Pass a materialized table with the same hot keys if ``rows`` is expensive to compute.
    """
    tables_by_key = {_key_columns(key): table for key, table in tables.items()}
    shuffle_keys = [
        key for key, table in tables_by_key.items() if not _fits_broadcast(table)
    ]
    num_salts = shuffle_partitions(rows.sparkSession)
    hot_keys = (
        _find_hot_keys(
            rows if census is None else census, shuffle_keys, num_salts, min_hot_rows
        )
        if shuffle_keys
        else {}
    )
    for key, table in tables_by_key.items():
        if hot_keys.get(key):
            salted_df, replicated_df = _salt_hot_keys(
                rows, table, key, hot_keys[key], spread_by
            )
            rows = null_safe_join(
                salted_df, replicated_df, [*key, "_salt"], "left"
            ).drop("_salt")
        else:
            rows = null_safe_join(
                rows, table if key in shuffle_keys else broadcast(table), key, "left"
            )
    return rows


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: JoinKey, spread_by: JoinKey
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (matched, unmatched) by a null-safe lookup in ``keys_df``, whose keys must be distinct.

    If ``keys_df`` is too large to broadcast, only rows that pass a Bloom filter on its keys go through ``lookup``.
    """
    key_cols = _key_columns(key)
    use_bloom_filter = not _fits_broadcast(keys_df)
    candidates_df, excluded_df = (
        split_by_bloom_filter(rows, keys_df, *key_cols)
        if use_bloom_filter
        else (rows, None)
    )
    flagged_df = lookup(
        candidates_df,
        {key_cols: keys_df.select(*key_cols, lit(True).alias("_listed"))},
        spread_by,
    )
    matched_df, unmatched_df = (
        flagged_df.filter(f"_listed IS {null_check}").drop("_listed")
        for null_check in ("NOT NULL", "NULL")
    )
    return matched_df, (
        unmatched_df.unionByName(excluded_df) if use_bloom_filter else unmatched_df
    )


def salted_join_with_counts(
    rows: DataFrame,
    table: DataFrame,
    key: JoinKey,
    count: str,
    spread_by: JoinKey,
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Run a plain equi-join, salting hot keys as in ``lookup`` but detecting them from precomputed counts.

    ``count`` names the column with each key's row count in ``census``, which defaults to ``table``.
    """
    key, num_salts = _key_columns(key), shuffle_partitions(rows.sparkSession)
    hot_keys_df = (
        (table if census is None else census)
        .filter(col(count) > MIN_HOT_ROWS)
        .orderBy(desc(count))
    )
    hot_keys = [
        row[0]
        for row in hot_keys_df.limit(2 * num_salts).select(xxhash64(*key)).collect()
    ]
    if not hot_keys:
        return rows.join(table, list(key), how)
    salted_df, replicated_df = _salt_hot_keys(rows, table, key, hot_keys, spread_by)
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")


def _salt_hot_keys(
    rows: DataFrame,
    table: DataFrame,
    key: tuple[str, ...],
    hot_keys: list[int],
    spread_by: JoinKey,
) -> tuple[DataFrame, DataFrame]:
    num_salts = shuffle_partitions(rows.sparkSession)
    is_hot = xxhash64(*key).isin(hot_keys)
    salt = when(
        is_hot, pmod(F.hash(*_key_columns(spread_by)), lit(num_salts))
    ).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return rows.withColumn("_salt", salt), table.withColumn("_salt", all_salts)


def _enclosing_ranges(keys: list, are_all: bool) -> list[tuple]:
    """Split sorted keys into ranges at their largest gaps.

    If ``are_all`` is false, uncollected keys may lie just below the highest ``END_KEYS``, so that gap is never split.
    """
    if not keys:
        return []
    numeric_keys = keys
    if isinstance(keys[0], str):
        max_bytes = max(len(key.encode()) for key in keys)
        numeric_keys = [
            int.from_bytes(key.encode().ljust(max_bytes, b"\0")) for key in keys
        ]
    gap_indices = [
        i for i in range(1, len(keys)) if are_all or i != len(keys) - END_KEYS
    ]
    split_indices = sorted(
        nlargest(
            KEY_RANGES - 1,
            gap_indices,
            key=lambda i: numeric_keys[i] - numeric_keys[i - 1],
        )
    )
    # Put the widest range first so the filter short-circuits after two comparisons for most rows.
    spans = sorted(
        pairwise([0, *split_indices, len(keys)]),
        key=lambda span: numeric_keys[span[0]] - numeric_keys[span[1] - 1],
    )
    return [(keys[start], keys[stop - 1]) for start, stop in spans]


def _key_columns(key: JoinKey) -> tuple[str, ...]:
    return (key,) if isinstance(key, str) else key


def _has_null_key(rows: DataFrame, key: str) -> Column:
    return rows.filter(col(key).isNull()).exists()


def _fits_broadcast(table: DataFrame) -> bool:
    """Apply Spark's broadcast size check via the JVM, as PySpark exposes neither size nor threshold as a number."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(table) <= threshold


def _estimated_bytes(table: DataFrame) -> float:
    return float(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[JoinKey], num_partitions: int, min_rows: int
) -> dict[JoinKey, list[int]]:
    """For each join key, return the hashes of the values that would each fill half a shuffle partition."""
    key_hashes = {f"key_{index}": xxhash64(*key) for index, key in enumerate(keys)}
    # At most 2 * num_partitions values can each fill half a partition.
    num_counters = min(max(20 * num_partitions, 2000), MAX_COUNTERS)
    row_count, *top_items = heavy_hitters(
        rows, key_hashes, min(2 * num_partitions, num_counters), num_counters
    ).first() or [0]
    threshold = max(min_rows, row_count / num_partitions / 2)
    return {
        key: [item for item, count in items if count > threshold]
        for key, items in zip(keys, top_items)
    }
