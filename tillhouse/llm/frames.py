"""DataFrame helpers for operators that make multiple passes over a corpus."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    min_by,
    sha2,
    size,
    substring,
    transform,
    unhex,
)

from tillhouse.storage.workspace import materialize

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_ref_counts: dict[SparkSession, tuple[str, int]] = {}
_cleanup_lock = Lock()


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up the shuffle files used to compute it.

    Also stage per-key counts before joining them back: Spark's skew join handling applies only
    when both sides read directly from a shuffle, which an unmaterialized aggregate does not.
    """
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each action.

    The setting is session-wide, so it is reference counted and restored only by the last thread to exit.
    """
    with _cleanup_lock:
        original_value, ref_count = _cleanup_ref_counts.get(
            spark, (spark.conf.get(_SHUFFLE_CLEANUP_KEY), 0)
        )
        _cleanup_ref_counts[spark] = original_value, ref_count + 1
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            if remaining_refs := _cleanup_ref_counts.pop(spark)[1] - 1:
                _cleanup_ref_counts[spark] = original_value, remaining_refs
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


def deduplicate_by_signatures(
    df: DataFrame, key: str, signatures_column: str
) -> DataFrame:
    """Return the keys whose signature array does not overlap that of any lower key. Keys must be unique.

    If near-duplicates tend to share signatures, this keeps roughly one per group using only aggregations.
    """
    exploded_df = df.select(
        key,
        size(signatures_column).alias("_marks"),
        explode(signatures_column).alias("_mark"),
    )
    min_keys_df = exploded_df.groupBy("_mark").agg(
        F.min(key).alias(key), min_by("_marks", key).alias("_marks")
    )
    return (
        min_keys_df.groupBy(key, "_marks").count().filter("count = _marks").select(key)
    )


def digest(value: Column | str) -> Column:
    """Return a 128-bit hash of a string or binary value for use as a join key."""
    return unhex(substring(sha2(value, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``. Inlined in a lambda, it would run once per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def quoted(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
