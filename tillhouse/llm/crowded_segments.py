"""Recursively split hot segment keys until each has few enough lines for pairwise comparison.

Lines generated from a template all collide on the segments that contain its fixed text. An edit
affects only one segment regardless of the split points, so each hot key can use its own. These give
each segment an equal share of the positions where the lines vary, ignoring the text they have in
common. The new keys are derived from the parent key, and any that are still hot are split again.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count_if,
    floor,
    inline,
    least,
    length,
    lit,
    log,
    pmod,
    posexplode,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from tillhouse.llm.frames import stage
from tillhouse.operators.joins import salted_join_with_counts, lookup
from tillhouse.operators.sieve import apply_bloom_filter

# Approximate number of lines sampled per hot key to choose split points. Affects performance, never the matches.
PROFILE_LINES = 64

_POSITION_COLUMNS = ("doc", "line_no")


def split_hot_keys(
    entries: DataFrame, max_edits: int, hot_key_threshold: int
) -> DataFrame:
    """Replace hot keys with finer ones, so that near-duplicate lines that shared a key still share one.

    Each entry has a ``key``, ``doc``, ``line_no``, ``line``, the number of ``allowed`` edits, and an
    ``indexed`` flag that is false if it only probes the key. The result adds the per-key counts ``entries``
    and ``indexed_entries``. Each level multiplies the entries per line, so the threshold doubles per level
    to justify the cost. This also guarantees termination for lines that no split can separate.
    """
    results = []
    for level in count():
        entries = _filter_shared_keys(entries)
        hot_entries = entries.filter(
            col("indexed") & (col("indexed_entries") > hot_key_threshold << level)
        )
        if hot_entries.isEmpty():
            return reduce(DataFrame.unionByName, [*results, entries])
        with_splits = lookup(
            entries,
            {"key": stage(_balanced_split_points(hot_entries, max_edits))},
            spread_by=_POSITION_COLUMNS,
        )
        results.append(with_splits.filter("cuts IS NULL").select(entries.columns))
        passthrough_columns = entries.drop(
            "key", "indexed", "entries", "indexed_entries"
        ).columns
        with_probes = stage(
            with_splits.filter("cuts IS NOT NULL").select(
                *passthrough_columns, _probes(max_edits).alias("probes")
            )
        )
        entries = with_probes.select(*passthrough_columns, inline("probes"))


def _filter_shared_keys(entries: DataFrame) -> DataFrame:
    key_counts = entries.groupBy("key").agg(
        F.count("*").alias("entries"), count_if("indexed").alias("indexed_entries")
    )
    key_counts = stage(key_counts.filter("entries > 1 AND indexed_entries > 0"))
    return stage(
        salted_join_with_counts(
            apply_bloom_filter(entries, key_counts, "key"),
            key_counts,
            "key",
            "entries",
            _POSITION_COLUMNS,
        )
    )


def _balanced_split_points(indexed_entries: DataFrame, max_edits: int) -> DataFrame:
    """Return each key's allowed ``edits`` and split points (``cuts``), from 0 to its indexed lines' common length."""
    sampled = indexed_entries.filter(
        pmod(xxhash64("key", *_POSITION_COLUMNS), col("indexed_entries"))
        < PROFILE_LINES
    )
    chars = sampled.select(
        "key", col("allowed").alias("edits"), posexplode(split("line", ""))
    )
    char_counts = chars.groupBy(chars.columns).count()
    # Weight each position by its collision entropy, which is higher where two lines are less likely to match.
    entropy = log(F.pow(F.sum("count"), 2) / F.sum(F.pow("count", 2))) + 1e-9
    positions = char_counts.groupBy("key", "edits", "pos").agg(entropy.alias("variety"))
    key_window = Window.partitionBy("key")
    cumulative_share = (
        F.sum("variety").over(key_window.orderBy("pos")) - col("variety") / 2
    ) / F.sum("variety").over(key_window)
    segmented = positions.withColumn(
        "segment", least(floor(cumulative_share * (col("edits") + 1)), col("edits"))
    )
    split_points = array(
        *(
            count_if(col("segment") < boundary).cast("int")
            for boundary in range(max_edits + 2)
        )
    )
    return segmented.groupBy("key", "edits").agg(split_points.alias("cuts"))


def _probes(max_edits: int) -> Column:
    """Build the refined ``key`` and ``indexed`` flag for each substring that could be the first unedited segment."""
    split_points = col("cuts")
    length_diff = length("line") - split_points[max_edits + 1]

    def build_probe(segment: int, shift: int) -> Column:
        text = substring(
            "line",
            split_points[segment] + shift + 1,
            split_points[segment + 1] - split_points[segment],
        )
        indexed = col("indexed") if shift == 0 else lit(False)
        entry = struct(
            xxhash64("key", lit(segment), text).alias("key"), indexed.alias("indexed")
        )
        return when(F.abs(length_diff - shift) <= col("edits") - segment, entry)

    probes = [
        build_probe(segment, shift)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
    ]
    return array_distinct(array_compact(array(*probes)))
