"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence.

Implements a partition-based similarity join (Li, Deng, Wang and Feng, 2011) using only built-in
DataFrame functions. A line whose length allows k edits is split into k + 1 segments, so at least one
is unchanged by those edits, and is indexed by length and segment. Each line probes the indexes for
its own and slightly shorter lengths with the few substrings that could match that segment. Only
hashes are shuffled until candidate lines are found. Hot keys, which are segments shared by many
lines, are partitioned again on the rest of the line.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    array_join,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.crowded_segments import split_hot_keys
from tillhouse.llm.edit_distance import bigram_parity, within_edits
from tillhouse.llm.frames import let, quoted, stage
from tillhouse.operators.joins import salted_join_with_counts
from tillhouse.operators.sieve import apply_bloom_filter

# Hot key threshold: up to this many lines sharing a segment are compared directly.
CROWD_LINES = 128
# Hot keys that further partitioning can't split are hashed into slices of this size, searched by separate tasks.
SLICE_LINES = 2048

_FINGERPRINT_COLUMNS = ("hash_1", "hash_2")
_POSITION_COLUMNS = ("doc", "line_no")


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
    chars_per_edit: int = 16,
) -> DataFrame:
    """Deduplicate lines across documents, adding ``n_lines`` and ``removed_lines`` (zero-based line numbers).

    Lines are split on LF and ordered by document id, then by position. A line is removed if it is an exact
    or near duplicate of an earlier line, even if that line is also removed. The edit distance threshold is
    ``max_edits`` if both lines have at least ``min_chars`` characters, and otherwise one edit per
    ``chars_per_edit`` characters of the shorter line, capped at ``max_edits``. The defaults allow two edits
    from 32 characters and one from 16. Shorter lines must match exactly, as one edit often changes their meaning.

    Blank lines and null text are preserved, and lines and texts are never truncated for comparison.
    Rows with the same id are treated as one document and have the same lines removed. Rows with a null id
    are passed through without being compared.
    """
    if min_chars <= max_edits:
        raise ValueError("min_chars must exceed max_edits, so that no segment is empty")
    if chars_per_edit < 2:
        raise ValueError(
            "chars_per_edit must be at least 2, so that no segment is empty"
        )
    # Minimum line length for each allowed edit distance.
    min_lengths = {
        edits: min(edits * chars_per_edit, min_chars)
        for edits in range(1, max_edits + 1)
    }
    lines = _lines(docs, id_column, text_column)
    distinct_lines = stage(
        lines.select(
            *_FINGERPRINT_COLUMNS,
            struct(*_POSITION_COLUMNS).alias("place"),
            _probe_keys(max_edits, min_lengths).alias("keys")
        )
        .groupBy(*_FINGERPRINT_COLUMNS)
        .agg(
            F.min("place").alias("first"),
            count("*").alias("copies"),
            any_value("keys").alias("keys"),
        )
    )
    repeated_lines = salted_join_with_counts(
        lines.drop("line"),
        distinct_lines.filter("copies > 1"),
        _FINGERPRINT_COLUMNS,
        "copies",
        _POSITION_COLUMNS,
    )
    exact_duplicates = repeated_lines.filter(
        struct(*_POSITION_COLUMNS) != col("first")
    ).select(*_POSITION_COLUMNS)
    near_duplicates = _find_near_duplicate_lines(
        lines, _shared_segments(distinct_lines, max_edits), max_edits, min_lengths
    )
    removals_by_doc = stage(
        exact_duplicates.union(near_duplicates)
        .groupBy("doc")
        .agg(sort_array(collect_set("line_no")).alias("numbers"))
    )

    # Pack the document columns into a struct to avoid column name collisions in the join.
    packed_df = docs.select(
        quoted(id_column).alias("doc"), struct(*map(quoted, docs.columns)).alias("row")
    )
    joined_df = packed_df.join(removals_by_doc.hint("shuffle_hash"), "doc", "left")
    text = col("row")[text_column]
    line_numbers = col("numbers")
    output_columns = {
        name: col("row")[name]
        for name in docs.columns
        if name.lower() not in ("n_lines", "removed_lines")
    }
    output_columns[text_column] = when(
        line_numbers.isNull() | text.isNull(), text
    ).otherwise(_remove_lines(text, line_numbers))
    output_columns["n_lines"] = (
        when(text != "", size(split(text, "\n"))).otherwise(0).cast("long")
    )
    output_columns["removed_lines"] = coalesce(line_numbers, array())
    return joined_df.select(
        *(value.alias(name) for name, value in output_columns.items())
    )


def find_line_subset_ids(
    docs: DataFrame,
    original_docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ids of non-blank documents whose lines all appear in the original with the same id."""

    def hash_lines(df: DataFrame, output_column: str) -> DataFrame:
        hashes = transform(split(quoted(text_column), "\n"), lambda line: F.hash(line))
        return df.filter(quoted(text_column).rlike(r"\S")).select(
            quoted(id_column).alias("doc"), hashes.alias(output_column)
        )

    joined_df = hash_lines(docs, "left_over").join(
        hash_lines(original_docs, "original"), "doc"
    )
    return joined_df.filter("size(array_except(left_over, original)) = 0").select(
        col("doc").alias(id_column)
    )


def _lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    lines = docs.select(
        quoted(id_column).alias("doc"), posexplode(split(quoted(text_column), "\n"))
    )
    lines = lines.toDF(*_POSITION_COLUMNS, "line").filter(
        col("doc").isNotNull() & (btrim("line", lit(" \t\r\f\v")) != "")
    )
    return lines.withColumns(
        {name: xxhash64(lit(name), "line") for name in _FINGERPRINT_COLUMNS}
    )


def _by_allowed_edits(
    length: Column,
    min_lengths: dict[int, int],
    value: Callable[[int], Column],
    least: int = 1,
) -> Column:
    """Return ``value(edits)`` for the maximum edits allowed at ``length``, or null if that is below ``least``."""
    result = lit(None)
    for edits in sorted(min_lengths):
        if edits >= least:
            result = when(length >= min_lengths[edits], value(edits)).otherwise(result)
    return result


def _probe_keys(max_edits: int, min_lengths: dict[int, int]) -> Column:
    """Build lookup keys by hashing (indexed length, segment number, substring), with the line's own segments first.

    If segment ``i`` is the first unchanged segment, it is shifted by at most ``i`` relative to the start and
    by at most the allowed edits minus ``i`` relative to the end. Probes invalid for the indexed length are null.
    """
    num_segments = max_edits + 1
    probes = [
        (length_diff, shift, segment)
        for length_diff in range(num_segments)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(shift - length_diff) <= max_edits - segment
    ]

    def build_key(length: Column, length_diff: int, shift: int, segment: int) -> Column:
        indexed_length = length - length_diff

        def hash_segment(edits: int) -> Column:
            bounds = (segment, segment + 1)
            start, stop = (
                floor(indexed_length.cast("long") * bound / (edits + 1)).cast("int")
                for bound in bounds
            )
            return xxhash64(
                indexed_length,
                lit(segment),
                substring("line", start + shift + 1, stop - start),
            )

        return _by_allowed_edits(
            indexed_length,
            min_lengths,
            hash_segment,
            least=segment + abs(shift - length_diff),
        ).cast("long")

    sorted_probes = sorted(probes, key=lambda probe: probe[:2] != (0, 0))
    return let(
        F.length("line"),
        lambda length: array(*(build_key(length, *probe) for probe in sorted_probes)),
    )


def _shared_segments(distinct_lines: DataFrame, max_edits: int) -> DataFrame:
    """Return ``key, doc, line_no, indexed`` rows for the segments each line shares with another line."""
    num_segments = max_edits + 1
    segment_index = distinct_lines.select(
        "first.*", explode(F.slice("keys", 1, num_segments)).alias("key")
    ).filter("key IS NOT NULL")
    # The aggregated position is only used when exactly one line has the segment.
    segment_index = segment_index.groupBy("key").agg(
        count("*").alias("holders"),
        F.min("doc").alias("sole_doc"),
        F.min("line_no").alias("sole_line_no"),
    )
    probes = distinct_lines.select("first.*", posexplode("keys").alias("number", "key"))
    probes = probes.select(
        "key", *_POSITION_COLUMNS, (col("number") < num_segments).alias("indexed")
    )
    hits = salted_join_with_counts(
        probes, stage(segment_index), "key", "holders", _POSITION_COLUMNS
    )
    hits = hits.filter("holders > 1 OR doc != sole_doc OR line_no != sole_line_no")
    probe_entry = struct(*_POSITION_COLUMNS, "indexed")
    singleton_entry = expr(
        "struct(sole_doc AS doc, sole_line_no AS line_no, true AS indexed)"
    )
    matched_entries = when(col("holders") > 1, array(probe_entry)).otherwise(
        array(probe_entry, singleton_entry)
    )
    return stage(hits.select("key", inline(matched_entries)))


def _find_near_duplicate_lines(
    lines: DataFrame,
    shared_segments: DataFrame,
    max_edits: int,
    min_lengths: dict[int, int],
) -> DataFrame:
    """Return the positions of lines that are near duplicates of an earlier line."""
    hot_keys = stage(
        shared_segments.groupBy("key").count().filter(col("count") > CROWD_LINES)
    )
    segments = collect_set(
        struct("key", "indexed", col("count").isNotNull().alias("crowded"))
    ).alias("segments")
    segments_by_line = (
        salted_join_with_counts(
            shared_segments, hot_keys, "key", "count", _POSITION_COLUMNS, "left"
        )
        .groupBy(*_POSITION_COLUMNS)
        .agg(segments)
    )
    candidate_lines = apply_bloom_filter(
        lines.select(*_POSITION_COLUMNS, "line"), shared_segments, *_POSITION_COLUMNS
    ).join(segments_by_line, list(_POSITION_COLUMNS))
    allowed_edits = _by_allowed_edits(F.length("line"), min_lengths, lit).cast("int")
    entries = stage(
        candidate_lines.withColumns(
            {"parity": bigram_parity(col("line")), "allowed": allowed_edits}
        )
    )
    entries = entries.select(
        *_POSITION_COLUMNS, "line", "parity", "allowed", inline("segments")
    )

    unskewed_entries = entries.filter("NOT crowded").withColumn("slice", lit(0))
    duplicates = _with_earlier_match(unskewed_entries, unskewed_entries, max_edits)
    if hot_keys.isEmpty():
        return duplicates
    return duplicates.union(
        _matches_in_slices(
            split_hot_keys(entries.filter("crowded"), max_edits, CROWD_LINES), max_edits
        )
    )


def _matches_in_slices(entries: DataFrame, max_edits: int) -> DataFrame:
    """Find near duplicates within hot keys by hashing each key's entries into slices.

    Indexed lines are compared with all entries for their key; probe-only lines with just the indexed entries.
    """

    def assign_slices(df: DataFrame, count_column: str) -> DataFrame:
        num_slices = ceil(col(count_column) / SLICE_LINES)
        slice_columns = {
            "key": xxhash64("key", lit(count_column)),
            "slices": num_slices,
            "slice": pmod(xxhash64(*_POSITION_COLUMNS), num_slices),
        }
        return df.withColumns(slice_columns)

    probe_targets = entries.filter("indexed AND entries > indexed_entries")
    earlier = assign_slices(entries, "entries").union(
        assign_slices(probe_targets, "indexed_entries")
    )
    later = assign_slices(entries.filter("indexed"), "entries").union(
        assign_slices(entries.filter("NOT indexed"), "indexed_entries")
    )

    # In a large group of near duplicates, most lines match within their own slice. Only the rest search all slices.
    matched_df = stage(_with_earlier_match(later, earlier, max_edits))
    unmatched_df = later.filter("slices > 1").join(
        matched_df, list(_POSITION_COLUMNS), "left_anti"
    )
    unmatched_df = unmatched_df.withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    )
    return matched_df.union(
        _with_earlier_match(unmatched_df, earlier.filter("slices > 1"), max_edits)
    )


def _with_earlier_match(
    later: DataFrame, earlier: DataFrame, max_edits: int
) -> DataFrame:
    """Return the positions of lines in ``later`` that match a preceding line in ``earlier``.

    The semi-join stops at each line's first match and avoids materialising pairs.
    """
    same_key_and_slice = expr("later.key = earlier.key AND later.slice = earlier.slice")
    allowed_edits = F.least("later.allowed", "earlier.allowed")
    is_candidate = (
        expr("bit_count(later.parity ^ earlier.parity)") <= 4 * allowed_edits
    ) & expr(
        """(later.indexed OR earlier.indexed)
        AND (earlier.doc < later.doc OR earlier.doc = later.doc AND earlier.line_no < later.line_no)"""
    )
    is_match = when(
        is_candidate,
        within_edits(col("later.line"), col("earlier.line"), max_edits, allowed_edits),
    )
    return (
        later.alias("later")
        .join(earlier.alias("earlier"), same_key_and_slice & is_match, "left_semi")
        .select(*_POSITION_COLUMNS)
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let(split(text, "\n"), join_remaining_lines)
