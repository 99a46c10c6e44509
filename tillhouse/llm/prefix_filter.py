"""Regroup an oversized group of sets by prefix filtering, without losing similar pairs (Xiao et al., 2008).

Elements are sorted by ascending frequency. The overlap of two sets is bounded by the number of elements
either has from their first shared element onward, and a Jaccard similarity of t requires an overlap of
t / (1 + t) times their combined size. Each position therefore implies a maximum size for a matching set
(``room``), and an element is indexed only while a match is still possible. For documents that share
little besides a template, the prefix ends before the template's elements.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    explode,
    expr,
    min_by,
    size,
    sort_array,
    struct,
)

from tillhouse.llm.frames import stage
from tillhouse.operators.joins import salted_join_with_counts


def rare_element_groups(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return candidate groups as ``group``, ``id``, ``weight`` and ``slack`` rows for ``link_within_groups``.

    ``sets`` is a materialised table of ``id``, ``weight``, ``unsettled`` and distinct ``elements``. Every
    pair that meets the similarity threshold and has an ``unsettled`` member shares a group in which the
    smaller set has non-negative slack. Posting lists with the same highest-slack member are merged into
    one group, so near duplicates are not compared again for each shared element.
    """
    numerator, denominator = similarity.as_integer_ratio()
    set_cols = ["id", "weight", "unsettled", "size"]
    sized = sets.withColumn("size", size("elements").cast("long"))
    exploded = sized.select(*set_cols, explode("elements").alias("element"))
    frequencies = stage(
        exploded.groupBy("element")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    by_frequency = sort_array(collect_set(struct("holders", "element")))[
        "element"
    ].alias("shared")
    ordered = (
        salted_join_with_counts(exploded, frequencies, "element", "holders", "id")
        .groupBy(*set_cols)
        .agg(by_frequency)
    )

    postings = ordered.selectExpr(
        *set_cols, "bigint(size(shared)) AS n", "posexplode(shared) AS (at, element)"
    )
    postings = postings.filter(expr(f"(n - at) * {denominator} >= size * {numerator}"))
    max_match_size = expr(
        f"(n - at) * {numerator + denominator} div {numerator} - size"
    )
    postings = stage(
        postings.select(
            *set_cols,
            "element",
            max_match_size.alias("room"),
            (max_match_size - col("size")).alias("slack"),
        )
    )

    list_stats = postings.groupBy("element").agg(
        min_by("id", struct(-col("slack"), "id")).alias("group"),
        count("*").alias("length"),
        F.min("size").alias("smallest"),
        F.max("room").alias("most_room"),
        ((count("*") > 1) & bool_or("unsettled") & (F.max("slack") >= 0)).alias(
            "has_pairs"
        ),
    )
    with_stats = salted_join_with_counts(
        postings, stage(list_stats.filter("has_pairs")), "element", "length", "id"
    )
    candidates = with_stats.filter("room >= smallest AND size <= most_room")
    return stage(
        candidates.groupBy("group", "id").agg(
            F.max("weight").alias("weight"), F.max("slack").alias("slack")
        )
    )
