"""Test the generic operators against brute-force results on multi-partition data with a skewed key."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.support import assert_same_rows, tuples
from tillhouse.operators import dedup, joins, ordering
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import frequent_pairs
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.literals import literal_rows
from tillhouse.operators.quantiles import approx_quantiles
from tillhouse.operators.parallel import run_in_parallel

pytestmark = pytest.mark.usefixtures("spread_out")

_rng = random.Random(0)
_AMOUNTS = [None, *range(-9, 50)]
VALUES = [
    (seq, _rng.choice(["hot", None, f"k{seq % 40}"]), _rng.choice(_AMOUNTS))
    for seq in range(600)
]
BASKETS = {
    f"b{number}": set(_rng.sample(range(14), _rng.randint(1, 7)))
    for number in range(60)
} | {f"wide{number}": set(range(number, 30)) for number in range(5)}


@pytest.fixture
def rows(spark):
    return literal_rows(
        spark, VALUES, "seq bigint, key string, amount bigint"
    ).repartition(5)


@pytest.fixture
def members(spark):
    pairs = [(basket, item) for basket, items in BASKETS.items() for item in items]
    return literal_rows(spark, pairs, "basket string, item int")


def test_keep_first_and_keep_last_preserve_complete_rows_and_group_null_keys(rows):
    last_by_key = {row[1]: row for row in VALUES}
    first_by_key = {row[1]: row for row in reversed(VALUES)}
    key_counts = Counter(row[1] for row in VALUES)
    assert set(tuples(dedup.keep_first(rows, ["key"], "seq"))) == set(
        first_by_key.values()
    )
    assert set(tuples(dedup.keep_last(rows, ["key"], "seq"))) == set(
        last_by_key.values()
    )
    with_counts = dedup.keep_last_with_count(rows, ["key"], "seq", "copies")
    assert set(tuples(with_counts)) == {
        (*row, key_counts[key]) for key, row in last_by_key.items()
    }


def test_keep_any_returns_one_input_row_per_key(rows):
    deduplicated = tuples(dedup.keep_any(rows, ["key"]))
    assert set(deduplicated) <= set(VALUES)
    assert Counter(row[1] for row in deduplicated) == Counter(
        {row[1] for row in VALUES}
    )


@pytest.mark.parametrize("count", [200, 2000])
def test_top_n_per_key_uses_two_stages_for_large_n(spark, count):
    numbers = spark.range(0, 9000, 1, 6).withColumn("key", col("id") % 3 == 0)
    top_n = dedup.top_n_per_key(numbers, ["key"], [desc("id")], count)
    assert tuples(top_n.filter("key"), "position", "id") == [
        (rank, 9000 - 3 * rank) for rank in range(1, count + 1)
    ]
    assert top_n.count() == 2 * count
    assert "_group" in top_n._jdf.queryExecution().executedPlan().toString()


def test_approx_quantiles_weights_partitions_by_row_count(spark):
    numbers = spark.range(0, 100, 1, 3).union(spark.range(100, 100_000, 1, 2))
    ((count, (p01, median)),) = approx_quantiles(
        numbers, [], "id", [0.01, 0.5]
    ).collect()
    assert count == 100_000 and abs(p01 - 1000) < 100 and abs(median - 50_000) < 100


@pytest.mark.parametrize("min_hot_rows", [10, 10**6])
def test_lookup_matches_left_join_with_and_without_salting(rows, min_hot_rows):
    lookup_table = (
        rows.filter("key IS NULL OR key != 'k3'")
        .groupBy("key")
        .agg(F.max("seq").alias("last"))
    )
    joined = joins.lookup(
        rows, {"key": lookup_table}, spread_by="seq", min_hot_rows=min_hot_rows
    )
    assert_same_rows(joined, joins.null_safe_join(rows, lookup_table, ["key"], "left"))


def test_lookup_distributes_hot_key_across_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": 16})
    facts = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_table = spark.range(90_000).selectExpr("id AS key", "-id AS value")
    joined = joins.lookup(facts, {"key": lookup_table}, spread_by="id")
    partition_sizes = [
        row[1]
        for row in joined.groupBy(spark_partition_id()).agg(F.count("value")).collect()
    ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 15_000


def test_semi_join_and_anti_join_match_null_keys(spark, rows):
    batch = literal_rows(spark, [(None,), ("k3",), ("new",)], "key string")
    assert set(tuples(joins.semi_join(rows, batch, ["key"]))) == {
        row for row in VALUES if row[1] in (None, "k3")
    }
    assert tuples(joins.anti_join(batch, rows, ["key"])) == [("new",)]


@pytest.mark.parametrize("max_blocks", [2, ordering.MAX_BLOCKS])
def test_row_numbers_follow_sort_order_without_gaps(rows, monkeypatch, max_blocks):
    monkeypatch.setattr(ordering, "MAX_BLOCKS", max_blocks)
    numbered = ordering.with_row_number(rows, ordering.nulls_last("key", "seq"))
    assert 1 < numbered.select(spark_partition_id()).distinct().count() <= max_blocks
    expected = sorted(VALUES, key=lambda row: (row[1] is None, row[1], row[0]))
    assert tuples(numbered, "position", "seq") == [
        (position, row[0]) for position, row in enumerate(expected, 1)
    ]


def test_running_totals_span_partitions_and_ignore_nulls(rows):
    totals = ordering.with_running_totals(rows, ["seq"], so_far=col("amount"))
    assert tuples(totals, "seq", "so_far") == list(
        enumerate(accumulate(row[2] or 0 for row in VALUES))
    )


def test_with_previous_row_lags_across_partitions(rows):
    lagged = ordering.with_previous_row(rows, ["seq"], ["seq", "key"]).selectExpr(
        "seq", "previous.key AS before"
    )
    assert set(tuples(lagged)) == set(
        enumerate([None, *(row[1] for row in VALUES[:-1])])
    )


def test_quantiles_are_exact(rows):
    probabilities = {"low": Fraction(1, 4), "high": Fraction(3, 4), "top": Fraction(1)}
    expected = set()
    for key in {row[1] for row in VALUES}:
        amounts = sorted(
            row[2] for row in VALUES if row[1] == key and row[2] is not None
        )
        expected.add(
            (
                key,
                *(
                    amounts[-(-len(amounts) * p // 1) - 1]
                    for p in probabilities.values()
                ),
            )
        )
    result = ordering.exact_quantiles(
        rows.dropna(subset="amount"), "key", "amount", "seq", **probabilities
    )
    assert set(tuples(result)) == expected


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = [(node, node + 1) for node in range(60)]
    star = [(150, leaf) for leaf in range(100, 140)]
    result = connected_components(
        literal_rows(spark, [*chain, *star, (200, 201)], "a int, b int")
    )
    components = [range(61), [*range(100, 140), 150], [200, 201]]
    assert tuples(result) == [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]


@pytest.mark.parametrize(("min_count", "wide_basket"), [(1, 4), (4, 4), (9, 64)])
def test_pair_counts_are_exact_regardless_of_wide_basket_threshold(
    members, min_count, wide_basket
):
    item_counts = Counter(item for items in BASKETS.values() for item in items)
    pair_counts = Counter(
        pair for items in BASKETS.values() for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_count
    ]
    assert tuples(frequent_pairs(members, min_count, wide_basket)) == sorted(expected)


def test_finds_frequent_itemsets_of_all_sizes(members):
    expected = [
        (list(items), count)
        for size in range(2, 15)
        for items in combinations(range(14), size)
        if (count := sum(basket >= set(items) for basket in BASKETS.values())) >= 8
    ]
    assert max(len(items) for items, _ in expected) >= 4
    assert tuples(frequent_itemsets(members, 8)) == sorted(expected)


def test_parallel_actions_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda divisor: results.append(6 // divisor), [0, 1, 2, 3]
        )
    assert sorted(results) == [2, 3, 6]
