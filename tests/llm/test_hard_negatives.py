"""Tests for the cover tree and hard negative mining against brute-force references."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tillhouse.llm import cover_tree, hard_negatives
from tillhouse.llm.cover_tree import (
    CoverTree,
    QueryBatch,
    TopKSearch,
    project_to_sphere,
)
from tillhouse.llm.hard_negatives import mine_hard_negatives
from tillhouse.operators.literals import literal_rows

EMBEDDING_SCHEMA = "vec_id long, label int, embedding array<double>"


def generate_clustered_vectors(
    count: int, dimension: int, seed: int, scale: float = 100
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(25, dimension)) * rng.uniform(0.3, 1, size=(25, 1))
    points = centres[rng.integers(25, size=count)] + 0.05 * rng.normal(
        size=(count, dimension)
    )
    return np.floor(scale * points).astype(int)


def brute_force_triplets(rows: list[tuple], anchors: list[int]) -> list[tuple]:
    labels = {vec_id: label for vec_id, label, _ in rows}
    vectors = {
        vec_id: [math.floor(256 * value) for value in vector]
        for vec_id, _, vector in rows
    }
    triplets = []
    for anchor in anchors:
        scores = {
            vec_id: sum(x * y for x, y in zip(vectors[anchor], vector))
            for vec_id, vector in vectors.items()
        }
        ranked = sorted(
            set(scores) - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive in [
            vec_id for vec_id in ranked if labels[vec_id] == labels[anchor]
        ][:5]:
            candidates = [
                n
                for n in ranked
                if 80 * scores[positive] <= 100 * scores[n] <= 100 * scores[positive]
            ]
            for rank, negative in enumerate(
                [n for n in candidates if labels[n] != labels[anchor]][:5], 1
            ):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def collect_mined_triplets(spark, rows: list[tuple], anchor_stride: int) -> list[tuple]:
    df = literal_rows(spark, rows, EMBEDDING_SCHEMA).withColumns(
        dict.fromkeys(["id", "score", "vector"], lit("extra"))
    )
    return sorted(
        map(
            tuple, mine_hard_negatives(df, col("vec_id") % anchor_stride == 0).collect()
        )
    )


def test_caps_satisfy_covering_and_separation_invariants():
    tree = CoverTree.build(
        np.arange(2000), np.zeros(2000, int), generate_clustered_vectors(2000, 6, 1)
    )
    points = project_to_sphere(tree.vectors)[0]
    assert sorted(tree.ids) == list(range(2000)) and np.allclose(
        np.linalg.norm(points, axis=1), 1
    )

    def angles_from_centre(cap: int, indices) -> np.ndarray:
        return np.arccos(np.clip(points[indices] @ points[tree.centres[cap]], -1, 1))

    def validate_subtree(cap: int) -> list[int]:
        children = range(*tree.child_edges[cap : cap + 2])
        for left, right in combinations(children, 2):
            assert angles_from_centre(left, tree.centres[right]) > max(
                tree.radii[left], tree.radii[right]
            )
        assert all(tree.radii[child] < tree.radii[cap] for child in children)
        members = [
            *range(*tree.leaf_edges[cap : cap + 2]),
            *(row for child in children for row in validate_subtree(child)),
        ]
        assert angles_from_centre(cap, members).max() == pytest.approx(
            tree.radii[cap], abs=1e-6
        )
        return members

    assert sorted(validate_subtree(0)) == list(range(2000)) and len(tree.radii) > 25


@pytest.mark.parametrize("same_label", [True, False])
@pytest.mark.parametrize(("width", "size"), [(2, 3), (6, 100), (64, 100), (4, 2e8)])
def test_top_k_search_matches_full_scan(monkeypatch, width, size, same_label):
    monkeypatch.setattr(cover_tree, "MIN_BRANCH", 3)
    rng = np.random.default_rng(2)
    vectors = generate_clustered_vectors(900, width, 2, size)
    vectors[:300], vectors[300:305] = vectors[0], 0
    ids = rng.permutation(900) - 450
    labels = rng.integers(3, size=900)
    query_vectors = vectors[280:380]
    scores = query_vectors @ vectors.T
    low, high = np.sort(
        np.take_along_axis(scores, rng.integers(900, size=(100, 2)), axis=1)
    ).T
    queries = QueryBatch(query_vectors, labels[280:380], low, high)

    expected = []
    for query, row in enumerate(scores):
        mask = (
            (row >= low[query])
            & (row <= high[query])
            & ((labels == queries.labels[query]) == same_label)
        )
        expected += [
            (query, vec_id, -score)
            for score, vec_id in sorted(zip(-row[mask], ids[mask]))[:4]
        ]
    assert (
        list(
            zip(
                *TopKSearch(
                    CoverTree.build(ids, labels, vectors), queries, 4, same_label
                ).run()
            )
        )
        == expected
    )


def test_top_k_search_prunes_caps_outside_score_range():
    vectors = generate_clustered_vectors(4000, 8, 3)
    tree = CoverTree.build(np.arange(4000), np.arange(4000) % 5, vectors)
    query_vectors = vectors[:50]
    medians = np.median(query_vectors @ vectors.T, axis=1).astype(int)
    search = TopKSearch(
        tree,
        QueryBatch(query_vectors, np.zeros(50, int), medians - 100, medians),
        5,
        same_label=False,
    )
    assert len(search.run()[0]) > 100

    points, radius = project_to_sphere(tree.vectors)
    norms = np.linalg.norm(query_vectors, axis=1)
    angles = np.arccos(
        np.clip(points[tree.centres, :-1] @ query_vectors.T / norms, -1, 1)
    )
    min_angles, max_angles = (
        np.arccos(score / norms / radius) for score in (medians, medians - 100)
    )
    overlaps_range = (
        np.maximum(min_angles - angles, angles - max_angles)
        <= tree.radii[:, None] + 1e-4
    )
    assert (
        search.verified
        <= (np.diff(tree.leaf_edges) @ overlaps_range).sum()
        < 50 * 4000 / 2
    )


@pytest.mark.parametrize(("tree_vectors", "batch_queries"), [(4096, 4096), (45, 40)])
def test_mined_triplets_match_brute_force(
    spark, spread_out, monkeypatch, tree_vectors, batch_queries
):
    monkeypatch.setattr(hard_negatives, "TREE_VECTORS", tree_vectors)
    monkeypatch.setattr(hard_negatives, "BATCH_QUERIES", batch_queries)
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(450, 12)) / 4
    matrix[::3] = matrix[0]
    rows = [
        (i - 20, int(rng.integers(4)), vector)
        for i, vector in enumerate(matrix.tolist())
    ]
    rows += [
        (500, 1, [0.0] * 12),
        (501, 2, []),
        (510, 2, [0.5, -0.25]),
        (520, 9, [1.0] * 12),
    ]
    rows += [(530, 8, [1.0] * 12), (531, 8, [-1.0] * 12)]
    invalid_rows = [
        (600, None, [1.0]),
        (610, 1, None),
        (620, 1, [None, 1.0]),
        (630, 1, [math.nan]),
        (None, 1, [9.0]),
    ]
    invalid_rows += [(640, 1, [-math.inf]), (650, 1, [1e30])]
    expected = brute_force_triplets(
        rows, [vec_id for vec_id, *_ in rows if vec_id % 10 == 0]
    )
    assert (
        collect_mined_triplets(spark, [*rows, *invalid_rows, *rows[:30]], 10)
        == expected
        and len(expected) > 900
    )


def test_score_range_bounds_are_inclusive(spark):
    scores = {1: 100, 2: 101, 3: 100, 4: 80, 5: 79}
    rows = [
        (0, 0, [1 / 256]),
        *((vec_id, int(vec_id > 1), [score / 256]) for vec_id, score in scores.items()),
    ]
    assert collect_mined_triplets(spark, rows, 100) == [
        (0, 1, 1, 3, 100, 100),
        (0, 1, 2, 4, 100, 80),
    ]


def test_returns_no_triplets_without_rows_or_anchors(spark):
    assert (
        collect_mined_triplets(spark, [], 10)
        == collect_mined_triplets(
            spark, [(1, 0, [1.0]), (2, 0, [1.0]), (3, 1, [1.0])], 10
        )
        == []
    )
