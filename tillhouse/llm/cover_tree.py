"""Exact maximum inner product search (MIPS) within a score range, using a cover tree.

An extra dimension gives all vectors the same norm (Bachrach et al., 2014), so that the inner product
depends only on the angle. Each node of the tree (Beygelzimer, Kakade and Langford, 2006) covers a
spherical cap, with radii that shrink at each level. A node's centre and radius give lower and upper
bounds on the inner products of all its vectors.
"""

import heapq
import math
from typing import NamedTuple

import numpy as np

# The covering radius of level i is the angle pi / BASE ** i.
BASE = 1.3
# Nodes with fewer vectors are not worth computing bounds for, so their vectors become leaves of the parent.
MIN_BRANCH = 16
# Number of leaves verified per batch.
LEAF_BATCH = 256
# Squared norms below this limit guarantee that inner products do not overflow int64.
MAX_SQUARED_LENGTH = 2.0**62

# Safety margin added to every radius, well above the floating-point error of an angle.
_TOLERANCE = 1e-5
_NO_SCORE = np.iinfo(np.int64).min
_NO_ID = np.iinfo(np.int64).max


class QueryBatch(NamedTuple):
    """Integer query vectors, each with a label and an inclusive score range."""

    vectors: np.ndarray
    labels: np.ndarray
    low: np.ndarray
    high: np.ndarray


class CoverTree(NamedTuple):
    """Array-backed cover tree over labelled integer vectors with unique IDs. Node 0 is the root.

    The children of node ``n`` are the nodes ``child_edges[n]:child_edges[n + 1]``, and its leaves
    are the vectors ``leaf_edges[n]:leaf_edges[n + 1]``, sorted by ID.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    child_edges: np.ndarray
    leaf_edges: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray
    ) -> "CoverTree":
        """Build a cover tree. Requires at least one vector."""
        points = project_to_sphere(vectors)[0]
        id_order = np.argsort(ids)
        nodes, radii, leaves, child_edges = [(id_order[0], id_order)], [], [], [1]
        for centre, members in nodes:
            radii.append(_angles(points[members] @ points[centre]).max())
            clusters = (
                _split_cap(points, centre, members, radii[-1])
                if radii[-1] > _TOLERANCE
                else []
            )
            children = [
                cluster for cluster in clusters if len(cluster[1]) >= MIN_BRANCH
            ]
            nodes += children
            leaves.append(
                members[
                    ~np.isin(
                        members,
                        np.concatenate(
                            [
                                members[:0],
                                *(child_members for _, child_members in children),
                            ]
                        ),
                    )
                ]
            )
            child_edges.append(len(nodes))
        order = np.concatenate(leaves)
        centres = np.argsort(order)[[centre for centre, _ in nodes]]
        offsets = np.array(child_edges), np.cumsum([0, *map(len, leaves)])
        return cls(
            ids[order],
            labels[order],
            vectors[order],
            centres,
            np.array(radii),
            *offsets,
        )


class TopKSearch:
    """Find the top ``count`` vectors in a tree for each query by score, breaking ties by lowest ID.

    Candidates must score within the query's range and have the same label as the query, or a different
    one if ``same_label`` is false. All queries share one best-first traversal, which visits the node
    with the highest upper bound for any query. A node is pruned for a query when its bounds fall
    outside the score range or below the current k-th best score.
    """

    def __init__(
        self, tree: CoverTree, queries: QueryBatch, count: int, same_label: bool
    ):
        self._tree = tree
        self._queries = queries
        self._same_label = same_label
        self._scores = np.full((len(queries.low), count), _NO_SCORE)
        self._ids = np.full((len(queries.low), count), _NO_ID)
        self.verified = 0

        dim = tree.vectors.shape[1]
        vectors = np.pad(
            queries.vectors[:, :dim],
            [(0, 0), (0, max(0, dim - queries.vectors.shape[1]))],
        )
        norms, (points, radius) = np.linalg.norm(vectors, axis=1), project_to_sphere(
            tree.vectors
        )
        self._directions = vectors / np.maximum(norms, 1)[:, None]
        self._centres = points[tree.centres, :-1]
        self._scales = norms * radius
        # Multiplication is much faster in float64 than in int64, and is exact as long as no sum reaches 2 ** 53.
        dtype = np.float64 if self._scales.max(initial=0) < 2.0**52 else np.int64
        self._vectors = vectors.astype(dtype)
        self._leaves = tree.vectors.astype(dtype)

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, ID and score of each match, sorted by query and then by descending score."""
        all_queries = np.arange(len(self._scales))
        heap = [(0.0, 0, all_queries, np.full(len(all_queries), np.inf))]
        while heap:
            _, node, query_idx, upper_bounds = heapq.heappop(heap)
            query_idx = query_idx[upper_bounds >= self._scores[query_idx, -1]]
            if not len(query_idx):
                continue
            leaf_start, leaf_end = self._tree.leaf_edges[node : node + 2]
            for start in range(leaf_start, leaf_end, LEAF_BATCH):
                self._verify(query_idx, slice(start, min(start + LEAF_BATCH, leaf_end)))
            children = np.arange(*self._tree.child_edges[node : node + 2])
            lower_bounds, upper_bounds = self._bounds(query_idx, children)
            for child, is_active, child_upper in zip(
                children, lower_bounds <= upper_bounds, upper_bounds
            ):
                if is_active.any():
                    heapq.heappush(
                        heap,
                        (
                            -child_upper[is_active].max(),
                            child,
                            query_idx[is_active],
                            child_upper[is_active],
                        ),
                    )
        found = self._scores != _NO_SCORE
        return np.nonzero(found)[0], self._ids[found], self._scores[found]

    def _bounds(
        self, query_idx: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds per node and query, intersected with the query's score range."""
        angles = _angles(self._centres[nodes] @ self._directions[query_idx].T)
        radii = self._tree.radii[nodes, None] + _TOLERANCE
        scales = self._scales[query_idx]
        lower_bounds = scales * (
            np.cos(np.minimum(angles + radii, math.pi)) - _TOLERANCE
        )
        upper_bounds = scales * (np.cos(np.maximum(angles - radii, 0)) + _TOLERANCE)
        return np.maximum(lower_bounds, self._queries.low[query_idx]), np.minimum(
            upper_bounds, self._queries.high[query_idx]
        )

    def _verify(self, query_idx: np.ndarray, leaves: slice) -> None:
        scores = (self._vectors[query_idx] @ self._leaves[leaves].T).astype(np.int64)
        self.verified += scores.size
        min_scores = np.maximum(
            self._queries.low[query_idx], self._scores[query_idx, -1]
        )
        rows, columns = np.nonzero(
            (scores >= min_scores[:, None])
            & (scores <= self._queries.high[query_idx, None])
        )
        query_idx = query_idx[rows]
        ids = self._tree.ids[leaves][columns]
        scores = scores[rows, columns]
        is_eligible = (
            self._tree.labels[leaves][columns] == self._queries.labels[query_idx]
        ) == self._same_label
        is_better = is_eligible & (
            (scores > self._scores[query_idx, -1]) | (ids < self._ids[query_idx, -1])
        )
        if is_better.any():
            self._keep_best(query_idx[is_better], ids[is_better], scores[is_better])

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        updated_queries = np.unique(query_idx)
        count = self._scores.shape[1]
        query_idx = np.append(query_idx, np.repeat(updated_queries, count))
        ids = np.append(ids, self._ids[updated_queries])
        scores = np.append(scores, self._scores[updated_queries])
        order = np.lexsort((ids, ~scores, query_idx))
        top_k = order[
            query_idx[order].searchsorted(updated_queries)[:, None] + np.arange(count)
        ]
        self._ids[updated_queries], self._scores[updated_queries] = (
            ids[top_k],
            scores[top_k],
        )


def project_to_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Add a dimension that equalizes the norms, and return the unit vectors and the maximum norm used to scale them."""
    squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
    max_squared = max(squared_norms.max(), 1.0)
    return np.column_stack([vectors, np.sqrt(max_squared - squared_norms)]) / math.sqrt(
        max_squared
    ), math.sqrt(max_squared)


def _split_cap(
    points: np.ndarray, centre: int, members: np.ndarray, radius: float
) -> list[tuple[int, np.ndarray]]:
    """Split a node's cap into clusters at the first level with a smaller covering radius.

    Uses farthest-first traversal from the existing centre, adding centres until every point is within
    the level's radius of one. The centres are therefore separated by more than that radius.
    """
    level = math.floor(math.log(math.pi / radius, BASE) + 0.01) + 1
    min_cosine = math.cos(math.pi / BASE**level)
    member_points = points[members]
    centres = [centre]
    nearest = np.zeros(len(members), int)
    cosines = member_points @ points[centre]
    while cosines[farthest := cosines.argmin()] < min_cosine:
        new_cosines = member_points @ member_points[farthest]
        nearest[new_cosines > cosines] = len(centres)
        np.maximum(cosines, new_cosines, out=cosines)
        centres.append(members[farthest])
    return list(
        zip(
            centres,
            np.split(
                members[np.argsort(nearest, kind="stable")],
                np.cumsum(np.bincount(nearest)),
            ),
        )
    )


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
