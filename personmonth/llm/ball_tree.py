"""Per-shard ball tree for batched maximum inner product search.

The inner product of a query ``q`` with any point in a ball is at most
``dot(q, center) + norm(q) * radius`` (Ram and Gray, "Maximum Inner-Product Search Using Cone
Trees", 2012).
"""

import heapq
import io
import math
from dataclasses import dataclass

import numpy as np

LEAF_ROWS = 128

_INT64_MAX = np.iinfo(np.int64).max

# Relative padding added to upper bounds so that rounding errors never prune a true result.
_ROUNDING_TOLERANCE = 1e-9


class TopKResults:
    """Running top ``k`` scores and ids for each query, best first.

    Every slot is initialized to the query's floor, the kth result from previously searched shards,
    so only higher-ranking candidates are accepted. A masked floor means no lower bound.
    """

    def __init__(
        self, k: int, floor_scores: np.ma.MaskedArray, floor_ids: np.ma.MaskedArray
    ):
        min_score = -_INT64_MAX if floor_scores.dtype.kind == "i" else -np.inf
        self._floor = (
            floor_scores.filled(min_score)[:, None],
            floor_ids.filled(_INT64_MAX)[:, None],
        )
        self.scores, self.ids = (np.repeat(values, k, axis=1) for values in self._floor)

    def offer(
        self,
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        allowed: np.ndarray,
    ):
        """Merge the allowed entries of a query-by-id score matrix into the top k."""
        kth = self.scores[queries, -1:], self.ids[queries, -1:]
        rows, columns = np.nonzero(_ranks_higher(scores, ids, *kth) & allowed)
        changed = np.unique(queries[rows])
        k = self.ids.shape[1]
        query_indices = np.concatenate([np.repeat(changed, k), queries[rows]])
        scores = np.concatenate([self.scores[changed].ravel(), scores[rows, columns]])
        ids = np.concatenate([self.ids[changed].ravel(), ids[columns]])
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], changed)[:, None] + np.arange(k)
        ]
        self.scores[changed], self.ids[changed] = scores[top_k], ids[top_k]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of every result that ranks above the floor."""
        above_floor = _ranks_higher(self.scores, self.ids, *self._floor)
        return (
            np.nonzero(above_floor)[0],
            self.ids[above_floor],
            self.scores[above_floor],
        )


def _ranks_higher(
    score_a: np.ndarray, id_a: np.ndarray, score_b: np.ndarray, id_b: np.ndarray
):
    return (score_a > score_b) | ((score_a == score_b) & (id_a < id_b))


@dataclass(frozen=True)
class BallTree:
    """An array-backed complete binary tree. Node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    ids: np.ndarray
    points: np.ndarray
    spans: np.ndarray
    centers: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS
    ) -> "BallTree":
        """Build a tree by splitting each node along the axis between two distant points.

        Splitting at the median position keeps the tree balanced even with duplicate points.
        """
        depth = max(math.ceil(math.log2(len(ids) / max(leaf_rows, 2))), 0)
        n_nodes = 2 ** (depth + 1) - 1
        order = np.arange(len(ids))
        coords = points.astype(float)
        spans = np.zeros((n_nodes, 2), int)
        radii = np.zeros(n_nodes)
        centers = np.zeros((n_nodes, points.shape[1]))
        spans[0] = 0, len(ids)
        for node, (start, end) in enumerate(spans):
            node_points = coords[order[start:end]]
            centers[node] = node_points.mean(axis=0)
            distances = np.linalg.norm(node_points - centers[node], axis=1)
            radii[node] = distances.max()
            if 2 * node + 1 < n_nodes:
                pivot_offsets = node_points - node_points[distances.argmax()]
                axis = pivot_offsets[np.linalg.norm(pivot_offsets, axis=1).argmax()]
                order[start:end] = order[start:end][
                    np.argsort(node_points @ axis, kind="stable")
                ]
                middle = (start + end) // 2
                spans[2 * node + 1 : 2 * node + 3] = (start, middle), (middle, end)
        radii += _ROUNDING_TOLERANCE * (radii + np.linalg.norm(centers, axis=1))
        return cls(ids[order], points[order], spans, centers, radii)

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "BallTree":
        return cls(**np.load(io.BytesIO(data)))

    def search(
        self, vectors: np.ndarray, excluded_ids: np.ndarray | None, top_k: TopKResults
    ) -> int:
        """Update ``top_k`` using branch and bound, and return the number of scores computed.

        Each query first descends greedily to a leaf, following the higher upper bound. Remaining
        nodes are visited best-first and pruned for queries whose kth score exceeds the bound.
        """
        float_vectors = vectors.astype(float)
        norms = np.linalg.norm(float_vectors, axis=1)
        all_queries = np.arange(len(vectors))
        first_leaf = len(self.radii) // 2

        def upper_bounds(queries: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
            center_scores = np.vecdot(float_vectors[queries], self.centers[nodes])
            return center_scores + norms[queries] * self.radii[nodes]

        def score_leaf(queries: np.ndarray, leaf: int) -> int:
            rows = slice(*self.spans[leaf])
            scores = inner_products(vectors[queries], self.points[rows])
            allowed = (
                excluded_ids is None or self.ids[rows] != excluded_ids[queries, None]
            )
            top_k.offer(queries, scores, self.ids[rows], allowed)
            return scores.size

        seeds = np.zeros(len(vectors), int)
        for _ in range(first_leaf.bit_length()):
            left = 2 * seeds + 1
            seeds = left + (
                upper_bounds(all_queries, left + 1) > upper_bounds(all_queries, left)
            )
        n_scored = sum(
            score_leaf(np.flatnonzero(seeds == leaf), leaf) for leaf in np.unique(seeds)
        )

        heap = [(0.0, 0, all_queries, upper_bounds(all_queries, 0))]
        while heap:
            _, node, queries, bound = heapq.heappop(heap)
            queries = queries[
                ~(bound < top_k.scores[queries, -1]) & (seeds[queries] != node)
            ]
            if queries.size and node >= first_leaf:
                n_scored += score_leaf(queries, node)
            elif queries.size:
                for child in (2 * node + 1, 2 * node + 2):
                    bound = upper_bounds(queries, child)
                    heapq.heappush(heap, (-bound.max(), child, queries, bound))
        return n_scored


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products of rows. Integer results are exact, or clipped to int64."""
    a, b = left.astype(float), right.astype(float)
    if left.dtype.kind != "i":
        return a @ b.T
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    exact = left.astype(object) @ right.astype(object).T
    return np.clip(exact, 1 - _INT64_MAX, _INT64_MAX).astype(np.int64)
