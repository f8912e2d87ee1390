"""An M-tree (Ciaccia, Patella and Zezula, 1997) for inner product search over one block of vectors.

The inner product is not a metric, so each stored vector gets an extra coordinate that brings it to
the maximum norm R, and each query is padded with a zero. Then ``distance² = |query|² + R² -
2 * score``, and the nearest vectors are those with the highest scores.
"""

from __future__ import annotations

import heapq
from collections import deque

import numpy as np
import pyarrow as pa

from paytally.llm.arrays import concat_ranges

# The ``child`` value of a leaf entry, which holds a stored vector rather than a routing object.
LEAF = -1
# Distance tolerance relative to the vector norms, set well above floating-point error.
_TOLERANCE = 1e-6


def bulk_load(vectors: np.ndarray, page_size: int) -> pa.Table:
    """Build a tree and return its entries sorted by ``page``, where page 0 is the root.

    Each entry references a ``row`` of ``vectors`` and stores its distance to the page's routing
    object. A routing entry also has a ``child`` page and the covering ``radius`` of that subtree.
    """
    squared_norms = _squared_norms(vectors)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])

    def distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.sqrt(_squared_norms(points[rows] - point))

    def partition_rows(rows: np.ndarray, max_size: int) -> list[np.ndarray]:
        """Recursively bisect rows between two distant pivots until no part exceeds ``max_size``."""
        if len(rows) <= max_size:
            return [rows]
        left_dists = distances(
            rows, points[rows[distances(rows, points[rows[0]]).argmax()]]
        )
        right_dists = distances(rows, points[rows[left_dists.argmax()]])
        rows = rows[np.argsort(left_dists - right_dists, kind="stable")]
        mid = -(-len(rows) // max_size) // 2 * max_size
        return partition_rows(rows[:mid], max_size) + partition_rows(
            rows[mid:], max_size
        )

    pages: list[tuple[np.ndarray, ...]] = []
    queue = deque([(np.arange(len(points)), None)])
    while queue:
        rows, parent = queue.popleft()
        children = np.full(len(rows), LEAF)
        radii = np.zeros(len(rows))
        if len(rows) > page_size:
            subtree_size = page_size
            while subtree_size * page_size < len(rows):
                subtree_size *= page_size
            parts = partition_rows(rows, subtree_size)
            rows = np.array(
                [p[distances(p, points[p].mean(axis=0)).argmin()] for p in parts]
            )
            radii = np.array(
                [distances(part, points[row]).max() for part, row in zip(parts, rows)]
            )
            children = len(pages) + len(queue) + 1 + np.arange(len(parts))
            queue.extend(zip(parts, rows))
        parent_dists = (
            np.zeros(len(rows)) if parent is None else distances(rows, points[parent])
        )
        pages.append(
            (np.full(len(rows), len(pages)), rows, children, radii, parent_dists)
        )
    names = ["page", "row", "child", "radius", "parent_distance"]
    return pa.table([np.concatenate(column) for column in zip(*pages)], names)


class MetricTree:
    """A searchable M-tree, built from entries sorted by page and their corresponding vectors."""

    def __init__(
        self, entries: pa.Table, vectors: np.ndarray, tie_ranks: np.ndarray
    ) -> None:
        pages = entries["page"].to_numpy()
        self._page_bounds = np.searchsorted(pages, np.arange(pages[-1] + 2))
        self._children = entries["child"].to_numpy()
        self._radii = entries["radius"].to_numpy()
        self._parent_distances = entries["parent_distance"].to_numpy()
        self._vectors = vectors
        self._tie_ranks = tie_ranks
        self._longest_squared = _squared_norms(vectors).max()
        self.products_computed = 0

    def search(
        self, query: np.ndarray, k: int, excluded_rank: int = -1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` entries and scores, skipping any with tie rank ``excluded_rank``.

        Pages are visited best-first by their distance lower bound, until that bound exceeds the
        current k-th nearest distance. The number of pages per step doubles, up to a cap, to
        amortise NumPy's per-call overhead.
        """
        sq_norm_sum = _squared_norms(query[None])[0] + self._longest_squared
        top_entries = np.zeros(0, int)
        top_scores = np.zeros(0, np.result_type(query, self._vectors))
        search_radius, pages_per_step = np.inf, 1
        # Min-heap of (distance lower bound, page, distance to the page's routing object).
        queue = [(0.0, 0, 0.0)]
        while queue and queue[0][0] <= search_radius:
            batch = []
            while (
                queue and queue[0][0] <= search_radius and len(batch) < pages_per_step
            ):
                batch.append(heapq.heappop(queue))
            pages_per_step = min(2 * pages_per_step, 64)
            _, pages, routing_dists = map(np.array, zip(*batch))
            sizes = self._page_bounds[pages + 1] - self._page_bounds[pages]
            entries = concat_ranges(self._page_bounds[pages], sizes)

            # Prune entries by the triangle inequality, using only precomputed distances.
            lower_bounds = np.abs(
                np.repeat(routing_dists, sizes) - self._parent_distances[entries]
            )
            entries = entries[lower_bounds - self._radii[entries] <= search_radius]
            scores = self._vectors[entries] @ query
            self.products_computed += len(entries)

            is_routing = self._children[entries] != LEAF
            distances = np.sqrt(np.maximum(sq_norm_sum - 2.0 * scores, 0))
            min_dists = distances - self._radii[entries]
            in_range = min_dists <= search_radius
            heap_columns = (min_dists, self._children[entries], distances)
            to_push = (
                values[is_routing & in_range].tolist() for values in heap_columns
            )
            for item in zip(*to_push):
                heapq.heappush(queue, item)

            is_candidate = (
                ~is_routing & in_range & (self._tie_ranks[entries] != excluded_rank)
            )
            top_entries = np.append(top_entries, entries[is_candidate])
            top_scores = np.append(top_scores, scores[is_candidate])
            order = np.lexsort((self._tie_ranks[top_entries], -top_scores))[:k]
            top_entries = top_entries[order]
            top_scores = top_scores[order]
            if len(top_entries) == k:
                search_radius = np.sqrt(
                    max(sq_norm_sum - 2.0 * top_scores[-1], 0)
                ) + _TOLERANCE * np.sqrt(sq_norm_sum)
        return top_entries, top_scores


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=float)
