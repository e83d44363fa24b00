"""Task-local M-tree index for one shard of vectors (Ciaccia, Patella and Zezula, 1997).

Inner product is not a metric, so vectors are scaled to a norm of at most 1 and mapped onto the
unit sphere by adding one dimension, which is 0 for queries. This reduces maximum inner product
search to Euclidean nearest-neighbour search (Bachrach et al., 2014). Distances are only used for
pruning; returned scores are always inner products of the original vectors.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np

# Well above the rounding error of distances on the unit sphere, so ties are never pruned.
_PRUNING_TOLERANCE = 1e-6
_MAX_PENDING_MATCHES = 500_000


@dataclass(frozen=True)
class Page:
    """A tree node that stores its entries in parallel arrays.

    Attributes:
        targets: Vector ids for a leaf, or child page indices for an internal node.
        radii: Covering radius of each entry: the maximum distance to any vector in its subtree.
        parent_distances: Distance from each entry to this page's routing vector.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


@dataclass
class MTree:
    """An M-tree stored as a list of pages, root first. `scale` is the maximum vector norm."""

    pages: list[Page]
    scale: float
    products_computed: int = 0

    @classmethod
    def bulk_load(
        cls, ids: np.ndarray, vectors: np.ndarray, page_entries: int
    ) -> "MTree":
        """Cluster the vectors around sampled routing vectors until every cluster fits in a page."""
        norms = np.linalg.norm(vectors, axis=1)
        scale = norms.max() or 1.0
        points = np.column_stack([vectors / scale, np.sqrt(1 - (norms / scale) ** 2)])

        def distances(rows: np.ndarray, centre: int | None) -> np.ndarray:
            if centre is None:
                return np.zeros(len(rows))
            return np.linalg.norm(points[rows] - points[centre], axis=1)

        pages = []
        page_specs = [(None, np.arange(len(ids)))]
        while len(pages) < len(page_specs):
            parent, rows = page_specs[len(pages)]
            is_leaf = len(rows) <= page_entries
            if is_leaf:
                targets, radii = ids[rows], np.zeros(len(rows))
            else:
                children = _split(points, rows, page_entries)
                rows = np.array([router for router, _ in children])
                radii = np.array(
                    [distances(members, router).max() for router, members in children]
                )
                targets = len(page_specs) + np.arange(len(children))
                page_specs += children
            pages.append(
                Page(is_leaf, targets, vectors[rows], radii, distances(rows, parent))
            )
        return cls(pages, float(scale))

    def search(self, queries: np.ndarray, k: int, own_ids: np.ndarray | None = None):
        """Return the top `k` matches per query as arrays of query indices, match ids and scores.

        Each query has its own priority queue of pages, ordered by their distance lower bounds.
        All queries pop their nearest pages in lockstep, doubling the count each round, so one
        matrix multiplication scores a page against many queries.
        """
        norms = self.scale * np.linalg.norm(queries, axis=1, keepdims=True)
        norms[norms == 0] = 1
        top_k = _TopKMatches(len(queries), k, queries.dtype)
        queues = np.full((len(queries), len(self.pages)), np.inf)
        queues[:, 0] = 0
        router_distances = np.zeros_like(queues)
        pages_per_round = 1
        while np.isfinite(queues).any():
            search_radii = _distance(top_k.scores[:, -1:], norms) + _PRUNING_TOLERANCE
            queues[queues > search_radii] = np.inf
            for page_idx, query_idx in _pop_nearest_pages(queues, pages_per_round):
                page = self.pages[page_idx]
                # Prune by the triangle inequality before computing any inner products.
                delta = np.abs(
                    router_distances[query_idx, page_idx, None] - page.parent_distances
                )
                in_range = delta - page.radii <= search_radii[query_idx]
                query_idx = query_idx[in_range.any(axis=1)]
                entry_mask = in_range.any(axis=0)
                scores = (
                    queries[query_idx]
                    @ page.vectors[entry_mask].astype(queries.dtype).T
                )
                self.products_computed += scores.size
                if page.is_leaf:
                    top_k.offer(query_idx, page.targets[entry_mask], scores, own_ids)
                else:
                    cells = np.ix_(query_idx, page.targets[entry_mask])
                    router_distances[cells] = _distance(scores, norms[query_idx])
                    queues[cells] = router_distances[cells] - page.radii[entry_mask]
            top_k.settle()
            pages_per_round = min(2 * pages_per_round, len(self.pages))
        return top_k.matches()


def _distance(scores: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (scores / norms)))


def _split(
    points: np.ndarray, rows: np.ndarray, page_entries: int
) -> list[tuple[int, np.ndarray]]:
    """Group rows by nearest routing vector, or split evenly if skewed (e.g. by duplicates)."""
    num_routers = min(page_entries, ceil(2 * len(rows) / page_entries))
    routers = np.random.default_rng(len(rows)).choice(rows, num_routers, replace=False)
    nearest = (points[rows] @ points[routers].T).argmax(axis=1)
    if np.bincount(nearest).max() > 0.9 * len(rows):
        sorted_rows = rows[np.argsort(points[rows] @ points[routers[0]], kind="stable")]
        return [(part[0], part) for part in np.array_split(sorted_rows, num_routers)]
    return [
        (routers[cluster], rows[nearest == cluster]) for cluster in np.unique(nearest)
    ]


def _pop_nearest_pages(queues: np.ndarray, count: int) -> list[tuple[int, np.ndarray]]:
    """Pop each query's `count` nearest pages and return the query indices grouped by page."""
    popped = np.zeros(queues.shape, bool)
    np.put_along_axis(
        popped, np.argpartition(queues, count - 1, axis=1)[:, :count], True, axis=1
    )
    popped &= np.isfinite(queues)
    queues[popped] = np.inf
    return [
        (page, np.flatnonzero(popped[:, page]))
        for page in np.flatnonzero(popped.any(axis=0))
    ]


class _TopKMatches:
    """Running top-k matches, one row per query, ordered by descending score and then by id."""

    def __init__(self, num_queries: int, k: int, dtype: np.dtype):
        self._vacant = -np.inf if dtype.kind == "f" else -np.iinfo(np.int64).max
        self.scores = np.full((num_queries, k), self._vacant, dtype)
        self.ids = np.zeros((num_queries, k), np.int64)
        self._rows = np.repeat(np.arange(num_queries), k)
        self._pending, self._pending_count = [], 0

    def offer(self, query_idx, ids, scores, own_ids) -> None:
        query_pos, entry_pos = np.nonzero(scores >= self.scores[query_idx, -1:])
        rows = query_idx[query_pos]
        ids = ids[entry_pos]
        scores = scores[query_pos, entry_pos]
        is_better = (scores > self.scores[rows, -1]) | (ids < self.ids[rows, -1])
        if own_ids is not None:
            is_better &= ids != own_ids[rows]
        self._pending.append((rows[is_better], ids[is_better], scores[is_better]))
        self._pending_count += is_better.sum()
        if self._pending_count > _MAX_PENDING_MATCHES:
            self.settle()

    def settle(self) -> None:
        current = (self._rows, self.ids.ravel(), self.scores.ravel())
        rows, ids, scores = map(np.concatenate, zip(current, *self._pending))
        order = np.lexsort((ids, -scores, rows))
        query_starts = np.searchsorted(rows[order], np.arange(len(self.ids)))
        top_idx = order[query_starts[:, None] + np.arange(self.ids.shape[1])]
        self.ids, self.scores = ids[top_idx], scores[top_idx]
        self._pending, self._pending_count = [], 0

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        filled = self.scores != self._vacant
        return self._rows[filled.ravel()], self.ids[filled], self.scores[filled]
