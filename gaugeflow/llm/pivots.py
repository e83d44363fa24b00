"""Task-local pivot filtering of candidate fingerprint pairs.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference
between their distances to any pivot (Micó, Oncina and Vidal, 1994). Each fingerprint gets a row of
pivot distances. Pairs whose largest difference exceeds the threshold are pruned, and the rest are
verified by exact Hamming distance. Pivot distances are cheaper to compute than to shuffle, so each
task computes its own.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gaugeflow.operators.graph import local_connected_components

EDGE_SCHEMA = "one long, other long"

_PIVOTS_PER_BATCH = 8
_PAIRS_PER_BATCH = 500_000

Batches = Iterator[pa.RecordBatch]
IndexPairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PivotFilter:
    """Finds near-duplicates in fingerprint lists and emits only spanning edges (`EDGE_SCHEMA`)."""

    pivots: tuple[int, ...]
    max_distance: int

    def within(self, batches: Batches) -> Batches:
        """Yield edges connecting near-duplicates within each row's `members`."""
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            yield from self._links(
                batch["members"].flatten().to_numpy(), _iter_index_pairs(sizes)
            )

    def between(self, batches: Batches) -> Batches:
        """Yield edges connecting each row's `strays` to their near-duplicates in `members`."""
        for batch in batches:
            for probes, members in zip(batch["strays"], batch["members"]):
                left, right = np.indices((len(probes), len(members))).reshape(2, -1)
                fingerprints = np.concatenate([probes.values, members.values])
                yield from self._links(fingerprints, [(left, right + len(probes))])

    def _links(
        self, fingerprints: np.ndarray, candidates: Iterable[IndexPairs]
    ) -> Batches:
        bits = fingerprints.view(np.uint64)
        pivots = np.array(self.pivots, np.int64).view(np.uint64)
        distance_tables = [
            np.bitwise_count(bits[:, None] ^ pivots[i : i + _PIVOTS_PER_BATCH]).view(
                np.int8
            )
            for i in range(0, len(pivots), _PIVOTS_PER_BATCH)
        ]
        for left, right in candidates:
            for table in distance_tables:
                is_candidate = (
                    np.abs(table[left] - table[right]).max(axis=1) <= self.max_distance
                )
                left = left[is_candidate]
                right = right[is_candidate]
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= self.max_distance
            if is_match.any():
                yield _spanning_edges(
                    fingerprints[left[is_match]], fingerprints[right[is_match]]
                )


def _iter_index_pairs(sizes: np.ndarray) -> Iterator[IndexPairs]:
    """Yield all index pairs within each list in bounded batches, grouping lists of equal size."""
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 1]):
        left, right = np.triu_indices(size, 1)
        offsets = starts[sizes == size, None]
        step = max(1, _PAIRS_PER_BATCH // len(left))
        for i in range(0, len(offsets), step):
            yield (offsets[i : i + step] + left).ravel(), (
                offsets[i : i + step] + right
            ).ravel()


def _spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce fingerprint pairs to a spanning forest with the same connected components."""
    fingerprints, node_ids = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    roots = local_connected_components(len(fingerprints), *np.split(node_ids, 2))
    non_root = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"one": fingerprints[non_root], "other": fingerprints[roots[non_root]]}
    )
