"""Vantage-point tree for batched nearest-neighbour search over one shard of vectors.

The metric is chord distance, the Euclidean distance between L2-normalized vectors. It gives the
same ranking as cosine distance but also satisfies the triangle inequality. See Yianilos (1993).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Upper bounds on the floating-point error of a chord distance and a cosine similarity.
_CHORD_SLACK, _COSINE_SLACK = 1e-6, 1e-12


@dataclass(frozen=True)
class VantagePointTree:
    """Array-backed tree: each node is a range of vectors, and its children are the two halves.

    `vantages` and `radii` store each node's vantage point and split radius at the midpoint of its
    range. The first half lies on or inside that radius, and the second half on or outside it.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray
    leaf_size: int

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int
    ) -> VantagePointTree:
        """Build the tree by median splits around the point furthest from the parent's vantage."""
        unit_vectors = vectors / _norms(vectors)[:, None]
        order = np.argsort(ids, kind="stable")
        vantages = np.zeros(len(ids), np.intp)
        radii = np.zeros(len(ids))
        stack = [(0, len(ids))]
        while stack:
            start, end = stack.pop()
            if end - start > leaf_size:
                mid, vantage = (start + end) // 2, order[end - 1]
                distances = _chord_distances(
                    unit_vectors[order[start:end]] @ unit_vectors[vantage]
                )
                ranking = np.argsort(distances, kind="stable")
                order[start:end] = order[start:end][ranking]
                vantages[mid], radii[mid] = vantage, distances[ranking[mid - start]]
                stack += [(start, mid), (mid, end)]
        return cls(
            ids[order], vectors[order], np.argsort(order)[vantages], radii, leaf_size
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top `k` ids and cosine similarities, and the total comparison count.

        A branch is pruned if `relaxation` times its distance lower bound exceeds the query's
        current k-th best distance. Self-matches are excluded by id; unfilled slots score -inf.
        """
        ids = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), -np.inf)
        norms = _norms(self.vectors)
        query_norms = _norms(queries)
        unit_vectors = self.vectors / norms[:, None]
        unit_queries = queries / query_norms[:, None]
        initial_leaves = np.full(len(queries), -1)
        n_comparisons = 0

        def iter_leaves(
            start: int, end: int, active: np.ndarray, backtrack: bool
        ) -> Iterator:
            """Yield the leaves containing `active` queries, or all unpruned ones if `backtrack`."""
            if not len(active):
                return
            if end - start <= self.leaf_size:
                yield slice(start, end), active
                return
            mid = (start + end) // 2
            vantage = unit_vectors[self.vantages[mid]]
            margin = _chord_distances(unit_queries[active] @ vantage) - self.radii[mid]
            children = (start, mid, margin <= 0), (mid, end, margin > 0)
            for child_start, child_end, visit_mask in children:
                if backtrack:
                    lower_bound = relaxation * (np.abs(margin) - _CHORD_SLACK)
                    visit_mask |= lower_bound <= _chord_distances(scores[active, -1])
                yield from iter_leaves(
                    child_start, child_end, active[visit_mask], backtrack
                )

        # Search each query's own leaf first to get an initial pruning radius.
        for backtrack in (False, True):
            for leaf, active in iter_leaves(
                0, len(self.ids), np.arange(len(queries)), backtrack
            ):
                active = active[initial_leaves[active] != leaf.start]
                if not backtrack:
                    initial_leaves[active] = leaf.start
                approx = unit_queries[active] @ unit_vectors[leaf].T
                n_comparisons += approx.size
                active = active[
                    approx.max(axis=1) >= scores[active, -1] - _COSINE_SLACK
                ]
                # Unlike matmul, einsum sums in a fixed order, so identical vectors tie exactly.
                exact = np.einsum("qd,nd->qn", queries[active], self.vectors[leaf])
                exact /= query_norms[active, None] * norms[leaf]
                exact[query_ids[active, None] == self.ids[leaf]] = -np.inf
                candidate_ids = np.hstack(
                    [ids[active], np.broadcast_to(self.ids[leaf], exact.shape)]
                )
                candidate_scores = np.hstack([scores[active], exact])
                top_k = np.lexsort((candidate_ids, -candidate_scores))[:, :k]
                ids[active] = np.take_along_axis(candidate_ids, top_k, axis=1)
                scores[active] = np.take_along_axis(candidate_scores, top_k, axis=1)
        return ids, scores, n_comparisons


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _chord_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
