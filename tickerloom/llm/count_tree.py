"""An R-tree of count vectors for finding candidates in set similarity search.

Each set's elements are hashed into buckets, and the bucket counts form a point. For two sets, the
sum of the element-wise minima is an upper bound on the intersection size, and the sum of the maxima
is a lower bound on the union size. A bounding box's corners give the same bounds for all its
points. See Zhang et al., "An Efficient Framework for Exact Set Similarity Search Using Tree
Structure Indexes" (2017).
"""

from __future__ import annotations

import numpy as np

from tickerloom.llm.arrays import offsets_to_segment_ids

FANOUT = 16
# The bounds only prune dissimilar sets when each bucket holds few elements per set.
ELEMENTS_PER_GROUP = 2
MIN_GROUPS, MAX_GROUPS = 16, 1024


def build_count_vectors(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a count vector per set of hashes, scaling the number of buckets to the mean size."""
    n_sets = len(offsets) - 1
    n_buckets = min(
        max(len(hashes) // (n_sets * ELEMENTS_PER_GROUP), MIN_GROUPS), MAX_GROUPS
    )
    flat_indices = offsets_to_segment_ids(offsets) * n_buckets + hashes % n_buckets
    return (
        np.bincount(flat_indices, minlength=n_sets * n_buckets)
        .reshape(n_sets, -1)
        .astype(np.int32)
    )


class CountTree:
    """A packed R-tree. Box `i` of a level bounds the `FANOUT` children starting at `i * FANOUT`."""

    def __init__(self, points: np.ndarray) -> None:
        self.order = _packing_order(points, np.arange(len(points)))
        points = points[self.order]
        # One (lower corners, upper corners, minimum set sizes) tuple per level, top level first.
        self.levels = [(points, points, points.sum(axis=1))]
        while len(self.levels[0][0]) > FANOUT:
            lows, highs, min_sizes = self.levels[0]
            starts = np.arange(0, len(lows), FANOUT)
            reduce_min = np.minimum.reduceat
            reduce_max = np.maximum.reduceat
            self.levels.insert(
                0,
                (
                    reduce_min(lows, starts),
                    reduce_max(highs, starts),
                    reduce_min(min_sizes, starts),
                ),
            )

    def search(self, point: np.ndarray, threshold_pct: int) -> np.ndarray:
        """Return indices of sets whose Jaccard similarity to the query may meet `threshold_pct`."""
        boxes = np.zeros(1, np.intp)
        query_size = point.sum()
        for lows, highs, min_sizes in self.levels:
            boxes = (boxes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            boxes = boxes[boxes < len(lows)]
            max_overlap = np.minimum(highs[boxes], point).sum(axis=1)
            min_union = query_size + min_sizes[boxes] - max_overlap
            if lows is not highs:
                min_union = np.maximum(
                    min_union, np.maximum(lows[boxes], point).sum(axis=1)
                )
            boxes = boxes[100 * max_overlap >= threshold_pct * min_union]
        return self.order[boxes]


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order `indices` so that nearby points share bounding boxes.

    Recursively splits on the highest-variance axis, treating set size as an extra axis.
    """
    if len(indices) <= FANOUT:
        return indices
    subset = points[indices]
    coords = np.column_stack([subset, subset.sum(axis=1) / np.sqrt(subset.shape[1])])
    indices = indices[np.argsort(coords[:, coords.var(axis=0).argmax()], kind="stable")]
    split_index = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [_packing_order(points, part) for part in np.split(indices, [split_index])]
    )
