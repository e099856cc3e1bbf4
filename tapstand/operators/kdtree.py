"""A k-d tree over NumPy arrays with vectorized batch queries.

``neighbours`` uses one tree to partition space into cells, and one per cell inside its tasks.
"""

from collections.abc import Iterator

import numpy as np

_QUERIES_AT_ONCE = 1024
_LEAVES_AT_ONCE = 32


class KdTree:
    """A k-d tree that splits each node near the median of its highest-variance axis."""

    def __init__(self, points: np.ndarray, leaf_size: int = 32):
        self.points = points
        self._order = np.arange(len(points))
        unbounded = np.full(points.shape[1], np.inf)
        spans = [(0, len(points))]
        regions = [np.array([-unbounded, unbounded])]
        boxes, splits = [], []
        # Build breadth-first: children are appended during iteration, and siblings are adjacent.
        for (start, end), region in zip(spans, regions):
            indices = self._order[start:end]
            node_points = points[indices]
            box = np.array([node_points.min(axis=0), node_points.max(axis=0)])
            boxes.append(box)
            if end - start <= leaf_size or (box[0] == box[1]).all():
                splits.append((0, 0, 0.0))
                continue
            axis = int(
                np.argmax(np.where(box[0] < box[1], node_points.var(axis=0), -1))
            )
            threshold = _find_split_threshold(node_points[:, axis])
            is_left = node_points[:, axis] <= threshold
            middle = start + int(is_left.sum())
            self._order[start:end] = np.concatenate(
                [indices[is_left], indices[~is_left]]
            )
            splits.append((len(spans), axis, threshold))
            left_region = region.copy()
            right_region = region.copy()
            left_region[1, axis] = right_region[0, axis] = threshold
            spans += [(start, middle), (middle, end)]
            regions += [left_region, right_region]
        self._start, self._end = np.array(spans).T
        self._child, self._axis, self._cut = map(np.array, zip(*splits))
        self._boxes = np.array(boxes)
        self._regions = np.array(regions)

    def leaf_of(self, queries: np.ndarray) -> np.ndarray:
        """Return the leaf whose region contains each query. The regions cover the entire space."""
        nodes = np.zeros(len(queries), dtype=np.int64)
        while (active := np.flatnonzero(self._child[nodes])).size:
            ids = nodes[active]
            nodes[active] = self._child[ids] + (
                queries[active, self._axis[ids]] > self._cut[ids]
            )
        return nodes

    def regions_within(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return paired query and leaf indices for the regions within each query's radius."""
        return self._descend(queries, radius, self._regions)[:2]

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and distances of each query's k nearest points; lower indices win ties."""
        k = min(k, len(self.points))
        results = [self._nearest(batch, k) for batch in _iter_query_batches(queries)]
        return np.concatenate([r[0] for r in results]), np.concatenate(
            [r[1] for r in results]
        )

    def bound(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return an upper bound on each query's k-th distance from points stored near its leaf."""
        width = min(len(self.points), 4 * k + 12)
        k = min(len(self.points), k)
        start = np.minimum(self._start[self.leaf_of(queries)], len(self.points) - width)
        candidates = self.points[self._order[start[:, None] + np.arange(width)]]
        return np.partition(_euclidean_norms(candidates - queries[:, None]), k - 1)[
            :, k - 1
        ]

    def _nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        bound = self.bound(queries, k)
        query_idx, leaf, min_dist = self._descend(queries, bound, self._boxes)
        leaf_order = np.lexsort((min_dist, query_idx))
        query_idx = query_idx[leaf_order]
        leaf = leaf[leaf_order]
        min_dist = min_dist[leaf_order]
        leaf_rank = _position_in_run(query_idx)
        top_k = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        # Scan the closest leaves first to tighten the bound and prune most of the remaining ones.
        offset, batch_size = 0, 2
        while (pending := (leaf_rank >= offset) & (min_dist <= bound[query_idx])).any():
            in_batch = pending & (leaf_rank < offset + batch_size)
            matches = self._scan(queries, query_idx[in_batch], leaf[in_batch], bound)
            match_query, match_point, dist = (
                np.concatenate(pair) for pair in zip(top_k, matches)
            )
            match_order = np.lexsort((match_point, dist, match_query))
            rank = _position_in_run(match_query[match_order])
            kth_match = match_order[rank == k - 1]
            bound[match_query[kth_match]] = dist[kth_match]
            top_k = [
                values[match_order[rank < k]]
                for values in (match_query, match_point, dist)
            ]
            offset = offset + batch_size
            batch_size = min(2 * batch_size, _LEAVES_AT_ONCE)
        return top_k[1].reshape(-1, k), top_k[2].reshape(-1, k)

    def _descend(
        self, queries: np.ndarray, radius: np.ndarray, boxes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return query indices, leaf indices and distances for leaf boxes within the radius."""
        query_idx = np.arange(len(queries))
        node = np.zeros(len(queries), dtype=np.int64)
        matches = []
        while True:
            coords = queries[query_idx]
            min_dist = _euclidean_norms(
                np.clip(coords, boxes[node, 0], boxes[node, 1]) - coords
            )
            in_radius = min_dist <= radius[query_idx]
            child = self._child[node]
            is_leaf = in_radius & (child == 0)
            matches.append((query_idx[is_leaf], node[is_leaf], min_dist[is_leaf]))
            inner = in_radius & (child != 0)
            if not inner.any():
                return tuple(np.concatenate(parts) for parts in zip(*matches))
            query_idx = np.repeat(query_idx[inner], 2)
            node = (child[inner, None] + [0, 1]).ravel()

    def _scan(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        leaf: np.ndarray,
        bound: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Scan query-leaf pairs; return query indices, point indices and distances within bound."""
        pair_idx = np.repeat(np.arange(len(leaf)), self._end[leaf] - self._start[leaf])
        match_query = query_idx[pair_idx]
        match_point = self._order[
            self._start[leaf][pair_idx] + _position_in_run(pair_idx)
        ]
        dist = _euclidean_norms(self.points[match_point] - queries[match_query])
        in_bound = dist <= bound[match_query]
        return match_query[in_bound], match_point[in_bound], dist[in_bound]


def _find_split_threshold(values: np.ndarray) -> float:
    """Return a threshold between two distinct values that splits as evenly as ties allow."""
    ordered = np.sort(values)
    boundaries = np.flatnonzero(ordered[:-1] < ordered[1:])
    split = boundaries[np.argmin(np.abs(boundaries + 1 - len(values) / 2))]
    midpoint = ordered[split] / 2 + ordered[split + 1] / 2
    return (
        midpoint if ordered[split] <= midpoint < ordered[split + 1] else ordered[split]
    )


def _euclidean_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute Euclidean norms, summing in a fixed order so that equal vectors tie exactly."""
    return np.sqrt(sum(vectors[..., axis] ** 2 for axis in range(vectors.shape[-1])))


def _position_in_run(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of consecutive equal values."""
    positions = np.arange(len(groups))
    is_run_start = np.diff(groups, prepend=-1) != 0
    return positions - np.maximum.accumulate(np.where(is_run_start, positions, 0))


def _iter_query_batches(queries: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        yield queries[start : start + _QUERIES_AT_ONCE]
