"""K-d trees (Bentley, 1975) over vectors of small counts, with batched range search."""

from collections.abc import Callable, Iterator

import numpy as np

from tickerloom.llm.batches import expand_runs

QUERIES_PER_BLOCK = 2_048


class KdTree:
    """Partitions `points` until each leaf has at most `leaf_size` rows or only identical rows.

    Node 0 is the root. Points greater than `limits[node]` on axis `axes[node]` go to child
    `lower[node] + 1`, and the rest go to child `lower[node]`. `lower` is 0 for leaves.
    """

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        order = np.arange(len(points))
        spans, splits, boxes = [(0, len(points))], [], []
        for start, size in spans:
            point_ids = order[start : start + size]
            node_points = points[point_ids]
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            boxes.append((low, high))
            if size <= leaf_size or np.array_equal(low, high):
                splits.append((0, 0, 0))
                continue
            axis = node_points.var(axis=0).argmax()
            split_value = int(node_points[:, axis].mean())
            is_above = node_points[:, axis] > split_value
            lower_size = size - np.count_nonzero(is_above)
            point_ids[:] = point_ids[np.argsort(is_above, kind="stable")]
            splits.append((axis, split_value, len(spans)))
            spans += [(start, lower_size), (start + lower_size, size - lower_size)]
        self.axes, self.limits, self.lower = np.array(splits).T
        self._starts, self.sizes = np.array(spans).T
        self._low, self._high = map(np.array, zip(*boxes))
        self._order = order

    def leaves(
        self,
        n_points: int,
        get_coordinates: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Return each point's leaf, reading its values with `get_coordinates(indices, axes)`."""
        nodes = np.zeros(n_points, np.int64)
        active = np.arange(n_points)
        while len(active := active[self.lower[nodes[active]] > 0]):
            active_nodes = nodes[active]
            is_above = (
                get_coordinates(active, self.axes[active_nodes])
                > self.limits[active_nodes]
            )
            nodes[active] = self.lower[active_nodes] + is_above
        return nodes

    def search(
        self,
        points: np.ndarray,
        queries: np.ndarray,
        max_surplus: int,
        max_deficit: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching row indices into `queries` and the tree's `points`.

        A pair matches if, summed over all axes, the query exceeds the point by at most
        `max_surplus` and falls below it by at most `max_deficit`. Their L1 distance is therefore at
        most the sum of the two. Nodes whose bounding boxes are out of range are pruned.
        """

        def is_in_range(
            query_ids: np.ndarray, low: np.ndarray, high: np.ndarray
        ) -> np.ndarray:
            vectors = queries[query_ids]
            return (_sum_positive_differences(vectors, high) <= max_surplus) & (
                _sum_positive_differences(low, vectors) <= max_deficit
            )

        for start in range(0, len(queries), QUERIES_PER_BLOCK):
            query_ids = np.arange(start, min(start + QUERIES_PER_BLOCK, len(queries)))
            nodes, pairs = np.zeros_like(query_ids), []
            while len(query_ids):
                in_range = is_in_range(query_ids, self._low[nodes], self._high[nodes])
                query_ids, nodes = query_ids[in_range], nodes[in_range]
                is_leaf = self.lower[nodes] == 0
                sizes = self.sizes[nodes[is_leaf]]
                leaf_query_ids = query_ids[is_leaf].repeat(sizes)
                point_ids = self._order[
                    expand_runs(self._starts[nodes[is_leaf]], sizes)
                ]
                leaf_points = points[point_ids]
                pairs.append(
                    np.stack([leaf_query_ids, point_ids])[
                        :, is_in_range(leaf_query_ids, leaf_points, leaf_points)
                    ]
                )
                query_ids = query_ids[~is_leaf].repeat(2)
                nodes = (self.lower[nodes[~is_leaf], None] + [0, 1]).ravel()
            yield tuple(np.hstack(pairs))


def _sum_positive_differences(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(left - right, 0).sum(axis=1, dtype=np.int32)
