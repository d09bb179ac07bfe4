"""A small k-d tree in NumPy, used inside Spark tasks to route and search batches of vectors."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LEAF_SIZE = 128
_MAX_BLOCK = 100_000
_ROUNDING_MARGIN = 1 + 1e-9


class Node(NamedTuple):
    """A tree node covering ``order[start:stop]``. Inner nodes route values <= ``cut`` to ``low``."""

    start: int
    stop: int
    axis: int = -1
    cut: float = 0.0
    low: "Node | None" = None
    high: "Node | None" = None


def vectors_of(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert a non-empty ``vector`` column to a matrix without creating per-row Python objects."""
    return np.asarray(pc.list_flatten(rows["vector"])).reshape(len(rows), -1)


def build_tree(points: np.ndarray, leaf_size: int) -> tuple[Node, np.ndarray]:
    """Split at the mean of the highest-variance axis. Return the root and indices in tree order."""
    order = np.arange(len(points))

    def build_node(start: int, stop: int) -> Node:
        if stop - start <= leaf_size:
            return Node(start, stop)
        rows = order[start:stop]
        axis = int(points[rows].var(axis=0).argmax())
        split = float(points[rows, axis].mean())
        is_low = points[rows, axis] <= split
        if is_low.all() or not is_low.any():
            return Node(start, stop)
        order[start:stop] = np.concatenate([rows[is_low], rows[~is_low]])
        middle = start + int(is_low.sum())
        return Node(
            start,
            stop,
            axis,
            split,
            build_node(start, middle),
            build_node(middle, stop),
        )

    return build_node(0, len(points)), order


def group_by_enclosing_node(
    root: Node, queries: np.ndarray, min_size: int = 0
) -> Iterator[tuple[Node, np.ndarray]]:
    """Group query indices by the smallest enclosing node with at least ``min_size`` points."""
    stack = [(root, np.arange(len(queries)))]
    while stack:
        node, rows = stack.pop()
        if node.low is None:
            yield node, rows
            continue
        is_low = queries[rows, node.axis] <= node.cut
        for child, child_rows in ((node.low, rows[is_low]), (node.high, rows[~is_low])):
            if len(child_rows) and child.stop - child.start < min_size:
                yield node, child_rows
            elif len(child_rows):
                stack.append((child, child_rows))


def find_leaves_within_radius(
    root: Node, queries: np.ndarray, radii: np.ndarray
) -> Iterator[tuple[Node, np.ndarray]]:
    """Yield each leaf with the indices of the queries whose search radius intersects its region."""
    sq_radii = radii**2 * _ROUNDING_MARGIN
    stack = [(root, np.arange(len(queries)), np.zeros_like(queries))]
    while stack:
        node, rows, offsets = stack.pop()
        if node.low is None:
            yield node, rows
            continue
        split_offset = queries[rows, node.axis] - node.cut
        for child, offset in ((node.low, split_offset), (node.high, -split_offset)):
            child_offsets = offsets.copy()
            child_offsets[:, node.axis] = np.maximum(offsets[:, node.axis], offset)
            in_range = (child_offsets**2).sum(axis=1) <= sq_radii[rows]
            if in_range.any():
                stack.append((child, rows[in_range], child_offsets[in_range]))


def query_knn(
    points: np.ndarray, queries: np.ndarray, k: int, radii: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of each query's exact ``k`` nearest points, or all if fewer.

    If given, ``radii`` bounds each query's search, and unfilled results have infinite distance.
    """
    k = min(k, len(points))
    root, order = build_tree(points, _LEAF_SIZE)
    coords = np.ascontiguousarray(points[order].T)

    def iter_distance_blocks(
        node: Node, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        size = node.stop - node.start
        step = max(_MAX_BLOCK // size, 1)
        for start in range(0, len(rows), step):
            block_rows = rows[start : start + step]
            sq_dists = np.zeros((len(block_rows), size))
            for axis_coords in zip(
                queries[block_rows].T, coords[:, node.start : node.stop]
            ):
                offsets = np.subtract.outer(*axis_coords)
                sq_dists += np.square(offsets, out=offsets)
            yield block_rows, sq_dists

    radii = np.full(len(queries), np.inf) if radii is None else radii.copy()
    unbounded = np.flatnonzero(np.isinf(radii))
    for node, enclosed_rows in group_by_enclosing_node(root, queries[unbounded], k):
        for rows, sq_dists in iter_distance_blocks(node, unbounded[enclosed_rows]):
            radii[rows] = np.sqrt(np.partition(sq_dists, k - 1, axis=1)[:, k - 1])

    sq_radii = radii**2 * _ROUNDING_MARGIN
    knn_sq_dists = np.full((len(queries), k), np.inf)
    knn_indices = np.zeros((len(queries), k), dtype=np.int64)
    for leaf, query_rows in find_leaves_within_radius(root, queries, radii):
        # Prune again: a leaf's bounding box is tighter than its region, and search radii shrink
        # as closer neighbours are found.
        leaf_coords = coords[:, leaf.start : leaf.stop]
        leaf_queries = queries[query_rows]
        offsets = leaf_queries - np.clip(
            leaf_queries, leaf_coords.min(axis=1), leaf_coords.max(axis=1)
        )
        out_of_range = (offsets**2).sum(axis=1) > sq_radii[query_rows]
        for rows, sq_dists in iter_distance_blocks(leaf, query_rows[~out_of_range]):
            indices = np.broadcast_to(order[leaf.start : leaf.stop], sq_dists.shape)
            sq_dists, indices = np.hstack([knn_sq_dists[rows], sq_dists]), np.hstack(
                [knn_indices[rows], indices]
            )
            top_k = np.argpartition(sq_dists, k - 1, axis=1)[:, :k]
            knn_sq_dists[rows] = np.take_along_axis(sq_dists, top_k, axis=1)
            knn_indices[rows] = np.take_along_axis(indices, top_k, axis=1)
            sq_radii[rows] = np.minimum(
                sq_radii[rows], knn_sq_dists[rows, k - 1] * _ROUNDING_MARGIN
            )
    knn_sq_dists[knn_sq_dists > sq_radii[:, None]] = np.inf
    return knn_indices, np.sqrt(knn_sq_dists, out=knn_sq_dists)
