"""Exact maximum inner product search by dual traversal of two cover trees, within a single task.

The trees follow Beygelzimer, Kakade and Langford (ICML 2006). The bounds follow Curtin and Ram
("Dual-tree fast exact max-kernel search", 2014).
"""

import math

import numpy as np

from wardmart.llm.words import ragged_range

NO_SCORE = -np.iinfo(np.int64).max

# Ratio between the covering radii of consecutive levels.
_BASE = 1.2
# Bounds are computed in floating point, so widen them by far more than the rounding error.
_TOLERANCE = 1e-9
_POINTS_PER_PRODUCT = 1024


class CoverTree:
    """A cover tree over integer vectors and ids, reordered so each node spans ``start:start + size``.

    A node's ``centre`` is one of its points, and all its points lie within ``radius``. Its children
    form a net at the next lower scale: the first child inherits the centre, and all centres are
    further apart than that scale. Node 0 is the root. A node is a leaf if it has at most
    ``leaf_size`` points or all its points are identical.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int):
        points = vectors.astype(float)
        order = np.arange(len(ids))
        spans, node_metadata = [(0, len(ids))], []
        for start, size in spans:
            members = order[start : start + size]
            distances = np.linalg.norm(points[members] - points[members[0]], axis=1)
            first_child = len(spans)
            if size > leaf_size and distances.any():
                permutation, sizes = _partition_by_nearest_centre(
                    points[members], distances
                )
                members[:] = members[permutation]
                spans.extend(zip(start + np.cumsum(sizes) - sizes, sizes))
            node_metadata.append(
                (distances.max(), first_child, len(spans) - first_child)
            )

        self.ids = ids[order]
        self.vectors = vectors[order]
        self.points = points[order]
        self.start, self.size = map(np.array, zip(*spans))
        self.radius, self.first_child, self.n_children = map(
            np.array, zip(*node_metadata)
        )
        self.centre = self.points[self.start]
        self.norm = np.linalg.norm(self.centre, axis=1)

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of the given nodes."""
        return ragged_range(self.first_child[nodes], self.n_children[nodes])

    def rows(self, nodes: np.ndarray) -> np.ndarray:
        """Return the row indices of all points under the given nodes."""
        return ragged_range(self.start[nodes], self.size[nodes])


def _partition_by_nearest_centre(
    points: np.ndarray, distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a permutation grouping points by nearest centre (centre first) and the group sizes."""
    scale = _BASE ** (math.ceil(math.log(distances.max(), _BASE) - _TOLERANCE) - 1)
    labels, n_centres = np.zeros(len(points), int), 1
    while distances.max() > scale:
        new_distances = np.linalg.norm(points - points[distances.argmax()], axis=1)
        labels[new_distances < distances] = n_centres
        distances = np.minimum(distances, new_distances)
        n_centres = n_centres + 1
    return np.lexsort((distances, labels)), np.bincount(labels)


class DualTreeSearch:
    """Find the top ``k`` data points per query, excluding its own id and breaking ties by lowest id.

    ``scores`` and ``ids`` have one row per entry of ``queries.ids``, ordered by descending score.
    Scores are padded with ``NO_SCORE`` if there are too few points. ``products`` counts the pairs
    that were not pruned.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int):
        self.queries, self.data, self.k = queries, data, k
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.products = 0
        product_bound = (queries.norm[0] + queries.radius[0]) * (
            data.norm[0] + data.radius[0]
        )
        self._doubles_are_exact = product_bound < 2**52
        self._visit(0, np.array([0]))

    def _visit(self, query_node: int, frontier: np.ndarray) -> None:
        """Search the data nodes in ``frontier`` for a query node, expanding larger radii first."""
        queries, data = self.queries, self.data
        query_rows = queries.rows([query_node])
        children = queries.children([query_node])
        while len(frontier):
            frontier, bounds = self._prune(
                query_node, frontier, self.scores[query_rows, -1].min()
            )
            is_leaf = data.n_children[frontier] == 0
            if not len(children):
                self._score_leaves(query_rows, frontier[is_leaf], bounds[is_leaf])
                frontier = data.children(frontier[~is_leaf])
            elif (
                to_expand := ~is_leaf
                & (data.radius[frontier] > queries.radius[query_node])
            ).any():
                frontier = np.concatenate(
                    [frontier[~to_expand], data.children(frontier[to_expand])]
                )
            else:
                for child in children:
                    self._visit(child, frontier)
                return

    def _prune(
        self, query_node: int, frontier: np.ndarray, cutoff: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes that can reach the lowest kth score, with their bounds, highest first."""
        norm = self.queries.norm[query_node]
        radius = self.queries.radius[query_node]
        norms = self.data.norm[frontier]
        radii = self.data.radius[frontier]
        centre_scores = self.data.centre[frontier] @ self.queries.centre[query_node]
        margin = radius * norms + _TOLERANCE * (norm + radius) * (norms + radii)
        if len(frontier) > self.k:
            # Centres are data points, and at most one is a self-match for any query.
            cutoff = max(
                cutoff, np.partition(centre_scores - margin, -self.k - 1)[-self.k - 1]
            )
        bounds = centre_scores + margin + radii * (norm + radius)
        unpruned = np.argsort(-bounds)[: np.count_nonzero(bounds >= cutoff)]
        return frontier[unpruned], bounds[unpruned]

    def _score_leaves(
        self, query_rows: np.ndarray, leaves: np.ndarray, bounds: np.ndarray
    ) -> None:
        while len(leaves):
            n_leaves = 1 + np.searchsorted(
                np.cumsum(self.data.size[leaves]), _POINTS_PER_PRODUCT
            )
            self._score(query_rows, self.data.rows(leaves[:n_leaves]))
            unpruned = n_leaves + np.flatnonzero(
                bounds[n_leaves:] >= self.scores[query_rows, -1].min()
            )
            leaves = leaves[unpruned]
            bounds = bounds[unpruned]

    def _score(self, query_rows: np.ndarray, data_rows: np.ndarray) -> None:
        queries, data = self.queries, self.data
        if self._doubles_are_exact:
            products = (queries.points[query_rows] @ data.points[data_rows].T).astype(
                np.int64
            )
        else:
            products = queries.vectors[query_rows].astype(object) @ data.vectors[
                data_rows
            ].T.astype(object)
        products[queries.ids[query_rows, None] == data.ids[data_rows]] = NO_SCORE
        self.products += products.size

        scores = np.hstack(
            [self.scores[query_rows], products.astype(np.int64, copy=False)]
        )
        ids = np.hstack(
            [self.ids[query_rows], np.broadcast_to(data.ids[data_rows], products.shape)]
        )
        is_candidate = scores >= np.partition(scores, -self.k)[:, [-self.k]]
        query_indices = is_candidate.nonzero()[0]
        scores = scores[is_candidate]
        ids = ids[is_candidate]
        offsets = np.searchsorted(query_indices, np.arange(len(query_rows)))
        top_k = np.lexsort((ids, -scores, query_indices))[
            offsets[:, None] + np.arange(self.k)
        ]
        self.scores[query_rows], self.ids[query_rows] = scores[top_k], ids[top_k]
