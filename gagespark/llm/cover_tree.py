"""Cover trees over a block of vectors, and dual-tree maximum inner product search.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006), and Curtin and Ram,
"Dual-tree Fast Exact Max-Kernel Search" (2014).
"""

import io
from typing import NamedTuple

import numpy as np

from gagespark.llm.arrays import sizes_to_offsets, ranges, find_run_boundaries
from gagespark.llm.grid import cast_to_safe_int_type

# The ratio of the covering radii of two successive levels.
EXPANSION_BASE = 1.3
LEAF_SIZE = 32
# Up to this many point pairs, a single matrix product is cheaper than further pruning.
BRUTE_FORCE_PAIRS = 2**16
# Nothing can be pruned until a query group has k scores, so seed them from its most promising pairs.
INITIAL_PAIRS = 2**12
# Relative tolerance added to every bound, so that rounding never prunes a true result.
EPSILON = 1e-9
# Integer sums are exact in float64 as long as they stay below this limit.
_EXACT_FLOAT_LIMIT = 2.0**52


class CoverTree(NamedTuple):
    """Array-backed cover tree. Node `i` covers `size[i]` points from `start[i]`, all within `radius[i]` of the first.

    Its children are the `n_children[i]` nodes starting at `first_child[i]`. Node 0 is the root.
    """

    ids: np.ndarray
    points: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> "CoverTree":
        """Build the tree breadth-first. Requires at least one point."""
        order = np.argsort(ids)
        spans, node_info = [(0, len(ids))], []
        while len(node_info) < len(spans):
            start, size = spans[len(node_info)]
            members = order[start : start + size]
            centred_points = points[members] - points[members[0]]
            radius = np.linalg.norm(centred_points, axis=1).max()
            child_sizes = []
            if size > LEAF_SIZE:
                assignments, sq_distances = _cover_with_child_balls(
                    centred_points, radius
                )
                order[start : start + size] = members[
                    np.lexsort((sq_distances, assignments))
                ]
                child_sizes = np.bincount(assignments)
            node_info.append((radius, len(spans), len(child_sizes)))
            spans.extend(zip(start + sizes_to_offsets(child_sizes), child_sizes))
        return cls(
            ids[order],
            points[order],
            *map(np.array, zip(*spans)),
            *map(np.array, zip(*node_info)),
        )

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "CoverTree":
        return cls(**np.load(io.BytesIO(serialized)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the points covered by `nodes`."""
        return ranges(self.start[nodes], self.size[nodes])

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return ranges(self.first_child[nodes], self.n_children[nodes])

    def divide(self, nodes: np.ndarray) -> list[np.ndarray]:
        """Split a batch of siblings in half, or expand a single node into its children."""
        return np.array_split(nodes, 2) if len(nodes) > 1 else [self.children(nodes)]


def _cover_with_child_balls(
    centred_points: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Cover a node's points, given relative to its centre, with balls of the next level down.

    The node's centre remains a centre (nesting), and the farthest point is added as another (separation) until
    none is beyond the level's radius (covering). Returns each point's ball index and its squared distance from
    that ball's centre, which is negative for the centre itself. Identical points are split into leaf-sized chunks.
    """
    if not 0 < radius < np.inf:
        return np.arange(len(centred_points)) // LEAF_SIZE, np.zeros(
            len(centred_points)
        )
    level_radius = EXPANSION_BASE ** np.floor(
        np.log(radius) / np.log(EXPANSION_BASE) - 1e-6
    )
    sq_norms = np.einsum("ij,ij->i", centred_points, centred_points)
    assignments = np.zeros(len(centred_points), np.int64)
    sq_distances = np.r_[-1.0, sq_norms[1:]]
    n_balls = 1
    while (
        sq_distances[centre := sq_distances.argmax()] > level_radius**2 or n_balls == 1
    ):
        new_sq_distances = np.maximum(
            sq_norms + sq_norms[centre] - 2 * (centred_points @ centred_points[centre]),
            0,
        )
        new_sq_distances[centre] = -1
        assignments[new_sq_distances < sq_distances] = n_balls
        sq_distances = np.minimum(sq_distances, new_sq_distances)
        n_balls += 1
    return assignments, sq_distances


class DualTreeSearch:
    """Top-`k` inner product search over the visited trees for each point in `queries`; ties go to the smaller ID.

    All components are integers, and scores are exact. `floors` holds a known lower bound on each query's
    kth best score, so that a search of other trees can resume from it.
    """

    def __init__(
        self,
        queries: CoverTree,
        k: int,
        exclude_self: bool,
        floors: np.ndarray | float = -np.inf,
    ):
        self.queries = queries
        self.k = k
        self.exclude_self = exclude_self
        self.floors = np.full(len(queries.ids), floors)
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros((len(queries.ids), k), np.int64)
        self.scored_pairs = 0

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query IDs, data IDs and scores of the matches found so far."""
        found = self.scores > -np.inf
        return self.queries.ids[found.nonzero()[0]], self.ids[found], self.scores[found]

    def visit(self, data_tree: CoverTree) -> None:
        """Traverse the query tree and `data_tree` together.

        For each pair of nodes, the one with the larger radius is expanded first. Small siblings are batched.
        """
        queries = self.queries
        stack = [(np.array([0]), np.array([0]))]
        while stack:
            query_nodes, data_nodes = self._prune(data_tree, *stack.pop())
            members = queries.members(query_nodes)
            if len(members) == 0:
                continue
            should_expand = (
                data_tree.radius[data_nodes] > queries.radius[query_nodes[0]]
            ) & (data_tree.n_children[data_nodes] > 0)
            has_scores = self.floors[members].min() > -np.inf
            if len(members) * data_tree.size[data_nodes].sum() <= (
                BRUTE_FORCE_PAIRS if has_scores else INITIAL_PAIRS
            ):
                self._score(members, data_tree, data_tree.members(data_nodes))
            elif len(members) <= LEAF_SIZE:
                stack.extend(
                    (query_nodes, batch) for batch in data_tree.divide(data_nodes)
                )
            elif len(query_nodes) == 1 and should_expand.any():
                stack.append(
                    (
                        query_nodes,
                        np.concatenate(
                            [
                                data_nodes[~should_expand],
                                data_tree.children(data_nodes[should_expand]),
                            ]
                        ),
                    )
                )
            else:
                stack.extend(
                    (batch, data_nodes) for batch in queries.divide(query_nodes)
                )

    def _prune(
        self, data_tree: CoverTree, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and data nodes of the pairs that can still reach the query node's lowest kth score.

        The most promising data nodes are placed last, so they are visited first.
        """
        queries = self.queries
        left = queries.points[queries.start[query_nodes]]
        right = data_tree.points[data_tree.start[data_nodes]]
        left_norm = np.linalg.norm(left, axis=1)
        right_norm = np.linalg.norm(right, axis=1)
        max_norm_products = np.outer(
            left_norm + queries.radius[query_nodes],
            right_norm + data_tree.radius[data_nodes],
        )
        centre_scores = left @ right.T
        upper_bounds = (
            centre_scores
            + max_norm_products * (1 + EPSILON)
            - np.outer(left_norm, right_norm)
        )
        thresholds = np.minimum.reduceat(
            self.floors[queries.members(query_nodes)],
            sizes_to_offsets(queries.size[query_nodes])[:-1],
        )
        is_prunable = upper_bounds < thresholds[:, None]
        score_order = np.argsort(centre_scores.max(axis=0), kind="stable")
        return (
            query_nodes[~is_prunable.all(axis=1)],
            data_nodes[score_order[~is_prunable.all(axis=0)[score_order]]],
        )

    def _score(
        self, queries: np.ndarray, data_tree: CoverTree, point_indices: np.ndarray
    ) -> None:
        """Score all pairs of the given queries and points, and merge them into the running top k.

        Where float64 scores could be inexact, they only select candidate pairs, which are rescored as integers.
        """
        k, ids = self.k, data_tree.ids[point_indices]
        left = self.queries.points[queries]
        right = data_tree.points[point_indices]
        scores = left @ right.T
        norms = [np.linalg.norm(side, axis=1) for side in (left, right)]
        self.scored_pairs += scores.size
        if self.exclude_self:
            scores[self.queries.ids[queries, None] == ids] = -np.inf
        may_round = norms[0].max() * norms[1].max() >= _EXACT_FLOAT_LIMIT
        lower, upper = (
            (scores + sign * EPSILON * np.outer(*norms) for sign in (-1, 1))
            if may_round
            else (scores, scores)
        )
        thresholds = np.fmax(self.floors[queries], np.finfo(float).min)
        if len(point_indices) > k:
            thresholds = np.fmax(thresholds, np.partition(lower, -k, axis=1)[:, -k])
        row, column = np.nonzero(upper >= thresholds[:, None])
        exact_scores = scores[row, column]
        if may_round:
            exact_scores = np.multiply(
                *cast_to_safe_int_type(left[row], right[column], n_terms=left.shape[1])
            ).sum(axis=1)
            self.scores = self.scores.astype(object, copy=False)

        all_rows = np.concatenate([np.repeat(np.arange(len(queries)), k), row])
        all_scores = np.concatenate([self.scores[queries].ravel(), exact_scores])
        all_ids = np.concatenate([self.ids[queries].ravel(), ids[column]])
        order = np.lexsort((all_ids, -all_scores, all_rows))
        top_k = order[find_run_boundaries(all_rows[order])[:-1, None] + np.arange(k)]
        self.scores[queries], self.ids[queries] = all_scores[top_k], all_ids[top_k]
        self.floors[queries] = np.fmax(
            self.floors[queries], _to_lower_bounds(self.scores[queries, -1])
        )


def _to_lower_bounds(scores: np.ndarray) -> np.ndarray:
    return (
        np.nextafter(scores.astype(np.float64), -np.inf)
        if scores.dtype == object
        else scores
    )
