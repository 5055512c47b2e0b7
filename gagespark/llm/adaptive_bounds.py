"""Nearest-centroid assignment for k-means, using distance bounds to skip most distance computations.

See Drake and Hamerly, "Accelerated k-means with Adaptive Distance Bounds" (2012). Each point stores its
nearest centroid with an upper bound, its b next closest centroids with ascending lower bounds, and one outer
bound for all the rest. Bounds are rounded outwards and used only for pruning. The remaining candidates are
compared in integer arithmetic, so the result exactly matches an exhaustive search, with ties broken by the
lower index.
"""

from typing import NamedTuple

import numpy as np

# Track one more centroid when more than this fraction of the points need a full search.
_GROW_THRESHOLD = 0.1
# Drop the outermost bounds when together they resolve less than this fraction of the points.
_SHRINK_THRESHOLD = 0.01
# Relative margin added to each drift to cover rounding error in its square root and in the subtraction.
_EPSILON = 1e-12


class Bounds(NamedTuple):
    """Distance bounds, with one row per point.

    `closest` holds the index of the nearest centroid, followed by b others. `limits` holds the upper bound on the
    distance to the nearest, the b lower bounds and the outer bound. Each lower bound also applies to all later
    centroids.
    """

    closest: np.ndarray
    limits: np.ndarray

    @classmethod
    def unknown(cls, n_points: int) -> "Bounds":
        """Return initial bounds that prune no centroids."""
        return cls(
            np.zeros((n_points, 1), np.uint8),
            np.tile(np.float32([np.inf, 0]), (n_points, 1)),
        )

    def loosened(self, drift: np.ndarray, n_bounds: int) -> "Bounds":
        """Return the bounds widened by each centroid's `drift` and resized to track `n_bounds` centroids.

        New slots are padded with the last centroid and the outer bound, so they are never used until a full
        search populates them.
        """
        drift = drift * (1 + _EPSILON)
        delta = np.column_stack(
            [-drift[self.closest], np.full(len(self.closest), -drift.max())]
        )
        delta[:, 0] *= -1
        bounds = _make_bounds_monotonic(self.limits + delta)
        n_tracked = self.closest.shape[1]
        closest = self.closest[:, np.minimum(np.arange(n_bounds + 1), n_tracked - 1)]
        return Bounds(
            closest, bounds[:, np.minimum(np.arange(n_bounds + 2), n_tracked)]
        )

    def reassigned(
        self, points: np.ndarray, centroids: np.ndarray
    ) -> tuple["Bounds", np.ndarray]:
        """Assign each point to its nearest centroid. Return the new bounds and each point's count of failed bounds.

        If no lower bound fails, no distance is computed. If the first z fail, only their centroids can be as
        close as the current one. If the outer bound also fails, all centroids are searched.
        """
        closest = self.closest.copy()
        bounds = self.limits.astype(np.float64)
        n_tracked = closest.shape[1]
        n_failed = np.count_nonzero(bounds[:, 1:] <= bounds[:, :1], axis=1)
        for depth in np.unique(n_failed[n_failed > 0]):
            rows = np.flatnonzero(n_failed == depth)
            if depth < n_tracked:
                candidates = np.sort(closest[rows, : depth + 1], axis=1)
            else:
                candidates = np.broadcast_to(
                    np.arange(len(centroids)), (len(rows), len(centroids))
                )
            sq_distances = squared_distances(points[rows, None], centroids[candidates])
            order = np.argsort(sq_distances, axis=1, kind="stable")[:, : n_tracked + 1]
            closest[rows, : min(depth + 1, n_tracked)] = np.take_along_axis(
                candidates, order[:, :n_tracked], axis=1
            )
            bounds[rows, : depth + 1] = np.inf
            bounds[rows, : order.shape[1]] = np.sqrt(
                np.take_along_axis(sq_distances, order, axis=1).astype(np.float64)
            )
        return (
            Bounds(closest, _round_bounds_outward(_make_bounds_monotonic(bounds))),
            n_failed,
        )


def get_initial_bound_count(n_centroids: int) -> int:
    """Return the initial number of lower bounds per point: a quarter of the centroid count."""
    return min(max(n_centroids // 4, 1), n_centroids - 1)


def adapt_bound_count(failure_counts: np.ndarray, n_centroids: int) -> int:
    """Return the next number of lower bounds, given the counts of points with 0, 1, ... b + 1 failed bounds.

    The result stays between an eighth and a half of the centroid count.
    """
    n_bounds = len(failure_counts) - 2
    fractions = failure_counts / failure_counts.sum()
    if fractions[-1] > _GROW_THRESHOLD:
        return max(n_bounds, min(n_bounds + 1, n_centroids // 2))
    n_underused = np.count_nonzero(
        fractions[n_bounds:0:-1].cumsum() < _SHRINK_THRESHOLD
    )
    return min(n_bounds, max(n_bounds - n_underused, n_centroids // 8, 1))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances along the last axis, in the integer dtype of the inputs."""
    diffs = left - right
    return np.einsum("...i,...i->...", diffs, diffs)


def _make_bounds_monotonic(bounds: np.ndarray) -> np.ndarray:
    """Replace each lower bound, in place, with the minimum of itself and all later bounds."""
    bounds[:, :0:-1] = np.minimum.accumulate(bounds[:, :0:-1], axis=1)
    return bounds


def _round_bounds_outward(bounds: np.ndarray) -> np.ndarray:
    directions = np.float32([np.inf] + [-np.inf] * (bounds.shape[1] - 1))
    with np.errstate(over="ignore"):
        return np.nextafter(bounds.astype(np.float32), directions)
