"""Task-local steps of the Chosen Path set similarity search.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set is
represented by a signature of `MINHASH_SKETCH_SIZE` MinHash values. Two sets match at each position with
probability equal to their Jaccard similarity. A bucket is split on an average of 1 / threshold sampled
positions, so a pair at the threshold shares one child bucket on average, while less similar pairs are
quickly separated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

from gagespark.llm.arrays import (
    chunk_ranges_by_size,
    ranges,
    find_run_boundaries,
    splitmix64,
)

MINHASH_SKETCH_SIZE = 128

# Splitting does not shrink a bucket whose mean similarity reaches this fraction of the threshold.
_DENSITY_THRESHOLD = 0.9
# Fraction of the false-negative budget (1 - recall) allocated to sketch comparison.
_SKETCH_FALSE_NEGATIVE_RATE = 0.01
_CACHED_SHINGLES = 2**15

IndexPairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ChosenPathSearch:
    """A search that finds a pair at `threshold` with probability at least `recall`, higher for more similar pairs."""

    threshold: float = 0.8
    recall: float = 0.99
    # Maximum bucket size for brute-force comparison of all pairs.
    small_bucket: int = 32
    # Maximum bucket size that a single task searches to completion.
    task_bucket: int = 4096
    # Maximum number of splits, after which every pair in a bucket is a candidate.
    max_depth: int = 12
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        if self.least_agreement() == 0:
            raise ValueError(
                "the threshold is too low for sketches to reach this recall"
            )

    def least_agreement(self) -> int:
        """Return the minimum number of matching sketch positions for a candidate pair."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_odds()),
                (1 - self.recall) * _SKETCH_FALSE_NEGATIVE_RATE,
            )
        )

    def runs(self) -> int:
        """Return the number of repetitions needed to reach `recall` for a pair at the threshold, even at `max_depth`."""
        extra_branch_prob, n_branches = math.modf(1 / self.threshold)
        match_counts = np.arange(MINHASH_SKETCH_SIZE + 1)
        survival_prob = (match_counts >= self.least_agreement()).astype(float)
        for _ in range(self.max_depth):
            miss_prob = 1 - survival_prob * match_counts / MINHASH_SKETCH_SIZE
            survival_prob = 1 - miss_prob**n_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        match_pmf = self._agreement_odds()
        return next(
            n_runs
            for n_runs in count(1)
            if match_pmf @ (1 - (1 - survival_prob) ** n_runs) >= self.recall
        )

    def min_hashes(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one MinHash signature per non-empty set. The low byte of each value forms the set's sketch."""
        multipliers = (
            splitmix64(np.arange(MINHASH_SKETCH_SIZE) + self.seed * MINHASH_SKETCH_SIZE)
            | 1
        )
        signatures = np.empty((len(offsets) - 1, MINHASH_SKETCH_SIZE), np.uint64)
        for start, end in chunk_ranges_by_size(np.diff(offsets), _CACHED_SHINGLES):
            chunk = shingles[offsets[start] : offsets[end]]
            chunk_offsets = offsets[start:end] - offsets[start]
            for position, multiplier in enumerate(multipliers):
                signatures[start:end, position] = np.minimum.reduceat(
                    chunk * multiplier, chunk_offsets
                )
        return signatures

    def split(
        self, buckets: np.ndarray, rows: np.ndarray, signatures: np.ndarray
    ) -> IndexPairs:
        """Assign each row to one child bucket per sampled position. Return the child bucket IDs and their rows.

        The positions depend only on the bucket ID, so tasks that share a bucket split it identically.
        """
        bucket_hashes = splitmix64(buckets)
        n_branches = (1 / self.threshold + (bucket_hashes >> 12) * 2.0**-52).astype(
            np.int64
        )
        branch_hashes = splitmix64(
            np.repeat(bucket_hashes, n_branches)
            + ranges(0, n_branches).astype(np.uint64)
        )
        rows = np.repeat(rows, n_branches)
        return (
            splitmix64(
                branch_hashes ^ signatures[rows, branch_hashes % MINHASH_SKETCH_SIZE]
            ).view(np.int64),
            rows,
        )

    def is_dense(self, mean_matches: np.ndarray) -> np.ndarray:
        """Return whether each bucket is too dense to split, given its mean number of matching sketch positions."""
        return mean_matches >= _DENSITY_THRESHOLD * self.threshold * MINHASH_SKETCH_SIZE

    def candidate_links(
        self, buckets: np.ndarray, depths: np.ndarray, sketches: np.ndarray
    ) -> Iterator[IndexPairs]:
        """Search whole buckets to completion, and yield edges between rows that connect all candidate pairs.

        Rows within a bucket must be in random order, because adjacent rows are used to estimate its density.
        """
        rows = np.arange(len(buckets))
        while len(rows):
            order = np.argsort(buckets, kind="stable")
            buckets, rows = buckets[order], rows[order]
            sizes = np.diff(find_run_boundaries(buckets))
            is_small = np.repeat(sizes <= self.small_bucket, sizes)
            yield from self._compare_all(buckets[is_small], rows[is_small], sketches)

            buckets = buckets[~is_small]
            rows = rows[~is_small]
            boundaries = find_run_boundaries(buckets)
            starts = boundaries[:-1]
            sizes = np.diff(boundaries)
            neighbours = np.roll(rows, 1)
            neighbours[starts] = rows[boundaries[1:] - 1]
            mean_matches = (
                np.add.reduceat(
                    count_sketch_matches(sketches, rows, neighbours), starts
                )
                / sizes
            )
            is_leaf = np.repeat(self.is_dense(mean_matches), sizes) | (
                depths[rows] >= self.max_depth
            )
            yield rows[is_leaf], neighbours[is_leaf]
            buckets, rows = self.split(buckets[~is_leaf], rows[~is_leaf], sketches)
            depths = depths + 1

    def _compare_all(
        self, buckets: np.ndarray, rows: np.ndarray, sketches: np.ndarray
    ) -> Iterator[IndexPairs]:
        min_matches = self.least_agreement()
        indices = np.arange(len(rows))
        bucket_end = np.searchsorted(buckets, buckets, "right")
        for offset in range(1, self.small_bucket):
            indices = indices[indices + offset < bucket_end[indices]]
            matched = indices[
                count_sketch_matches(sketches, rows[indices], rows[indices + offset])
                >= min_matches
            ]
            yield rows[matched], rows[matched + offset]

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching positions for a pair at the threshold."""
        p, n = self.threshold, MINHASH_SKETCH_SIZE
        return np.array(
            [math.comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )


def count_sketch_matches(
    sketches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the matching sketch positions for each pair of rows."""
    return np.count_nonzero(sketches[left] == sketches[right], axis=1)
