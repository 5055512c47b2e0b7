"""Run-length compressed Burrows-Wheeler transform (BWT) of one shard, with suffix array samples at run boundaries.

See Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs
Bounded Space" (2020), and Boucher et al., "PHONI: Streamed Matching Statistics with Multi-Genome
References" (2021).
"""

from typing import NamedTuple

import numpy as np

from gagespark.llm.arrays import sizes_to_offsets, find_run_boundaries

# Two ranks and a position are packed into one 64-bit sort key.
_RANK_BITS = 21
# Exclusive upper bound on the size of a shard in bytes, including one separator per string.
CAPACITY = 2**_RANK_BITS

_SYMBOL_BITS = 9
_SEPARATOR, _FIRST_BYTE = 1, 2
_COMPARE_BLOCK_SIZE = 8


class Matches(NamedTuple):
    """Matching statistics for the suffix starting at each byte.

    `row` is its BWT row, `above` is the length of its longest common prefix (LCP) with the suffix in the
    previous row, and `longest` is the length of its longest match with any other suffix.
    """

    row: np.ndarray
    above: np.ndarray
    longest: np.ndarray


class RunLengthIndex:
    """Index of byte strings that stores a few integers per BWT run and nothing per byte.

    More repetitive input produces fewer runs. Additional `copies` of a string only lengthen existing runs,
    because their suffixes are adjacent to the original's, so they never need to be sorted.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, copies: np.ndarray):
        symbols = np.insert(
            data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR
        )
        if len(symbols) >= CAPACITY:
            raise ValueError(f"a shard holds fewer than {CAPACITY} bytes")
        separators = offsets[1:] + np.arange(len(offsets) - 1)
        ranks = _compute_suffix_ranks(symbols)
        suffix_array = np.empty_like(ranks)
        suffix_array[ranks] = np.arange(len(symbols))
        bwt = symbols[suffix_array - 1]

        self.lengths = np.diff(offsets)
        first_row = sizes_to_offsets(np.repeat(copies, self.lengths + 1)[suffix_array])
        run_bounds = find_run_boundaries(bwt)
        self.bounds = first_row[run_bounds]
        self.end_rows = first_row[ranks[separators]]
        starts = self.bounds[:-1]
        sizes = np.diff(self.bounds)

        # The LF mapping keeps the rows of each run contiguous and orders the runs by symbol.
        by_symbol = np.argsort(bwt[run_bounds[:-1]], kind="stable")
        self.shift = np.empty_like(starts)
        self.shift[by_symbol] = (
            sizes_to_offsets(sizes[by_symbol])[:-1] - starts[by_symbol]
        )

        # After the LF mapping, the first sample of each run is adjacent to the last sample of the previous run.
        first_sample = (suffix_array[run_bounds[by_symbol]] - 1) % len(symbols)
        last_sample = (suffix_array[run_bounds[by_symbol + 1] - 1] - 1) % len(symbols)
        lcp = _common_prefix_lengths(symbols, first_sample[1:], last_sample[:-1])
        self.first_match = np.zeros_like(starts)
        self.last_match = np.zeros_like(starts)
        self.first_match[by_symbol[1:]] = self.last_match[by_symbol[:-1]] = lcp

    def matching_statistics(self) -> Matches:
        """Compute the LCP of each suffix with its neighbours in sorted order.

        Within a run, adjacent suffixes are preceded by the same byte, so stepping back one byte extends the
        match by one without moving its end. At a run boundary, the match restarts from the sampled suffixes.
        """
        rows = self._stream()
        position = np.arange(self.lengths.sum(), dtype=np.int32)
        string_end = np.repeat(self.lengths.cumsum(dtype=np.int32), self.lengths)

        def compute_match_lengths(
            boundary_rows: np.ndarray, sampled_lcp: np.ndarray
        ) -> np.ndarray:
            restart_lengths = np.full(self.bounds[-1], CAPACITY, np.int32)
            restart_lengths[boundary_rows + self.shift] = sampled_lcp
            ends = np.minimum(position + restart_lengths[rows], string_end)
            return np.minimum.accumulate(ends[::-1])[::-1] - position

        lcp_above = compute_match_lengths(self.bounds[:-1], self.first_match)
        return Matches(
            rows,
            lcp_above,
            np.maximum(
                lcp_above, compute_match_lengths(self.bounds[1:] - 1, self.last_match)
            ),
        )

    def _stream(self) -> np.ndarray:
        """Return the BWT row of every suffix by traversing all strings backwards in lockstep with the LF mapping."""
        lf_mapping = np.repeat(self.shift, np.diff(self.bounds)) + np.arange(
            self.bounds[-1]
        )
        longest_first = np.argsort(-self.lengths)
        position = self.lengths.cumsum()[longest_first]
        row = self.end_rows[longest_first]
        rows = np.empty(self.lengths.sum(), np.int64)
        for n_active in (len(row) - np.bincount(self.lengths).cumsum()[:-1]).tolist():
            position = position[:n_active] - 1
            row = lf_mapping[row[:n_active]]
            rows[position] = row
        return rows


def _compute_suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size, prefix_len = len(symbols), 4
    padded = np.concatenate([symbols, np.zeros(prefix_len, symbols.dtype)])
    keys = np.zeros(size, np.int64)
    for step in range(prefix_len):
        keys = keys << _SYMBOL_BITS | padded[step : step + size]

    ranks = np.zeros(size + 1, np.int32)
    suffixes = np.arange(size)
    sorted_positions = np.arange(1, size + 1)
    while len(suffixes):
        keys = keys << _RANK_BITS | suffixes
        keys.sort()
        suffixes = keys & (CAPACITY - 1)
        bounds = find_run_boundaries(keys >> _RANK_BITS)
        sizes = np.diff(bounds)
        group_ranks = np.repeat(sorted_positions[bounds[:-1]], sizes)
        ranks[suffixes] = group_ranks
        is_tied = np.ones(len(suffixes), bool)
        is_tied[bounds[:-1]] = sizes > 1
        suffixes = suffixes[is_tied]
        sorted_positions = sorted_positions[is_tied]
        keys = group_ranks[is_tied] << _RANK_BITS | ranks[prefix_len:][suffixes]
        prefix_len *= 2
    return ranks[:size] - 1


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of positions, stopping at the end of either string."""
    padded = np.concatenate(
        [symbols, np.full(_COMPARE_BLOCK_SIZE, _SEPARATOR, symbols.dtype)]
    )
    windows = np.lib.stride_tricks.sliding_window_view(padded, _COMPARE_BLOCK_SIZE)
    lengths = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    while len(pending):
        left_blocks = windows[left[pending] + lengths[pending]]
        stop_mask = (left_blocks != windows[right[pending] + lengths[pending]]) | (
            left_blocks == _SEPARATOR
        )
        first_stop = stop_mask.argmax(axis=1)
        is_full_match = (first_stop == 0) & ~stop_mask[:, 0]
        lengths[pending] += np.where(is_full_match, _COMPARE_BLOCK_SIZE, first_stop)
        pending = pending[is_full_match]
    return lengths
