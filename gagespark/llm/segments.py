"""Split texts into overlapping segments so that identical byte windows can be routed to the same shard.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash. See Roberts et al.,
"Reducing Storage Requirements for Biological Sequence Comparison" (2004). The anchor depends only on the
window's bytes, and adjacent windows usually share it. A segment is a run of consecutive windows with the
same anchor, and every window belongs to exactly one segment.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from gagespark.llm.arrays import (
    sizes_to_offsets,
    chunk_ranges_by_size,
    ranges,
    find_run_boundaries,
)
from gagespark.llm.text_counts import WHITE_SPACE

# Long texts are hashed in pieces of this many windows so that each piece fits in the CPU cache.
PIECE_WINDOWS = 2**15

_HASH_BASE = 0x9E3779B97F4A7C15
_WORD_BYTE_MASK = bytes(byte not in WHITE_SPACE for byte in range(256))


class Passages(NamedTuple):
    """Defines a passage: a substring ending at the first byte of its `words`-th word.

    The length is clamped to between half a `window` and a full `window`.
    """

    words: int
    window: int

    @property
    def shortest(self) -> int:
        return (self.window + 1) // 2

    def lengths(self, data: np.ndarray) -> np.ndarray:
        """Return the length of the passage starting at each byte. It depends only on that passage's bytes."""
        last_bytes, ends = self._word_reach(data)
        raw_lengths = np.repeat(ends, np.diff(last_bytes, prepend=-1)) - np.arange(
            len(data)
        )
        return raw_lengths.clip(self.shortest, self.window)

    def spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and end of each passage that starts at a word's last byte and fits its text."""
        starts, ends = self._word_reach(data)
        ends = starts + (ends - starts).clip(self.shortest, self.window)
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        valid_idx = np.flatnonzero(ends[:-1] <= offsets[text_idx[:-1] + 1])
        return text_idx[valid_idx], starts[valid_idx], ends[valid_idx]

    def _word_reach(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the last byte position of each word and of the data, and the unclamped passage end for each."""
        in_word = np.frombuffer(
            b"\0" + data.tobytes().translate(_WORD_BYTE_MASK) + b"\0", bool
        )
        word_starts, word_ends = (
            np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        )
        ends = np.full(len(word_starts) + 1, len(data) + self.window)
        nth_word_starts = word_starts[self.words - 1 :]
        ends[: len(nth_word_starts)] = nth_word_starts + 1
        return np.append(word_ends, len(data)) - 1, ends


class Segments(NamedTuple):
    """Segments located by text index and offset in that text. `n_anchors` exceeds 1 where an anchor repeats."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    n_anchors: np.ndarray


class Segmenter:
    """Splits texts into segments, using windows of `window` bytes and anchors of `anchor` bytes.

    If `passages` is set, a window's anchor is chosen only from its leading passage, so that identical passages
    also share an anchor. The anchor must then be at most a quarter of the window size. If `whole_windows` is
    false, each segment ends where its last passage ends.
    """

    def __init__(
        self,
        window: int,
        anchor: int,
        passages: Passages | None = None,
        *,
        whole_windows: bool = True,
    ):
        self.window = window
        self.anchor = anchor
        self.passages = passages
        self.whole_windows = whole_windows
        self.shortest = passages.shortest if passages else window
        max_chunk_size = 2 * (PIECE_WINDOWS + window)
        self.positions = np.arange(max_chunk_size, dtype=np.uint64)
        self.position_mask = np.uint64(2 ** max_chunk_size.bit_length() - 1)
        self.powers, self.inverse_powers = (
            np.full(max_chunk_size, pow(_HASH_BASE, sign, 2**64), np.uint64).cumprod()
            for sign in (1, -1)
        )
        self.powers *= np.uint64(_HASH_BASE)
        self.common, self.levels = np.zeros((2, 0), np.uint64)

    def avoid_common(self, sample: Sequence[bytes]) -> None:
        """Make later splits prefer anchors with the lowest document frequency in `sample`.

        Ties favour anchors on the boundary between a common passage and rarer text. Such an anchor stays
        selected for as long as the window contains it, which keeps the segment count low.
        """
        hashes_per_text = [
            np.unique(self._hashes(np.frombuffer(text, np.uint8), self.anchor - 1))
            for text in sample
        ]
        hashes, counts = np.unique_counts(np.concatenate(hashes_per_text))
        self.common, self.levels = hashes[counts > 1], np.ceil(
            np.log2(counts[counts > 1]) / 3
        ).astype(np.uint64)

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Segments]:
        """Yield the segments of the concatenated texts. Texts too short for a window or passage yield none."""
        n_starts = np.maximum(np.diff(offsets) - self.shortest + 1, 0)
        n_pieces = -(-n_starts // PIECE_WINDOWS)
        text_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
        starts = ranges(0, n_pieces) * PIECE_WINDOWS
        data_starts = offsets[text_idx] + starts
        lengths = np.minimum(
            offsets[text_idx + 1] - data_starts, PIECE_WINDOWS + self.window - 1
        )
        for lo, hi in chunk_ranges_by_size(lengths, PIECE_WINDOWS):
            chunk = np.concatenate(
                [
                    data[pos : pos + size]
                    for pos, size in zip(data_starts[lo:hi], lengths[lo:hi])
                ]
            )
            segments = self._cut_pieces(chunk, sizes_to_offsets(lengths[lo:hi]))
            yield segments._replace(
                text=text_idx[lo + segments.text],
                start=starts[lo + segments.text] + segments.start,
            )

    def _cut_pieces(self, data: np.ndarray, offsets: np.ndarray) -> Segments:
        hashes = self._hashes(data, self.anchor)
        min_keys = self._least_keys(
            self._commonness(data) << 56 | hashes >> 8 if len(self.common) else hashes
        )
        tail = np.arange(len(min_keys))
        if self.passages:
            # Three minimum-length ranges (head, middle and tail) cover a passage of any length.
            extra = self.passages.lengths(data)[: len(min_keys)] - self.shortest
            middle, tail = tail + (extra >> 1), tail + extra
            min_keys = np.minimum(
                min_keys,
                np.minimum(
                    min_keys.take(middle, mode="clip"), min_keys.take(tail, mode="clip")
                ),
            )
        piece_ends = np.minimum(
            tail.searchsorted(offsets[1:] - self.shortest, "right"),
            offsets[:-1] + PIECE_WINDOWS,
        )

        starts = np.sort(
            np.concatenate([find_run_boundaries(min_keys)[:-1], offsets[:-1]])
        )
        piece_idx = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(np.append(starts[1:], len(min_keys)), piece_ends[piece_idx])
        non_empty = starts < ends
        starts = starts[non_empty]
        ends = ends[non_empty]
        piece_idx = piece_idx[non_empty]
        anchors = hashes[min_keys[starts] & self.position_mask].view(np.int64)
        ends = (
            ends + self.window - 1
            if self.whole_windows
            else tail[ends - 1] + self.shortest
        )
        starts = starts - offsets[piece_idx]
        ends = np.minimum(ends, offsets[piece_idx + 1]) - offsets[piece_idx]

        # In periodic text the same anchor repeats every few bytes. Merge those runs, up to a bounded length.
        bounds = find_run_boundaries(
            piece_idx, anchors, starts // (self.window - self.anchor + 1)
        )
        first, last = bounds[:-1], bounds[1:] - 1
        return Segments(
            piece_idx[first],
            starts[first],
            ends[last] - starts[first],
            anchors[first],
            np.diff(bounds),
        )

    def _hashes(self, data: np.ndarray, length: int) -> np.ndarray:
        """Compute the polynomial rolling hash of the `length` bytes starting at each position."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[length:] - prefix_sums[: len(prefix_sums) - length]
        return hashes * self.inverse_powers[: len(hashes)]

    def _commonness(self, data: np.ndarray) -> np.ndarray:
        """Score each candidate anchor by the frequency levels of its two substrings that are one byte shorter."""
        hashes = self._hashes(data, self.anchor - 1)
        idx = np.minimum(self.common.searchsorted(hashes), len(self.common) - 1)
        levels = self.levels[idx] * (self.common[idx] == hashes)
        return 2 * np.minimum(levels[:-1], levels[1:]) + (levels[:-1] == levels[1:])

    def _least_keys(self, keys: np.ndarray) -> np.ndarray:
        """Return the smallest key in each minimum-length range, with its leftmost position packed in the low bits."""
        min_keys = keys & ~self.position_mask | self.positions[: len(keys)]
        width = 1
        target_width = self.shortest - self.anchor + 1
        while step := min(width, target_width - width):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width += step
        return min_keys
