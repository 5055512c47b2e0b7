"""Byte-level prediction by partial matching (PPM) with a static model.

Escapes use method C with full exclusion; see Moffat, "Implementing the PPM Data Compression
Scheme" (1990). Each n-gram (a context plus the next byte) is packed into one integer: a sentinel
1 bit followed by its bytes. Shifting out the last byte gives its parent in the context tree.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gagespark.llm.arrays import flatten_to_bytes, find_run_boundaries

# A signed 64-bit integer fits at most seven bytes plus the sentinel bit.
MAX_ORDER = 6
WINDOW_BYTES = 2**21

_EMPTY_NGRAM = 1
_ALPHABET_SIZE = 256


class ContextTree(NamedTuple):
    """Sorted n-grams and contexts for one language, with the cost in bits of each byte and escape."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> "ContextTree":
        """Build a tree from sorted n-grams and their counts. Every suffix of an n-gram must also be present.

        After an escape, bytes seen in the longer context are excluded from the shorter one. This scales all
        remaining probabilities by the same factor, so the adjustment is included in the escape cost.
        """
        bounds = find_run_boundaries(ngrams >> 8)
        starts = bounds[:-1]
        escape_counts = np.diff(bounds)
        totals = np.repeat(
            np.add.reduceat(counts, starts) + escape_counts, escape_counts
        )

        has_context = ngrams >> 8 != _EMPTY_NGRAM
        backoff_idx = np.searchsorted(ngrams, _drop_oldest_byte(ngrams))
        backoff_totals = np.where(has_context, totals[backoff_idx], _ALPHABET_SIZE)[
            starts
        ]
        excluded_counts = np.add.reduceat(
            np.where(has_context, counts[backoff_idx], 1), starts
        )
        remaining_mass = (
            np.maximum(backoff_totals - excluded_counts, 1) / backoff_totals
        )
        return cls(
            ngrams,
            np.log2(totals / counts),
            ngrams[starts] >> 8,
            np.log2(totals[starts] / escape_counts * remaining_mass),
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the cost in bits of each n-gram's last byte, backing off to shorter contexts until it is found."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        while len(pending):
            idx, found = _search_sorted_keys(self.grams, ngrams)
            bits[pending[found]] += self.gram_bits[idx[found]]
            pending, ngrams = pending[~found], ngrams[~found]
            idx, found = _search_sorted_keys(self.contexts, ngrams >> 8)
            bits[pending[found]] += self.escape_bits[idx[found]]
            ngrams = _drop_oldest_byte(ngrams)
            unseen = ngrams == _EMPTY_NGRAM
            bits[pending[unseen]] += np.log2(_ALPHABET_SIZE)
            pending = pending[~unseen]
            ngrams = ngrams[~unseen]
        return bits


def iter_ngram_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield `(ngrams, offsets)` for each window of at most `WINDOW_BYTES` bytes.

    There is one n-gram per byte, with up to `order` bytes of context from the same text. The offsets are
    the text boundaries, relative to the window.
    """
    data, offsets = flatten_to_bytes(texts)
    sliding_int64 = np.ndarray(
        len(data), ">i8", np.concatenate([np.zeros(7, np.uint8), data]), strides=(1,)
    )
    for start in range(0, len(data), WINDOW_BYTES):
        ngrams = _suffix(
            sliding_int64[start : start + WINDOW_BYTES].astype(np.int64), order + 1
        )
        for length in range(1, order + 1):
            truncate_idx = offsets[:-1][np.diff(offsets) >= length] + length - 1 - start
            truncate_idx = truncate_idx[
                (truncate_idx >= 0) & (truncate_idx < len(ngrams))
            ]
            ngrams[truncate_idx] = _suffix(ngrams[truncate_idx], length)
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))


def _suffix(ngrams: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    sentinel_bit = 1 << (8 * length)
    return ngrams & (sentinel_bit - 1) | sentinel_bit


def _drop_oldest_byte(ngrams: np.ndarray) -> np.ndarray:
    lengths = np.searchsorted(1 << (8 * np.arange(1, MAX_ORDER + 2)), ngrams, "right")
    return _suffix(ngrams, lengths - 1)


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return idx, keys[idx] == queries
