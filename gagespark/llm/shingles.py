"""Represent texts as sets of hashed word n-grams (shingles) and compute their exact overlap."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gagespark.llm.arrays import (
    sizes_to_offsets,
    ranges,
    find_run_boundaries,
    splitmix64,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of shingles per block of the incidence matrix.
_COLUMNS_PER_BLOCK = 4096


def hash_word_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all `width`-word shingles in each text, and the per-text offsets.

    Texts are lowercased and split on whitespace. A text with fewer than `width` words has one
    shingle, and a text with no words has none.
    """
    word_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    encoded = pc.dictionary_encode(word_lists.flatten())
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    codes = encoded.indices.to_numpy()
    is_word = (vocab != "")[codes]
    word_hashes = pd.util.hash_array(vocab, categorize=False)[codes[is_word]]
    word_offsets = sizes_to_offsets(is_word)[word_lists.offsets.to_numpy()]

    n_words = np.diff(word_offsets)
    counts = np.minimum(n_words, np.maximum(n_words - width + 1, 1))
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], width), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for step in range(width):
        hashes = hashes * _HASH_MULTIPLIER + padded[step : step + len(hashes)]
    return splitmix64(
        hashes[ranges(word_offsets[:-1] + width * np.arange(len(counts)), counts)]
    ), sizes_to_offsets(counts)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text."""
    shingles, offsets = hash_word_shingles(texts, width)
    return [
        np.unique_counts(shingles[start:end]).values for start, end in pairwise(offsets)
    ]


def overlap_matrix(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each set indexed by `left` with each other set indexed by `right`."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(find_run_boundaries(shingles[order]))
    shared_freqs = doc_freqs[doc_freqs > 1]
    set_idx = np.repeat(np.arange(len(sets)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    block_idx, col_idx = np.divmod(
        np.repeat(np.arange(len(shared_freqs)), shared_freqs), _COLUMNS_PER_BLOCK
    )

    overlaps = np.zeros((len(left), len(right)))
    for start, end in pairwise(find_run_boundaries(block_idx)):
        incidence = np.zeros((len(sets), col_idx[end - 1] + 1), np.float32)
        incidence[set_idx[start:end], col_idx[start:end]] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps
