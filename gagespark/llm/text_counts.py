"""Exact word, line and character counts over full texts, for use in quality rules.

A word is a maximal run of characters with no ASCII whitespace, and matching is case-sensitive. Words and
lines are dictionary-encoded by their bytes rather than hashed, so hash collisions cannot affect the counts.
"""

from string import ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from gagespark.llm.arrays import flatten_to_bytes

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# In UTF-8, these bytes continue a character and all others begin one.
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_VOCABULARY_COUNTS = ("n_words", "n_distinct_words", "n_capitals", "n_chars")


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with the replacement character."""
    return coalesce(make_valid_utf8(text), lit(""))


def vocabulary_counts(text: Column) -> Column:
    """Return a struct of `n_words`, `n_distinct_words`, `n_capitals` (A-Z) and `n_chars`, all 0 for a null text."""
    capitals = ascii_uppercase.encode()

    def compute_counts(text: bytes) -> tuple[int, int, int, int]:
        words = text.split()
        n_capitals = len(text) - len(text.translate(None, capitals))
        return (
            len(words),
            len(set(words)),
            n_capitals,
            len(text.translate(None, UTF8_CONTINUATION_BYTES)),
        )

    @arrow_udf(", ".join(f"{name} long" for name in _VOCABULARY_COUNTS))
    def count(texts: pa.Array) -> pa.Array:
        struct_type = pa.struct([(name, pa.int64()) for name in _VOCABULARY_COUNTS])
        return pa.array([compute_counts(text.as_py()) for text in texts], struct_type)

    return count(sanitize_text(text).cast("binary"))


def count_bytes(texts: pa.Array, target_bytes: bytes) -> np.ndarray:
    """Count the bytes of each text that are in `target_bytes`."""
    data, offsets = flatten_to_bytes(texts)
    flags = data.tobytes().translate(bytes(byte in target_bytes for byte in range(256)))
    return _count_flags_per_list(np.frombuffer(flags, bool), offsets)


def count_repeated_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines of each text that duplicate an earlier line in it. Lines are split on LF only."""
    lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    return _count_flags_per_list(
        pd.Index(_factorize_per_list(lines)).duplicated() & has_word,
        lines.offsets.to_numpy(),
    )


def count_repeated_words(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and the number of words covered by `width`-word n-grams that repeat in it.

    N-gram ids are assigned by prefix doubling: two n-grams are equal if the shorter n-grams covering their halves
    are. An n-gram that crosses into the next text never matches another, because ids are not shared between texts.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    offsets = np.searchsorted(np.flatnonzero(is_word), word_lists.offsets.to_numpy())
    ngram_ids = pd.factorize(_factorize_per_list(word_lists)[is_word])[0]
    ngram_size = 1
    while step := min(ngram_size, width - ngram_size):
        ngram_ids = pd.factorize(ngram_ids[:-step] * offsets[-1] + ngram_ids[step:])[0]
        ngram_size = ngram_size + step
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    coverage_deltas = np.zeros(offsets[-1] + 1, np.int32)
    coverage_deltas[repeat_starts] += 1
    coverage_deltas[repeat_starts + width] -= 1
    return np.diff(offsets), _count_flags_per_list(
        coverage_deltas.cumsum() > 0, offsets
    )


def _factorize_per_list(lists: pa.ListArray) -> np.ndarray:
    """Assign an integer id to every element. Two elements share an id only if they are equal and in the same list."""
    encoded = pc.dictionary_encode(lists.flatten())
    return (
        pc.list_parent_indices(lists).to_numpy() * len(encoded.dictionary)
        + encoded.indices.to_numpy()
    )


def _count_flags_per_list(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))
