"""Small NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RecordBatches = Iterable[pa.RecordBatch]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets between them. A null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of `values`, cut at the item `offsets`."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int64)),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """For each start, `count` consecutive numbers from it."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by the number of rows."""
    opens = np.zeros(len(columns[0]) + 1, bool)
    opens[[0, -1]] = True
    for column in columns:
        opens[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(opens)


def chunk_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges that cover all items. Without its last item, each totals less than `limit`."""
    return pairwise(find_run_boundaries(sizes_to_offsets(sizes)[:-1] // limit).tolist())


def rebatch_by_text_size(
    batches: RecordBatches, limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `limit` bytes of `text`, which bounds the working memory."""
    for batch in batches:
        for start, end in chunk_ranges_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)
        # A worker outlives its task, and Arrow would otherwise keep all the memory that it ever needed.
        pa.default_memory_pool().release_unused()


def find_group_boundaries(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """`run_bounds` over integer columns of a batch."""
    return find_run_boundaries(*(batch[key].to_numpy() for key in keys))


def rebatch_by_group(
    batches: RecordBatches, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Re-cut batches that are sorted by integer `keys`, so that no group spans two of them."""
    held = []
    for batch in filter(len, batches):
        joined = pa.concat_batches([*held, batch])
        last_group = find_group_boundaries(joined, keys)[-2]
        if last_group:
            yield joined.slice(0, last_group)
        held = [joined.slice(last_group)]
    yield from held


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit numbers, with the constants of the SplitMix64 generator."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def label_connected_components(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each of `count` nodes, the smallest node that the links between `left` and `right` connect it to."""
    roots = np.arange(count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := roots[roots], roots):
            roots = jumped
        apart = roots[left] != roots[right]
        left = roots[left[apart]]
        right = roots[right[apart]]
    return roots
