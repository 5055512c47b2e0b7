"""Exact substring deduplication of long repeated passages, using run-length indexes.

An index of the whole corpus would not fit in one task, so `sharding` partitions the corpus into shards
without losing any matches. All shards are searched in a single stage: each is indexed and streamed through
its own index, and the resulting matching statistics identify the long matches.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    least,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from gagespark.distributed.staging import repartition_across_cores
from gagespark.llm import arrays
from gagespark.llm.arrays import RecordBatches
from gagespark.llm.identity import deduplicate_by_id
from gagespark.llm.run_length_index import Matches, RunLengthIndex
from gagespark.llm.segments import Passages
from gagespark.llm.sharding import (
    ANCHOR_BYTES,
    SegmentKind,
    group_spans_by_key,
    extract_span_text,
    merge_spans,
    assign_spans_to_shards,
)

MIN_LENGTH = 400
# With longer windows, just a few segments would exceed an anchor's byte limit.
MAX_WINDOW_BYTES = ANCHOR_BYTES // 32
# Passages of more than 50 words are worth reporting even if they have too few bytes to be removed.
SHARED_WORDS = 51
# Small shards are combined into one index up to about this size, so that suffix sorting stays in the CPU cache.
INDEX_BYTES = 2**17


def remove_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    *,
    shared_words: int = SHARED_WORDS,
    anchor_bytes: int = ANCHOR_BYTES,
) -> DataFrame:
    """Remove repeated spans, returning `doc_id`, `n_bytes`, `removed` spans, `kept` bytes and `shared` spans.

    A byte of the UTF-8 `text` is removed if it lies in a window of `min_length` bytes that also occurs at
    another position, in the same document or another, overlapping or not. All occurrences are removed, and
    matches never cross document boundaries. Spans have a `start` and an exclusive `end`, and are maximal and
    sorted. A span boundary may fall inside a multi-byte character, so `kept` is binary.

    Fifty words are often shorter than `min_length` bytes, so `shared` reports, without removing them, passages
    that also occur in another document and extend from the last byte of a word into the `shared_words`-th word.
    The length of such a passage is clamped between half of `min_length` and `min_length`.

    Null text is treated as empty, and texts of any length are searched in full. Rows with a null id are
    dropped, the rest are deduplicated by id, and empty input produces empty output.
    """
    if not (2 <= min_length <= MAX_WINDOW_BYTES and shared_words >= 2):
        raise ValueError(
            f"min_length must be from 2 to {MAX_WINDOW_BYTES}, and shared_words at least 2"
        )
    texts = deduplicate_by_id(docs, "doc_id", "text").select(
        col("doc_id").alias("key"),
        coalesce(col("text").cast("binary"), lit(b"")).alias("text"),
    )
    matches = _find_long_matches(
        texts, Passages(shared_words, min_length), anchor_bytes
    )

    def collect_spans(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, struct("start", "end"))))

    doc_spans = matches.groupBy("key").agg(
        collect_spans(~col("shared")).alias("removed"),
        collect_spans(col("shared")).alias("shared"),
    )
    # This join and the one that extracts the segment text are in the same plan, so they reuse one shuffle of the texts.
    texts_with_spans = texts.join(doc_spans, "key", "left")
    cleaned_text = arrow_udf(_remove_spans, "binary")(
        when(isnotnull("removed"), col("text")), "removed"
    )
    return texts_with_spans.select(
        col("key").alias("doc_id"),
        length("text").cast("long").alias("n_bytes"),
        coalesce("removed", array()).alias("removed"),
        coalesce(cleaned_text, "text").alias("kept"),
        coalesce("shared", array()).alias("shared"),
    )


def _find_long_matches(
    texts: DataFrame, passage_spec: Passages, anchor_bytes: int
) -> DataFrame:
    """Return the maximal spans (`key`, `start`, `end`) of repeated windows and of `shared` passages."""
    shard_spans = assign_spans_to_shards(texts, passage_spec, anchor_bytes)
    distinct_spans = shard_spans.groupBy(
        "shard", "holds", "name", (col("end") - col("start")).alias("length")
    ).agg(
        F.min(struct("key", "start")).alias("first"),
        # Cap the count at two, since further copies do not affect the matches.
        least(count("*"), lit(2)).alias("copies"),
        (F.min("key") != F.max("key")).alias("in_several"),
    )
    segments = extract_span_text(
        texts,
        group_spans_by_key(
            distinct_spans.select("first.*", *distinct_spans.drop("first").columns)
        ),
    )
    doc_matches = shard_spans.join(
        _search_shards(segments, passage_spec), "name"
    ).select(
        "key",
        "shared",
        (col("start") + col("from")).alias("start"),
        (col("start") + col("to")).alias("end"),
    )
    return merge_spans(doc_matches, ["shared"])


def _search_shards(segments: DataFrame, passage_spec: Passages) -> DataFrame:
    """Index batches of whole shards and return long matches as `from` and `to` byte offsets within each segment."""

    def search_partition(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_group(
            arrays.rebatch_by_text_size(batches, 16 * INDEX_BYTES), ["holds", "shard"]
        ):
            # Passage-only segments overlap the other segments, so they must be indexed separately.
            for kind_batch in (
                batch[start:end]
                for start, end in pairwise(
                    arrays.find_group_boundaries(batch, ["holds"])
                )
            ):
                bounds = arrays.find_group_boundaries(kind_batch, ["shard"])
                sizes = pc.binary_length(kind_batch["text"]).to_numpy() + 1
                for first, end in arrays.chunk_ranges_by_size(
                    np.add.reduceat(sizes, bounds[:-1]), INDEX_BYTES
                ):
                    yield _mark(kind_batch[bounds[first] : bounds[end]], passage_spec)

    by_shard = repartition_across_cores(
        segments.drop("start", "length"), "shard"
    ).sortWithinPartitions("holds", "shard")
    return by_shard.mapInArrow(
        search_partition, "name binary, shared boolean, from int, to int"
    )


def _mark(segments: pa.RecordBatch, passage_spec: Passages) -> pa.RecordBatch:
    data, offsets = arrays.flatten_to_bytes(segments["text"])
    matches = RunLengthIndex(
        data, offsets, segments["copies"].to_numpy()
    ).matching_statistics()

    def merge_into_spans(
        starts: np.ndarray, ends: np.ndarray, is_shared: bool
    ) -> pa.RecordBatch:
        """Merge overlapping matches into spans. The matches must be in ascending order."""
        is_span_start = np.concatenate([[True], starts[1:] >= ends[:-1]])[: len(starts)]
        starts, ends = starts[is_span_start], ends[np.roll(is_span_start, -1)]
        segment_idx = np.searchsorted(offsets, starts, "right") - 1
        relative_offsets = [
            (positions - offsets[segment_idx]).astype(np.int32)
            for positions in (starts, ends)
        ]
        columns = [
            segments["name"].take(segment_idx),
            np.full(len(segment_idx), is_shared),
            *relative_offsets,
        ]
        return pa.record_batch(columns, ["name", "shared", "from", "to"])

    has_windows = SegmentKind.WINDOWS in SegmentKind(segments["holds"][0].as_py())
    repeat_starts = np.flatnonzero(
        has_windows & (matches.longest >= passage_spec.window)
    )
    shared_spans = _find_shared_passages(
        segments, matches, *passage_spec.spans(data, offsets)
    )
    return pa.concat_batches(
        [
            merge_into_spans(repeat_starts, repeat_starts + passage_spec.window, False),
            merge_into_spans(*shared_spans, True),
        ]
    )


def _find_shared_passages(
    segments: pa.RecordBatch,
    matches: Matches,
    segment_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find passages that occur in multiple documents. Identical passages occupy consecutive rows of the index."""
    order = np.argsort(matches.row[starts])
    group_starts = np.flatnonzero((matches.above[starts] < ends - starts)[order])
    doc_codes = (
        segments["key"].dictionary_encode().indices.to_numpy()[segment_idx[order]]
    )
    in_multiple_docs = segments["in_several"].to_numpy(zero_copy_only=False)[
        segment_idx[order]
    ]
    is_shared = np.minimum.reduceat(doc_codes, group_starts) < np.maximum.reduceat(
        doc_codes + in_multiple_docs, group_starts
    )
    shared_idx = np.sort(
        order[np.repeat(is_shared, np.diff(group_starts, append=len(order)))]
    )
    return starts[shared_idx], ends[shared_idx]


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Remove the given sorted spans from each text. Null texts stay null."""

    def strip_spans(text: bytes, spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    cleaned_texts = [
        strip_spans(text.as_py(), spans.as_py()) if text.is_valid else None
        for text, spans in zip(texts, removed)
    ]
    return pa.array(cleaned_texts, pa.binary())
