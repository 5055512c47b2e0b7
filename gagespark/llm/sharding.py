"""Partition a corpus into bounded-size shards so that any two identical windows or passages share a shard.

Only offsets and hashes are shuffled here; the text is fetched later, and only where it is needed.

- A segment with a unique anchor cannot contain a duplicate, so it is not assigned to a shard.
- A rare anchor is co-located with its neighbours in the text. Consecutive segments can then be merged, and
  every occurrence is searched in full without rescanning the overlaps.
- A frequent anchor gets its own shard, where identical segments are deduplicated and counted.
- If an anchor is still hot after deduplication, its segments are split again on anchors that are rare among
  them; see Jain et al., "Weighted Minimizer Sampling Improves Long Read Mapping" (2020).
"""

from collections.abc import Callable, Iterator, Sequence
from enum import IntFlag
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from gagespark.distributed.joins import LookupTable, broadcast_if_small
from gagespark.distributed.staging import staged, stage_as_parquet
from gagespark.llm import arrays
from gagespark.llm.arrays import RecordBatches
from gagespark.llm.segments import Passages, Segmenter, Segments
from gagespark.llm.visits import stream_past

# An anchor is hot if its distinct segments total more than this many bytes.
ANCHOR_BYTES = 2**18
# An anchor is rare if it has at most this many segments.
FEW_SEGMENTS = 8

# Number of consecutive anchors in a text that share a home shard.
_HOME_ANCHORS = 16
# Approximate number of segments sampled to estimate the size of an anchor that is at the size limit.
_SAMPLED_SEGMENTS = 32
# Approximate sample size for finding a hot anchor's common substrings. Each further split divides it about 100-fold.
_MAX_WITNESSES = 256
_RARER_CUTS = 4
_SLICE_BYTES = 2**20


class SegmentKind(IntFlag):
    """The kinds of duplicate to search a segment for.

    A rare window may start with a common passage, so a hot anchor's segments are split separately for each kind.
    """

    WINDOWS = 1
    PASSAGES = 2


def assign_spans_to_shards(
    texts: DataFrame, passages: Passages, anchor_bytes: int = ANCHOR_BYTES
) -> DataFrame:
    """Return the spans (`key`, `start`, `end`) of the binary `text` that may contain duplicates, with their `shard`.

    `holds` flags whether a span covers windows, passages or both. Each window is in only one span flagged for windows.
    Spans with the same `name` have identical bytes, so only one of them needs to be searched.
    """
    segments = _build_balanced_segments(
        texts, passages, min(anchor_bytes, ANCHOR_BYTES)
    )
    rare_threshold = min(
        FEW_SEGMENTS, ANCHOR_BYTES // (2 * passages.window * _HOME_ANCHORS)
    )
    anchor_stats = segments.groupBy("anchor").agg(
        F.sum("n_anchors").alias("occurrences"),
        when(count("*") <= rare_threshold, F.min("home")).alias("home"),
    )
    # Staging forces a fresh shuffle of the anchors, which lets AQE split the partition of a skewed one.
    candidates = segments.drop("home").join(
        staged(anchor_stats.where(col("occurrences") > 1)), "anchor"
    )
    is_frequent = isnull("home")
    sharded_spans = candidates.select(
        "key",
        "start",
        (col("start") + col("length")).alias("end"),
        coalesce("home", "anchor").alias("shard"),
        "holds",
        when(is_frequent, col("digest")).alias("digest"),
        when(is_frequent, col("start")).alias("apart"),
    )
    merged_spans = merge_spans(
        sharded_spans,
        ["shard", "holds", "digest", "apart"],
        overlap=passages.window - 1,
    )
    dedup_key = coalesce("digest", concat_ws(" ", "key", "start", "end").cast("binary"))
    return staged(
        merged_spans.select(
            "key", "start", "end", "shard", "holds", dedup_key.alias("name")
        )
    )


def merge_spans(
    spans: DataFrame, group_cols: Sequence[str], overlap: int = 0
) -> DataFrame:
    """Merge spans (`start`, `end`) that share at least `overlap` bytes, per `key` and `group_cols`.

    With `overlap=0`, adjacent spans are merged too.
    """
    ordered_window = Window.partitionBy("key", *group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.repartition("key")
        .withColumn("after_gap", col("start") > prev_max_end - overlap)
        .withColumn("span", count_if("after_gap").over(ordered_window))
        .groupBy("key", *group_cols, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def group_spans_by_key(spans: DataFrame) -> DataFrame:
    """Collect spans into one row per `key`, so that a join does not copy a long text once per span."""
    return spans.groupBy("key").agg(
        collect_list(struct(*spans.drop("key").columns)).alias("stretches")
    )


def extract_span_text(texts: DataFrame, grouped_spans: DataFrame) -> DataFrame:
    """Explode the output of `group_spans_by_key`, adding the `length` bytes at each span's `start` as `text`."""
    spans = texts.join(grouped_spans, "key").select("key", "text", inline("stretches"))
    return spans.withColumn("text", substr("text", col("start") + 1, "length"))


def _build_balanced_segments(
    texts: DataFrame, passages: Passages, anchor_bytes: int
) -> DataFrame:
    """Build segments with no hot anchors that cover every window exactly once and every passage at least once.

    Segments that rarer anchors cannot divide fall back to single windows and passages. Each of those is its own
    anchor, so all segments with the same anchor are identical.
    """
    segments, balanced_dfs = (
        stage_as_parquet(_build_initial_segments(texts, passages), "segments"),
        [],
    )
    for split_fn in [_split_by_rarer_anchors] * _RARER_CUTS + [
        _split_into_single_windows
    ]:
        hot_anchors = LookupTable(
            _find_hot_anchors(segments, passages.window, anchor_bytes), ["anchor"]
        )
        if hot_anchors.is_empty:
            break
        balanced_dfs.append(hot_anchors.join(segments, "left_anti"))
        hot_df = hot_anchors.join(segments).drop("n_anchors", "home", "digest")
        if "text" not in hot_df.columns:
            hot_df = stage_as_parquet(
                extract_span_text(
                    texts, broadcast_if_small(group_spans_by_key(hot_df))
                ),
                "segments",
            )
        segments = stage_as_parquet(split_fn(hot_df, passages), "segments")
    return reduce(
        DataFrame.unionByName, (df.drop("text") for df in (*balanced_dfs, segments))
    )


def _find_hot_anchors(segments: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return the hot anchors with their estimated number of `distinct` segments.

    Sizes are estimated from a sample; a shard has capacity for several times the limit.
    """
    sampled_buckets = min(256, 256 * _SAMPLED_SEGMENTS * window // anchor_bytes + 1)
    sample = segments.where(
        substring("digest", 1, 1) <= lit(bytes([sampled_buckets - 1]))
    )
    est_size, est_distinct = (
        ceil(total * 256 / sampled_buckets) for total in (F.sum("length"), count("*"))
    )
    by_anchor = sample.select("anchor", "digest", "length").distinct().groupBy("anchor")
    anchor_stats = by_anchor.agg(est_size.alias("size"), est_distinct.alias("distinct"))
    return anchor_stats.where(col("size") > anchor_bytes).drop("size")


def _build_initial_segments(texts: DataFrame, passages: Passages) -> DataFrame:
    """Segment the full texts. The `home` shard is derived from the text's key hash and the anchor's ordinal."""

    def segment_batches(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(passages.window, _anchor_length(passages), passages)
        for batch in arrays.rebatch_by_text_size(batches, _SLICE_BYTES):
            if chunks := list(segmenter.cut(*arrays.flatten_to_bytes(batch["text"]))):
                segments = Segments(*map(np.concatenate, zip(*chunks)))
                ordinals = np.arange(len(segments.text)) - np.searchsorted(
                    segments.text, segments.text
                )
                homes = (
                    batch["hash"].to_numpy()[segments.text] + ordinals // _HOME_ANCHORS
                )
                yield _build_segment_batch(
                    batch, segments, SegmentKind.WINDOWS | SegmentKind.PASSAGES, homes
                )

    full_texts = texts.select(
        "key", lit(0).alias("start"), "text", xxhash64("key").alias("hash")
    )
    return full_texts.mapInArrow(segment_batches, _segment_schema(texts))


def _split_by_rarer_anchors(segments: DataFrame, passages: Passages) -> DataFrame:
    """Split the segments of each hot anchor on anchors that are rare in a sample of those segments.

    All segments of an anchor use the same sample, so identical windows still get identical anchors.
    """

    def build_splitter(
        sample_batches: RecordBatches,
    ) -> Callable[[pa.RecordBatch], RecordBatches]:
        segmenters = {
            SegmentKind.WINDOWS: Segmenter(passages.window, _anchor_length(passages)),
            SegmentKind.PASSAGES: Segmenter(
                passages.window, _anchor_length(passages), passages, whole_windows=False
            ),
        }
        sample = [
            text for batch in sample_batches for text in batch["witness"].to_pylist()
        ]
        for segmenter in segmenters.values():
            segmenter.avoid_common(sample)
        return lambda batch: _split_segments(
            batch, {kind: segmenter.cut for kind, segmenter in segmenters.items()}
        )

    keyed_df = segments.withColumn("part", col("anchor"))
    sampled_df = keyed_df.where(pmod(xxhash64("text"), "distinct") < _MAX_WITNESSES)
    sample_texts = sampled_df.select("part", col("text").alias("witness")).distinct()
    return stream_past(
        sample_texts,
        keyed_df,
        build_splitter,
        f"{_segment_schema(segments)}, text binary",
        split_by="key",
    )


def _split_into_single_windows(segments: DataFrame, passages: Passages) -> DataFrame:
    def split_passages(data: np.ndarray, offsets: np.ndarray) -> Iterator[Segments]:
        text_idx, starts, ends = passages.spans(data, offsets)
        anchors = np.fromiter(
            map(xxhash.xxh3_64_intdigest, _slice_buffer(data, starts, ends - starts)),
            np.uint64,
        )
        yield Segments(
            text_idx,
            starts - offsets[text_idx],
            ends - starts,
            anchors.view(np.int64),
            np.ones_like(text_idx),
        )

    def split_batches(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        splitters = {
            SegmentKind.WINDOWS: Segmenter(passages.window, passages.window).cut,
            SegmentKind.PASSAGES: split_passages,
        }
        # Use smaller batches because each input byte appears hundreds of times in the output.
        for batch in arrays.rebatch_by_text_size(batches, _SLICE_BYTES // 16):
            yield from _split_segments(batch, splitters)

    return segments.mapInArrow(
        split_batches, f"{_segment_schema(segments)}, text binary"
    )


def _split_segments(
    segments: pa.RecordBatch,
    splitters: dict[SegmentKind, Callable[..., Iterator[Segments]]],
) -> RecordBatches:
    """Split segments by kind, mixing the parent anchor into each new anchor and keeping `text` for further splits."""
    for kind, split_fn in splitters.items():
        parents = segments.filter(segments["holds"].to_numpy() & kind.value > 0)
        data, offsets = arrays.flatten_to_bytes(parents["text"])
        parent_hashes = arrays.splitmix64(
            parents["anchor"].to_numpy() + kind.value
        ).view(np.int64)
        for children in split_fn(data, offsets):
            children = children._replace(
                anchor=parent_hashes[children.text] ^ children.anchor
            )
            contents = pa.array(
                _slice_buffer(
                    data, offsets[children.text] + children.start, children.length
                ),
                pa.binary(),
            )
            yield _build_segment_batch(
                parents, children, kind, homes=children.anchor
            ).append_column("text", contents)


def _anchor_length(passages: Passages) -> int:
    return max(1, passages.window // 4)


def _segment_schema(texts: DataFrame) -> str:
    key_type = texts.schema["key"].dataType.simpleString()
    return f"key {key_type}, start int, length int, anchor long, n_anchors int, holds byte, home long, digest binary"


def _build_segment_batch(
    texts: pa.RecordBatch, segments: Segments, holds: SegmentKind, homes: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of segments with document-relative offsets. Each input `text` is at offset `start` in its document."""
    data, offsets = arrays.flatten_to_bytes(texts["text"])
    contents = _slice_buffer(
        data, offsets[segments.text] + segments.start, segments.length
    )
    return pa.record_batch(
        {
            "key": texts["key"].take(segments.text),
            "start": (texts["start"].to_numpy()[segments.text] + segments.start).astype(
                np.int32
            ),
            "length": segments.length.astype(np.int32),
            "anchor": segments.anchor,
            "n_anchors": segments.n_anchors.astype(np.int32),
            "holds": np.full(len(homes), holds.value, np.int8),
            "home": homes,
            "digest": pa.array(
                list(map(xxhash.xxh3_128_digest, contents)), pa.binary()
            ),
        }
    )


def _slice_buffer(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[memoryview]:
    view = memoryview(data)
    return [
        view[start : start + length]
        for start, length in zip(starts.tolist(), lengths.tolist())
    ]
