"""Exact duplicate detection using radix tries over texts that are range-partitioned by prefix.

Sampled splitters divide the texts into ranges of similar size. Each splitter is the shortest prefix that
separates its two neighbors in the sample: a few bytes where texts diverge early, more where many share a prefix.
Within a range, full texts are inserted into tries, so equality is decided by byte comparison alone.

A row's sort key (`place`) is its leading bytes, then a digest of the full text, then its id. A splitter can
therefore fall inside a large group of duplicates. The sampled row just below the splitter is replicated to the
next range, where it shows that all of its duplicates in that range also occur under a smaller id.
"""

import math
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    left,
    length,
    lit,
    lpad,
    pmod,
    sha2,
    split,
    substring,
    when,
    xxhash64,
)

from gagespark.distributed.staging import get_shuffle_parallelism
from gagespark.llm.arrays import RecordBatches, find_group_boundaries
from gagespark.llm.identity import deduplicate_by_id
from gagespark.llm.radix_trie import RadixTrie, common_prefix_length
from gagespark.llm.sorted_arrays import count_less_or_equal

# A range larger than this is hash-partitioned into several tries, which are built sequentially.
TRIE_BYTES = 32 * 2**20

_PREFIX_BYTES = 128
_SAMPLES_PER_RANGE = 64
# A sort key has at most 304 hex digits, so the sample stays below 64 MB.
_MAX_SAMPLES = 200_000
# Memory overhead per text in a trie, excluding the text itself.
_NODE_BYTES = 400


class _RangeBoundaries(NamedTuple):
    """The lower bound and replicated sort key (`lent`) of each range after the first, and the tries per range."""

    splitters: list[str]
    lent: list[str]
    n_tries: int


def flag_exact_duplicates(
    docs: DataFrame, *passthrough_cols: Column, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return `is_copy` for each integer `doc_id`: whether a document with a smaller id has identical `text`.

    The `passthrough_cols` expressions are evaluated on `docs` before the shuffle and included in the result,
    which avoids a join. A null text equals an empty one, and texts of any length are compared in full.
    Rows with a null id are dropped, and rows are deduplicated by id. Empty input produces empty output.
    """
    passthrough_names = docs.select(*passthrough_cols).columns
    text = coalesce(col("text").cast("binary"), lit(b"")).alias("text")
    df = docs.select(col("doc_id").cast("long"), text, *passthrough_cols)
    temp_names = [f"_{index}" for index in range(len(passthrough_cols))]
    df = deduplicate_by_id(
        df.toDF("doc_id", "text", *temp_names), "doc_id", "text", *temp_names
    ).withColumn("place", _sort_key())
    boundaries = _sample_range_boundaries(df, trie_bytes)

    range_id = col("own_range")
    is_boundary_row = get(_constant_array(boundaries.lent), range_id) == col("place")
    partitioned = (
        df.withColumn(
            "own_range",
            count_less_or_equal(
                _constant_array(boundaries.splitters),
                col("place"),
                len(boundaries.lent),
            ),
        )
        .withColumn(
            "range",
            explode(
                when(is_boundary_row, array(range_id, range_id + 1)).otherwise(
                    array(range_id)
                )
            ),
        )
        .withColumns(
            {
                "trie": pmod(xxhash64("text"), boundaries.n_tries),
                "is_lent": col("range") != range_id,
            }
        )
        .select("range", "trie", "is_lent", "text", "doc_id", *temp_names)
        .repartitionById(len(boundaries.splitters) + 1, "range")
        .sortWithinPartitions("trie")
    )
    schema = (
        df.select("doc_id", *temp_names).schema.toNullable().add("is_copy", "boolean")
    )
    return (
        partitioned.drop("range")
        .mapInArrow(_flag_duplicates_in_range, schema)
        .toDF("doc_id", *passthrough_names, "is_copy")
    )


def _sort_key() -> Column:
    """Build a hex sort key that preserves byte order. The id's sign bit is flipped so that ids sort numerically."""
    id_hex = lpad(F.hex(col("doc_id").bitwiseXOR(-(2**63))), 16, "0")
    return concat(
        F.hex(substring("text", 1, _PREFIX_BYTES)),
        left(sha2("text", 256), lit(32)),
        id_hex,
    )


def _sample_range_boundaries(df: DataFrame, trie_bytes: int) -> _RangeBoundaries:
    """Compute boundaries for ranges of similar byte size from a bounded, deterministic sample."""
    n_ranges = get_shuffle_parallelism(df.sparkSession)
    sample_interval = 1 + df.count() // min(_SAMPLES_PER_RANGE * n_ranges, _MAX_SAMPLES)
    sampled = df.where(pmod(xxhash64("doc_id"), sample_interval) == 0).select(
        "place", length("text").alias("size")
    )
    sample = sampled.toArrow().sort_by("place")
    sort_keys = sample["place"].to_pylist()
    sizes = sample["size"].to_numpy().astype(np.int64) + _NODE_BYTES
    split_indices = np.searchsorted(
        sizes.cumsum(), sizes.sum() * np.arange(1, n_ranges) / n_ranges, "right"
    )
    key_pairs = [
        sort_keys[index - 1 : index + 1]
        for index in np.unique(split_indices[split_indices > 0])
    ]
    splitters = [
        upper[: common_prefix_length(lower.encode(), upper.encode()) + 1]
        for lower, upper in key_pairs
    ]
    n_tries = math.ceil(
        sample_interval * sizes.sum() / (len(splitters) + 1) / trie_bytes
    )
    return _RangeBoundaries(
        splitters, [lower for lower, _ in key_pairs], max(1, n_tries)
    )


def _constant_array(sort_keys: list[str]) -> Column:
    return split(lit(",".join(sort_keys) or None).cast("string"), ",")


def _flag_duplicates_in_range(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(find_group_boundaries(batch, ["trie"]))
    )
    for _, trie_batches in groupby(chunks, lambda chunk: chunk["trie"][0].as_py()):
        for flagged in _flag_duplicates_in_trie(trie_batches):
            yield flagged.filter(pc.invert(flagged["is_lent"])).drop_columns(
                ["trie", "is_lent"]
            )


def _flag_duplicates_in_trie(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
    """Emit rows that match a smaller id immediately, and buffer the rest without their text until the traversal."""
    trie, pending = RadixTrie(), []
    for batch in batches:
        ids, rows = batch["doc_id"].to_numpy(), batch.drop_columns(["text"])
        is_copy = ids > [
            trie.insert(text.as_py(), doc_id)
            for text, doc_id in zip(batch["text"], ids.tolist())
        ]
        yield rows.append_column("is_copy", pa.array(is_copy)).filter(is_copy)
        pending.append(rows.take(np.flatnonzero(~is_copy)))
    rows = pa.concat_batches(pending)
    canonical_ids = pa.array(trie.smallest_ids(), pa.int64())
    yield rows.append_column(
        "is_copy", pc.invert(pc.is_in(rows["doc_id"], canonical_ids))
    )
