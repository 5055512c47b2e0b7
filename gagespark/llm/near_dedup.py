"""Near-duplicate detection as a Jaccard similarity self-join on word n-grams, using the Chosen Path algorithm.

1. Documents with the same words are collapsed into one shingle set.
2. All runs of the Chosen Path search are processed together. Spark splits each bucket until it fits in a
   single task, which then completes the recursion locally.
3. Candidates are grouped into connected components, and the links within each group are verified exactly.

No step materializes the pairs within a group. Tasks return only each set's link count and one link that
preserves connectivity, so a pair found by many runs is still verified and counted once.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
    zeroifnull,
)

from gagespark.distributed.components import find_connected_components
from gagespark.distributed.joins import LookupTable, broadcast_if_small
from gagespark.distributed.staging import (
    IterationCheckpoint,
    staged,
    stage_with_aggregates,
    get_shuffle_parallelism,
)
from gagespark.llm import arrays
from gagespark.llm.arrays import RecordBatches
from gagespark.llm.chosen_paths import (
    MINHASH_SKETCH_SIZE,
    ChosenPathSearch,
    count_sketch_matches,
)
from gagespark.llm.group_check import SETS_PER_BLOCK, find_verified_links
from gagespark.llm.identity import deduplicate_by_id
from gagespark.llm.shingles import hash_word_shingles

SHINGLE_WORDS = 5

_SLICE_BYTES = 2**21
# Number of sets sampled to estimate the density of a bucket that is too large for one task.
_DENSITY_SAMPLE = 128
_MAX_BALANCED_BUCKETS = 1024


def find_near_duplicates(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    *,
    shingle_size: int = SHINGLE_WORDS,
    count_links: bool = True,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicate documents, returning `class_id`, `n_links` and `kept` for each integer `doc_id`.

    Two documents are linked if the sets of `shingle_size`-word shingles from their full `text` have a Jaccard
    similarity of at least `search.threshold`. Every link is verified on the full sets. `n_links` counts a
    document's neighbors, including exact duplicates. A class is a connected component of the link graph,
    identified by its smallest id, and that document is marked `kept`. If `count_links` is false, `n_links` is
    omitted and links that cannot change a class are not verified.

    Case and whitespace differences are ignored. A text with fewer than `shingle_size` words is linked only to
    its exact duplicates, and a null or blank text is never linked. Rows with a null id are dropped, and rows
    are deduplicated by id. Empty input produces empty output.
    """
    texts = deduplicate_by_id(docs, "doc_id", "text").select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    doc_sketches = staged(_compute_sketches(texts, search, shingle_size))
    sets = staged(
        doc_sketches.where(col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("set_id"),
            count("*").alias("copies"),
            *(
                any_value(name).alias(name)
                for name in ("n_shingles", "sketch", "buckets")
            ),
        )
    )
    groups = find_connected_components(_find_candidate_links(sets, search))
    members = groups.union(groups.select("root", "root").distinct()).toDF(
        "set_id", "group"
    )
    members = members.join(sets.select("set_id", "copies", "n_shingles"), "set_id")
    members = texts.toDF("set_id", "text").join(broadcast_if_small(members), "set_id")
    verified_links = staged(
        find_verified_links(
            members, search.threshold, shingle_size, block_sets, count_all=count_links
        )
    )
    classes = find_connected_components(
        verified_links.select("set_id", "linked_to")
    ).toDF("set_id", "class_id")
    neighbor_counts = verified_links.groupBy("set_id").agg(
        F.sum("partners").alias("partners")
    )

    linked_sets = (
        sets.select("fingerprint", "set_id", "copies")
        .join(classes, "set_id", "left")
        .join(neighbor_counts, "set_id", "left")
        .withColumn("n_links", col("copies") - 1 + zeroifnull("partners"))
        .where(col("n_links") > 0)
    )
    class_id = coalesce("class_id", "set_id", "doc_id")
    return doc_sketches.join(linked_sets, "fingerprint", "left").select(
        "doc_id",
        class_id.alias("class_id"),
        *([zeroifnull("n_links").alias("n_links")] if count_links else []),
        (class_id == col("doc_id")).alias("kept"),
    )


def _compute_sketches(
    texts: DataFrame, search: ChosenPathSearch, shingle_size: int
) -> DataFrame:
    """Compute each document's fingerprint, sketch and first-level buckets for all runs; null if it has no words."""
    root_buckets = np.arange(search.runs()) + (search.seed << 32)

    def sketch_texts(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches, _SLICE_BYTES):
            shingles, offsets = hash_word_shingles(batch["text"], shingle_size)
            has_words = np.diff(offsets) > 0
            offsets = np.unique(offsets)
            min_hashes = search.min_hashes(shingles, offsets)
            indices = np.arange(len(min_hashes) + 1)
            buckets, rows = search.split(
                np.tile(root_buckets, len(min_hashes)),
                np.repeat(indices[:-1], len(root_buckets)),
                min_hashes,
            )
            fingerprints = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ]
            columns = {
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "n_shingles": np.diff(offsets),
                "sketch": arrays.to_binary_array(
                    min_hashes.astype(np.uint8), indices * MINHASH_SKETCH_SIZE
                ),
                "buckets": pa.ListArray.from_arrays(
                    np.searchsorted(rows, indices), buckets
                ),
            }
            by_document = pa.record_batch(columns).take(
                pa.array(np.cumsum(has_words) - 1, mask=~has_words)
            )
            yield by_document.add_column(0, "doc_id", batch["doc_id"])

    return texts.mapInArrow(
        sketch_texts,
        "doc_id long, fingerprint binary, n_shingles long, sketch binary, buckets array<long>",
    )


def _find_candidate_links(sets: DataFrame, search: ChosenPathSearch) -> DataFrame:
    """Return links that transitively connect every pair of sets found by any run of the search."""
    sketches = sets.select("set_id", "sketch")
    members = sets.select("set_id", explode("buckets").alias("bucket"))
    small_members = []
    small_sizes = []
    unsplit_members = []
    checkpoint = IterationCheckpoint("buckets")
    for depth in range(1, search.max_depth + 1):
        sizes = members.groupBy("bucket").agg(
            count("*").alias("size"), F.min("set_id").alias("first")
        )
        sizes, totals = stage_with_aggregates(
            sizes.where(col("size") > 1), largest=F.max("size")
        )
        members = staged(members.join(sizes, "bucket"))
        fits_in_task = col("size") <= search.task_bucket
        small_members.append(
            members.where(fits_in_task).select(
                "bucket", "set_id", lit(depth).alias("depth")
            )
        )
        small_sizes.append(sizes.where(fits_in_task))
        if (totals["largest"] or 0) <= search.task_bucket:
            break
        if depth == search.max_depth:
            unsplit_members.append(members.where(~fits_in_task))
            break
        large_members = staged(members.where(~fits_in_task).join(sketches, "set_id"))
        dense_buckets = LookupTable(
            _find_dense_buckets(large_members, search), ["bucket"]
        )
        unsplit_members.append(dense_buckets.join(large_members, "left_semi"))
        members = checkpoint.replace(
            _split(dense_buckets.join(large_members, "left_anti"), search)
        )

    members, sizes = (
        reduce(DataFrame.unionByName, dfs) for dfs in (small_members, small_sizes)
    )
    local_links = _search_buckets_in_partitions(
        _repartition_buckets_by_size(members.join(sketches, "set_id"), sizes), search
    )
    return reduce(
        DataFrame.unionByName,
        (df.select("set_id", "first") for df in unsplit_members),
        local_links,
    )


def _find_dense_buckets(members: DataFrame, search: ChosenPathSearch) -> DataFrame:
    """Return the buckets that splitting would not shrink. A wrong estimate affects runtime, not recall."""

    def emit_if_dense(sample: pa.Table) -> pa.Table:
        rows = np.argsort(arrays.splitmix64(sample["set_id"].to_numpy()))
        mean_matches = count_sketch_matches(
            _sketch_matrix(sample["sketch"].combine_chunks()), rows, np.roll(rows, 1)
        ).mean()
        return sample.select(["bucket"]).slice(0, int(search.is_dense(mean_matches)))

    sampled = members.where(
        pmod(xxhash64("bucket", "set_id"), "size") < _DENSITY_SAMPLE
    )
    return sampled.groupBy("bucket").applyInArrow(emit_if_dense, "bucket long")


def _split(members: DataFrame, search: ChosenPathSearch) -> DataFrame:
    def split_buckets(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = _sketch_matrix(batch["sketch"])
            child_buckets, rows = search.split(
                batch["bucket"].to_numpy(), np.arange(len(batch)), sketches
            )
            yield pa.record_batch(
                {"set_id": batch["set_id"].take(rows), "bucket": child_buckets}
            )

    return members.select("set_id", "bucket", "sketch").mapInArrow(
        split_buckets, "set_id long, bucket long"
    )


def _repartition_buckets_by_size(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Partition by bucket, assigning the largest buckets to separate tasks to avoid skew and hashing the rest."""
    n_tasks = get_shuffle_parallelism(members.sparkSession)
    largest_buckets = sizes.orderBy(desc("size"), "bucket").limit(
        min(n_tasks, _MAX_BALANCED_BUCKETS)
    )
    assignments = largest_buckets.agg(
        sort_array(collect_list("bucket")).alias("all")
    ).select(posexplode("all"))
    task_id = coalesce("task", pmod(F.hash("bucket"), n_tasks))
    assigned = members.join(
        broadcast(assignments.toDF("task", "bucket")), "bucket", "left"
    ).withColumn("task", task_id)
    return assigned.repartitionById(n_tasks, "task").drop("task")


def _search_buckets_in_partitions(
    members: DataFrame, search: ChosenPathSearch
) -> DataFrame:
    def search_buckets(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_group(batches, ["bucket"]):
            sketches = _sketch_matrix(batch["sketch"])
            links = search.candidate_links(
                batch["bucket"].to_numpy(), batch["depth"].to_numpy(), sketches
            )
            ids, node_indices = np.unique(
                batch["set_id"].to_numpy(), return_inverse=True
            )
            roots = ids[
                arrays.label_connected_components(
                    len(ids),
                    *(
                        node_indices[np.concatenate(endpoints)]
                        for endpoints in zip(*links)
                    ),
                )
            ]
            yield pa.record_batch(
                {"set_id": ids[ids != roots], "first": roots[ids != roots]}
            )

    by_bucket = members.sortWithinPartitions("bucket", xxhash64("set_id"))
    return by_bucket.mapInArrow(search_buckets, "set_id long, first long")


def _sketch_matrix(sketches: pa.Array) -> np.ndarray:
    return arrays.flatten_to_bytes(sketches)[0].reshape(-1, MINHASH_SKETCH_SIZE)
