"""Exact verification and counting of links within groups of candidate sets, without materializing pairs.

A small group is compared in a single task. In a large group, each text is shingled once and encoded as its
symmetric difference from a pivot: the shingles present in most of the group. Two sets then differ in all of
their differences except the shared ones. Each set is given an `excess`, and two sets are linked if and only if

    excess + other excess <= weight * shared differences.

1. Differences unique to one set only contribute to its excess. Sets that are otherwise identical have the same
   neighbors and are collapsed into one profile.
2. Pairs whose excesses sum to 0 or less are linked regardless of overlap, and are counted with a cumulative sum.
3. Every other linked pair shares a difference. Profiles are partitioned into blocks, and each is replicated only
   to the blocks that contain one of its differences.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    array_max,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    md5,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from gagespark.distributed.joins import LookupTable, join_lookup
from gagespark.distributed.staging import (
    repartition_across_cores,
    staged,
    stage_as_parquet,
)
from gagespark.llm import arrays
from gagespark.llm.arrays import RecordBatches
from gagespark.llm.shingles import overlap_matrix, shingle_sets

# Approximate limits on the profiles and shingles per block. A tile compares two blocks of a group.
# A group with at most a quarter of the set limit is considered small.
SETS_PER_BLOCK = 1024
SHINGLES_PER_BLOCK = 2**19

# Approximate number of sets sampled to compute a group's pivot. A poor pivot affects runtime, not recall.
_PIVOT_SAMPLE_SIZE = 15
_SLICE_BYTES = 2**21
_TILE_KEYS = ["group", "low", "high"]
_LINKS_SCHEMA = "set_id long, linked_to long, partners long"


def find_verified_links(
    members: DataFrame,
    threshold: float,
    shingle_size: int,
    block_sets: int = SETS_PER_BLOCK,
    *,
    count_all: bool = True
) -> DataFrame:
    """Return `set_id`, `linked_to` and `partners` rows for all links that meet `threshold` within each `group`.

    `members` has each `set_id` with its `text`, `n_shingles` and `copies`. A group is identified by the id of one
    of its sets. Summing a set's `partners` gives the number of documents in the other sets it is linked to. The
    `linked_to` edges have the same connected components as the full link graph. If `count_all` is false, sets
    already known to be connected are not compared, so `partners` may be an undercount.
    """
    members = staged(members)
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    group_sizes = members.groupBy("group").agg(
        count("*").alias("n_sets"), F.sum("n_shingles").alias("size")
    )
    is_large = (col("n_sets") > block_sets // 4) | (col("size") > SHINGLES_PER_BLOCK)
    large_groups = LookupTable(group_sizes.where(is_large).drop("size"), ["group"])
    links = _compare_whole_groups(
        large_groups.join(members, "left_anti"), threshold_ratio, shingle_size
    )
    if large_groups.is_empty:
        return links
    sets = stage_as_parquet(
        _with_profile(
            staged(
                _compute_pivot_differences(
                    large_groups.join(members), threshold_ratio, shingle_size
                )
            )
        ),
        "profiles",
    )
    return links.union(
        _link_profiles(
            sets,
            2 * (threshold_ratio.numerator + threshold_ratio.denominator),
            block_sets,
            count_all,
        )
    )


def _compare_whole_groups(
    members: DataFrame, threshold_ratio: Fraction, shingle_size: int
) -> DataFrame:
    def compare_groups(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_group(
            arrays.rebatch_by_text_size(batches, _SLICE_BYTES), ["group"]
        ):
            sets = shingle_sets(batch["text"], shingle_size)
            accumulator = _LinkAccumulator(batch)
            sizes = np.array(list(map(len, sets)))
            for start, end in pairwise(arrays.find_group_boundaries(batch, ["group"])):
                indices = np.arange(end - start)
                overlaps = overlap_matrix(sets[start:end], indices, indices)
                union_sizes = sizes[start:end, None] + sizes[start:end] - overlaps
                accumulator.add(
                    start,
                    end,
                    indices,
                    indices,
                    np.triu(
                        overlaps * threshold_ratio.denominator
                        >= union_sizes * threshold_ratio.numerator,
                        1,
                    ),
                )
            yield accumulator.rows()

    by_group = repartition_across_cores(
        members.select("group", "set_id", "copies", "text"), "group"
    )
    return by_group.sortWithinPartitions("group", "set_id").mapInArrow(
        compare_groups, _LINKS_SCHEMA
    )


def _compute_pivot_differences(
    members: DataFrame, threshold_ratio: Fraction, shingle_size: int
) -> DataFrame:
    """Compute each set's `differences` from its group's pivot, and its `excess`."""

    def compute_pivot(sample: pa.Table) -> pa.Table:
        shingles, counts = np.unique_counts(
            np.concatenate(shingle_sets(sample["text"].combine_chunks(), shingle_size))
        )
        return pa.table(
            {
                "group": sample["group"][:1],
                "pivot": [shingles[2 * counts > len(sample)].tobytes()],
            }
        )

    def compute_differences(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        p, q = threshold_ratio.as_integer_ratio()
        for batch in arrays.rebatch_by_text_size(batches, _SLICE_BYTES):
            sets = shingle_sets(batch["text"], shingle_size)
            pivots = (
                np.frombuffer(pivot.as_py(), np.uint64) for pivot in batch["pivot"]
            )
            differences = [
                np.setxor1d(*pair, assume_unique=True).view(np.int64)
                for pair in zip(sets, pivots)
            ]
            excess = [
                (q + p) * len(diff) - (q - p) * len(shingles)
                for diff, shingles in zip(differences, sets)
            ]
            rows = batch.select(["group", "set_id", "copies"]).append_column(
                "excess", pa.array(excess)
            )
            yield rows.append_column(
                "differences", pa.array(differences, pa.list_(pa.int64()))
            )

    is_sampled = (pmod(xxhash64("set_id"), "n_sets") < _PIVOT_SAMPLE_SIZE) | (
        col("set_id") == col("group")
    )
    pivots = (
        members.where(is_sampled)
        .groupBy("group")
        .applyInArrow(compute_pivot, "group long, pivot binary")
    )
    return join_lookup(members, pivots, ["group"], split_by="set_id").mapInArrow(
        compute_differences,
        "group long, set_id long, copies long, excess long, differences array<long>",
    )


def _with_profile(sets: DataFrame) -> DataFrame:
    """Add each set's `shared` differences, the number of sets with the first one (`holders`), and a `profile` hash."""
    exploded = sets.withColumn("shingle", explode_outer("differences")).drop(
        "differences"
    )
    shingle_counts = (
        exploded.groupBy("group", "shingle")
        .agg(count("shingle").alias("holders"))
        .where(col("holders") > 1)
    )
    shared_shingle = when(isnotnull("holders"), col("shingle"))
    return (
        join_lookup(
            exploded, shingle_counts, ["group", "shingle"], "left", split_by="set_id"
        )
        .groupBy("group", "set_id", "copies", "excess")
        .agg(
            sort_array(collect_list(shared_shingle)).alias("shared"),
            min_by("holders", shared_shingle).alias("holders"),
        )
        .withColumn("profile", md5(to_json(struct("group", "excess", "shared"))))
    )


def _link_profiles(
    sets: DataFrame, weight: int, block_sets: int, count_all: bool
) -> DataFrame:
    profiles = sets.groupBy("group", "excess", "profile").agg(
        F.min("set_id").alias("set_id"),
        F.sum("copies").alias("copies"),
        *(any_value(name).alias(name) for name in ("shared", "holders")),
    )
    profiles = staged(profiles)
    profiles = stage_as_parquet(
        join_lookup(
            profiles,
            _compute_excess_levels(profiles, block_sets, count_all),
            ["group", "excess"],
        ),
        "profiles",
    )
    tile_links = stage_as_parquet(
        _compare(_assign_tiles(profiles, block_sets), weight), "links"
    )

    # Sets with the same profile have all of its shared differences in common.
    is_self_linked = 2 * col("excess") <= weight * size("shared")
    intra_profile_count = when(is_self_linked & (col("excess") > 0), col("copies"))
    tile_counts = tile_links.groupBy("set_id").agg(F.sum("partners").alias("found"))
    totals = profiles.join(tile_counts, "set_id", "left").select(
        "profile",
        col("set_id").alias("linked_to"),
        is_self_linked.alias("includes_itself"),
        sum(map(zeroifnull, ("sure", "found", intra_profile_count))).alias("total"),
    )
    neighbor_count = col("total") - when(
        col("includes_itself"), col("copies")
    ).otherwise(0)
    set_totals = join_lookup(
        sets.select("profile", "set_id", "copies"),
        totals,
        ["profile"],
        split_by="set_id",
    )
    return (
        set_totals.select("set_id", "linked_to", neighbor_count.alias("partners"))
        .where(col("partners") > 0)
        .union(profiles.where(col("sure") > 0).select("set_id", "hub", lit(0)))
        .union(tile_links.withColumn("partners", lit(0)))
    )


def _compute_excess_levels(
    profiles: DataFrame, block_sets: int, count_all: bool
) -> DataFrame:
    """Compute the guaranteed neighbor count (`sure`), `hub` and block count for each group and excess.

    The hub is the profile with the lowest excess, so any profile with guaranteed neighbors is linked to it.
    Profiles marked `in_core` need not be compared with each other. The number of levels in a group is bounded by
    text length, not by the number of texts.
    """
    levels = profiles.groupBy("group", "excess").agg(
        F.sum("copies").alias("copies"),
        F.min("set_id").alias("first"),
        count_if(size("shared") > 0).alias("n_sets"),
        F.sum(size("shared")).alias("n_shingles"),
    )
    excess = col("excess")
    is_probe = col("asks")
    group_window = Window.partitionBy("group")
    cumulative_copies = F.sum(when(~is_probe, col("copies"))).over(
        group_window.orderBy(when(is_probe, -excess).otherwise(excess))
    )
    core_window = Window.partitionBy("group", "in_core")
    n_sets, n_shingles = (
        F.sum(name).over(core_window) for name in ("n_sets", "n_shingles")
    )
    return (
        levels.withColumn("asks", explode(lit([False, True])))
        .withColumns(
            {
                "sure": zeroifnull(cumulative_copies),
                "hub": min_by("first", excess).over(group_window),
            }
        )
        .where(is_probe)
        .withColumn("in_core", excess <= 0 if count_all else col("sure") > 0)
        .withColumn(
            "n_blocks",
            ceil(
                greatest(n_sets / block_sets, n_shingles / SHINGLES_PER_BLOCK, lit(1))
            ),
        )
        .select("group", "excess", "sure", "hub", "in_core", "n_blocks")
    )


def _assign_tiles(profiles: DataFrame, block_sets: int) -> DataFrame:
    """Replicate each profile once per block it must be compared with. Core blocks have negative ids.

    Profiles with the same first difference are likely to be similar, so they are co-located in small salted buckets.
    """
    salt = pmod(xxhash64("set_id"), ceil(8 * col("holders") / block_sets))
    block_index = pmod(xxhash64(get("shared", 0), salt), "n_blocks")
    block = when(col("in_core"), -1 - block_index).otherwise(block_index)
    assigned = profiles.where(size("shared") > 0).withColumn("block", block)
    exploded = assigned.select(
        "group", "set_id", "block", explode("shared").alias("shingle")
    )
    shingle_blocks = exploded.groupBy("group", "shingle").agg(
        collect_set("block").alias("blocks"), count("*").alias("n")
    )
    shingle_blocks = shingle_blocks.where(
        (col("n") > 1) & (array_max("blocks") >= 0)
    ).drop("n")
    distinct_blocks = array_distinct(flatten(collect_set(sort_array("blocks")))).alias(
        "others"
    )
    target_blocks = (
        join_lookup(exploded, shingle_blocks, ["group", "shingle"], split_by="set_id")
        .groupBy("set_id")
        .agg(distinct_blocks)
    )
    return (
        assigned.join(target_blocks, "set_id")
        .withColumn("other", explode("others"))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .where(col("high") >= 0)
        .select(*_TILE_KEYS, "block", "set_id", "copies", "excess", "shared")
    )


def _compare(tiles: DataFrame, weight: int) -> DataFrame:
    """Find the links between each tile's profiles that are not already guaranteed by their excesses."""

    def compare_tiles(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_group(batches, _TILE_KEYS):
            end_offsets = batch["shared"].value_lengths().to_numpy().cumsum()
            shared = np.split(batch["shared"].flatten().to_numpy(), end_offsets[:-1])
            accumulator = _LinkAccumulator(batch)
            excess, block, low, high = (
                batch[name].to_numpy() for name in ("excess", "block", "low", "high")
            )
            for start, end in pairwise(arrays.find_group_boundaries(batch, _TILE_KEYS)):
                left, right = (
                    np.flatnonzero(block[start:end] == side[start])
                    for side in (low, high)
                )
                pair_excess = excess[start + left, None] + excess[start + right]
                adjacency = (pair_excess > 0) & (
                    pair_excess
                    <= weight * overlap_matrix(shared[start:end], left, right)
                )
                accumulator.add(
                    start,
                    end,
                    left,
                    right,
                    np.triu(adjacency, 1) if low[start] == high[start] else adjacency,
                )
            yield accumulator.rows()

    return (
        repartition_across_cores(tiles, *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "set_id")
        .mapInArrow(compare_tiles, _LINKS_SCHEMA)
    )


class _LinkAccumulator:
    """Track the linked document count and the smallest reachable set id for each set in a batch."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch["set_id"].to_numpy()
        self.copies = batch["copies"].to_numpy()
        self.partners, self.linked_to = np.zeros(len(batch), np.int64), self.ids.copy()

    def add(
        self,
        start: int,
        end: int,
        left: np.ndarray,
        right: np.ndarray,
        adjacency: np.ndarray,
    ) -> None:
        """Record an adjacency matrix for rows `start` to `end`. `left` and `right` are indices relative to `start`."""
        self.partners[start + left] += adjacency @ self.copies[start + right]
        self.partners[start + right] += self.copies[start + left] @ adjacency
        row, column = adjacency.nonzero()
        self.linked_to[start:end] = self.ids[
            start
            + arrays.label_connected_components(end - start, left[row], right[column])
        ]

    def rows(self) -> pa.RecordBatch:
        rows = pa.record_batch(
            {"set_id": self.ids, "linked_to": self.linked_to, "partners": self.partners}
        )
        return rows.filter(self.partners > 0)
