"""Exact top-k inner product search, using cover trees over the queries and the data with a shared top level.

1. Queries and data are assigned to top-level cells, and each block of a cell is indexed by its own tree.
2. Each query tree searches its most promising data partition to get initial lower bounds on the kth scores.
3. These bounds and the covering radii are used to prune whole cells. The query tree is sent only to the
   remaining partitions, along with its bounds for further pruning there.

The data is shuffled three times regardless of the number of queries.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, floor, inline

from gagespark.distributed.ordering import get_top_n_per_group
from gagespark.distributed.staging import (
    run_concurrently,
    staged,
    get_shuffle_parallelism,
)
from gagespark.llm.arrays import RecordBatches
from gagespark.llm.cells import CellIndex, choose_centres, build_vector_index
from gagespark.llm.cover_tree import CoverTree, DualTreeSearch
from gagespark.llm.grid import to_int64_array, filter_valid_vectors
from gagespark.llm.visits import stream_past
from gagespark.sources.tables import create_empty_df

BLOCK_ROWS = 4096
# Maximum blocks per partition when there are more blocks than tasks. Queries are sent once per partition.
MAX_PART_BLOCKS = 32

_HIT_SCHEMA = "query_id long, vec_id long, score long, terms array<double>"
_SEARCH_RESULT_SCHEMA = f"hits array<struct<{_HIT_SCHEMA}>>, queries binary, floors binary, parts array<long>"


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    scale: float = 1,
    exclude_self: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top `k` inner products per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have an integer `vec_id` and a numeric array `embedding`, whose components are quantized to
    floor(`scale` * x). Ranking uses exact integer scores at any magnitude. A score that overflows
    64 bits is returned as null but keeps its correct rank.

    Ties go to the smaller `vec_id`. A query with fewer than `k` candidates returns all of them, so empty
    data produces no rows. With `exclude_self`, the row with the query's own id is skipped. Rows with a
    null id or vector, or a null or non-finite component, are dropped, and the rest are deduplicated
    by id. Shorter vectors, including empty ones, are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    data, spark = filter_valid_vectors(data, scale), data.sparkSession
    centres = choose_centres(data, scale, block_rows)
    if len(centres) == 0:
        return create_empty_df(
            spark, "query_id long, rank int, vec_id long, score long"
        )
    (data_trees, cells), (query_trees, _) = run_concurrently(
        spark,
        lambda: build_vector_index(data, scale, centres, block_rows),
        lambda: build_vector_index(
            filter_valid_vectors(queries, scale), scale, centres, block_rows
        ),
    )
    blocks_per_partition = int(
        np.clip(
            cells.first_block[-1] // get_shuffle_parallelism(spark), 1, MAX_PART_BLOCKS
        )
    )
    search = _BlockSearch(cells, blocks_per_partition, k, exclude_self)
    partitioned_trees = staged(
        data_trees.withColumn("part", floor(col("block") / blocks_per_partition))
    )

    initial_probes = query_trees.mapInArrow(
        search.start, "part long, queries binary, floors binary"
    )
    first_pass = staged(
        stream_past(
            partitioned_trees,
            initial_probes,
            search.host,
            _SEARCH_RESULT_SCHEMA,
            split_by="queries",
        )
    )
    remaining_probes = first_pass.select(
        explode("parts").alias("part"), "queries", "floors"
    )
    second_pass = stream_past(
        partitioned_trees,
        remaining_probes,
        search.host,
        _SEARCH_RESULT_SCHEMA,
        split_by="queries",
    )
    top_hits = get_top_n_per_group(
        first_pass.union(second_pass).select(inline("hits")),
        ["query_id"],
        [desc("terms"), "vec_id"],
        k,
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _BlockSearch:
    """Executor-side search logic. Each partition (`part`) consists of `part_blocks` consecutive data blocks."""

    cells: CellIndex
    part_blocks: int
    k: int
    exclude_self: bool

    def start(self, batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        """Route each query tree to its most promising partition, with no score lower bounds (`floors`) yet."""
        for row in (row for batch in batches for row in batch.to_pylist()):
            blocks = self.cells.most_promising(
                CoverTree.from_bytes(row["tree"]).points, self.k
            )
            partition_id = blocks[row["block"] % len(blocks)] // self.part_blocks
            yield pa.record_batch(
                {
                    "part": [partition_id],
                    "queries": [row["tree"]],
                    "floors": pa.nulls(1, pa.binary()),
                }
            )

    def host(
        self, tree_batches: RecordBatches
    ) -> Callable[[pa.RecordBatch], RecordBatches]:
        """Load one partition's data trees and return a function that searches them for a batch of probes."""
        trees = [
            CoverTree.from_bytes(tree.as_py())
            for batch in tree_batches
            for tree in batch["tree"]
        ]
        return lambda probes: (
            self._visit(trees, probe.as_py()) for probe in probes.to_struct_array()
        )

    def _visit(self, trees: list[CoverTree], probe: dict) -> pa.RecordBatch:
        """Return one query tree's `hits` and score bounds, plus the tree and its remaining `parts` on the first pass."""
        query_tree = CoverTree.from_bytes(probe["queries"])
        is_first_pass = probe["floors"] is None
        lower_bounds = -np.inf if is_first_pass else np.frombuffer(probe["floors"])
        search = DualTreeSearch(query_tree, self.k, self.exclude_self, lower_bounds)
        mean_query = query_tree.points.mean(axis=0)
        for tree in sorted(trees, key=lambda tree: -tree.points[0] @ mean_query):
            search.visit(tree)
        query_ids, vec_ids, scores = search.results()
        terms = pa.array(map(_to_float_expansion, scores), pa.list_(pa.float64()))
        hits = pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": vec_ids,
                "score": to_int64_array(scores),
                "terms": terms,
            }
        )
        candidate_partitions = (
            self.cells.within_reach(query_tree.points, search.floors)
            // self.part_blocks
            if is_first_pass
            else []
        )
        return pa.record_batch(
            {
                "hits": pa.ListArray.from_arrays(
                    [0, len(hits)], hits.to_struct_array()
                ),
                "queries": [probe["queries"] if is_first_pass else b""],
                "floors": [search.floors.tobytes()],
                "parts": pa.array(
                    [sorted(set(candidate_partitions) - {probe["part"]})],
                    pa.list_(pa.int64()),
                ),
            }
        )


def _to_float_expansion(score: float | int) -> list[float]:
    """Expand an integer into its nearest double, followed by that of each successive remainder, ending in 0.

    The resulting lists sort lexicographically in the same order as the original integers.
    """
    remainder, terms = int(score), [float(score)]
    while terms[-1]:
        remainder -= int(terms[-1])
        terms.append(float(remainder))
    return terms
