"""The top level of a cover tree, shared by all query and data blocks.

Cell centres are chosen from a bounded sample and only determine how vectors are partitioned. The covering
radii, which all pruning bounds depend on, are computed over the full dataset.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, greatest, lit, pmod, size, xxhash64

from gagespark.distributed.staging import group_across_cores, stage_as_parquet
from gagespark.llm import arrays
from gagespark.llm.arrays import RecordBatches
from gagespark.llm.cover_tree import EPSILON, CoverTree
from gagespark.llm.grid import quantize_vectors
from gagespark.llm.sampling import sample_by_id

# Caps on the total components across all centres (2 MiB) and on the cell count, and the sample size per centre.
MAX_COMPONENTS = 2**18
MAX_CELLS = 4096
SAMPLES_PER_CELL = 16

# Number of vectors compared against all centres at a time.
_CHUNK_ROWS = 512


class CellIndex(NamedTuple):
    """Cell `i` has `sizes[i]` vectors within `radii[i]` of `centres[i]`, in blocks starting at `first_block[i]`."""

    centres: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    first_block: np.ndarray

    def blocks(self, cell_ids: np.ndarray) -> np.ndarray:
        """Return the block IDs of the given cells."""
        return arrays.ranges(
            self.first_block[cell_ids], np.diff(self.first_block)[cell_ids]
        )

    def most_promising(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the blocks of the cell with the best mean centre score, among cells large enough for `k` results."""
        is_large_enough = self.sizes >= min(k + 1, self.sizes.max())
        return self.blocks(
            np.where(
                is_large_enough, self.centres @ queries.mean(axis=0), -np.inf
            ).argmax()[None]
        )

    def within_reach(self, queries: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return the blocks of all cells whose score upper bound meets the minimum score of at least one query."""
        padded_radii = self.radii + EPSILON * (
            self.radii + np.linalg.norm(self.centres, axis=1)
        )
        is_candidate = np.zeros(len(self.centres), bool)
        for chunk in _iter_chunk_slices(len(queries)):
            upper_bounds = queries[chunk] @ self.centres.T + np.outer(
                np.linalg.norm(queries[chunk], axis=1), padded_radii
            )
            is_candidate |= (upper_bounds >= min_scores[chunk, None]).any(axis=0)
        return self.blocks(np.flatnonzero(is_candidate))


def choose_centres(vectors: DataFrame, scale: float, block_rows: int) -> np.ndarray:
    """Choose about two centres per block by farthest-first traversal of a sample. Empty input gives no centres."""
    n_vectors, n_dims = vectors.agg(
        count("*"), greatest(F.max(size("embedding")), lit(1))
    ).first()
    n_cells = max(
        1, min(2 * n_vectors // block_rows, MAX_CELLS, MAX_COMPONENTS // n_dims)
    )
    sample = sample_by_id(vectors, "vec_id", SAMPLES_PER_CELL * n_cells, n_vectors)
    points = quantize_vectors(sample["embedding"].combine_chunks(), scale, n_dims)
    centre_indices = []
    distances = np.full(len(points), np.inf)
    while len(centre_indices) < n_cells and distances.any():
        centre_indices.append(distances.argmax())
        distances = np.minimum(
            distances, np.linalg.norm(points - points[centre_indices[-1]], axis=1)
        )
    return points[centre_indices]


def build_vector_index(
    vectors: DataFrame, scale: float, centres: np.ndarray, block_rows: int
) -> tuple[DataFrame, CellIndex]:
    """Partition vectors by nearest centre, and return one serialised `tree` per `block` along with the cell index.

    Cells larger than `block_rows` are hash-partitioned by ID into several blocks, so duplicate vectors spread evenly.
    """

    def assign_cells(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        half_sq_norms = (centres**2).sum(axis=1) / 2
        for batch in (
            batch[chunk]
            for batch in batches
            for chunk in _iter_chunk_slices(len(batch))
        ):
            points = quantize_vectors(batch["embedding"], scale, centres.shape[1])
            cell_ids = (points @ centres.T - half_sq_norms).argmax(axis=1)
            point_bytes = arrays.to_binary_array(
                points, np.arange(len(batch) + 1) * centres.shape[1]
            )
            distances = np.linalg.norm(points - centres[cell_ids], axis=1)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "point": point_bytes,
                    "cell": cell_ids,
                    "distance": distances,
                }
            )

    def build_tree(table: pa.Table) -> pa.Table:
        points = np.frombuffer(
            arrays.flatten_to_bytes(table["point"].combine_chunks())[0]
        ).reshape(len(table), -1)
        tree = CoverTree.build(table["vec_id"].to_numpy(), points)
        return pa.table({"block": table["block"][:1], "tree": [tree.to_bytes()]})

    assigned_df = stage_as_parquet(
        vectors.mapInArrow(
            assign_cells, "vec_id long, point binary, cell long, distance double"
        ),
        "vectors",
    )
    cell_stats = (
        assigned_df.groupBy("cell")
        .agg(count("*").alias("size"), F.max("distance").alias("radius"))
        .toArrow()
    )
    cell_stats = (
        cell_stats.to_pandas()
        .set_index("cell")
        .reindex(range(len(centres)), fill_value=0)
    )
    sizes = cell_stats["size"].to_numpy()
    radii = cell_stats["radius"].to_numpy()
    cell_index = CellIndex(
        centres, sizes, radii, arrays.sizes_to_offsets(-(-sizes // block_rows))
    )

    start_block, end_block = (
        get(lit(cell_index.first_block), col("cell").cast("int") + offset)
        for offset in (0, 1)
    )
    blocks_df = assigned_df.select(
        "vec_id",
        "point",
        (start_block + pmod(xxhash64("vec_id"), end_block - start_block)).alias(
            "block"
        ),
    )
    return (
        group_across_cores(blocks_df, "block").applyInArrow(
            build_tree, "block long, tree binary"
        ),
        cell_index,
    )


def _iter_chunk_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _CHUNK_ROWS) for start in range(0, n_rows, _CHUNK_ROWS)
    )
