"""Vector compression to one byte per subvector, using product quantisation with exact integer arithmetic.

See Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search" (2011). Each subspace has its
own codebook, fitted by k-means over all vectors. An iteration is a single pass that does not shuffle vectors: it
reads each subvector's distance bounds from shared storage, writes them back, and collects only per-centroid sums.
All sums are integers, so the result does not depend on the partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, posexplode, size

from gagespark.distributed.staging import IterationCheckpoint
from gagespark.llm import arrays
from gagespark.llm.adaptive_bounds import (
    Bounds,
    adapt_bound_count,
    get_initial_bound_count,
    squared_distances,
)
from gagespark.llm.arrays import RecordBatches
from gagespark.llm.grid import (
    cast_to_safe_int_type,
    to_int64_array,
    quantize_vectors,
    filter_valid_vectors,
)

# Maximum number of component-to-centroid differences a task holds in memory at once.
_MAX_WORKING_ELEMENTS = 2**22
# Sums are split into digits of this many bits, so Spark can aggregate arbitrarily large values as 64-bit integers.
_DIGIT_BITS = 32

_ASSIGNMENT_SCHEMA = (
    "code binary, error long, closest binary, limits binary, sums array<long>"
)


@dataclass(frozen=True)
class Quantiser:
    """Product quantisation settings.

    Components are quantised to floor(`scale` * x). Each of the `n_parts` codebooks has up to `n_entries` centroids.
    """

    scale: float = 4096
    n_parts: int = 8
    n_entries: int = 16
    n_rounds: int = 6

    def __post_init__(self) -> None:
        if not (
            self.n_parts >= 1 and 1 <= self.n_entries <= 256 and self.n_rounds >= 0
        ):
            raise ValueError(
                "a quantiser has at least one part, from 1 to 256 entries, and no negative rounds"
            )


class CompressionResult(NamedTuple):
    """The `codes` and the integer `codebooks`, indexed by subspace, centroid and component.

    `failures` holds one histogram per iteration, counting the subvectors with 0, 1, ... failed bounds. The first
    bin needed no distance computations, and only the last bin needed distances to all centroids.
    """

    codes: DataFrame
    codebooks: np.ndarray
    failures: list[np.ndarray]


def compress_vectors(
    vectors: DataFrame, quantiser: Quantiser = Quantiser()
) -> CompressionResult:
    """Fit codebooks and encode each integer `vec_id`'s `embedding` as a binary `code` with a squared `error`.

    The error is measured on the integer grid. Codebooks are initialised from the vectors with the smallest ids.
    Each iteration assigns every subvector to its nearest centroid, breaking ties by lowest index, and updates each
    centroid to the mean of its subvectors, rounded down. Centroids of empty clusters are unchanged. A final
    assignment pass produces the codes.

    Rows with a null id or vector, or a null or non-finite component, are dropped, and rows are deduplicated by id.
    All vectors, including empty ones, are zero-padded to the smallest multiple of `n_parts` that fits the longest.
    With fewer vectors than `n_entries` the codebooks are smaller, and empty input produces no rows. Codes are
    exact for components of any magnitude, but an error that overflows 64 bits is null.
    """
    df = filter_valid_vectors(vectors, quantiser.scale)
    seeds = (
        df.orderBy("vec_id")
        .limit(quantiser.n_entries)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    subvector_dim = math.ceil(
        (df.agg(F.max(size("embedding"))).first()[0] or 0) / quantiser.n_parts
    )
    codebooks = np.frompyfunc(int, 1, 1)(
        _to_subvectors(seeds, quantiser, subvector_dim)
    )

    checkpoint = IterationCheckpoint("vector_bounds")
    failures = []
    drift = np.zeros(codebooks.shape[:2])
    b = get_initial_bound_count(len(seeds))
    for iteration in range(quantiser.n_rounds if len(seeds) else 0):
        df = checkpoint.replace(
            _assign_codes(df, quantiser, codebooks, drift, b).drop("code", "error")
        )
        totals, counts, failure_histogram = _collect_cluster_stats(
            df, codebooks.shape, b
        )
        new_codebooks = np.where(counts > 0, totals // np.maximum(counts, 1), codebooks)
        codebooks, drift = new_codebooks, np.sqrt(
            ((new_codebooks - codebooks) ** 2).sum(axis=2).astype(np.float64)
        )
        failures.append(failure_histogram)
        # The first iteration has no bounds yet, so its failure counts cannot be used to tune the bound count.
        b = adapt_bound_count(failure_histogram, len(seeds)) if iteration else b
    codes = _assign_codes(df, quantiser, codebooks, drift, b).select(
        "vec_id", "code", "error"
    )
    return CompressionResult(codes, codebooks, failures)


def encode_vectors(
    vectors: DataFrame, codebooks: np.ndarray, quantiser: Quantiser = Quantiser()
) -> DataFrame:
    """Compute the `code` and `error` for each `vec_id` in a single pass, using previously fitted codebooks.

    This keeps codes from incremental loads comparable with the initial load. Ties, invalid rows, duplicate ids,
    short vectors and empty input are handled as in `compress_vectors`. Vectors longer than the codebooks' total
    dimension get a null code and error.
    """
    n_parts, n_entries, subvector_dim = codebooks.shape
    if n_parts != quantiser.n_parts or not n_entries:
        raise ValueError(
            f"the quantiser needs {quantiser.n_parts} codebooks with at least one entry"
        )
    valid_df = filter_valid_vectors(vectors, quantiser.scale)
    fits_codebooks = size("embedding") <= n_parts * subvector_dim
    encoded_df = _assign_codes(
        valid_df.where(fits_codebooks),
        quantiser,
        codebooks,
        np.zeros((n_parts, n_entries)),
        b=0,
    )
    oversized_df = valid_df.where(~fits_codebooks).select("vec_id")
    return encoded_df.select("vec_id", "code", "error").unionByName(
        oversized_df, allowMissingColumns=True
    )


def decode_vectors(
    codes: DataFrame, codebooks: np.ndarray, quantiser: Quantiser = Quantiser()
) -> DataFrame:
    """Return each `vec_id` with the `embedding` reconstructed from its `code`, at the centre of its grid cell.

    Rows with a null code are dropped.
    """
    centroids = (codebooks.astype(np.float64) + 0.5) / quantiser.scale

    def decode_partition(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            subvectors = centroids[
                np.arange(len(centroids)),
                arrays.flatten_to_bytes(batch["code"])[0].reshape(len(batch), -1),
            ]
            embeddings = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * subvectors[0].size, subvectors.ravel()
            )
            yield pa.record_batch({"vec_id": batch["vec_id"], "embedding": embeddings})

    encoded_df = codes.select(col("vec_id").cast("long"), "code").where(
        isnotnull("code")
    )
    return encoded_df.mapInArrow(
        decode_partition, "vec_id long, embedding array<double>"
    )


def _to_subvectors(
    vectors: pa.ListArray, quantiser: Quantiser, subvector_dim: int
) -> np.ndarray:
    """Quantise and split vectors into an array indexed by subspace, vector and component."""
    points = quantize_vectors(
        vectors, quantiser.scale, quantiser.n_parts * subvector_dim
    )
    return points.reshape(len(vectors), quantiser.n_parts, subvector_dim).swapaxes(0, 1)


def _assign_codes(
    df: DataFrame,
    quantiser: Quantiser,
    codebooks: np.ndarray,
    drift: np.ndarray,
    b: int,
) -> DataFrame:
    """Compute each vector's code, error and updated bounds in one pass. Each slice's first row holds its `sums`."""

    def assign_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        subvectors = _to_subvectors(batch["embedding"], quantiser, codebooks.shape[2])
        subvectors, centroids = cast_to_safe_int_type(
            subvectors, codebooks, n_terms=codebooks[:, 0].size
        )
        loosened_bounds = (
            previous.loosened(subspace_drift, b)
            for previous, subspace_drift in zip(
                _read_bounds(batch, len(subvectors)), drift
            )
        )
        bounds, failure_counts = zip(
            *map(Bounds.reassigned, loosened_bounds, subvectors, centroids)
        )
        closest, limits = map(np.stack, zip(*bounds))

        assignments = np.arange(len(subvectors))[:, None], closest[:, :, 0]
        totals = np.zeros_like(centroids)
        counts = np.zeros(centroids.shape[:2], np.int64)
        np.add.at(totals, assignments, subvectors)
        np.add.at(counts, assignments, 1)
        sums = np.concatenate(
            [
                totals.ravel(),
                counts.ravel(),
                np.bincount(np.ravel(failure_counts), minlength=b + 2),
            ]
        )
        columns = {
            "code": _pack_per_vector(closest[:, :, :1]),
            "error": to_int64_array(
                squared_distances(subvectors, centroids[assignments]).sum(axis=0)
            ),
            "closest": _pack_per_vector(closest),
            "limits": _pack_per_vector(limits),
            "sums": pa.array(
                [_split_into_digits(sums), *[None] * (len(batch) - 1)],
                pa.list_(pa.int64()),
            ),
        }
        return pa.record_batch(
            {"vec_id": batch["vec_id"], "embedding": batch["embedding"], **columns}
        )

    def assign_partition(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        rows_per_slice = max(1, _MAX_WORKING_ELEMENTS // max(1, codebooks[0].size))
        for batch in batches:
            yield from (
                assign_slice(batch.slice(start, rows_per_slice))
                for start in range(0, len(batch), rows_per_slice)
            )

    return df.drop("sums").mapInArrow(
        assign_partition, f"vec_id long, embedding array<double>, {_ASSIGNMENT_SCHEMA}"
    )


def _pack_per_vector(by_subspace: np.ndarray) -> pa.Array:
    """Pack each vector's values from all subspaces into a single binary value."""
    by_vector = by_subspace.swapaxes(0, 1)
    return arrays.to_binary_array(
        by_vector, np.arange(len(by_vector) + 1) * by_vector[0].size
    )


def _read_bounds(batch: pa.RecordBatch, n_parts: int) -> list[Bounds]:
    if "closest" not in batch.column_names:
        return [Bounds.unknown(len(batch))] * n_parts
    closest, limits = (
        np.frombuffer(arrays.flatten_to_bytes(batch[name])[0], dtype)
        .reshape(len(batch), n_parts, -1)
        .swapaxes(0, 1)
        for name, dtype in (("closest", np.uint8), ("limits", np.float32))
    )
    return list(map(Bounds, closest, limits))


def _split_into_digits(sums: np.ndarray) -> np.ndarray:
    """Split the sums into digits, grouped by significance from lowest to highest. The last digit is signed."""
    digits = []
    while np.abs(sums).max() >> _DIGIT_BITS:
        digits.append(sums & (2**_DIGIT_BITS - 1))
        sums = sums >> _DIGIT_BITS
    return np.concatenate([*digits, sums]).astype(np.int64)


def _collect_cluster_stats(
    df: DataFrame, shape: tuple[int, ...], b: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect per-centroid component totals and counts, and the histogram of failed bounds, over all vectors."""
    digit_sums = (
        df.select(posexplode("sums").alias("place", "digit"))
        .groupBy("place")
        .sum("digit")
        .toArrow()
    )
    end_offsets = np.cumsum([math.prod(shape), math.prod(shape[:2]), b + 2])
    sums = np.zeros(end_offsets[-1], object)
    for position, digit in zip(*digit_sums.to_pydict().values()):
        sums[position % len(sums)] += digit << (position // len(sums) * _DIGIT_BITS)
    totals, counts, failure_histogram = np.split(sums, end_offsets[:-1])
    return (
        totals.reshape(shape),
        counts.reshape(*shape[:2], 1),
        failure_histogram.astype(np.int64),
    )
