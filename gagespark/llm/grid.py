"""Vector quantization to an integer grid, with exact arithmetic at any magnitude.

Components are stored as integer-valued doubles. Within a task they are cast to int64, or to Python's
arbitrary-precision integers if int64 could overflow.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall

from gagespark.llm.identity import deduplicate_by_id

# Squaring larger components can overflow a double. All float32 values are far below this limit.
MAX_COMPONENT = 1e150

_INT64_RANGE = range(-(2**63), 2**63)


def filter_valid_vectors(
    vectors: DataFrame, scale: float, *passthrough_cols: str
) -> DataFrame:
    """Return `vec_id`, `embedding` and `passthrough_cols` for rows that can be quantized, deduplicated by id.

    A valid row has an id and a vector whose scaled components are all numbers below `MAX_COMPONENT` in magnitude.
    """
    df = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>"),
        *passthrough_cols
    )
    valid_df = df.where(
        forall("embedding", lambda component: F.abs(scale * component) < MAX_COMPONENT)
    )
    return deduplicate_by_id(valid_df, "vec_id", "embedding", *passthrough_cols)


def quantize_vectors(vectors: pa.ListArray, scale: float, width: int) -> np.ndarray:
    """Return a matrix with one row of floor(scale * x) per vector, truncated or zero-padded to `width`."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.floor(
        scale * vectors.flatten().to_numpy()
    )
    return matrix[:, :width]


def cast_to_safe_int_type(*arrays: np.ndarray, n_terms: int) -> list[np.ndarray]:
    """Cast the arrays to a common integer type that can hold any sum of `n_terms` products of their differences."""
    max_abs = max(int(np.abs(array).max(initial=0)) for array in arrays)
    if n_terms * (2 * max_abs) ** 2 in _INT64_RANGE:
        return [array.astype(np.int64) for array in arrays]
    return [np.frompyfunc(int, 1, 1)(array) for array in arrays]


def to_int64_array(values: np.ndarray) -> pa.Array:
    """Convert integer values to an Arrow int64 array, with nulls for values that overflow."""
    if values.dtype != object:
        return pa.array(values.astype(np.int64))
    return pa.array(
        [value if value in _INT64_RANGE else None for value in map(int, values)],
        pa.int64(),
    )
