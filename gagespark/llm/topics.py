"""Count document tokens and cluster documents into topics based on those tokens.

Each document's token frequencies are projected to a low-dimensional sketch. The component shared by all documents
in its language is removed; otherwise the topics would just be the languages. The normalized residuals (directions)
are clustered with spherical k-means (Dhillon and Modha, 2001). Sketches, directions and centroids are quantized to
integers so that the topics do not depend on the partitioning.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, struct
from pyspark.sql.types import ArrayType, IntegerType

from gagespark.distributed.joins import join_lookup
from gagespark.distributed.staging import stage_as_parquet
from gagespark.llm import arrays
from gagespark.llm.arrays import RecordBatches
from gagespark.llm.identity import deduplicate_by_id
from gagespark.llm.sampling import sample_by_id
from gagespark.llm.text_counts import sanitize_text
from gagespark.llm.tokens import SLICE_BYTES, distribute_encoder

# Number of documents sampled to initialize the centroids. Each later pass uses the full corpus.
SEED_DOCUMENTS = 4096
N_PASSES = 2

_N_BUCKETS = 1024
_N_DIMENSIONS = 64
# Direction vectors are scaled to this L2 norm so that their components fit in an int8.
_QUANTIZATION_SCALE = 127
_SEED_ATTEMPTS, _SEED_ROUNDS = 8, 20
_SKETCH_BATCH_SIZE = 2048


def assign_topics(
    docs: DataFrame, tokenizer_path: str, n_topics: int, *passthrough_cols: str
) -> DataFrame:
    """Return `doc_id`, `lang`, the `passthrough_cols`, the `n_tokens` of the full `text`, and a zero-based `topic`.

    Include `topic` in `passthrough_cols` to keep existing topics. Otherwise each document is assigned to the nearest
    centroid, with ties going to the lowest topic. A null or blank text has no tokens and gets topic 0, and a null
    language is treated as its own language. Rows with a null id are dropped, the rest are deduplicated by id, and
    empty input produces empty output.
    """
    columns = ["doc_id", "lang", *passthrough_cols]
    sketches_df = stage_as_parquet(
        _sketch(deduplicate_by_id(docs, *columns, "text"), columns, tokenizer_path),
        "sketches",
    )
    if "topic" in passthrough_cols:
        return sketches_df.drop("_sketch")
    keyed_df = sketches_df.withColumn("_language", struct("lang"))
    language_sum = array(
        *(F.sum(col("_sketch")[dim]) for dim in range(_N_DIMENSIONS))
    ).alias("_common")
    joined_df = join_lookup(
        keyed_df, keyed_df.groupBy("_language").agg(language_sum), ["_language"]
    )
    direction = arrow_udf(_remove_language_component, "binary")(
        "_sketch", "_common"
    ).alias("_direction")
    directions_df = stage_as_parquet(
        joined_df.select(*columns, "n_tokens", direction), "directions"
    )

    seed_sample = sample_by_id(
        directions_df.select("_direction", "doc_id"),
        "doc_id",
        SEED_DOCUMENTS,
        directions_df.count(),
    )
    centroids = _init_centroids(_as_matrix(seed_sample[0].combine_chunks()), n_topics)
    for _ in range(N_PASSES):
        centroids = _update_centroids(
            centroids, _aggregate_topic_sums(directions_df, centroids)
        )

    @arrow_udf("int")
    def predict_topic(directions: pa.Array) -> pa.Array:
        return pa.array(
            (_as_matrix(directions) @ centroids.T).argmax(axis=1), pa.int32()
        )

    return directions_df.select(
        *columns, "n_tokens", predict_topic("_direction").alias("topic")
    )


def _sketch(docs: DataFrame, columns: list[str], tokenizer_path: str) -> DataFrame:
    """Compute each document's token count and a random projection of its hashed token frequencies.

    Taking the square root of the frequencies keeps the most common tokens from dominating.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_path)

    def sketch_batches(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        buckets = (
            arrays.splitmix64(
                np.arange(get_encoder().tokenizer.get_vocab_size())
            ).astype(np.intp)
            % _N_BUCKETS
        )
        projection = (
            arrays.splitmix64(np.arange(_N_BUCKETS * _N_DIMENSIONS)) & 2
        ).astype(np.float32).reshape(_N_BUCKETS, -1) - 1
        for batch in arrays.rebatch_by_text_size(batches, SLICE_BYTES):
            ids, offsets = get_encoder().encode(batch["text"])
            for start in range(0, len(batch), _SKETCH_BATCH_SIZE):
                bounds = offsets[start : start + _SKETCH_BATCH_SIZE + 1].astype(
                    np.int64
                )
                n_tokens = np.diff(bounds)
                flat_idx = np.repeat(np.arange(len(n_tokens)) * _N_BUCKETS, n_tokens)
                flat_idx += buckets.take(ids[bounds[0] : bounds[-1]], mode="wrap")
                counts = np.bincount(
                    flat_idx, minlength=len(n_tokens) * _N_BUCKETS
                ).reshape(-1, _N_BUCKETS)
                sqrt_freqs = np.rint(
                    _N_BUCKETS
                    * np.sqrt(
                        counts / np.maximum(n_tokens, 1)[:, None], dtype=np.float32
                    )
                )
                sketches = pa.FixedSizeListArray.from_arrays(
                    (sqrt_freqs @ projection).astype(np.int32).ravel(), _N_DIMENSIONS
                )
                rows = (
                    batch.slice(start, len(n_tokens))
                    .select(columns)
                    .append_column("n_tokens", pa.array(n_tokens))
                )
                yield rows.append_column("_sketch", sketches.cast(pa.list_(pa.int32())))

    schema = (
        docs.select(*columns)
        .schema.toNullable()
        .add("n_tokens", "long")
        .add("_sketch", ArrayType(IntegerType()))
    )
    return docs.withColumn("text", sanitize_text(col("text"))).mapInArrow(
        sketch_batches, schema
    )


def _remove_language_component(sketches: pa.Array, common: pa.Array) -> pa.Array:
    """Return the normalized component of each sketch orthogonal to `common`, the sum of its language's sketches."""
    vectors, common = (
        lists.flatten().to_numpy().astype(float).reshape(-1, _N_DIMENSIONS)
        for lists in (sketches, common)
    )
    projection_coeffs = (vectors * common).sum(axis=1) / np.maximum(
        (common**2).sum(axis=1), 1
    )
    directions = _normalize_and_quantize(
        vectors - projection_coeffs[:, None] * common
    ).astype(np.int8)
    return arrays.to_binary_array(
        directions, np.arange(len(vectors) + 1) * _N_DIMENSIONS
    )


def _init_centroids(directions: np.ndarray, n_topics: int) -> np.ndarray:
    """Run k-means several times, each seeded with different documents, and return the best centroids."""

    def run_kmeans(attempt: int) -> np.ndarray:
        centroids = np.resize(
            directions[attempt * n_topics :], (n_topics, _N_DIMENSIONS)
        )
        for _ in range(_SEED_ROUNDS):
            centroids = _update_centroids(
                centroids, _sum_by_topic(directions, centroids)
            )
        return centroids

    return max(
        map(run_kmeans, range(_SEED_ATTEMPTS)),
        key=lambda centroids: (directions @ centroids.T).max(axis=1).sum(),
    )


def _aggregate_topic_sums(
    directions_df: DataFrame, centroids: np.ndarray
) -> np.ndarray:
    def sum_partition(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (_sum_by_topic(_as_matrix(batch[0]), centroids) for batch in batches),
            np.zeros_like(centroids),
        )
        yield pa.record_batch(
            {"place": np.arange(sums.size), "total": sums.ravel().astype(np.int64)}
        )

    partial_sums = directions_df.select("_direction").mapInArrow(
        sum_partition, "place long, total long"
    )
    flat_idx, totals = (
        column.to_numpy()
        for column in partial_sums.groupBy("place").sum("total").toArrow().columns
    )
    return np.bincount(flat_idx, totals, centroids.size).reshape(centroids.shape)


def _sum_by_topic(directions: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        np.eye(len(centroids))[(directions @ centroids.T).argmax(axis=1)].T @ directions
    )


def _update_centroids(centroids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Set each centroid to the normalized sum of its documents. Centroids of empty clusters are unchanged."""
    return np.where(
        sums.any(axis=1, keepdims=True), _normalize_and_quantize(sums), centroids
    )


def _normalize_and_quantize(vectors: np.ndarray) -> np.ndarray:
    return np.rint(
        _QUANTIZATION_SCALE
        * vectors
        / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    )


def _as_matrix(directions: pa.Array) -> np.ndarray:
    return (
        arrays.flatten_to_bytes(directions)[0]
        .view(np.int8)
        .reshape(-1, _N_DIMENSIONS)
        .astype(float)
    )
