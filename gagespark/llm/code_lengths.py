"""Compute the code length of texts under each language of a model of any size.

A small model is broadcast. A large one is split into branches by the last byte of the context: backing off to a
shorter context never leaves a branch, except to the root, which is replicated to every task. Branches are packed
into shards, each text's distinct n-grams are routed to the shards that own them, and the partial results are
summed. Lengths are fixed-point integers, so both strategies produce identical sums.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    zip_with,
)

from gagespark.distributed.joins import join_lookup
from gagespark.distributed.staging import staged
from gagespark.llm import arrays
from gagespark.llm.arrays import RecordBatches
from gagespark.llm.ppm import ContextTree, iter_ngram_windows
from gagespark.llm.visits import stream_past

UNITS_PER_BIT = 2**26

# Branch ID for n-grams with no context. All other n-grams are encoded as 2**16 or greater.
_ROOT_BRANCH = 256
_MIN_GRAM_WITH_CONTEXT = 2**16


@dataclass(frozen=True)
class LanguageModel:
    """N-gram counts (`n`) per `lang` and `gram` of up to `order` + 1 bytes, with `n_nodes` rows in total."""

    order: int
    names: tuple[str, ...]
    counts: DataFrame
    n_nodes: int

    def gather(self, condition: Column) -> list[tuple[np.ndarray, np.ndarray]]:
        """Collect each language's sorted n-grams and their counts, filtered by `condition`."""
        nodes = self.counts.where(condition).toArrow().sort_by("gram")
        by_language = (
            nodes.filter(pc.equal(nodes["lang"], name)) for name in self.names
        )
        return [
            (table["gram"].to_numpy(), table["n"].to_numpy()) for table in by_language
        ]

    def trees(self) -> list[ContextTree]:
        """Build the full context tree of each language in memory."""
        return [
            ContextTree.from_counts(*gram_counts)
            for gram_counts in self.gather(lit(True))
        ]


def with_code_lengths(
    docs: DataFrame, output_col: str, text: Column, model: LanguageModel, max_nodes: int
) -> DataFrame:
    """Add `output_col` with the fixed-point code length of the binary `text` per language, or null for null text."""
    if model.n_nodes <= max_nodes:
        return docs.withColumn(output_col, _score_with_full_model(text, model))
    row_id_col = max(docs.columns, key=len) + "_number"
    indexed_df = staged(docs.withColumn(row_id_col, monotonically_increasing_id()))
    texts = indexed_df.select(indexed_df[-1].alias("row"), text.alias("text")).dropna()
    lengths_df = _score_with_sharded_model(texts, model, max_nodes).toDF(
        row_id_col, output_col
    )
    return (
        indexed_df.drop(output_col)
        .join(lengths_df, row_id_col, "left")
        .drop(row_id_col)
    )


def _score_with_full_model(text: Column, model: LanguageModel) -> Column:
    order = model.order
    broadcast_trees = model.counts.sparkSession.sparkContext.broadcast(
        list(map(tuple, model.trees()))
    )

    @arrow_udf("array<long>")
    def compute_code_lengths(texts: pa.Array) -> pa.Array:
        trees = [ContextTree(*tree) for tree in broadcast_trees.value]
        lengths = np.zeros((len(texts), len(trees)), np.int64)
        for grams, offsets in iter_ngram_windows(texts, order):
            unique_grams, inverse = _deduplicate_grams(grams)
            non_empty = np.flatnonzero(np.diff(offsets))
            for language, tree in enumerate(trees):
                lengths[non_empty, language] += np.add.reduceat(
                    _quantize_code_lengths(tree, unique_grams)[inverse],
                    offsets[non_empty],
                )
        return _to_list_array(lengths, texts.is_null())

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a downstream filter on its result.
    return compute_code_lengths.asNondeterministic()(text)


def _score_with_sharded_model(
    texts: DataFrame, model: LanguageModel, max_nodes: int
) -> DataFrame:
    """Return the code lengths for each `row`. A shard exceeds `max_nodes` by at most one branch of one language."""
    gram, spark = col("gram"), texts.sparkSession
    branches_df = model.counts.where(gram >= _MIN_GRAM_WITH_CONTEXT).select(
        (array_position(lit(list(model.names)), col("lang")) - 1).alias("language"),
        shiftright(gram, 8).bitwiseAND(255).alias("branch"),
        struct("gram", "n").alias("node"),
    )
    branch_sizes = branches_df.groupBy("branch", "language").count().toArrow()
    indices = branch_sizes["branch"].to_numpy(), branch_sizes["language"].to_numpy()
    n_nodes = np.zeros((_ROOT_BRANCH + 1, len(model.names)), np.int64)
    n_nodes[indices] = branch_sizes["count"].to_numpy()
    shard_map = (arrays.sizes_to_offsets(n_nodes.ravel())[:-1] // max_nodes).reshape(
        n_nodes.shape
    )
    broadcast_state = spark.sparkContext.broadcast(
        (shard_map, model.gather(gram < _MIN_GRAM_WITH_CONTEXT))
    )

    def build_shard_scorer(
        node_batches: RecordBatches,
    ) -> Callable[[pa.RecordBatch], RecordBatches]:
        return _ModelShard(*broadcast_state.value, node_batches).measure

    shard_map_df = spark.createDataFrame(
        branch_sizes.drop_columns("count").append_column("part", [shard_map[indices]])
    )
    grouped_by_shard = join_lookup(
        branches_df, shard_map_df, ["branch", "language"]
    ).groupBy("part", "language")
    shards_df = grouped_by_shard.agg(sort_array(collect_list("node")).alias("nodes"))
    requests_df = _group_grams_by_shard(texts, model.order, shard_map)
    partials_df = stream_past(
        shards_df,
        requests_df,
        build_shard_scorer,
        "row long, lengths array<long>",
        split_by="row",
    )
    zeros = array_repeat(lit(0).cast("long"), len(model.names))
    total = aggregate(
        collect_list("lengths"),
        zeros,
        lambda acc, x: zip_with(acc, x, lambda a, b: a + b),
    )
    return partials_df.groupBy("row").agg(total)


def _group_grams_by_shard(
    texts: DataFrame, order: int, shard_map: np.ndarray
) -> DataFrame:
    """Emit each `row`'s distinct `grams` and their `counts` once per shard (`part`) that owns their branch."""

    def route_grams(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grams, offsets in iter_ngram_windows(batch["text"], order):
                unique_grams, inverse = _deduplicate_grams(grams)
                pair_keys = (
                    np.repeat(np.arange(len(batch)), np.diff(offsets))
                    * len(unique_grams)
                    + inverse
                )
                pair_keys, counts = np.unique_counts(pair_keys)
                text_indices, grams = (
                    pair_keys // len(unique_grams),
                    unique_grams[pair_keys % len(unique_grams)],
                )
                branch_ids = _get_branch_ids(grams)
                for shard_id in np.unique(shard_map):
                    selected = np.flatnonzero(
                        (shard_map == shard_id).any(axis=1)[branch_ids]
                    )
                    bounds = arrays.find_run_boundaries(text_indices[selected])
                    list_arrays = (
                        pa.ListArray.from_arrays(bounds, values[selected])
                        for values in (grams, counts)
                    )
                    row_ids = batch["row"].take(text_indices[selected[bounds[:-1]]])
                    yield pa.record_batch(
                        [np.full(len(row_ids), shard_id), row_ids, *list_arrays],
                        ["part", "row", "grams", "counts"],
                    )

    return texts.mapInArrow(
        route_grams, "part long, row long, grams array<long>, counts array<long>"
    )


class _ModelShard:
    """One shard of the model: the roots of all languages plus the branches assigned to the shard."""

    def __init__(
        self,
        shard_map: np.ndarray,
        roots: list[tuple[np.ndarray, np.ndarray]],
        node_batches: RecordBatches,
    ):
        counts = list(roots)
        for batch in node_batches:
            for language, nodes in zip(batch["language"].to_pylist(), batch["nodes"]):
                counts[language] = [
                    np.concatenate(pair)
                    for pair in zip(roots[language], nodes.values.flatten())
                ]
        self.owners = shard_map
        self.trees = [ContextTree.from_counts(*gram_counts) for gram_counts in counts]

    def measure(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Compute each row's partial code length per language, counting only the branches this shard owns."""
        unique_grams, inverse = _deduplicate_grams(batch["grams"].flatten().to_numpy())
        counts = batch["counts"].flatten().to_numpy()
        starts = arrays.sizes_to_offsets(batch["grams"].value_lengths().to_numpy())[:-1]
        is_owned = self.owners == batch["part"][0].as_py()
        branch_ids = _get_branch_ids(unique_grams)
        lengths = np.zeros((len(batch), len(self.trees)), np.int64)
        for language in np.flatnonzero(is_owned.any(axis=0)):
            gram_lengths = np.zeros(len(unique_grams), np.int64)
            in_shard = is_owned[branch_ids, language]
            gram_lengths[in_shard] = _quantize_code_lengths(
                self.trees[language], unique_grams[in_shard]
            )
            lengths[:, language] = np.add.reduceat(
                gram_lengths[inverse] * counts, starts
            )
        yield pa.record_batch({"row": batch["row"], "lengths": _to_list_array(lengths)})


def _get_branch_ids(grams: np.ndarray) -> np.ndarray:
    return np.where(grams < _MIN_GRAM_WITH_CONTEXT, _ROOT_BRANCH, grams >> 8 & 255)


def _deduplicate_grams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and the inverse indices, so that a tree is traversed once per distinct n-gram."""
    encoded = pc.dictionary_encode(grams)
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def _quantize_code_lengths(tree: ContextTree, grams: np.ndarray) -> np.ndarray:
    return np.rint(tree.code_lengths(grams) * UNITS_PER_BIT).astype(np.int64)


def _to_list_array(matrix: np.ndarray, is_null: pa.Array | None = None) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel(), mask=is_null
    )
