"""Streaming rows against a sharded index or model that is too large to broadcast."""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gagespark.distributed.staging import (
    repartition_across_cores,
    stage_with_aggregates,
    get_shuffle_parallelism,
)
from gagespark.llm.arrays import RecordBatches, find_group_boundaries

# Takes the build-side rows of one shard and returns a function that processes each probe-side batch.
BatchVisitor = Callable[[RecordBatches], Callable[[pa.RecordBatch], RecordBatches]]


def stream_past(
    held: DataFrame,
    visitors: DataFrame,
    host: BatchVisitor,
    schema: str,
    *,
    split_by: str
) -> DataFrame:
    """Process `visitors` (probe side) against the `held` rows (build side) with the same integer shard key `part`.

    Each task keeps one shard in memory at a time and streams any number of probe rows against it. A skewed shard,
    with more probe rows than the per-task average, is replicated to several tasks, and its probe rows are salted
    by a hash of their `split_by` column. There are always fewer skewed shards than tasks. The two DataFrames must
    have no column in common other than `part`.
    """
    visitors, totals = stage_with_aggregates(visitors, rows=count("*"))
    rows_per_task = max(
        1, totals["rows"] / get_shuffle_parallelism(visitors.sparkSession)
    )
    counts = visitors.groupBy("part").count()
    skewed_shards = counts.where(col("count") > rows_per_task).select(
        "part", ceil(col("count") / rows_per_task).alias("_lanes")
    )
    n_salts = coalesce("_lanes", lit(1))

    def add_salt(df: DataFrame, salt: Column, is_probe: int) -> DataFrame:
        joined = df.join(broadcast(skewed_shards), "part", "left")
        return joined.select(
            *df.columns, salt.alias("_lane"), lit(is_probe).alias("_is_visitor")
        )

    def process_partition(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        keys = ["part", "_lane", "_is_visitor"]
        chunks = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(find_group_boundaries(batch, keys))
        )
        for _, shard_chunks in groupby(
            chunks, lambda chunk: (chunk["part"][0].as_py(), chunk["_lane"][0].as_py())
        ):
            build_batches, probe = [], None
            for chunk in shard_chunks:
                if chunk["_is_visitor"][0].as_py():
                    probe = probe or host(build_batches)
                    yield from probe(chunk)
                else:
                    build_batches.append(chunk)

    combined_df = add_salt(held, explode(sequence(lit(0), n_salts - 1)), 0).unionByName(
        add_salt(visitors, pmod(xxhash64(split_by), n_salts), 1),
        allowMissingColumns=True,
    )
    sorted_df = repartition_across_cores(
        combined_df, "part", "_lane"
    ).sortWithinPartitions("part", "_lane", "_is_visitor")
    return sorted_df.mapInArrow(process_partition, schema)
