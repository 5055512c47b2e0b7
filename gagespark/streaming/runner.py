"""Helpers for connecting streams to their sources and stores, and for running them.

Loads reach the plant's tables up to weeks late and none may be dropped, so no job here uses a
watermark. Each job persists its state in its store rather than in executor memory.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gagespark.sources.store import Batch, Store
from gagespark.sources.tables import SCHEMAS


def read_inbox_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under `path`, recursively, using the declared schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


def build_store_writer(
    stream_df: DataFrame, store: Store, update_fn: Callable[[Batch, DataFrame], object]
) -> DataStreamWriter:
    """Build a writer that commits each micro-batch as one store batch, exactly once.

    After a restart, Spark may replay a batch that the store has already committed. The replayed
    batch is still evaluated, which commits the stream's own state, but its output is discarded.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        n_committed = store.finished_batches()
        if batch_id == n_committed:
            with store.next_batch() as batch:
                update_fn(batch, batch_df)
        elif batch_id == n_committed - 1:
            batch_df.write.mode("append").format("noop").save()
        else:
            raise RuntimeError(
                f"{store.root} holds {n_committed} batches, but its stream is at batch {batch_id}"
            )

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{store.root}/_checkpoint"
    )


def run_available_now(writers: Iterable[DataStreamWriter]) -> None:
    """Start the writers from their checkpoints, process all available data, and stop the queries."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
