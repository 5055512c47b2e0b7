"""Helpers to materialize intermediate results, repartition compute-heavy work and run jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, GroupedData, Observation, SparkSession

from gagespark.sources.folders import new_temp_path, remove_folder, get_shared_folder

MAX_CONCURRENT_JOBS = 8

# Spark assigns only a few dozen files to a task, so this caps the rows per task at any compression ratio.
ROWS_PER_COMPRESSED_FILE = 100_000


def staged(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_with_aggregates(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint `rows` and compute the named global aggregates in the same job."""
    observation = Observation()
    staged_df = staged(
        rows.observe(
            observation,
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    return staged_df, observation.get


def stage_as_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Like `staged`, but write Parquet so that downstream reads get column pruning and predicate pushdown."""
    return _materialize_as_parquet(rows, new_temp_path(rows.sparkSession, label))


def stage_compressed(rows: DataFrame, label: str) -> DataFrame:
    """Like `stage_as_parquet`, but write small zstd-compressed files, for tables with about as many rows as the log."""
    path = new_temp_path(rows.sparkSession, label)
    return _materialize_as_parquet(
        rows, path, compression="zstd", maxRecordsPerFile=ROWS_PER_COMPRESSED_FILE
    )


def stage_compressed_with_aggregates(
    rows: DataFrame, label: str, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Stage `rows` as compressed Parquet and compute the named global aggregates in the same job."""
    observation = Observation()
    staged_df = stage_compressed(
        rows.observe(
            observation,
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        ),
        label,
    )
    return staged_df, observation.get


class IterationCheckpoint:
    """A table that is replaced on every loop iteration. Only the latest version is kept in the shared folder.

    A Spark checkpoint preserves the plan's size estimate, and joins multiply estimates. If each iteration
    joins the table to a result staged from it, the estimate soon has millions of digits and query planning
    stalls. Reading the table back from Parquet resets the estimate to its actual size.
    """

    def __init__(self, label: str):
        self.label = label
        self.folder: str | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write `rows` and read them back. The previous version is deleted and can no longer be read."""
        path = new_temp_path(rows.sparkSession, self.label)
        staged_df = _materialize_as_parquet(rows, path)
        if self.folder is not None:
            remove_folder(rows.sparkSession, self.folder)
        self.folder = path
        return staged_df


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the shuffle partition count: one per core, or the session's setting if that is higher."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` for compute-heavy work on small data, which Spark would coalesce into a few tasks."""
    return rows.repartition(get_shuffle_parallelism(rows.sparkSession), *keys)


def group_across_cores(rows: DataFrame, *keys: str) -> GroupedData:
    """Group small summaries by `keys` for model fitting in NumPy, distributing the groups across all cores."""
    return repartition_across_cores(rows, *keys).groupBy(*keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _materialize_as_parquet(
    rows: DataFrame, path: str, **options: str | int
) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
