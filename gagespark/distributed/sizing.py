"""Partition sizing based on data volume, independent of the session's shuffle partition count."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from gagespark.sources.folders import get_file_size

# Config key and default for the number of rows that one task sorts or groups.
ROWS_PER_TASK_KEY = "spark.gagespark.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

# Config key and default for the total file size, in bytes, above which an input counts as large.
LARGE_INPUT_BYTES_KEY = "spark.gagespark.largeInputBytes"
DEFAULT_LARGE_INPUT_BYTES = 16 * 2**20


def is_large_input(df: DataFrame) -> bool:
    """Return whether the input files of `df` are large enough to justify extra jobs that save a shuffle or disk space."""
    spark = df.sparkSession
    threshold_bytes = int(
        spark.conf.get(LARGE_INPUT_BYTES_KEY, str(DEFAULT_LARGE_INPUT_BYTES))
    )
    file_sizes = (get_file_size(spark, path) for path in df.inputFiles())
    return any(
        total_bytes > threshold_bytes
        for total_bytes in accumulate(file_sizes, initial=0)
    )


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for `n_rows`: 1 if they fit in a single task, otherwise at least one per core."""
    n_partitions = math.ceil(
        n_rows / int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))
    )
    return (
        1
        if n_partitions <= 1
        else max(n_partitions, spark.sparkContext.defaultParallelism)
    )


def repartition_if_needed(df: DataFrame, n_partitions: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, replacing the shuffle of a downstream join or aggregation. No-op if `n_partitions` is 1."""
    return df if n_partitions == 1 else df.repartition(n_partitions, *keys)
