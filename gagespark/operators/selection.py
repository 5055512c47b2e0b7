"""Select the rows of each unit's latest passing runs for a study.

`scope` lists additional key columns, such as a tester or a file. Selection is applied
independently within each scope.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, least, lit, when

from gagespark.distributed.ordering import get_top_n_per_group
from gagespark.distributed.sieve import bitmap_semi_join
from gagespark.distributed.sizing import is_large_input
from gagespark.distributed.staging import staged
from gagespark.functions.text import is_pass
from gagespark.settings import MAX_RUNS


def filter_passing_rows(log_df: DataFrame) -> DataFrame:
    """Return the rows that have a serial and passed. The filter applies per row, not per run."""
    return log_df.where(_is_passing())


def summarise_log_runs(log_df: DataFrame) -> DataFrame:
    """Return one row per run and tester, with its first `row_ord` and the latest `test_time` of any passing rows.

    This is sufficient for selecting runs, identifying the tester and validating the log.
    """
    keys = ["test_id", "serial", "tester_name"]
    min_row_ord = F.min("row_ord").alias("row_ord")
    # A string max requires a sort aggregate, so first reduce the rows per start time with a hash aggregate.
    start_times_df = log_df.groupBy(
        *keys, when(_is_passing(), col("test_time")).alias("test_time")
    ).agg(min_row_ord)
    return start_times_df.groupBy(*keys).agg(
        min_row_ord, F.max("test_time").alias("test_time")
    )


def deduplicate_runs(passing_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per unit and test id, with the maximum `test_time` string as `run_time`."""
    # A string max requires a sort aggregate, which is fastest when the leading key differs in its first bytes.
    runs_df = passing_df.groupBy("test_id", "serial", *scope).agg(
        F.max("test_time").alias("run_time")
    )
    return runs_df.select(*scope, "serial", "test_id", "run_time")


def latest_runs(
    runs_df: DataFrame, max_runs: int = MAX_RUNS, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each unit's latest runs with their `run_rank`. Times and ids are compared as strings."""
    return get_top_n_per_group(
        runs_df,
        [*scope, "serial"],
        [desc("run_time"), desc("test_id")],
        max_runs,
        "run_rank",
    )


def retained_rows(
    passing_df: DataFrame, max_runs: int = MAX_RUNS, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the passing rows of each unit's latest runs, regardless of their values, limits and comparators.

    Runs are ranked separately from the measurements and joined back on the run key. A window over the
    measurements would cause skew by sending all rows of a heavily tested unit to one task. Large logs
    are filtered map-side, so only their runs are shuffled and sorted.
    """
    run_keys = [*scope, "serial", "test_id"]
    if is_large_input(passing_df):
        runs_df = staged(
            deduplicate_runs(
                passing_df.select(*run_keys, "test_time").distinct(), scope
            )
        )
        return bitmap_semi_join(
            passing_df, latest_runs(runs_df, max_runs, scope).select(*run_keys), runs_df
        )
    latest_runs_df = latest_runs(deduplicate_runs(passing_df, scope), max_runs, scope)
    return passing_df.join(latest_runs_df.select(*run_keys), run_keys, "left_semi")


def run_retention(passing_df: DataFrame, max_runs: int = MAX_RUNS) -> DataFrame:
    """Count each unit's passing runs and how many of them a study retains."""
    run_counts_df = passing_df.groupBy("serial").agg(
        count_distinct("test_id").alias("runs_found")
    )
    return run_counts_df.withColumn("runs_kept", least("runs_found", lit(max_runs)))


def serial_summary(retained_df: DataFrame) -> DataFrame:
    """Count the distinct tests in each unit's retained rows or runs, ordered by serial.

    Empty test ids are excluded. Only passing rows are retained, so the total and passing counts are equal.
    """
    test_count = count_distinct("test_id")
    grouped = retained_df.where(col("test_id") != "").groupBy("serial")
    return grouped.agg(
        test_count.alias("total_tests"), test_count.alias("passing_tests")
    ).orderBy("serial")


def _is_passing() -> Column:
    return (col("serial") != "") & is_pass("result")
