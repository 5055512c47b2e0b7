"""Input readers shared by the named queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gagespark.operators.columns import normalize_log
from gagespark.operators.database import readings
from gagespark.operators.selection import filter_passing_rows, retained_rows
from gagespark.operators.validation import get_valid_measurements
from gagespark.sources.tables import read_input_table, repartition_if_few_splits


def read_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw flat log, repartitioned if needed, for queries with expensive per-row work."""
    return repartition_if_few_splits(
        read_input_table(spark, data_dir, "raw_measurements")
    )


def read_normalized_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat log with trimmed fields and no repartitioning, for queries that only filter or count."""
    return normalize_log(read_input_table(spark, data_dir, "raw_measurements"))


def read_passing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the passing rows of the flat log, with trimmed fields."""
    return filter_passing_rows(normalize_log(read_raw_log(spark, data_dir)))


def read_retained_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of each unit's latest passing runs."""
    return retained_rows(read_passing_rows(spark, data_dir))


def read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid retained rows as typed measurements."""
    return get_valid_measurements(read_retained_rows(spark, data_dir))


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of exported bench files."""
    return read_input_table(spark, data_dir, "export_files")


def read_database(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw `test_runs` and `test_outcomes` tables."""
    return read_input_table(spark, data_dir, "test_runs"), read_input_table(
        spark, data_dir, "test_outcomes"
    )


def read_readings(
    spark: SparkSession,
    data_dir: str,
    combine_fn: Callable[[DataFrame, DataFrame], DataFrame] = readings,
) -> DataFrame:
    """Read runs and outcomes and apply `combine_fn`, which by default returns the clean readings of passing runs."""
    test_runs, test_outcomes = read_database(spark, data_dir)
    return combine_fn(test_runs, repartition_if_few_splits(test_outcomes))
