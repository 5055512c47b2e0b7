"""Breakdowns, sensitivity analyses and uncertainty estimates for the study of the flat log."""

from pyspark.sql import DataFrame, SparkSession

from gagespark.analyses import breakdowns, uncertainty
from gagespark.jobs.history import backfill_history
from gagespark.plans.inputs import read_measurements, read_passing_rows, read_raw_log
from gagespark.sources.folders import new_temp_path
from gagespark.sources.tables import read_input_table


def grr_by_tester(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a separate study for each tester, and compare it with the typical tester."""
    return breakdowns.compute_grr_by_tester(read_passing_rows(spark, data_dir))


def grr_by_limit_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GRR for each combination of parameter, description and limits."""
    return breakdowns.compute_grr_by_limit_version(read_measurements(spark, data_dir))


def grr_run_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeatability for two to six retained runs per unit, each with its matching d2."""
    return breakdowns.compute_grr_by_run_count(
        read_passing_rows(spark, data_dir),
        read_input_table(spark, data_dir, "d2_lookup"),
    )


def grr_month_end_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill month-end snapshots of the summary, stored by month."""
    output = output or new_temp_path(spark, "grr_month_end_backfill")
    return backfill_history(read_raw_log(spark, data_dir), output)


def worst_units_per_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five units that inflate each parameter's result most, with the leave-one-out result for each."""
    return breakdowns.find_worst_units(read_measurements(spark, data_dir))


def guard_band_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute guard-banded limits, and report passing readings within measurement noise of a limit."""
    return breakdowns.compute_guard_band_risk(read_measurements(spark, data_dir))


def trimmed_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeatability after iteratively dropping units whose range is out of control."""
    return uncertainty.compute_trimmed_repeatability(read_measurements(spark, data_dir))


def sampled_grr_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate GRR from a 10% random sample of units, as a quick preview of the study."""
    return uncertainty.estimate_grr_from_sample(
        read_passing_rows(spark, data_dir)
    ).drop("standard_error")


def grr_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each parameter's repeatability by resampling units."""
    return uncertainty.bootstrap_interval(read_measurements(spark, data_dir))
