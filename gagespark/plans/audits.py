"""Data quality audits of the study inputs."""

from pyspark.sql import DataFrame, SparkSession

from gagespark.analyses import audits
from gagespark.jobs.database import audit_sources
from gagespark.operators.database import readings
from gagespark.plans.inputs import read_database, read_passing_rows, read_readings
from gagespark.sources.folders import new_temp_path


def ignored_parameter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parameters that the study ignores because a tester doesn't use the two-sided comparator."""
    return audits.find_ignored_parameters(read_passing_rows(spark, data_dir))


def limit_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of limits used by each tester, for diagnosing a failed limit check."""
    return audits.build_limit_change_history(read_readings(spark, data_dir))


def source_integrity_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the integrity violations that drop or duplicate measurements in an extract, and write their ids."""
    output = output or new_temp_path(spark, "source_integrity_audit")
    return audit_sources(*read_database(spark, data_dir), output)


def incomplete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passing runs that are missing a parameter normally measured for their product."""
    return audits.find_incomplete_runs(*read_database(spark, data_dir))


def out_of_limit_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-limit readings in passing runs."""
    return audits.find_out_of_limit_passes(readings(*read_database(spark, data_dir)))


def gauge_resolution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify parameters whose gauge resolution is too coarse for small ranges to reflect tester noise."""
    return audits.compute_gauge_resolution(read_readings(spark, data_dir))


def stuck_reading_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instruments that return the same value in consecutive runs."""
    return audits.find_stuck_reading_streaks(read_readings(spark, data_dir))
