"""Queries that monitor testers and production between studies."""

from pyspark.sql import DataFrame, SparkSession

from gagespark.analyses import approximate, corrections, production, testers, verdicts
from gagespark.jobs.database import count_units_tested, recall_suspect_units
from gagespark.operators.database import readings_by, run_levels
from gagespark.plans.inputs import read_database, read_readings
from gagespark.sources.folders import new_temp_path
from gagespark.sources.tables import read_input_table


def grr_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly repeatability trend per tester and parameter."""
    return testers.compute_monthly_trend(read_readings(spark, data_dir))


def check_unit_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each check-unit reading with its recent baseline and flag alarms."""
    return testers.build_control_chart(read_readings(spark, data_dir))


def self_check_corrected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each reading by the offset from its tester's latest self-checks, and flag verdict changes."""
    offsets_df = corrections.compute_tester_offsets(
        read_input_table(spark, data_dir, "monitor_readings")
    )
    return corrections.apply_tester_offsets(*read_database(spark, data_dir), offsets_df)


def tester_pair_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias between each pair of testers on the units that both have measured."""
    return testers.compute_pairwise_bias(read_readings(spark, data_dir))


def parameter_noise_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of repeat-measurement noise between parameters."""
    return testers.compute_noise_correlation(read_readings(spark, data_dir, run_levels))


def comparable_tester_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group comparable testers into connected components, linked by shared units."""
    return testers.find_connected_tester_groups(
        read_input_table(spark, data_dir, "test_runs")
    )


def first_pass_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-pass yield, final yield and retest load by product and tester."""
    return production.compute_first_pass_yield(
        read_input_table(spark, data_dir, "test_runs")
    )


def retest_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the parameters on which units fail and then pass their next run."""
    return production.compute_retest_recovery(*read_database(spark, data_dir))


def attribute_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the verdict agreement rate for repeated runs of a unit, within and between testers."""
    return verdicts.compute_attribute_agreement(*read_database(spark, data_dir))


def suspect_unit_recall(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find units that a tester passed around the time of a failed check, and write the retest list."""
    output = output or new_temp_path(spark, "suspect_unit_recall")
    return recall_suspect_units(read_input_table(spark, data_dir, "test_runs"), output)


def process_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute process capability: the spread and centring of units relative to each parameter's tolerance."""
    return production.process_capability(read_readings(spark, data_dir, readings_by))


def sigma_clipped_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose limits for each numeric parameter by sigma clipping its values."""
    return production.compute_sigma_clipped_limits(
        read_input_table(spark, data_dir, "test_outcomes")
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parameter's approximate quartiles and three-sigma tail quantiles over all passing runs."""
    return approximate.compute_value_quantiles(read_readings(spark, data_dir))


def approx_units_tested(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct unit count per parameter, monthly and overall, from stored sketches."""
    output = output or new_temp_path(spark, "approx_units_tested")
    return count_units_tested(read_readings(spark, data_dir), output)
