"""Run all requested studies directly against the database, each with its own settings."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from gagespark.distributed.joins import join_lookup
from gagespark.distributed.ordering import get_top_n_per_group
from gagespark.distributed.staging import staged
from gagespark.functions.numbers import positive_or_null, is_finite, value_range
from gagespark.functions.text import is_pass, trimmed
from gagespark.operators.database import (
    clean_runs,
    filter_extractable_outcomes,
    filter_extractable_runs,
    has_tester,
    get_listed_units,
)
from gagespark.operators.repeatability import (
    RESULT_COLUMNS,
    latest_limits,
    compute_tolerance_usage,
)
from gagespark.settings import D2, MAX_RUNS


class DatabaseStudies(NamedTuple):
    """The `summaries` of studies that pass the quality checks, and the `failures` with a `reason` for each."""

    summaries: DataFrame
    failures: DataFrame


def resolve_study_settings(studies: DataFrame) -> DataFrame:
    """Return each study's `max_runs`, `d2` and `forced`, using defaults for missing or invalid settings."""
    return studies.select(
        "study_id",
        when(col("max_runs") > 0, col("max_runs"))
        .otherwise(MAX_RUNS)
        .alias("max_runs"),
        coalesce(positive_or_null("d2"), lit(D2)).alias("d2"),
        coalesce("force_limits", lit(False)).alias("forced"),
    )


def run_database_studies(
    studies: DataFrame,
    study_units: DataFrame,
    test_runs: DataFrame,
    test_outcomes: DataFrame,
) -> DatabaseStudies:
    """Extract, select, validate, quality-check and summarise every study. A failed study does not affect the others."""
    settings_df = resolve_study_settings(studies)
    listed_runs_df = staged(_get_listed_runs(settings_df, study_units, test_runs))
    outcomes_df = staged(_get_run_outcomes(listed_runs_df, test_outcomes))
    runs_df = staged(
        listed_runs_df.join(
            outcomes_df.select("test_id").distinct(), "test_id", "left_semi"
        )
    )
    results_df = staged(
        _summarise_studies(_select_retained_runs(runs_df, settings_df), outcomes_df)
    )
    failures_df = staged(_find_failed_studies(settings_df, runs_df, results_df))
    summaries_df = results_df.join(failures_df, "study_id", "left_anti").select(
        "study_id", *RESULT_COLUMNS
    )
    return DatabaseStudies(summaries_df, failures_df)


def check_study_readiness(
    studies: DataFrame, study_units: DataFrame, test_runs: DataFrame
) -> DataFrame:
    """Check whether each study has enough passing runs for every listed unit, all on a single tester."""
    required_runs_df = resolve_study_settings(studies).select(
        "study_id", col("max_runs").alias("runs_needed")
    )
    pass_counts_df = (
        clean_runs(test_runs, "serial", "tester_name", "result")
        .groupBy("serial", "tester_name")
        .agg(count_if(is_pass("result")).alias("n_passed"))
    )
    listed_counts_df = staged(
        get_listed_units(study_units)
        .join(required_runs_df, "study_id")
        .join(pass_counts_df, "serial", "left")
    )
    tester_counts_df = (
        listed_counts_df.where(has_tester() & (col("n_passed") > 0))
        .groupBy("study_id")
        .agg(count_distinct("tester_name").alias("n_testers"))
    )
    unit_counts_df = (
        listed_counts_df.groupBy("study_id", "serial")
        .agg((F.sum("n_passed") >= F.max("runs_needed")).alias("has_enough"))
        .groupBy("study_id")
        .agg(
            count("*").alias("n_listed"),
            count_if(isnull("has_enough")).alias("n_unknown"),
            count_if(~col("has_enough")).alias("n_short"),
            count_if("has_enough").alias("n_ready"),
        )
    )
    is_ready = (
        (col("n_listed") > 0)
        & (col("n_ready") == col("n_listed"))
        & (col("n_testers") == 1)
    )
    return (
        required_runs_df.join(unit_counts_df, "study_id", "left")
        .join(tester_counts_df, "study_id", "left")
        .fillna(0)
        .withColumn("ready", is_ready)
    )


def _get_listed_runs(
    settings_df: DataFrame, study_units: DataFrame, test_runs: DataFrame
) -> DataFrame:
    """Return one row per study and extractable run of its units. Duplicate run rows collapse into a `copies` weight."""
    runs_df = (
        filter_extractable_runs(test_runs)
        .groupBy(
            "test_id",
            "serial_num",
            "test_start_time",
            (trimmed("tester_name") != "").alias("has_tester"),
        )
        .agg(count("*").alias("copies"))
    )
    listed_units_df = (
        study_units.select("study_id", "serial_num")
        .distinct()
        .join(settings_df, "study_id")
    )
    return runs_df.join(listed_units_df, "serial_num").withColumn(
        "serial", trimmed("serial_num")
    )


def _get_run_outcomes(runs_df: DataFrame, test_outcomes: DataFrame) -> DataFrame:
    """Return the runs' extractable outcomes with an `is_valid` flag. This is the only scan of the outcomes table."""
    matched_df = join_lookup(
        filter_extractable_outcomes(test_outcomes),
        runs_df.select("test_id").distinct(),
        ["test_id"],
    )
    has_name_and_description = (trimmed("parameter_name") != "") & (
        trimmed("description") != ""
    )
    is_valid = (
        has_name_and_description
        & is_finite("param_value_float")
        & is_finite("lower_limit")
        & is_finite("upper_limit")
    )
    return matched_df.select(
        "test_id",
        col("outcome_id").alias("row_ord"),
        trimmed("parameter_name"),
        col("param_value_float").alias("value"),
        "lower_limit",
        "upper_limit",
        is_valid.alias("is_valid"),
    )


def _select_retained_runs(runs_df: DataFrame, settings_df: DataFrame) -> DataFrame:
    global_max_runs = settings_df.select(F.max("max_runs")).first()[0] or MAX_RUNS
    newest_first = [desc("test_start_time"), desc("test_id")]
    ranked_df = get_top_n_per_group(
        runs_df.where(col("serial") != ""),
        ["study_id", "serial"],
        newest_first,
        global_max_runs,
    )
    return ranked_df.where(col("rank") <= col("max_runs"))


def _summarise_studies(
    retained_runs_df: DataFrame, outcomes_df: DataFrame
) -> DataFrame:
    """Compute every study's summary rows before the quality checks, with a `limits_differ` flag."""
    keys = ["study_id", "d2", "parameter_name"]
    limits = struct("lower_limit", "upper_limit")
    ranges_df = (
        outcomes_df.where("is_valid")
        .join(
            retained_runs_df.withColumnRenamed("test_start_time", "test_time"),
            "test_id",
        )
        .groupBy(*keys, "serial")
        .agg(
            F.sum("copies").alias("n"),
            value_range("value").alias("value_range"),
            latest_limits(),
            F.min(limits).alias("least_limits"),
            F.max(limits).alias("greatest_limits"),
        )
    )
    limits_differ = (F.min("least_limits") != F.max("greatest_limits")).alias(
        "limits_differ"
    )
    return compute_tolerance_usage(ranges_df, keys, col("d2"), limits_differ)


def _find_failed_studies(
    settings_df: DataFrame, runs_df: DataFrame, results_df: DataFrame
) -> DataFrame:
    """Return the studies that fail a quality check, with the `reason` and any `parameter_name` with inconsistent limits."""
    extract_stats_df = runs_df.groupBy("study_id").agg(
        bool_or("has_tester").alias("has_tester")
    )
    parameter_stats_df = results_df.groupBy("study_id").agg(
        count("*").alias("n_parameters"),
        F.min(when(col("limits_differ"), col("parameter_name"))).alias("inconsistent"),
    )
    failing_parameter = when(~col("forced"), col("inconsistent"))
    reason = (
        when(isnull("has_tester"), "empty_extract")
        .when(failing_parameter.isNotNull(), "inconsistent_limits")
        .when(isnull("n_parameters"), "no_valid_rows")
        .when(~col("has_tester"), "no_tester")
    )
    return (
        settings_df.join(extract_stats_df, "study_id", "left")
        .join(parameter_stats_df, "study_id", "left")
        .select(
            "study_id",
            reason.alias("reason"),
            failing_parameter.alias("parameter_name"),
        )
        .where(isnotnull("reason"))
    )
