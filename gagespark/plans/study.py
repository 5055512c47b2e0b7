"""Queries for the study of the flat log: the end-to-end pipeline and its individual steps."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from gagespark.distributed.staging import stage_compressed
from gagespark.errors import StudyError
from gagespark.jobs import study as job
from gagespark.operators import checks, selection, validation
from gagespark.operators import repeatability as grr
from gagespark.operators.columns import FIELD_COLUMNS
from gagespark.plans.inputs import (
    read_normalized_log,
    read_measurements,
    read_raw_log,
    read_retained_rows,
)
from gagespark.settings import StudySettings
from gagespark.sources.folders import new_temp_path
from gagespark.sources.logs import read_csv
from gagespark.sources.tables import create_empty_df

logger = logging.getLogger(__name__)

FORCED_SETTINGS = StudySettings(force=True)

NUMERIC_COLUMNS = ["value", "lower_limit", "upper_limit"]


def run_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the forced study end to end, ranking parameters by measurement noise relative to tolerance."""
    output = output or new_temp_path(spark, "run_study")
    try:
        return job.run_study(
            spark, read_raw_log(spark, data_dir), output, FORCED_SETTINGS
        ).summary
    except StudyError as error:
        logger.error("no summary: %s", error)
        return create_empty_df(spark, job.SUMMARY_SCHEMA)


def publish_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the forced study under its tester's name, and return a manifest of tables and row counts."""
    output = output or new_temp_path(spark, "publish_study")
    try:
        return job.publish_study(
            job.Study(read_raw_log(spark, data_dir), FORCED_SETTINGS), output
        )
    except StudyError as error:
        logger.error("nothing is published: %s", error)
        return create_empty_df(spark, job.MANIFEST_SCHEMA)


def write_filtered(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each unit's latest passing runs as CSV with the raw cell values, and read them back."""
    output = output or new_temp_path(spark, "write_filtered")
    path = job.write_filtered(read_retained_rows(spark, data_dir), output)
    written_df = read_csv(spark, path, header=read_raw_log(spark, data_dir).columns)
    return (
        written_df.drop("loaded_at")
        .fillna("")
        .withColumn("row_ord", col("row_ord").cast("bigint"))
    )


def write_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ranked summary as a single CSV, and read its records back as strings."""
    output = output or new_temp_path(spark, "write_summary")
    path = job.write_summary(grr_summary(spark, data_dir), output)
    records_df = read_csv(spark, path, header=list(job.SUMMARY_HEADER.values())).toDF(
        *job.SUMMARY_HEADER
    )
    # A single unsplit file is read as one partition, so the ids are consecutive from 0.
    return records_df.fillna("").select(
        (monotonically_increasing_id() + 1).cast("int").alias("record_no"), "*"
    )


def normalize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every log row with its eleven fields resolved by header and trimmed."""
    return read_normalized_log(spark, data_dir).select("row_ord", *FIELD_COLUMNS)


def passing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed log rows that passed and have a serial."""
    return selection.filter_passing_rows(read_normalized_log(spark, data_dir)).select(
        "row_ord", *FIELD_COLUMNS
    )


def distinct_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's distinct passing runs, with the time used to rank them."""
    return selection.deduplicate_runs(passing_rows(spark, data_dir))


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's three latest passing runs."""
    return selection.latest_runs(distinct_runs(spark, data_dir))


def retained_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed passing rows of each unit's three latest passing runs."""
    return read_retained_rows(spark, data_dir).select("row_ord", *FIELD_COLUMNS)


def run_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the passing runs found and the runs retained for each unit."""
    return selection.run_retention(passing_rows(spark, data_dir))


def serial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each unit's distinct tests and passing tests in the filtered data, ordered by serial."""
    return selection.serial_summary(latest_runs(spark, data_dir))


def parse_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed value and limits of each retained row, for debugging invalid cells."""
    parsed_df = validation.parse_numbers(read_retained_rows(spark, data_dir))
    return parsed_df.select(
        "row_ord", "value_raw", "lower_raw", "upper_raw", *NUMERIC_COLUMNS
    )


def classify_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label each retained row with the first check that it fails, and write the reject report."""
    output = output or new_temp_path(spark, "classify_rows")
    columns = ["row_ord", "serial", "parameter_name", *NUMERIC_COLUMNS, "status"]
    classified_df = validation.classify_rows(read_retained_rows(spark, data_dir))
    classified_df = stage_compressed(
        classified_df.select(*columns, validation.source_if_rejected()), "classified"
    )
    job.write_rejects(classified_df, output)
    return classified_df.select(*columns)


def valid_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, complete two-sided measurements used to compute the study."""
    return read_measurements(spark, data_dir).select(*validation.MEASUREMENT_COLUMNS)


def processing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retained, processed and skipped rows, and the distinct units."""
    return validation.processing_totals(
        validation.classify_rows(read_retained_rows(spark, data_dir))
    )


def limit_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each parameter was measured against a single lower and upper limit."""
    return checks.limit_consistency(read_measurements(spark, data_dir))


def study_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study's validation errors and warnings, with and without the force flag."""
    failed_checks_df = checks.failed_checks(
        read_normalized_log(spark, data_dir), read_measurements(spark, data_dir)
    )
    return checks.with_severity(failed_checks_df, False, True)


def resolve_tester(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tester that the study is named after, and the first conflicting tester name."""
    return checks.resolve_tester(read_normalized_log(spark, data_dir))


def unit_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range of repeated readings per unit and parameter."""
    return grr.unit_ranges(read_measurements(spark, data_dir))


def repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parameter's mean range and the repeatability derived from it."""
    return grr.repeatability(unit_ranges(spark, data_dir)).drop("count")


def grr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parameter's repeatability, absolute and relative to tolerance. Writes no output."""
    return grr.compute_grr_summary(read_measurements(spark, data_dir))


def rank_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the parameters in the summary from worst to best. Writes no output."""
    return grr.rank_parameters(grr_summary(spark, data_dir))
