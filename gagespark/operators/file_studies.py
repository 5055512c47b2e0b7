"""Run each exported file as a separate strict study, processing all files in a single query plan."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    min_by,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from gagespark.distributed.joins import join_lookup
from gagespark.distributed.staging import staged
from gagespark.functions.numbers import percent_of_tolerance
from gagespark.operators.columns import FIELD_COLUMNS, FIELDS
from gagespark.operators.repeatability import RESULT_COLUMNS, repeatability, unit_ranges
from gagespark.operators.selection import filter_passing_rows, retained_rows
from gagespark.operators.validation import OK, classify_rows
from gagespark.settings import D2, MAX_RUNS
from gagespark.sources.exports import scan_files


class SelectedFiles(NamedTuple):
    """Input to validation: the `files` with their read verdicts, their `log`, and its `retained` rows."""

    files: DataFrame
    log: DataFrame
    retained: DataFrame


class FileStudies(NamedTuple):
    """Study results for a set of files.

    `verdicts` has one row per file, with `detail` explaining any verdict other than `ok`. `retained`
    holds the selected rows of all files, and `summaries` holds the results of the `ok` files.
    """

    verdicts: DataFrame
    retained: DataFrame
    summaries: DataFrame

    def retained_where(self, condition: Column) -> DataFrame:
        """Return the retained rows of the files whose row in `verdicts` matches `condition`."""
        return join_lookup(
            self.retained, self.verdicts.where(condition).select("file_id"), ["file_id"]
        )


def with_read_verdict(files_df: DataFrame) -> DataFrame:
    """Add the `missing` column names, plus a `verdict` and `detail` for each scanned file that is unreadable."""
    missing_names = zip_with(
        _logical_names(),
        "column_nos",
        lambda name, position: when(position.isNull(), name),
    )
    missing_message = format_string(
        "missing columns: %s; available: %s", "missing", concat_ws(", ", "header")
    )
    failure_cols = _first_failed_check(
        malformed=(isnotnull("fault"), col("fault")),
        no_rows=(col("n_records") == 0, "no record follows a header"),
        missing_column=(col("missing") != "", missing_message),
    )
    return files_df.withColumn("missing", concat_ws(", ", missing_names)).withColumns(
        failure_cols
    )


def resolve_column_bindings(files_df: DataFrame) -> DataFrame:
    """Return the `header` and `column_no` of every logical column for each well-formed file with a header."""
    bindings = explode(map_from_arrays(_logical_names(), "column_nos")).alias(
        "logical_name", "column_no"
    )
    return (
        files_df.where(isnull("fault") & isnotnull("header"))
        .select("file_id", "header", bindings)
        .select(
            "file_id",
            "logical_name",
            try_element_at("header", "column_no").alias("header"),
            "column_no",
        )
    )


def run_file_studies(
    export_files: DataFrame,
    max_runs: int = MAX_RUNS,
    d2: float = D2,
    keep_rows: bool = False,
) -> FileStudies:
    """Validate and summarise each file independently. With `keep_rows`, retained rows are staged with their `cells`."""
    return judge_files(select_file_rows(export_files, max_runs, keep_rows), d2)


def select_file_rows(
    export_files: DataFrame, max_runs: int = MAX_RUNS, keep_rows: bool = False
) -> SelectedFiles:
    """Read each file and keep the rows of each unit's latest passing runs (first step of `run_file_studies`)."""
    files_df, records_df = scan_files(
        export_files, [*FIELD_COLUMNS, "cells"] if keep_rows else FIELD_COLUMNS
    )
    log_df = records_df.withColumnRenamed("record_no", "row_ord")
    retained_df = retained_rows(filter_passing_rows(log_df), max_runs, ["file_id"])
    return SelectedFiles(
        with_read_verdict(files_df),
        log_df,
        staged(retained_df) if keep_rows else retained_df,
    )


def judge_files(selected: SelectedFiles, d2: float = D2) -> FileStudies:
    """Validate, quality-check and summarise the selected files (second step of `run_file_studies`)."""
    files_df, log_df, retained_df = selected
    results_df = staged(_summarise_by_limits(retained_df, d2))
    verdicts_df = staged(_build_verdicts(files_df, log_df, results_df))
    summaries_df = (
        results_df.where(isnotnull("parameter_name"))
        .join(verdicts_df.where(col("verdict") == OK), "file_id", "left_semi")
        .withColumn("tolerance_pct", percent_of_tolerance("repeatability"))
        .select("file_id", *RESULT_COLUMNS)
    )
    return FileStudies(verdicts_df, retained_df, summaries_df)


def get_failed_files(verdicts_df: DataFrame) -> DataFrame:
    """Return the files that failed to produce a study, with the reason."""
    return verdicts_df.where(col("verdict") != OK).select(
        "file_id", "file_name", "verdict", "detail"
    )


def _summarise_by_limits(retained_df: DataFrame, d2: float) -> DataFrame:
    """Compute results per file, parameter and limit pair. A file's invalid rows form one group with null keys."""
    spec_cols = ["parameter_name", "lower_limit", "upper_limit"]
    classified_df = classify_rows(retained_df).withColumns(
        {name: when(col("status") == OK, col(name)) for name in spec_cols}
    )
    keys = ["file_id", *spec_cols]
    return repeatability(unit_ranges(classified_df, keys), keys, d2)


def _build_verdicts(
    files_df: DataFrame, log_df: DataFrame, results_df: DataFrame
) -> DataFrame:
    parameter_name = col("parameter_name")
    counts_df = (
        results_df.groupBy("file_id", "parameter_name")
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_versions"))
        .groupBy("file_id")
        .agg(
            F.sum("n_rows").alias("n_retained"),
            F.sum(when(parameter_name.isNotNull(), col("n_rows"))).alias("n_valid"),
            F.min(when(col("n_versions") > 1, parameter_name)).alias("inconsistent"),
        )
    )
    testers_df = (
        log_df.where(col("tester_name") != "")
        .groupBy("file_id")
        .agg(min_by("tester_name", "row_ord").alias("tester_name"))
    )
    failure_cols = _first_failed_check(
        inconsistent_limits=(
            isnotnull("inconsistent"),
            format_string("limits of %s differ", "inconsistent"),
        ),
        no_valid_rows=(
            isnull("n_valid"),
            "no retained row is a complete two-sided measurement",
        ),
        no_tester=(isnull("tester_name"), "no record names a tester"),
    )
    is_readable = isnull("verdict")
    return (
        files_df.join(counts_df, "file_id", "left")
        .join(testers_df, "file_id", "left")
        .select(
            "file_id",
            "file_name",
            "exported_at",
            "header",
            coalesce("verdict", failure_cols["verdict"], lit(OK)).alias("verdict"),
            coalesce("detail", failure_cols["detail"]).alias("detail"),
            when(isnull("fault"), col("n_records")).alias("n_records"),
            when(is_readable, zeroifnull("n_retained")).alias("n_retained"),
            when(is_readable, zeroifnull("n_valid")).alias("n_valid"),
            when(is_readable, col("tester_name")).alias("tester_name"),
        )
    )


def _logical_names() -> Column:
    return lit([field.logical_name for field in FIELDS])


def _first_failed_check(**checks: tuple[Column, Column | str]) -> dict[str, Column]:
    """Return the `verdict` and `detail` of the first check whose failure condition is true, or nulls if none is."""
    return {
        "verdict": coalesce(
            *[when(condition, verdict) for verdict, (condition, _) in checks.items()]
        ),
        "detail": coalesce(
            *[when(condition, detail) for condition, detail in checks.values()]
        ),
    }
