"""Jobs that process a set of export files. An invalid file is reported and skipped without failing the others."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from gagespark.distributed.staging import run_concurrently, staged
from gagespark.jobs.distribution import write_chart_tables
from gagespark.operators.charts import Charts
from gagespark.operators.file_studies import (
    resolve_column_bindings,
    get_failed_files,
    run_file_studies,
    with_read_verdict,
)
from gagespark.operators.repeatability import rank_parameters
from gagespark.operators.validation import OK, parse_numbers
from gagespark.settings import D2, MAX_RUNS
from gagespark.sources.exports import explode_file_cells, scan_files
from gagespark.sources.logs import write_table


def scan_exports(export_files: DataFrame, output_dir: str) -> DataFrame:
    """Return the cells of well-formed files, and write malformed files in full to `quarantine`."""
    files_df, records_df = scan_files(export_files, ["cells"])
    files_df = staged(files_df)
    malformed_df = files_df.where(isnotnull("fault")).select(
        "file_id", col("fault").alias("detail")
    )
    write_table(export_files.join(malformed_df, "file_id"), f"{output_dir}/quarantine")
    return explode_file_cells(files_df, records_df)


def resolve_export_columns(export_files: DataFrame, output_dir: str) -> DataFrame:
    """Return each file's header-to-column mapping, and list files with missing columns in `unbound_files`."""
    files_df = staged(with_read_verdict(scan_files(export_files, []).files))
    missing_columns_df = files_df.where(
        isnull("fault") & isnotnull("header") & (col("missing") != "")
    )
    report_df = missing_columns_df.select(
        "file_id", "file_name", "missing", col("header").alias("available")
    )
    write_table(report_df, f"{output_dir}/unbound_files")
    return resolve_column_bindings(files_df)


def validate_exports(
    export_files: DataFrame, output_dir: str, max_runs: int = MAX_RUNS
) -> DataFrame:
    """Return each file's validation verdict, and write the failure reasons to `failed_files`."""
    verdicts_df = run_file_studies(export_files, max_runs).verdicts
    write_table(get_failed_files(verdicts_df), f"{output_dir}/failed_files")
    return verdicts_df.select(
        "file_id", "verdict", "n_records", "n_retained", "n_valid", "tester_name"
    )


def run_export_studies(
    export_files: DataFrame, output_dir: str, max_runs: int = MAX_RUNS, d2: float = D2
) -> DataFrame:
    """Run a strict study on each file and return the ranked summaries.

    Writes `summaries` and the chart tables for files that pass, `filtered` for every readable file
    (with its header as record 0), and `quarantine` with the full content of failed files. Every
    table has a `file_id` column.
    """
    studies = run_file_studies(export_files, max_runs, d2, keep_rows=True)
    is_readable = isnotnull("n_retained")
    filtered_df = studies.retained_where(is_readable).select(
        "file_id", col("row_ord").alias("record_no"), "cells"
    )
    headers_df = studies.verdicts.where(is_readable).select("file_id", lit(0), "header")
    passed_records_df = studies.retained_where(col("verdict") == OK)
    summaries_df, *_ = run_concurrently(
        export_files.sparkSession,
        lambda: write_table(
            rank_parameters(studies.summaries, ["file_id"]), f"{output_dir}/summaries"
        ),
        lambda: write_chart_tables(
            Charts(parse_numbers(passed_records_df), ["file_id"]), output_dir
        ),
        lambda: write_table(filtered_df.union(headers_df), f"{output_dir}/filtered"),
        lambda: write_table(
            build_quarantine_records(export_files, studies.verdicts),
            f"{output_dir}/quarantine",
        ),
    )
    return summaries_df


def build_quarantine_records(
    export_files: DataFrame, verdicts_df: DataFrame
) -> DataFrame:
    """Return the failed files with their failure reason and content, so that they can be fixed and resubmitted."""
    return get_failed_files(verdicts_df).join(
        export_files.select("file_id", "content"), "file_id"
    )
