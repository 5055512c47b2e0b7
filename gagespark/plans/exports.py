"""Queries over the exported bench files."""

from pyspark.sql import DataFrame, SparkSession

from gagespark.jobs import archives, export_loads, exports
from gagespark.plans.inputs import read_exports
from gagespark.sources.folders import new_temp_path
from gagespark.sources.replay import split_into_loads
from gagespark.sources.store import Store


def scan_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every cell of the well-formed files. Malformed files are quarantined in full."""
    output = output or new_temp_path(spark, "scan_csv")
    return exports.scan_exports(read_exports(spark, data_dir), output)


def resolve_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Map each file's headers to the eleven logical columns, and report files with missing columns."""
    output = output or new_temp_path(spark, "resolve_columns")
    return exports.resolve_export_columns(read_exports(spark, data_dir), output)


def export_file_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each file, returning whether a strict study would succeed or which error it would fail with."""
    output = output or new_temp_path(spark, "export_file_verdicts")
    return exports.validate_exports(read_exports(spark, data_dir), output)


def studies_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a separate strict study on each file, from raw text to ranked summary."""
    output = output or new_temp_path(spark, "studies_from_files")
    return exports.run_export_studies(read_exports(spark, data_dir), output)


def archive_export_studies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each file's study to a zip archive named after its tester, then read back and list the members."""
    output = output or new_temp_path(spark, "archive_export_studies")
    return archives.list_archive_members(
        archives.archive_studies(read_exports(spark, data_dir), output), output
    )


def upsert_tester_bundles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the files' studies in two batches, and return each tester's current study."""
    output = output or new_temp_path(spark, "upsert_tester_bundles")
    store = Store(spark, output)
    for batch_df in split_into_loads(read_exports(spark, data_dir), "exported_at", 2):
        export_loads.load_tester_summaries(store, batch_df)
    return store.read(export_loads.TESTER_SUMMARIES)


def merge_export_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the files into one measurement table in two batches. The latest export takes precedence."""
    output = output or new_temp_path(spark, "merge_export_files")
    store = Store(spark, output)
    for batch_df in split_into_loads(read_exports(spark, data_dir), "exported_at", 2):
        export_loads.merge_measurements(store, batch_df)
    return store.read(export_loads.MERGED_MEASUREMENTS).drop("exported_at")
