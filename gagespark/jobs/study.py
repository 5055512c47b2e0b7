"""Run a study end to end, from a measurement log to an output bundle named after the tester.

The job writes the following under the output folder:

- `filtered`: CSV of the retained rows with their original values, before validation
- `reports`: runs per unit, rejected rows and their invalid cells by row number, totals and failed checks
- `summary`: a single CSV with one row per parameter, worst first
- `grr_summary_<tester>`: the raw, filtered, summary and chart tables, plus a `manifest` that is written last
  and also records the library version, the settings and any chart error

The log is scanned three times: for the run-level summary, the retained rows and the bundle's raw copy.
"""

import logging
import re
from dataclasses import asdict
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count_if,
    format_string,
    isnotnull,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.types import StructField, StructType

from gagespark import __version__
from gagespark.distributed.sieve import bitmap_semi_join
from gagespark.distributed.sizing import (
    repartition_if_needed,
    is_large_input,
    estimate_num_partitions,
)
from gagespark.distributed.staging import (
    stage_compressed_with_aggregates,
    run_concurrently,
    staged,
)
from gagespark.errors import StudyError
from gagespark.jobs import distribution
from gagespark.operators import checks, selection, validation
from gagespark.operators.charts import Charts
from gagespark.operators.columns import normalize_log
from gagespark.operators.repeatability import (
    compute_grr_summary,
    rank_parameters,
    worst_first_order,
)
from gagespark.settings import StudySettings
from gagespark.sources.folders import (
    is_within_folder,
    list_entry_names,
    archive_superseded_tables,
)
from gagespark.sources.logs import make_names_unique, read_log, write_csv, write_table
from gagespark.sources.tables import create_empty_df

logger = logging.getLogger(__name__)

# Header of the summary CSV. Downstream spreadsheets depend on these exact names, including the misspelling.
SUMMARY_HEADER = {
    "parameter_name": "parameter_name",
    "count": "count",
    "lower_limit": "lower_limit",
    "upper_limit": "upper_limit",
    "repeatability": "Repeatability [units]",
    "reproducibility": "Reproducability [units]",
    "total_grr": "TotalGRR [units]",
    "tolerance_pct": "GRRTolerancePercentage [%]",
}

SUMMARY_SCHEMA = (
    "parameter_name string, count bigint, lower_limit double, upper_limit double, repeatability double, "
    "reproducibility double, total_grr double, tolerance_pct double, rank int"
)

MANIFEST_SCHEMA = "folder string, table_name string, n_rows bigint"

REPORT_TABLES = (
    "totals",
    "run_retention",
    "serial_summary",
    "rejected_rows",
    "faulty_cells",
    "failed_checks",
    "tester",
)

_BUNDLE_PREFIX = "grr_summary_"
_UNSAFE_CHARACTER_PATTERN = "[^A-Za-z0-9_-]"


class Study:
    """The tables of one study. The run-level summary (`outline`) is computed eagerly, the rest on first access."""

    def __init__(self, raw: DataFrame, settings: StudySettings = StudySettings()):
        self.spark = raw.sparkSession
        self.settings = settings
        self.log = normalize_log(raw)
        self.outline = staged(selection.summarise_log_runs(self.log))
        self.runs = selection.deduplicate_runs(
            self.outline.where(isnotnull("test_time"))
        )

    @cached_property
    def latest_runs(self) -> DataFrame:
        """The `serial` and `test_id` of the retained runs."""
        return staged(
            selection.latest_runs(self.runs, self.settings.max_runs).select(
                "serial", "test_id"
            )
        )

    @cached_property
    def _stored(self) -> tuple[DataFrame, dict[str, int]]:
        retained_df = bitmap_semi_join(
            selection.filter_passing_rows(self.log), self.latest_runs, self.runs
        )
        df = validation.classify_rows(retained_df).select(
            *validation.MEASUREMENT_COLUMNS, "status", "source"
        )
        # A log may have duplicate column names, which Parquet does not allow.
        source_schema = df.schema["source"].dataType.toNullable()
        parquet_schema = StructType(
            list(
                map(
                    StructField,
                    make_names_unique(source_schema.names),
                    [field.dataType for field in source_schema],
                )
            )
        )
        df = df.withColumn("source", F.col("source").cast(parquet_schema))
        staged_df, counts = stage_compressed_with_aggregates(
            df, "retained", **validation.row_counts()
        )
        return (
            staged_df.withColumn("source", F.col("source").cast(source_schema)),
            counts,
        )

    @property
    def classified(self) -> DataFrame:
        """The rows of each unit's latest passing runs, with their numeric columns, `status` and original values."""
        return self._stored[0]

    @property
    def row_counts(self) -> dict[str, int]:
        """The retained, processed and skipped row counts, collected while staging the rows."""
        return self._stored[1]

    @property
    def measurements(self) -> DataFrame:
        """The retained rows that passed validation."""
        return self.classified.where(F.col("status") == validation.OK)

    @cached_property
    def findings(self) -> DataFrame:
        """The failed data quality checks, with their severity."""
        return checks.with_severity(
            checks.failed_checks(self.outline, self.measurements), self.settings.force
        )

    @cached_property
    def summary(self) -> DataFrame:
        """The ranked GRR results, one row per parameter."""
        partitioned_df = repartition_if_needed(
            self.measurements,
            estimate_num_partitions(self.spark, self.row_counts["filtered_rows"]),
            "serial",
        )
        return rank_parameters(compute_grr_summary(partitioned_df, self.settings.d2))

    @cached_property
    def charts(self) -> Charts:
        """The charts of all retained rows, including invalid ones."""
        n_rows = self.row_counts["filtered_rows"]
        return Charts(
            self.classified,
            bin_fraction=self.settings.bin_fraction,
            stored=True,
            n_rows=n_rows,
        )

    @cached_property
    def tester(self) -> Row:
        """The study's resolved tester name and any conflicting name."""
        return checks.resolve_tester(self.outline).first()


class StudyResult(NamedTuple):
    """The ranked `summary` of a completed study and the `manifest` of its bundle."""

    summary: DataFrame
    manifest: DataFrame


class _PendingBundle(NamedTuple):
    """A bundle whose `tables` are written but whose manifest is still pending, with any chart error."""

    name: str
    tables: dict[str, DataFrame]
    chart_error: str | None


def run_study(
    spark: SparkSession,
    source: DataFrame | str,
    output: str,
    settings: StudySettings = StudySettings(),
    file_format: str | None = None,
) -> StudyResult:
    """Run a study on a log, given as a DataFrame or as the path to a table or a CSV with a header.

    The previous run's results in `output` are archived first, as is any existing bundle for this log's tester.
    Raises `StudyError` on malformed CSV, a missing column, an empty log, no valid rows, no tester name or, unless
    forced, inconsistent limits. The filtered rows and then the reports are written before the data quality checks
    are enforced. The summary does not depend on the charts, so a chart failure only logs a warning and is recorded
    in the stored manifest as `chart_error`.
    """
    inputs = [source] if isinstance(source, str) else source.inputFiles()[:1]
    _retire_previous_outputs(
        spark, output, _list_previous_outputs(spark, output), inputs
    )
    study = Study(
        read_log(spark, source, file_format) if isinstance(source, str) else source,
        settings,
    )
    run_concurrently(
        spark,
        lambda: write_filtered(study.classified, output),
        lambda: _retire_previous_outputs(
            spark, output, _list_bundle_tables(study.tester.tester_name), inputs
        ),
    )
    failed_checks, _ = run_concurrently(
        spark,
        lambda: _write_check_results(study, output),
        lambda: write_reports(study, output),
    )
    checks.enforce(failed_checks)
    bundle = _write_bundle(study, output, needs_charts=False)
    summary = bundle.tables["summary"]
    write_summary(summary, output)
    return StudyResult(summary, _write_manifest(bundle, output, settings))


def publish_study(study: Study, output: str) -> DataFrame:
    """Enforce the data quality checks, publish the bundle, and return its manifest of tables and row counts.

    Other testers' bundles in `output` are left unchanged. Any failure raises and leaves the manifest empty.
    """
    run_concurrently(study.spark, lambda: study.classified, lambda: study.tester)
    checks.enforce(_write_check_results(study, output))
    return _write_manifest(
        _write_bundle(study, output, needs_charts=True), output, study.settings
    )


def write_filtered(retained_df: DataFrame, output: str) -> str:
    """Write the retained rows as CSV with their original header and values, and return the path.

    The output is gzipped for large logs.
    """
    write_csv(
        retained_df.select("source.*"),
        f"{output}/filtered",
        gzip=is_large_input(retained_df),
    )
    return f"{output}/filtered"


def write_rejects(classified_df: DataFrame, output: str) -> DataFrame:
    """Write the report of rows rejected by validation."""
    return write_table(
        validation.rejected_rows(classified_df), f"{output}/reports/rejected_rows"
    )


def write_reports(study: Study, output: str) -> None:
    """Write the runs-per-unit, rejected-row and totals reports, and log the totals."""
    classified_df = study.classified
    reports_dir = f"{output}/reports"
    retention_df = selection.run_retention(study.runs, study.settings.max_runs)
    totals_df = validation.processing_totals(study.latest_runs, study.row_counts)

    def write_reject_reports() -> None:
        rejected_df = write_rejects(classified_df, output)
        source_columns = classified_df.schema["source"].dataType.names
        write_table(
            validation.faulty_cells(rejected_df, source_columns),
            f"{reports_dir}/faulty_cells",
        )

    totals, *_ = run_concurrently(
        study.spark,
        lambda: write_table(totals_df, f"{reports_dir}/totals").first(),
        lambda: write_table(retention_df, f"{reports_dir}/run_retention"),
        lambda: write_table(
            selection.serial_summary(study.latest_runs), f"{reports_dir}/serial_summary"
        ),
        write_reject_reports,
    )
    logger.info("%d rows retained, %d processed, %d skipped, %d units", *totals)


def write_summary(summary: DataFrame, output: str) -> str:
    """Write the summary as a single CSV, worst parameter first, with five decimal places. Return the path.

    There is only one row per parameter, so a single partition is enough.
    """
    formatted_df = (
        summary.repartition(1)
        .sortWithinPartitions(*worst_first_order())
        .select(format_summary_cells())
    )
    write_csv(
        formatted_df.toDF(*SUMMARY_HEADER.values()),
        f"{output}/summary",
        records_per_file=0,
    )
    return f"{output}/summary"


def format_summary_cells() -> list[Column]:
    """Return the columns of the summary CSV, formatted as strings."""
    name, count, *numeric_cols = map(F.col, SUMMARY_HEADER)
    return [
        name,
        count.cast("string"),
        *(when(col.isNotNull(), format_string("%.5f", col)) for col in numeric_cols),
    ]


def get_bundle_name(tester_name: str) -> str:
    """Return the folder name of a tester's bundle, sanitised to prevent path traversal."""
    return _BUNDLE_PREFIX + re.sub(_UNSAFE_CHARACTER_PATTERN, "_", tester_name)


def get_bundle_name_column(tester_name: Column) -> Column:
    """Return the column expression equivalent of `get_bundle_name`."""
    return concat(
        lit(_BUNDLE_PREFIX), regexp_replace(tester_name, _UNSAFE_CHARACTER_PATTERN, "_")
    )


def _list_bundle_tables(tester_name: str | None) -> list[str]:
    """List the relative paths of all tables a tester's bundle may contain, manifest first."""
    table_names = [
        "manifest",
        "summary",
        "filtered",
        "raw",
        *distribution.CHART_OUTPUTS,
    ]
    return (
        [f"{get_bundle_name(tester_name)}/{name}" for name in table_names]
        if tester_name
        else []
    )


def _list_previous_outputs(spark: SparkSession, output: str) -> list[str]:
    """List the relative paths of all tables the previous run or publish may have written to `output`."""
    tester_path = f"{output}/reports/tester"
    testers = (
        spark.read.schema("tester_name string").parquet(tester_path).take(1)
        if list_entry_names(spark, tester_path)
        else []
    )
    bundle_tables = [
        table for (tester,) in testers for table in _list_bundle_tables(tester)
    ]
    return [
        *bundle_tables,
        "summary",
        "filtered",
        *(f"reports/{name}" for name in REPORT_TABLES),
    ]


def _retire_previous_outputs(
    spark: SparkSession, output: str, tables: list[str], inputs: list[str]
) -> None:
    if any(
        is_within_folder(spark, path, f"{output}/{table}")
        for path in inputs
        for table in tables
    ):
        raise StudyError(
            f"the log is a result of the last run in {output}; give this run another folder"
        )
    archive_superseded_tables(spark, output, tables)


def _write_check_results(study: Study, output: str) -> DataFrame:
    """Write and return the failed checks. Also write the tester name, which the next run uses to find this bundle."""
    tester_df = study.spark.sql(
        "SELECT string(:name) AS tester_name", {"name": study.tester.tester_name}
    )
    failed_checks, _ = run_concurrently(
        study.spark,
        lambda: write_table(study.findings, f"{output}/reports/failed_checks"),
        lambda: write_table(tester_df, f"{output}/reports/tester"),
    )
    return failed_checks


def _write_bundle(study: Study, output: str, needs_charts: bool) -> _PendingBundle:
    """Truncate the manifest of the tester's bundle, then overwrite the bundle's tables."""
    if study.tester.inconsistent:
        logger.warning(
            "tester names differ: %s and %s",
            study.tester.tester_name,
            study.tester.conflicting_name,
        )
    bundle_name = get_bundle_name(study.tester.tester_name)
    bundle_dir = f"{output}/{bundle_name}"
    write_table(create_empty_df(study.spark, MANIFEST_SCHEMA), f"{bundle_dir}/manifest")
    (charts, chart_error), raw, filtered, summary = run_concurrently(
        study.spark,
        lambda: _write_charts(study, bundle_dir, needs_charts),
        lambda: write_table(study.log.select("source.*"), f"{bundle_dir}/raw"),
        lambda: write_table(
            study.classified.select("source.*"), f"{bundle_dir}/filtered"
        ),
        lambda: write_table(study.summary, f"{bundle_dir}/summary"),
    )
    return _PendingBundle(
        bundle_name,
        {"raw": raw, "filtered": filtered, "summary": summary, **charts},
        chart_error,
    )


def _write_manifest(
    bundle: _PendingBundle, output: str, settings: StudySettings
) -> DataFrame:
    """Write the manifest, which marks the bundle as complete. This is the final write of a run."""
    tagged_dfs = (
        table.select(lit(name).alias("name")) for name, table in bundle.tables.items()
    )
    count_exprs = [
        count_if(F.col("name") == name).alias(name) for name in bundle.tables
    ]
    counts_df = reduce(DataFrame.union, tagged_dfs).select(
        lit(bundle.name).alias("folder"), *count_exprs
    )
    provenance = {
        name: lit(value)
        for name, value in {"version": __version__, **asdict(settings)}.items()
    }
    provenance["chart_error"] = lit(bundle.chart_error).cast("string")
    manifest = counts_df.unpivot("folder", None, "table_name", "n_rows").withColumns(
        provenance
    )
    return write_table(manifest, f"{output}/{bundle.name}/manifest").drop(*provenance)


def _write_charts(
    study: Study, bundle_dir: str, needs_charts: bool
) -> tuple[dict[str, DataFrame], str | None]:
    """Write the chart tables and return them with any error. Unless `needs_charts`, a failed table is left empty."""
    errors = []

    def handle_chart_error(name: str, error: Exception) -> DataFrame | None:
        logger.warning(
            "the distribution analysis failed; the bundle has no %s",
            name,
            exc_info=error,
        )
        errors.append(f"{type(error).__name__}: {error}")
        if name in distribution.CHART_SCHEMAS:
            return write_table(
                create_empty_df(study.spark, distribution.CHART_SCHEMAS[name]),
                f"{bundle_dir}/{name}",
            )
        return archive_superseded_tables(study.spark, bundle_dir, [name])

    tables = distribution.write_charts(
        study.charts,
        bundle_dir,
        study.settings.draw,
        None if needs_charts else handle_chart_error,
    )
    return tables, min(errors, default=None)
