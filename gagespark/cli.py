"""Gauge repeatability studies over factory test logs."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gagespark.errors import StudyError
from gagespark.jobs.archives import archive_studies
from gagespark.jobs.database import read_extract
from gagespark.jobs.distribution import analyse_distributions
from gagespark.jobs.exports import run_export_studies
from gagespark.jobs.study import run_study
from gagespark.plans.catalog import get_named_queries
from gagespark.session import build_session
from gagespark.settings import BIN_FRACTION, D2, MAX_RUNS, StudySettings
from gagespark.sources.exports import read_export_folder
from gagespark.sources.logs import write_table
from gagespark.streaming.catalog import STREAMS
from gagespark.streaming.runner import read_inbox_stream, run_available_now


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show the first rows of its result, and return the exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:32}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("gagespark").setLevel(logging.INFO)
    try:
        options.run(build_session(options.master), options).show(
            options.rows, truncate=40
        )
    except (StudyError, AnalysisException, FileExistsError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_study_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings = StudySettings(
        options.max_runs, options.d2, options.force, options.bin_fraction, options.draw
    )
    source = (
        options.input
        if options.study_id is None
        else read_extract(spark, options.input, options.study_id)
    )
    return run_study(
        spark, source, options.output, settings, options.format
    ).summary.orderBy("rank")


def _run_charts_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings = StudySettings(bin_fraction=options.bin_fraction)
    overview = analyse_distributions(
        spark, options.input, options.output, settings.bin_fraction, options.draw
    )
    return overview.orderBy("parameter_name")


def _run_exports_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings = StudySettings(options.max_runs, options.d2)
    files = read_export_folder(spark, options.input)
    return run_export_studies(
        files, options.output, settings.max_runs, settings.d2
    ).orderBy("file_id", "rank")


def _run_archives_command(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    settings = StudySettings(options.max_runs, options.d2)
    # Key by file name so that a re-saved file reuses its output folder and overwrites its earlier outputs.
    files = read_export_folder(spark, options.input).withColumn(
        "file_id", col("file_name")
    )
    return (
        archive_studies(files, options.output, settings.max_runs, settings.d2)
        .select("path")
        .orderBy("path")
    )


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = get_named_queries()[options.name]
    accepts_output = "output" in inspect.signature(query).parameters
    result = (
        query(spark, options.input, options.output)
        if accepts_output
        else query(spark, options.input)
    )
    return (
        write_table(result, f"{options.output}/{options.name}")
        if options.output
        else result
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    stream = STREAMS[options.name]
    input_streams = [
        read_inbox_stream(spark, f"{options.input}/{table}", table, options.max_files)
        for table in stream.tables
    ]
    run_available_now(stream.writers(input_streams, options.output))
    return stream.result(spark, options.output)


def _build_parser() -> argparse.ArgumentParser:
    common_args, selection_args, chart_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    common_args.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    common_args.add_argument(
        "--rows",
        type=int,
        default=20,
        help="rows of the result to show (default: %(default)s)",
    )
    selection_args.add_argument(
        "--max-runs",
        type=int,
        default=MAX_RUNS,
        help="runs kept per unit (default: %(default)s)",
    )
    selection_args.add_argument(
        "--d2",
        type=float,
        default=D2,
        help="divisor of the mean range (default: %(default)s)",
    )
    chart_args.add_argument(
        "--bin-fraction",
        type=float,
        default=BIN_FRACTION,
        help="bin width, in tolerances",
    )
    chart_args.add_argument(
        "--no-images",
        dest="draw",
        action="store_false",
        help="write the charts only as tables",
    )

    parser = argparse.ArgumentParser(prog="gagespark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    study = subparsers.add_parser(
        "study",
        parents=[common_args, selection_args, chart_args],
        help="run a study on a measurement log",
    )
    study.add_argument(
        "input",
        help="headed CSV or table; with --study-id, the output folder of an extract",
    )
    study.add_argument(
        "output", help="folder for the filtered rows, reports, summary and bundle"
    )
    study.add_argument(
        "-f",
        "--force",
        action="store_true",
        help="go on although a parameter's limits differ",
    )
    study.add_argument(
        "--format",
        help="Spark data source of the input (default: parquet by suffix, else csv)",
    )
    study.add_argument(
        "--study-id", type=int, help="take this study's rows from a database extract"
    )
    study.set_defaults(run=_run_study_command)

    charts = subparsers.add_parser(
        "charts", parents=[common_args, chart_args], help="chart a filtered CSV"
    )
    charts.add_argument("input", help="the filtered CSV")
    charts.add_argument("output", help="folder for the chart tables")
    charts.set_defaults(run=_run_charts_command)

    exports = subparsers.add_parser(
        "exports",
        parents=[common_args, selection_args],
        help="run each CSV file as its own study",
    )
    exports.add_argument("input", help="folder of exported CSV files")
    exports.add_argument(
        "output", help="folder for the summaries, charts and quarantine"
    )
    exports.set_defaults(run=_run_exports_command)

    archives = subparsers.add_parser(
        "archives",
        parents=[common_args, selection_args],
        help="zip the study of each CSV file",
    )
    archives.add_argument("input", help="folder of exported CSV files")
    archives.add_argument("output", help="folder for each file's filtered CSV and zip")
    archives.set_defaults(run=_run_archives_command)

    query = subparsers.add_parser(
        "query", parents=[common_args], help="run a named query on the plant's tables"
    )
    query.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="see the command list"
    )
    query.add_argument("input", help="folder of the plant's Parquet tables")
    query.add_argument(
        "output",
        nargs="?",
        help="folder for the result and whatever else the query writes",
    )
    query.set_defaults(run=_run_query_command)

    stream = subparsers.add_parser(
        "stream",
        parents=[common_args],
        help="process all that has arrived since the last call",
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "input", help="folder with one subfolder of Parquet files per table"
    )
    stream.add_argument("output", help="folder for the stream's tables and checkpoint")
    stream.add_argument("--max-files", type=int, help="files per micro-batch")
    stream.set_defaults(run=_stream)
    return parser
