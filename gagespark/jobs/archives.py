"""Package the study of each export file as a zip archive named after its tester.

Under the output folder, `studies/<file_id>` contains:

- `data_filtered.csv`, for every readable file, even if its study later fails
- `grr_summary_<tester>.zip`, if the study passes: `data_raw.csv`, `data_filtered.csv`, `grr_summary.csv`, and
  one image per parameter in `scatter_plots`

`failed_files` lists the remaining files with the failure reason. Spark builds all archive members; Python only
zips them.
"""

import io
import zipfile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    format_string,
    isnull,
    left,
    length,
    lit,
    max_by,
    sort_array,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from gagespark.distributed.ordering import get_top_n_per_group
from gagespark.distributed.staging import run_concurrently, staged
from gagespark.functions.csv import format_csv_record
from gagespark.jobs.study import (
    SUMMARY_HEADER,
    get_bundle_name_column,
    format_summary_cells,
)
from gagespark.operators.charts import Charts
from gagespark.operators.drawing import drawable_images, readings_drawn
from gagespark.operators.file_studies import (
    FileStudies,
    SelectedFiles,
    get_failed_files,
    judge_files,
    select_file_rows,
)
from gagespark.operators.repeatability import rank_parameters
from gagespark.operators.validation import OK, parse_numbers
from gagespark.settings import D2, MAX_RUNS
from gagespark.sources.exports import scan_files
from gagespark.sources.logs import write_table
from gagespark.sources.named_files import read_members, set_files_aside, write_files

RAW = "data_raw.csv"
FILTERED = "data_filtered.csv"
SUMMARY = "grr_summary.csv"

# Most file systems limit file names to 255 bytes, so long tester names are truncated.
_MAX_NAME_LENGTH = 250


def archive_studies(
    export_files: DataFrame, output: str, max_runs: int = MAX_RUNS, d2: float = D2
) -> DataFrame:
    """Write the filtered CSV and zip archive for each file, and return the `file_id` and `path` of every output.

    Previous outputs for these files are moved aside first; outputs for other files are left untouched. The
    filtered CSVs are fully written before validation starts. They preserve each file's original header and cells,
    regardless of how any extra columns are named. A chart that fails to render is skipped with a warning.
    """
    spark = export_files.sparkSession
    selected_files, _ = run_concurrently(
        spark,
        lambda: select_file_rows(export_files, max_runs, keep_rows=True),
        lambda: set_files_aside(
            export_files.select(_build_study_path().alias("path")), output
        ),
    )
    filtered_df = staged(_build_filtered_csvs(selected_files))
    written_df = write_files(
        filtered_df.select(
            "file_id", _build_study_path(col("member")).alias("path"), "content"
        ),
        output,
    )

    studies = judge_files(selected_files, d2)
    images_df, _ = run_concurrently(
        spark,
        lambda: _build_chart_images(studies),
        lambda: write_table(
            get_failed_files(studies.verdicts), f"{output}/failed_files"
        ),
    )
    raw_df = _to_archive_members(export_files, lit(RAW), col("content"))
    archive_name = concat(
        left(get_bundle_name_column(col("tester_name")), lit(_MAX_NAME_LENGTH)),
        lit(".zip"),
    )
    passed_df = studies.verdicts.where(col("verdict") == OK).select(
        "file_id", _build_study_path(archive_name).alias("path")
    )
    members_df = (
        raw_df.union(filtered_df)
        .union(_build_summary_csvs(studies))
        .union(images_df)
        .join(passed_df, "file_id")
    )
    archives_df = members_df.groupBy("file_id", "path").applyInArrow(
        _zipped, members_df.select("file_id", "path", "content").schema
    )
    return written_df.union(write_files(archives_df, output))


def list_archive_members(written_df: DataFrame, output: str) -> DataFrame:
    """Read back the output of `archive_studies` as one row per `file_id` and `member`, with its `archive`, if any.

    For a CSV, `header` is the `|`-joined header, `n_rows` is the number of data rows and `n_chars` is the total
    length of their cells (null for the summary). An image is listed without its extension, and its `n_rows` is
    the number of readings plotted.
    """
    file_name = substring_index("path", "/", -1)
    member = col("member")
    archive_name = when(file_name.endswith(".zip"), file_name)
    latest_paths_df = written_df.groupBy("file_id").agg(
        max_by("path", archive_name.isNotNull()).alias("path")
    )
    members_df = staged(
        read_members(latest_paths_df, output).select(
            "file_id", archive_name.alias("archive"), "member", "content"
        )
    )

    images_df = members_df.where(member.endswith(".svg")).select(
        "file_id",
        substring_index(member, ".", 1).alias("member"),
        "archive",
        readings_drawn(col("content").cast("string")).alias("n_rows"),
    )
    return _describe_csvs(members_df.where(member.endswith(".csv"))).unionByName(
        images_df, allowMissingColumns=True
    )


def _describe_csvs(members: DataFrame) -> DataFrame:
    member_key = struct("file_id", "member", "archive").alias("file_id")
    contents_df = members.select(member_key, col("content").cast("string"))
    files_df, records_df = scan_files(
        contents_df.withColumns({"file_name": lit(""), "exported_at": lit("")}),
        ["cells"],
    )
    char_counts_df = records_df.groupBy("file_id").agg(
        F.sum(length(array_join("cells", ""))).alias("n_chars")
    )
    return files_df.join(char_counts_df, "file_id", "left").select(
        "file_id.*",
        array_join("header", "|").alias("header"),
        col("n_records").alias("n_rows"),
        when(col("file_id.member") != SUMMARY, zeroifnull("n_chars")).alias("n_chars"),
    )


def _build_filtered_csvs(selected_files: SelectedFiles) -> DataFrame:
    readable_df = selected_files.files.where(isnull("verdict")).select(
        "file_id", "header"
    )
    lines_df = selected_files.retained.groupBy("file_id").agg(
        _collect_csv_lines("row_ord", col("cells"))
    )
    return _to_archive_members(
        readable_df.join(lines_df, "file_id", "left"),
        lit(FILTERED),
        _build_csv_text(col("header")),
    )


def _build_summary_csvs(studies: FileStudies) -> DataFrame:
    # Each file covers a single tester, so total GR&R equals repeatability.
    summaries_df = studies.summaries.withColumns(
        {"reproducibility": lit(0.0), "total_grr": col("repeatability")}
    )
    lines_df = (
        rank_parameters(summaries_df, ["file_id"])
        .groupBy("file_id")
        .agg(_collect_csv_lines("rank", array(*format_summary_cells())))
    )
    return _to_archive_members(
        lines_df, lit(SUMMARY), _build_csv_text(lit(list(SUMMARY_HEADER.values())))
    )


def _build_chart_images(studies: FileStudies) -> DataFrame:
    """Render one chart per parameter. If file names collide, keep the parameter whose name sorts last."""
    charts = Charts(
        parse_numbers(studies.retained_where(col("verdict") == OK)), ["file_id"]
    )
    images_df = get_top_n_per_group(
        drawable_images(charts), ["file_id", "file_stem"], [desc("parameter_name")], 1
    )
    return _to_archive_members(
        images_df, format_string("scatter_plots/%s.svg", "file_stem"), col("svg")
    )


def _build_study_path(*name: Column) -> Column:
    return concat_ws("/", lit("studies"), "file_id", *name)


def _to_archive_members(rows: DataFrame, name: Column, text: Column) -> DataFrame:
    return rows.select(
        "file_id", name.alias("member"), text.cast("binary").alias("content")
    )


def _collect_csv_lines(order: str, cells: Column) -> Column:
    """Aggregate function: collect a file's records as an array of CSV `lines`, sorted by `order`."""
    return sort_array(
        collect_list(struct(order, format_csv_record(cells).alias("line")))
    )["line"].alias("lines")


def _build_csv_text(header: Column) -> Column:
    return concat_ws("\n", format_csv_record(header), "lines", lit(""))


def _zipped(members: pa.Table) -> pa.Table:
    """Build the zip archive for one study. Members have a fixed timestamp, so the output is byte-for-byte reproducible."""
    members = members.sort_by("member")
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for name, content in zip(members["member"], members["content"]):
            archive.writestr(
                zipfile.ZipInfo(name.as_py()), content.as_py(), zipfile.ZIP_DEFLATED
            )
    return (
        members.select(["file_id", "path"])
        .slice(0, 1)
        .append_column("content", pa.array([buffer.getvalue()]))
    )
