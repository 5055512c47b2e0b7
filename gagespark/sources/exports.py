"""Strict reader for exported bench studies: many small CSV files, each with its own header.

Spark's CSV source expects one header for all files and tolerates malformed quoting. This module reads each
file as one string and splits it into records and cells with regular expressions. Any parse error rejects the file.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    format_string,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sequence,
    size,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from gagespark.distributed.staging import repartition_across_cores, staged
from gagespark.functions.csv import has_unclosed_quote, parse_csv_record
from gagespark.functions.text import trim_sql
from gagespark.operators.columns import FIELD_COLUMNS, FIELDS, column_number

# Records per block. Larger files are split into several blocks, which are distributed across tasks.
RECORDS_PER_BLOCK = 1000

# Matches up to the next unquoted line break. Possessive quantifiers keep matching linear and avoid stack overflow.
_RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+"?+)++'

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class ScannedFiles(NamedTuple):
    """The result of `scan_files`.

    `files` has one row per file: `file_id`, `file_name`, `exported_at`, its `header` cells (null for an
    empty file), the `column_nos` of the eleven fields, `n_records` excluding the header, and `fault`, the
    parse error of its first malformed record, if any. `records` has `file_id`, `exported_at`, a 1-based
    `record_no` and the requested columns. It includes the records of malformed files.
    """

    files: DataFrame
    records: DataFrame


def read_export_folder(
    spark: SparkSession, folder: str, pattern: str = "*.csv", streaming: bool = False
) -> DataFrame:
    """Read the files in a folder, as a batch or a stream, with the schema of the `export_files` table."""
    reader = (
        (spark.readStream if streaming else spark.read)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    binary_files_df = reader.option("pathGlobFilter", pattern).load(folder)
    return binary_files_df.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("exported_at"),
        make_valid_utf8(col("content").cast("string")).alias("content"),
    )


def scan_files(
    exports_df: DataFrame,
    columns: Sequence[str],
    block_records: int = RECORDS_PER_BLOCK,
) -> ScannedFiles:
    """Parse and validate every record of every file, selecting `columns`: the raw `cells` or trimmed fields.

    Records end with LF or CRLF, and empty lines are skipped. A quoted cell may contain commas, line
    breaks and doubled quotes. Backslashes, lone CRs and byte-order marks are treated as literal text.
    """
    fields = expr(
        f"transform(column_nos, number -> {trim_sql('get(cells, number - 1)')})"
    )
    is_header = col("record_no") == 0
    file_metadata = struct(
        "file_name", col("cells").alias("header"), "column_nos", "n_records"
    )
    parsed_df = staged(
        _split_records(exports_df, block_records)
        .withColumn("cells", parse_csv_record(col("record")))
        .withColumns(
            {
                "fields": fields,
                "fault": _parse_error_message(),
                "file": when(is_header, file_metadata),
            }
        )
        .withColumns(
            {name: get("fields", index) for index, name in enumerate(FIELD_COLUMNS)}
        )
        .select("file_id", "exported_at", "record_no", "fault", "file", *columns)
    )
    errors_df = (
        parsed_df.where(isnotnull("fault"))
        .groupBy("file_id")
        .agg(min_by("fault", "record_no").alias("fault"))
    )
    files_df = (
        parsed_df.where(is_header)
        .select("file_id", "exported_at", "file.*")
        .join(errors_df, "file_id", "left")
    )
    return ScannedFiles(files_df, parsed_df.where(~is_header).drop("fault", "file"))


def explode_file_cells(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return one row per cell of the well-formed files, with its column header."""
    headers_df = files_df.where(isnull("fault")).select("file_id", "header")
    return (
        records_df.join(headers_df, "file_id")
        .select("*", posexplode("cells").alias("index", "cell"))
        .withColumns({"column_no": col("index") + 1, "header": get("header", "index")})
        .select("file_id", "record_no", "column_no", "header", "cell")
    )


def _split_records(exports_df: DataFrame, block_records: int) -> DataFrame:
    """Split files into one row per `record`, with the header as record 0. An empty file yields one null header."""
    text = replace(coalesce("content", lit("")), lit("\r\n"), lit("\n"))
    n_records = greatest(size("records") - 1, lit(0)).cast("bigint")
    blocks_df = (
        exports_df.withColumn(
            "records", regexp_extract_all(text, lit(_RECORD_PATTERN), 0)
        )
        .withColumns(
            {"n_records": n_records, "header": parse_csv_record(get("records", 0))}
        )
        .withColumn("first", explode(sequence(lit(0), "n_records", lit(block_records))))
        .select(
            "file_id",
            "file_name",
            "exported_at",
            "n_records",
            "first",
            array_size("header").alias("width"),
            array(*[column_number("header", field) for field in FIELDS]).alias(
                "column_nos"
            ),
            F.slice("records", (col("first") + 1).cast("int"), block_records).alias(
                "block"
            ),
        )
    )
    return (
        repartition_across_cores(blocks_df, "file_id", "first")
        .select("*", posexplode_outer("block").alias("offset", "record"))
        .withColumn("record_no", col("first") + zeroifnull("offset"))
    )


def _parse_error_message() -> Column:
    record = col("record")
    n_cells = array_size("cells")
    reason = (
        when(record.isNull() | (n_cells == col("width")), None)
        .when(
            n_cells.isNotNull(),
            format_string("%d cells instead of %d", n_cells, "width"),
        )
        .when(has_unclosed_quote(record), "a quote is never closed")
        .otherwise("a quote is out of place")
    )
    location = when(col("record_no") == 0, "header").otherwise(
        format_string("record %d", "record_no")
    )
    return when(reason.isNotNull(), concat_ws(": ", location, reason))
