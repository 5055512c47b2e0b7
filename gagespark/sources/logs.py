"""Read and write measurement logs and results as tables or as CSV files with headers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, shiftleft
from pyspark.sql.types import StringType, StructField, StructType

from gagespark.distributed.joins import join_lookup
from gagespark.distributed.ordering import with_row_index
from gagespark.distributed.staging import staged
from gagespark.errors import StudyError
from gagespark.operators.columns import FILE_POSITION
from gagespark.sources.csv_records import read_records
from gagespark.sources.folders import replacing

# Comma-delimited, with quotes escaped by doubling and whitespace preserved.
# `charToEscapeQuoteEscaping` must be set, or NUL characters are dropped.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size, because most readers cannot split a CSV file that may contain multiline fields.
RECORDS_PER_CSV_FILE = 1_000_000

# Number of low bits in which `monotonically_increasing_id` stores the row index within a partition.
_ROW_BITS = 33

_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    records_per_file: int = RECORDS_PER_CSV_FILE,
    gzip: bool = False,
) -> None:
    """Write CSV files with headers to the directory `path`, overwriting any previous output.

    Timestamps are formatted to sort lexicographically. If `records_per_file` is 0, each task writes one file.
    """
    writer = replacing(df, path).partitionBy(list(partition_by)).options(**CSV_DIALECT)
    writer.options(
        maxRecordsPerFile=records_per_file,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    )
    writer.save(
        format="csv", header=True, emptyValue="", **(_FAST_GZIP_OPTIONS if gzip else {})
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    df = df.toDF(*make_names_unique(df.columns))
    replacing(df, path).save(format="parquet", compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_csv(
    spark: SparkSession, path: str, header: list[str] | None = None
) -> DataFrame:
    """Read `write_csv` output verbatim as string columns named by the header. For logs, use `read_log`.

    Duplicate column names are preserved, and empty fields become null. Each file is read by one task.
    """
    reader = spark.read.options(
        **CSV_DIALECT,
        multiLine=True,
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
    )
    if header is None:
        first_row = reader.csv(path).first()
        if first_row is None:
            raise StudyError(f"{path} has no header")
        header = [name or "" for name in first_row]
    unique_names = make_names_unique(header)
    schema = StructType([StructField(name, StringType()) for name in unique_names])
    return reader.csv(
        path, schema, header=True, enforceSchema=unique_names != header
    ).toDF(*header)


def read_log(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    keep_bom: bool = True,
) -> DataFrame:
    """Read a measurement log from CSV or any Spark table format, with a deterministic row order.

    `file_format` defaults to Parquet for paths ending in `.parquet` and to CSV otherwise. CSV is parsed
    eagerly, once, strictly and in parallel; malformed input raises `StudyError`. Empty CSV fields become
    null, and CSV rows are ordered by record number regardless of their columns. A leading byte-order
    mark (BOM) stays part of the first column name, as in an exported file, unless `keep_bom` is false.
    """
    file_format = file_format or (
        "parquet" if path.rstrip("/").endswith(".parquet") else "csv"
    )
    if file_format != "csv":
        return with_row_order(spark.read.format(file_format).load(path))
    header, records_df = read_records(spark, path, keep_bom)
    cell_exprs = [f"nullif(cells[{i}], '')" for i in range(len(header))]
    return records_df.selectExpr(*cell_exprs, "position").toDF(*header, FILE_POSITION)


def restore_log_order(filtered_df: DataFrame) -> DataFrame:
    """Use `row_ord` as the row order of a filtered CSV from `read_log`, if all its values are integers.

    A filtered CSV is written in parallel, so only that column preserves the order of the source table.
    """
    if "row_ord" not in filtered_df.columns:
        return filtered_df
    renamed_df = filtered_df.toDF(*map(str, range(len(filtered_df.columns))))
    all_integers = renamed_df.where(
        renamed_df[filtered_df.columns.index("row_ord")].try_cast("bigint").isNull()
    ).isEmpty()
    return (
        renamed_df.select(renamed_df.columns[:-1]).toDF(*filtered_df.columns[:-1])
        if all_integers
        else filtered_df
    )


def with_row_order(df: DataFrame) -> DataFrame:
    """Add a file position column to a file-based DataFrame, unless it already has an integer `row_ord`.

    Only the file splits are sorted; the rows themselves are not shuffled.
    """
    if dict(df.dtypes).get("row_ord") in ("int", "bigint"):
        return df
    data_cols = [f"_{i}" for i in range(len(df.columns))]
    split_cols = ["file_path", "file_block_start"]
    row_offset = (
        monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1).alias("in_task")
    )
    staged_df = staged(
        df.toDF(*data_cols).select(
            *data_cols, *[f"_metadata.{name}" for name in split_cols], row_offset
        )
    )
    splits_df = with_row_index(
        staged_df.select(*split_cols).distinct(), [], split_cols, "split_no"
    )
    position = shiftleft("split_no", _ROW_BITS) + col("in_task")
    return (
        join_lookup(staged_df, splits_df, split_cols)
        .select(*data_cols, position)
        .toDF(*df.columns, FILE_POSITION)
    )


def make_names_unique(header: list[str]) -> list[str]:
    """Add a numeric suffix to empty or duplicate column names, which table formats reject."""
    reserved = {name.lower() for name in header}
    seen, unique_names = {""}, []
    for name in header:
        if name.lower() in seen:
            name = next(
                candidate
                for i in range(2, len(header) + 3)
                if (candidate := f"{name}_{i}").lower() not in reserved
            )
        seen.add(name.lower())
        reserved.add(name.lower())
        unique_names.append(name)
    return unique_names
