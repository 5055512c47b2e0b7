"""Parse text cells into typed measurements and classify invalid rows by rejection reason."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from gagespark.functions.numbers import finite_decimal
from gagespark.functions.text import trimmed
from gagespark.operators.columns import resolve_header_positions
from gagespark.settings import TWO_SIDED_COMPARATOR

OK = "ok"

_OFFENDING_FIELD = {
    "invalid_value": "value_raw",
    "invalid_lower": "lower_raw",
    "invalid_upper": "upper_raw",
}

MEASUREMENT_COLUMNS = [
    "row_ord",
    "serial",
    "test_id",
    "test_time",
    "tester_name",
    "parameter_name",
    "description",
    "value",
    "lower_limit",
    "upper_limit",
]


def parse_numbers(df: DataFrame) -> DataFrame:
    """Add `value`, `lower_limit` and `upper_limit`, each null unless its text is a finite decimal."""
    return df.withColumns(
        {
            "value": finite_decimal("value_raw"),
            "lower_limit": finite_decimal("lower_raw"),
            "upper_limit": finite_decimal("upper_raw"),
        }
    )


def classify_rows(df: DataFrame) -> DataFrame:
    """Parse the numeric columns and add `status`: the first check that the row fails, or `ok`."""
    status = (
        when(col("value_raw") == "", "empty_value")
        .when(isnull("value"), "invalid_value")
        .when((col("lower_raw") == "") | (col("upper_raw") == ""), "empty_limit")
        .when(isnull("lower_limit"), "invalid_lower")
        .when(isnull("upper_limit"), "invalid_upper")
        .when(
            (col("parameter_name") == "") | (col("description") == ""), "missing_field"
        )
        .when(col("comparator") != TWO_SIDED_COMPARATOR, "other_comparator")
        .otherwise(OK)
    )
    return parse_numbers(df).withColumn("status", status)


def get_valid_measurements(df: DataFrame) -> DataFrame:
    """Return the rows that classify as `ok`, with numeric columns parsed. Out-of-limit values are still valid."""
    # This filter should be pushed down to the scan, so that neither of its columns is shuffled.
    filtered_df = df.where(
        (col("comparator") == TWO_SIDED_COMPARATOR) & (col("description") != "")
    )
    has_numbers = (
        isnotnull("value") & isnotnull("lower_limit") & isnotnull("upper_limit")
    )
    return filter_without_pushdown(
        parse_numbers(filtered_df), has_numbers & (col("parameter_name") != "")
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on parsed columns without re-evaluating their parse expressions.

    Catalyst pushes a plain filter below projections by inlining their expressions, so each cell
    would be trimmed and regex-matched several times. A generator is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def source_if_rejected() -> Column:
    """Return the `source` column for rejected rows, as the reject report needs it, and null otherwise."""
    return when(col("status") != OK, col("source")).alias("source")


def rejected_rows(classified_df: DataFrame) -> DataFrame:
    """Return every row that is not `ok`, with its status and original cells.

    `row_no` is the log's `row_ord` if it has one, otherwise the CSV record number (the header is 1).
    """
    return classified_df.where(col("status") != OK).select(
        col("row_ord").alias("row_no"), "status", "source.*"
    )


def faulty_cells(rejected_df: DataFrame, header: Sequence[str]) -> DataFrame:
    """Return the rejected rows that need correcting, with the raw text of the invalid value or limit.

    `rejected_df` is the reject report of a log with the given `header`.
    Empty numbers and other comparators are expected and are excluded. `cell` is null for a missing field.
    """
    positions = resolve_header_positions(header)
    id_columns = [
        trimmed(f"_{positions[name]}").alias(name)
        for name in ("serial", "test_id", "parameter_name")
    ]
    status = col("status")
    cells = [
        when(status == reason, col(f"_{positions[name]}"))
        for reason, name in _OFFENDING_FIELD.items()
    ]
    return (
        rejected_df.toDF(
            "row_no", "status", *[f"_{position}" for position in range(len(header))]
        )
        .where(status.isin(*_OFFENDING_FIELD, "missing_field"))
        .select(
            "row_no",
            *id_columns,
            status,
            coalesce(*[cell.cast("string") for cell in cells]).alias("cell"),
        )
    )


def row_counts() -> dict[str, Column]:
    """Return aggregate expressions for the total, processed and skipped counts of classified rows."""
    is_ok = col("status") == OK
    return {
        "filtered_rows": F.count("*"),
        "processed_rows": count_if(is_ok),
        "skipped_rows": count_if(~is_ok),
    }


def processing_totals(
    retained_df: DataFrame, precomputed: Mapping[str, int] | None = None
) -> DataFrame:
    """Return one row of totals for the retained, classified rows. The unit count ignores rows without a test id.

    If `precomputed` holds the `row_counts` results, `retained_df` may be the retained runs instead of the rows.
    """
    counts = (
        row_counts()
        if precomputed is None
        else {name: lit(precomputed[name]).cast("bigint") for name in row_counts()}
    )
    return retained_df.agg(
        *[count.alias(name) for name, count in counts.items()],
        count_distinct(when(col("test_id") != "", col("serial"))).alias(
            "unique_serials"
        ),
    )
