"""Map a log's headers to the eleven fields that a study requires."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from gagespark.errors import MissingColumnsError
from gagespark.functions.text import trimmed


class Field(NamedTuple):
    """A required field: its user-facing name, its string column, and its accepted headers in priority order."""

    logical_name: str
    column: str
    headers: tuple[str, ...]


# Header aliases that test stations and database exports use for each field.
FIELDS = (
    Field("serial", "serial", ("serial_num", "serial_number", "serial")),
    Field("test_id", "test_id", ("test_id", "pon.test_id")),
    Field("test_time", "test_time", ("test_start_time", "start_time")),
    Field("result", "result", ("result", "pon.result")),
    Field("tester_name", "tester_name", ("tester_name",)),
    Field("parameter_name", "parameter_name", ("parameter_name", "param_name")),
    Field("description", "description", ("description", "desc")),
    Field("comparator", "comparator", ("comparator", "comp")),
    Field("value", "value_raw", ("param_value_float", "value")),
    Field("lower_limit", "lower_raw", ("lower_limit", "lower")),
    Field("upper_limit", "upper_raw", ("upper_limit", "upper")),
)

FIELD_COLUMNS = [field.column for field in FIELDS]

# Charts require only a subset of the study fields.
CHART_FIELDS = (
    "serial",
    "parameter_name",
    "description",
    "value",
    "lower_limit",
    "upper_limit",
)

# Row number column that the reader appends as the last column of a log.
FILE_POSITION = "_file_position"


def resolve_header_positions(
    header: Sequence[str], required: Collection[str] | None = None
) -> dict[str, int | None]:
    """Map each field to the index of its highest-priority header, using the leftmost of any duplicates.

    Raises `MissingColumnsError` if any of the `required` fields (all by default) has no matching header.
    """
    positions = {
        field: next(
            (header.index(name) for name in field.headers if name in header), None
        )
        for field in FIELDS
    }
    unmatched = [
        field.logical_name for field, position in positions.items() if position is None
    ]
    missing = [name for name in unmatched if required is None or name in required]
    if missing:
        raise MissingColumnsError(
            missing, [name for name in header if name != FILE_POSITION]
        )
    return {field.column: position for field, position in positions.items()}


def column_number(header_col: str, field: Field) -> Column:
    """Return the field's 1-based position in a header array column, or null, matching like `resolve_header_positions`."""
    candidates = ", ".join(
        f"nullif(array_position({header_col}, '{name}'), 0)" for name in field.headers
    )
    return expr(f"CAST(coalesce({candidates}) AS INT)")


def normalize_log(
    raw_df: DataFrame, required: Collection[str] | None = None
) -> DataFrame:
    """Normalize a log to `row_ord`, the eleven trimmed fields, and `source`, a struct of the raw values.

    `raw_df` may have any accepted headers, extra columns and duplicate column names. Unless it comes from
    `read_log`, it must have a unique `row_ord` that defines the row order. `loaded_at` is kept if present.
    """
    header = raw_df.columns
    positions = resolve_header_positions(header, required)
    has_file_position = header[-1] == FILE_POSITION
    if not has_file_position and "row_ord" not in header:
        raise MissingColumnsError(["row_ord"], header)

    positional_cols = [f"_{position}" for position in range(len(header))]
    col_by_header = {name: positional_cols[header.index(name)] for name in header}
    order_col, source_header = (
        (positional_cols[-1], header[:-1])
        if has_file_position
        else (col_by_header["row_ord"], header)
    )
    # Replacing nulls in a separate projection halves the code that Spark generates for trimming.
    field_exprs = [
        (
            f"'' AS {column}"
            if position is None
            else f"coalesce(CAST({positional_cols[position]} AS STRING), '') AS {column}"
        )
        for column, position in positions.items()
    ]
    loaded_at_exprs = (
        [f"{col_by_header['loaded_at']} AS loaded_at"] if "loaded_at" in header else []
    )
    source = struct(
        *[
            expr(col_name).alias(name)
            for col_name, name in zip(positional_cols, source_header)
        ]
    )
    return (
        raw_df.toDF(*positional_cols)
        .withColumn("source", source)
        .selectExpr(
            f"CAST({order_col} AS BIGINT) AS row_ord",
            *field_exprs,
            *loaded_at_exprs,
            "source",
        )
        .withColumns({column: trimmed(column) for column in FIELD_COLUMNS})
    )
