"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

import math
import re
from collections.abc import Iterable, Sequence
from functools import partial

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame

from gagespark.plans.definitions import load_sql_definition
from gagespark.sources.tables import SCHEMAS

# Matches a number in the summary file. Beyond double precision, formatters print different digits.
_FIVE_DECIMALS_PATTERN = re.compile(r"-?\d+\.\d{5}")


def get_expected_table(name: str, data_dir: str) -> pa.Table:
    """Run the SQL definition `name` in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(load_sql_definition(name)).to_arrow_table()


def get_expected_pandas(name: str, data_dir: str) -> pd.DataFrame:
    """Return the result of `get_expected_table` as a pandas DataFrame."""
    return get_expected_table(name, data_dir).to_pandas()


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of `explain` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows, and an accumulator of the total number of rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def assert_matches_definition(
    result: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    """Assert that the result has the same columns, types and rows as its SQL definition."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = get_expected_table(name, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    if "tolerance_pct" in actual.schema.names:
        for rank_col in {"rank", "record_no"}.intersection(actual.schema.names):
            _assert_same_ranking(actual, expected, rank_col)
            actual = actual.drop_columns(rank_col)
            expected = expected.drop_columns(rank_col)
    assert_same_rows(_iter_rows(actual), _iter_rows(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        is_close = partial(_is_close, noise=_zero_tolerance(wanted))
        assert got == wanted or (
            len(got) == len(wanted) and all(map(is_close, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _assert_same_ranking(actual: pa.Table, expected: pa.Table, rank_col: str) -> None:
    """Assert that each rank has the same percentage. Parameters tied within rounding error may be in either order."""
    columns = [
        name
        for name in ("file_id", rank_col, "tolerance_pct")
        if name in actual.schema.names
    ]
    assert_same_rows(
        _iter_rows(actual.select(columns)), _iter_rows(expected.select(columns))
    )


def _iter_rows(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _zero_tolerance(row: tuple) -> float:
    """Return the absolute tolerance around 0, scaled by the row's largest double so that tiny values compare tightly."""
    max_abs = max(
        (
            abs(value)
            for value in row
            if isinstance(value, float) and math.isfinite(value)
        ),
        default=0.0,
    )
    return max(1e-11 * min(max_abs, 1.0), 1e-27)


def _is_close(got: object, wanted: object, noise: float) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-7, abs_tol=noise) or (
            math.isnan(got) and math.isnan(wanted)
        )
    if all(
        isinstance(value, str) and _FIVE_DECIMALS_PATTERN.fullmatch(value)
        for value in (got, wanted)
    ):
        return math.isclose(float(got), float(wanted), rel_tol=1e-14)
    return got == wanted
