"""Numeric column expressions for readings and specification limits."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    signum,
    try_divide,
    when,
)


def is_finite(number: Column | str) -> Column:
    """Return whether `number` is neither NaN nor infinite, or null if it is null."""
    return F.abs(number) < math.inf


def finite_decimal(name: str) -> Column:
    """Parse the trimmed string column `name` as a double, or null if it is not a finite decimal number.

    Accepts ASCII digits with an optional sign, decimal point and exponent. A plain cast would also accept `7d`,
    `0x1p2` or leading and trailing control characters. These checks cost a third as much as a regular expression.
    """
    col_sql = f"`{name}`"
    has_valid_start = f"{col_sql} >= '+' AND {col_sql} < ':'"
    has_valid_end = f"substr(binary({col_sql}), -1) BETWEEN binary('.') AND binary('9')"
    is_decimal = f"{has_valid_start} AND {has_valid_end} AND NOT (contains({col_sql}, 'x') OR contains({col_sql}, 'X'))"
    parsed_sql = f"if({is_decimal}, try_cast({col_sql} AS DOUBLE), NULL)"
    return expr(f"nullif(nullif({parsed_sql}, double('inf')), double('-inf'))")


def positive_or_null(number: Column | str) -> Column:
    """Return `number` if it is positive and finite, otherwise null."""
    number = col(number) if isinstance(number, str) else number
    return when((number > 0) & is_finite(number), number)


def value_range(name: str) -> Column:
    """Aggregate function: return the maximum minus the minimum."""
    return F.max(name) - F.min(name)


def zero_if_constant(name: str, dispersion: Column) -> Column:
    """Aggregate function: return `dispersion`, or exactly 0 for a constant column, where merging partial means leaves rounding error."""
    return dispersion * signum(value_range(name))


def array_sum(numbers: Column) -> Column:
    """Return the sum of an array of doubles."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def fraction_where(condition: Column | str) -> Column:
    """Aggregate function: return the fraction of rows that satisfy `condition`."""
    return try_divide(count_if(condition), count("*"))


def percent_of_tolerance(amount: Column | str) -> Column:
    """Return `amount` as a percentage of the distance between the row's limits, or null if they are equal."""
    amount = col(amount) if isinstance(amount, str) else amount
    return try_divide(100 * amount, F.abs(col("upper_limit") - col("lower_limit")))


def normalize_limits() -> dict[str, Column]:
    """Return replacement limit columns that swap the row's limits if they are inverted."""
    return {
        "lower_limit": least("lower_limit", "upper_limit"),
        "upper_limit": greatest("lower_limit", "upper_limit"),
    }


def is_within_limits() -> Column:
    """Return whether the row's value is between its limits (inclusive), even if they are inverted."""
    return col("value").between(*normalize_limits().values())


def is_near_limits() -> Column:
    """Return whether the row's value is at most one tolerance beyond its limits. Open-contact readings fall farther out."""
    lower, upper = normalize_limits().values()
    return col("value").between(lower - (upper - lower), upper + (upper - lower))


def has_tolerance() -> Column:
    """Return whether the row's limits differ."""
    return col("lower_limit") != col("upper_limit")
