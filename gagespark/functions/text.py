"""Column expressions for string fields."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, lit, lower, regexp_replace

# The code points with the Unicode property White_Space.
WHITESPACE_CODE_POINTS = (
    *range(0x0009, 0x000E),
    *(0x0020, 0x0085, 0x00A0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)

# Run result values reported by testers, in lowercase.
PASSING_RESULTS = ("pass", "true")
FAILING_RESULTS = ("fail", "false")

_WHITESPACE_SQL = "".join(
    f"\\u{code_point:04x}" for code_point in WHITESPACE_CODE_POINTS
)


def trimmed(name: str) -> Column:
    """Cast the named column to string and trim whitespace from both ends. Null becomes an empty string."""
    return expr(trim_sql(f"CAST(`{name}` AS STRING)")).alias(name)


def trim_sql(value_sql: str) -> str:
    """Return the SQL that trims the string expression `value_sql` the same way as `trimmed`.

    Most values begin and end with a visible ASCII character. Those skip `btrim`, which decodes the
    whole value and would otherwise cost several times as much as the scan.
    """
    is_trimmed = f"{value_sql} >= '!' AND {value_sql} < '~' AND substr(binary({value_sql}), -1) BETWEEN binary('!') AND binary('~')"
    return f"coalesce(if({is_trimmed}, {value_sql}, btrim({value_sql}, '{_WHITESPACE_SQL}')), '')"


def is_pass(result: Column | str) -> Column:
    """Return whether a trimmed result is a pass."""
    return lower(result).isin(*PASSING_RESULTS)


def is_fail(result: Column | str) -> Column:
    """Return whether a trimmed result is a failure. Results such as `aborted` are neither a pass nor a failure."""
    return lower(result).isin(*FAILING_RESULTS)


def file_stem(text: Column) -> Column:
    """Keep only the runs of ASCII letters and digits in `text`, joined by underscores."""
    return btrim(regexp_replace(text, "[^A-Za-z0-9]+", "_"), lit("_"))
