"""Column expressions that format a CSV record or parse one with strict quote validation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# All quantifiers are possessive, which keeps matching linear and avoids stack overflows on long cells.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_CELL_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|[^",]*+)'
_VALID_RECORD_PATTERN = rf"^{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
_UNCLOSED_QUOTE_PATTERN = rf'^(?:{_CELL_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
_CELL_TEXT_PATTERN = f'"?+((?<="){_QUOTED_TEXT_PATTERN}|[^",]*+)"?+,'


def parse_csv_record(record: Column) -> Column:
    """Parse a record into an array of unquoted cells, or null if its quoting is malformed."""
    escaped_cells = regexp_extract_all(
        concat(record, lit(",")), lit(_CELL_TEXT_PATTERN), 1
    )
    unescaped_cells = transform(
        escaped_cells, lambda cell: replace(cell, lit('""'), lit('"'))
    )
    return when(~record.contains('"'), split(record, ",", -1)).when(
        record.rlike(_VALID_RECORD_PATTERN), unescaped_cells
    )


def format_csv_record(cells: Column) -> Column:
    """Format cells as a CSV record, with nulls as empty cells. Each CRLF gets an extra CR, as the reader strips one."""

    def quote_if_needed(cell: Column) -> Column:
        escaped = replace(
            replace(cell, lit('"'), lit('""')), lit("\r\n"), lit("\r\r\n")
        )
        return when(
            cell.rlike('[",\r\n]'), concat(lit('"'), escaped, lit('"'))
        ).otherwise(cell)

    return array_join(transform(cells, quote_if_needed), ",", "")


def has_unclosed_quote(text: Column) -> Column:
    """Return whether `text` is a valid record prefix that ends inside a quoted cell."""
    return text.rlike(_UNCLOSED_QUOTE_PATTERN)


def has_stray_quote(text: Column) -> Column:
    """Return whether a record or record prefix has a quote in an unquoted cell, or text after a closing quote."""
    return (
        text.contains('"')
        & ~text.rlike(_VALID_RECORD_PATTERN)
        & ~has_unclosed_quote(text)
    )
