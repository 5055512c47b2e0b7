"""Timestamp arithmetic in plant-local time.

Log timestamps have no time zone. Casting them to zoned timestamps would make results depend on the
session time zone and its daylight saving gaps, so everything here stays in TIMESTAMP_NTZ.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, pmod, trunc

# A run counts as late if it is loaded more than this long after its start.
LATE_LOAD_THRESHOLD = timedelta(hours=24)

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_to_micros(col_name: str) -> Column:
    """Convert a timestamp column to microseconds since 1970-01-01 in plant-local time."""
    seconds_sql = f"CAST(`{col_name}` - {_EPOCH_SQL} AS DECIMAL(18, 6))"
    return expr(f"CAST({seconds_sql} * 1000000 AS BIGINT)")


def micros_to_timestamp(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of `timestamp_to_micros`."""
    return expr(_EPOCH_SQL) + micros * expr("INTERVAL '0.000001' SECOND")


def floor_timestamp(col_name: str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of `interval`, counted from midnight."""
    micros = timestamp_to_micros(col_name)
    return micros_to_timestamp(micros - pmod(micros, lit(duration_to_micros(interval))))


def truncate_to_month(col_name: str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(col(col_name).cast("date"), "month")


def is_loaded_late(start_col: str = "test_start_time") -> Column:
    """Return whether a run was loaded late, or null if it has no start time."""
    return timestamp_to_micros("loaded_at") - timestamp_to_micros(
        start_col
    ) > duration_to_micros(LATE_LOAD_THRESHOLD)
