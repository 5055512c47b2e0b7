"""Correct readings for tester drift, using point-in-time offsets from the testers' automatic self-checks."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    isnotnull,
    least,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from gagespark.distributed.joins import join_lookup
from gagespark.distributed.ordering import (
    forward_fill,
    with_bounded_window_columns,
    with_row_index,
)
from gagespark.distributed.staging import run_concurrently, staged
from gagespark.functions.numbers import is_finite
from gagespark.functions.text import trimmed
from gagespark.operators.database import clean_runs, filter_measured_outcomes

# Number of self-checks in the rolling median, which keeps offsets robust to a few outliers.
ROLLING_MEDIAN_CHECKS = 9

_SERIES_KEYS = ["tester_name", "parameter_name"]


def compute_tester_offsets(
    monitor_readings: DataFrame, recent_checks: int = ROLLING_MEDIAN_CHECKS
) -> DataFrame:
    """Return each valid self-check with its `tester_offset`: the rolling median minus the median of its series.

    A self-check is valid if it has a tester, a parameter, a timestamp and a finite value. Timestamp ties are broken
    by `reading_id`, and duplicates are kept. Both medians are exact, and a series may span many partitions.
    """
    value = col("param_value_float").alias("value")
    checks = monitor_readings.select(
        "reading_id", *map(trimmed, _SERIES_KEYS), "measured_at", value
    )
    has_series_keys = (col("tester_name") != "") & (col("parameter_name") != "")
    checks = staged(
        checks.where(has_series_keys & isnotnull("measured_at") & is_finite("value"))
    )

    def collect_recent_values(window: WindowSpec) -> dict[str, Column]:
        return {
            "recent": sort_array(
                collect_list("value").over(window.rowsBetween(1 - recent_checks, 0))
            )
        }

    windowed, middle_values = run_concurrently(
        checks.sparkSession,
        lambda: with_bounded_window_columns(
            checks,
            _SERIES_KEYS,
            ["measured_at", "reading_id"],
            collect_recent_values,
            before=recent_checks - 1,
        ),
        lambda: _get_middle_values(checks),
    )
    offset = (
        _median_of_sorted(col("recent")) - _median_of_sorted(col("middle"))
    ).alias("tester_offset")
    joined = join_lookup(windowed, middle_values, _SERIES_KEYS, split_by="reading_id")
    return joined.select("reading_id", *_SERIES_KEYS, "measured_at", offset)


def apply_tester_offsets(
    test_runs: DataFrame, test_outcomes: DataFrame, offsets: DataFrame
) -> DataFrame:
    """Return each two-sided reading of a known run, `corrected` by the latest offset at or before the run's start.

    The as-of join has no maximum age. Without a match, e.g. if the run has no tester or start, the value is unchanged.
    `verdict_change` is `now_out` if only the original value is within limits, `now_in` if only the corrected
    value is, and `same` otherwise. Duplicate outcomes are kept; runs are deduplicated.
    """
    runs = clean_runs(
        test_runs, "serial", "tester_name", "test_start_time"
    ).withColumnRenamed("test_start_time", "at")
    readings = (
        filter_measured_outcomes(test_outcomes)
        .drop("description")
        .join(runs, "test_id")
    )
    check_struct = struct("reading_id", "tester_offset").alias("check")
    checks = offsets.select(
        *_SERIES_KEYS, col("measured_at").alias("at"), "reading_id", check_struct
    )
    # Self-checks have a null `outcome_id`, so they sort before readings with the same timestamp.
    events = staged(readings.unionByName(checks, allowMissingColumns=True))
    matched = forward_fill(
        events, _SERIES_KEYS, ["at", "outcome_id", "reading_id"], "check"
    )

    value = col("value")
    limits = ("lower_limit", "upper_limit")
    corrected = coalesce(value - col("check.tester_offset"), value)
    was_in_limits, is_in_limits = (
        column.between(least(*limits), greatest(*limits))
        for column in (value, corrected)
    )
    return matched.where(isnotnull("outcome_id")).select(
        *("outcome_id", "test_id", "serial", *_SERIES_KEYS, "value", "check.*"),
        corrected.alias("corrected"),
        when(was_in_limits == is_in_limits, "same")
        .when(is_in_limits, "now_in")
        .otherwise("now_out")
        .alias("verdict_change"),
    )


def _get_middle_values(checks: DataFrame) -> DataFrame:
    """Return the one or two values that determine each series' median, as the sorted array `middle`."""
    ranked = with_row_index(
        checks.drop("measured_at"), _SERIES_KEYS, ["value", "reading_id"], "position"
    )
    with_counts = join_lookup(
        ranked,
        checks.groupBy(*_SERIES_KEYS).count(),
        _SERIES_KEYS,
        split_by="reading_id",
    )
    middle_rows = with_counts.where(F.abs(2 * col("position") + 1 - col("count")) <= 1)
    return middle_rows.groupBy(*_SERIES_KEYS).agg(
        sort_array(collect_list("value")).alias("middle")
    )


def _median_of_sorted(sorted_values: Column) -> Column:
    lower, upper = (
        get(sorted_values, shiftright(size(sorted_values) - offset, 1))
        for offset in (1, 0)
    )
    return when(lower == upper, lower).otherwise(lower / 2 + upper / 2)
