"""Breakdowns of a test log's GRR study by tester, limit version, run count and unit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gagespark.analyses.designs import with_d2_repeatability
from gagespark.distributed.joins import join_lookup, with_group_aggregates
from gagespark.distributed.ordering import get_top_n_per_group
from gagespark.distributed.staging import staged
from gagespark.functions.numbers import (
    has_tolerance,
    normalize_limits,
    percent_of_tolerance,
    is_within_limits,
)
from gagespark.operators.repeatability import (
    latest_limits,
    repeatability,
    compute_tolerance_usage,
    unit_ranges,
)
from gagespark.operators.selection import deduplicate_runs, latest_runs, retained_rows
from gagespark.operators.validation import (
    get_valid_measurements,
    filter_without_pushdown,
)
from gagespark.settings import D2, MAX_RUNS

# Width of the guard band inside each limit, in standard deviations of measurement noise.
GUARD_BAND_SIGMAS = 3


def compute_grr_by_tester(
    passing_rows: DataFrame, max_runs: int = MAX_RUNS, d2: float = D2
) -> DataFrame:
    """Run a separate study per tester. `vs_median` is its repeatability relative to the median across testers."""
    keys = ["tester_name", "parameter_name"]
    # A pushed-down filter would repeat the trim and make the scan's generated code too large for the JVM to compile.
    retained = retained_rows(
        filter_without_pushdown(passing_rows, col("tester_name") != ""),
        max_runs,
        ["tester_name"],
    )
    results = compute_tolerance_usage(
        unit_ranges(get_valid_measurements(retained), keys, latest_limits()), keys, d2
    )
    repeatability_col = col("repeatability")
    median = F.median(when(repeatability_col > 0, repeatability_col)).over(
        Window.partitionBy("parameter_name")
    )
    return results.select(
        *keys,
        "count",
        "n_units",
        "lower_limit",
        "upper_limit",
        "repeatability",
        "tolerance_pct",
        try_divide(repeatability_col, median).alias("vs_median"),
    )


def compute_grr_by_limit_version(measurements: DataFrame, d2: float = D2) -> DataFrame:
    """Compute a separate result per description and pair of limits, to help resolve a failed limit check."""
    keys = ["parameter_name", "description", "lower_limit", "upper_limit"]
    versions = repeatability(unit_ranges(measurements, keys), keys, d2).select(
        *keys,
        "count",
        "n_units",
        "repeatability",
        percent_of_tolerance("repeatability").alias("tolerance_pct"),
    )
    return with_group_aggregates(
        versions, ["parameter_name"], count("*").alias("n_versions")
    )


def compute_grr_by_run_count(
    passing_rows: DataFrame,
    d2_lookup: DataFrame,
    run_counts: Sequence[int] = range(2, 7),
) -> DataFrame:
    """Compute each parameter's repeatability for several retained-run counts, using the matching `d2` for each.

    Runs are ranked once, and all run counts are aggregated in a single shuffle.
    """
    ranked_runs = latest_runs(deduplicate_runs(passing_rows), max(run_counts)).drop(
        "run_time"
    )
    measurements = get_valid_measurements(
        passing_rows.join(ranked_runs, ["serial", "test_id"])
    )

    def build_range_struct(max_runs: int):
        value = when(col("run_rank") <= max_runs, col("value"))
        value_range = F.max(value) - F.min(value)
        return struct(
            lit(max_runs).alias("max_runs"),
            count(value).alias("n"),
            value_range.alias("value_range"),
        )

    unit_stats = measurements.groupBy("parameter_name", "serial").agg(
        array(*map(build_range_struct, run_counts)).alias("by_run_count")
    )
    ranges = unit_stats.select("parameter_name", inline("by_run_count")).where(
        col("n") > 0
    )
    results = repeatability(ranges, ["max_runs", "parameter_name"]).drop(
        "repeatability"
    )
    return with_d2_repeatability(results, d2_lookup, trials="max_runs")


def find_worst_units(measurements: DataFrame, n: int = 5, d2: float = D2) -> DataFrame:
    """Return the `n` units with the largest range per parameter, each with its leave-one-out repeatability.

    The other units' ranges are summed directly instead of subtracting from the total, where a single
    overload reading would cause catastrophic cancellation.
    """
    unit_keys = ["parameter_name", "serial"]
    ranges = staged(unit_ranges(measurements).select(*unit_keys, "value_range"))
    positive_ranges = ranges.where(col("value_range") > 0)
    worst_units = staged(
        get_top_n_per_group(
            positive_ranges,
            ["parameter_name"],
            [desc("value_range"), "serial"],
            n,
            "unit_rank",
        )
    )
    remaining_totals = (
        join_lookup(ranges, worst_units, unit_keys, "left_anti")
        .groupBy("parameter_name")
        .agg(F.sum("value_range").alias("rest_sum"), count("*").alias("rest_units"))
    )
    rank_window = Window.partitionBy("parameter_name").orderBy("unit_rank")
    frames = [rank_window.rowsBetween(-n, -1), rank_window.rowsBetween(1, n)]
    others_sum = sum(
        (zeroifnull(F.sum("value_range").over(frame)) for frame in frames),
        zeroifnull("rest_sum"),
    )
    others_count = sum(
        (count("*").over(frame) for frame in frames), zeroifnull("rest_units")
    )
    return worst_units.join(remaining_totals, "parameter_name", "left").select(
        "parameter_name",
        "unit_rank",
        "serial",
        "value_range",
        (col("value_range") / (col("value_range") + others_sum)).alias("range_share"),
        (try_divide(others_sum, others_count) / d2).alias("repeatability_without"),
    )


def compute_guard_band_risk(
    measurements: DataFrame, d2: float = D2, sigmas: float = GUARD_BAND_SIGMAS
) -> DataFrame:
    """Tighten the limits by a guard band based on repeatability, and count the passing readings inside that band."""
    keys = ["parameter_name", "lower_limit", "upper_limit"]
    normalized = filter_without_pushdown(measurements, has_tolerance()).withColumns(
        normalize_limits()
    )
    readings = staged(normalized.select(*keys, "serial", "value"))
    guard_band = sigmas * col("repeatability")
    guarded_limits = repeatability(unit_ranges(readings, keys), keys, d2).select(
        *keys,
        "count",
        "repeatability",
        (col("lower_limit") + guard_band).alias("guarded_lower"),
        (col("upper_limit") - guard_band).alias("guarded_upper"),
    )
    value = col("value")
    is_at_risk = is_within_limits() & (
        (value < col("guarded_lower")) | (value > col("guarded_upper"))
    )
    return (
        join_lookup(readings, guarded_limits, keys)
        .groupBy(*guarded_limits.columns)
        .agg(
            count_if(is_at_risk).alias("n_at_risk"),
            count_distinct(when(is_at_risk, col("serial"))).alias("units_at_risk"),
            count_if(~is_within_limits()).alias("n_outside"),
        )
    )
