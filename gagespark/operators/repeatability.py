"""Compute repeatability using the average-range method.

A unit's range is its maximum minus its minimum reading of a parameter. The mean range across
units, divided by `d2`, estimates the standard deviation of the tester's measurement noise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc_nulls_first,
    lit,
    min_by,
    struct,
)

from gagespark.distributed.ordering import with_row_index
from gagespark.functions.numbers import percent_of_tolerance, value_range
from gagespark.settings import D2

PARAMETER_KEYS = ("parameter_name",)

RESULT_COLUMNS = [
    "parameter_name",
    "count",
    "lower_limit",
    "upper_limit",
    "repeatability",
    "tolerance_pct",
]


def latest_limits() -> Column:
    """Return an aggregate of the latest row's limits, as a struct that sorts by `test_time` and `row_ord`."""
    return F.max(struct("test_time", "row_ord", "lower_limit", "upper_limit")).alias(
        "newest"
    )


def unit_ranges(
    measurements_df: DataFrame, keys: Sequence[str] = PARAMETER_KEYS, *extra: Column
) -> DataFrame:
    """Compute the reading count `n`, `value_range` and any `extra` aggregates per group and unit."""
    grouped = measurements_df.groupBy(*keys, "serial")
    return grouped.agg(
        count("*").alias("n"), value_range("value").alias("value_range"), *extra
    )


def repeatability(
    ranges_df: DataFrame,
    keys: Sequence[str] = PARAMETER_KEYS,
    d2: float | Column = D2,
    *extra: Column
) -> DataFrame:
    """Compute the reading `count`, `n_units`, `mean_range`, `repeatability` and any `extra` aggregates per group.

    Units are weighted equally, and a unit with a single reading contributes a range of 0.
    """
    stats_df = ranges_df.groupBy(*keys).agg(
        F.sum("n").alias("count"),
        count("*").alias("n_units"),
        avg("value_range").alias("mean_range"),
        *extra,
    )
    return stats_df.withColumn("repeatability", col("mean_range") / d2)


def compute_tolerance_usage(
    ranges_df: DataFrame,
    keys: Sequence[str] = PARAMETER_KEYS,
    d2: float | Column = D2,
    *extra: Column
) -> DataFrame:
    """Compute `repeatability` with each group's limits and `tolerance_pct`, the share of tolerance consumed by noise.

    `ranges_df` must include the `latest_limits` aggregate. If limits differ within a group, those of the
    smallest serial's latest row are used. Inverted limits are not swapped.
    """
    first_unit_limits = min_by("newest", "serial").alias("limits")
    return (
        repeatability(ranges_df, keys, d2, first_unit_limits, *extra)
        .select("*", "limits.lower_limit", "limits.upper_limit")
        .withColumn("tolerance_pct", percent_of_tolerance("repeatability"))
        .drop("limits")
    )


def compute_grr_summary(measurements_df: DataFrame, d2: float = D2) -> DataFrame:
    """Compute the Gage R&R summary for a single-tester study, where reproducibility is 0 by design."""
    return compute_tolerance_usage(
        unit_ranges(measurements_df, PARAMETER_KEYS, latest_limits()), d2=d2
    ).select(
        "parameter_name",
        "count",
        "lower_limit",
        "upper_limit",
        "repeatability",
        lit(0.0).alias("reproducibility"),
        col("repeatability").alias("total_grr"),
        "tolerance_pct",
    )


def worst_first_order() -> list[Column]:
    """Return the summary sort order. Parameters with zero tolerance sort first, since any noise exceeds it."""
    return [desc_nulls_first("tolerance_pct"), asc("parameter_name")]


def rank_parameters(summary_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add `rank` within `scope`, starting at 1 for the parameter whose noise consumes the largest share of tolerance."""
    ranked_df = with_row_index(summary_df, scope, worst_first_order(), "rank")
    return ranked_df.withColumn("rank", (col("rank") + 1).cast("int"))
