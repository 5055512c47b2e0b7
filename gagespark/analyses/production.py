"""Production unit metrics: yield, retest recovery and process capability."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    lead,
    least,
    max_by,
    stddev_samp,
    struct,
    try_divide,
)

from gagespark.distributed.clipping import clip_until_converged
from gagespark.distributed.ordering import with_bounded_window_columns
from gagespark.functions.numbers import (
    has_tolerance,
    is_finite,
    normalize_limits,
    fraction_where,
    zero_if_constant,
    is_within_limits,
)
from gagespark.functions.text import is_fail, is_pass
from gagespark.operators.database import (
    READING_ORDER,
    clean_outcomes,
    clean_runs,
    has_start,
    is_production_unit,
    filter_measured_outcomes,
)

RUN_ORDER = ["test_start_time", "test_id"]

# Distance from the mean, in standard deviations, used both to clip outliers and to place proposed limits.
CLIP_SIGMAS = 4


def compute_first_pass_yield(test_runs: DataFrame) -> DataFrame:
    """Compute first-pass and final yield by the product and tester of each unit's first run, with subtotals."""
    columns = ["serial", "result", "product_code", "tester_name", "test_start_time"]
    runs = clean_runs(test_runs, *columns, where=is_production_unit())
    passed = is_pass("result").alias("passed")
    units = runs.groupBy("serial").agg(
        count("*").alias("runs"),
        F.min(struct(*RUN_ORDER, "product_code", "tester_name", passed)).alias("first"),
        F.max(struct(*RUN_ORDER, passed)).alias("last"),
    )
    return (
        units.select("*", "first.product_code", "first.tester_name")
        .rollup("product_code", "tester_name")
        .agg(
            count("*").alias("n_units"),
            F.sum("runs").alias("n_runs"),
            fraction_where("first.passed").alias("first_pass_yield"),
            fraction_where("last.passed").alias("final_yield"),
        )
    )


def get_failed_runs(test_runs: DataFrame) -> DataFrame:
    """Return the failed runs of production units, with the results of each unit's preceding and following runs.

    `next_passed` and `next_start` are null if the unit was not retested.
    """

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "next_passed": lead(is_pass("result")).over(window),
            "next_start": lead("test_start_time").over(window),
            "previous_passed": lag(is_pass("result"), 1, False).over(window),
            "previous_failed": lag(is_fail("result"), 1, False).over(window),
            "failed_before_that": lag(is_fail("result"), 2, False).over(window),
        }

    runs = clean_runs(
        test_runs,
        "serial",
        "result",
        "test_start_time",
        where=is_production_unit() & has_start(),
    )
    return with_bounded_window_columns(
        runs, ["serial"], RUN_ORDER, build_lag_lead_columns, before=2, after=1
    ).where(is_fail("result"))


def compute_retest_recovery(
    test_runs: DataFrame, test_outcomes: DataFrame
) -> DataFrame:
    """Count the failed runs in which each parameter was out of limits, and how many passed the unit's next run."""
    failed_parameters = (
        filter_measured_outcomes(test_outcomes)
        .where(~is_within_limits())
        .select("test_id", "parameter_name")
        .distinct()
    )
    return (
        get_failed_runs(test_runs)
        .join(failed_parameters, "test_id")
        .groupBy("parameter_name")
        .agg(
            count("*").alias("n_failed"),
            count("next_passed").alias("n_retested"),
            count_if("next_passed").alias("n_recovered"),
        )
        .withColumn("recovery_rate", try_divide("n_recovered", "n_retested"))
    )


def process_capability(readings: DataFrame) -> DataFrame:
    """Compute the capability indices `pp` and `ppk` per parameter and limits, from each unit's latest reading."""
    keys = ["parameter_name", "lower_limit", "upper_limit"]
    stats = (
        readings.where(is_production_unit() & has_tolerance())
        .withColumns(normalize_limits())
        .groupBy(*keys, "serial")
        .agg(max_by("value", struct(*READING_ORDER)).alias("value"))
        .groupBy(*keys)
        .agg(
            count("*").alias("n_units"),
            avg("value").alias("mean_value"),
            zero_if_constant("value", stddev_samp("value")).alias("std_dev"),
        )
    )
    lower, upper, mean, std_dev = map(
        col, ["lower_limit", "upper_limit", "mean_value", "std_dev"]
    )
    pp = try_divide(upper - lower, 6 * std_dev)
    ppk = try_divide(least(upper - mean, mean - lower), 3 * std_dev)
    return stats.withColumns({"pp": pp, "ppk": least(pp, ppk)})


def compute_sigma_clipped_limits(
    test_outcomes: DataFrame, sigmas: float = CLIP_SIGMAS
) -> DataFrame:
    """Propose limits for every numeric parameter after removing outliers by iterative sigma clipping."""
    values = clean_outcomes(test_outcomes).where(is_finite("value"))
    clipped_stats = clip_until_converged(
        values,
        "parameter_name",
        "value",
        lambda mean, std_dev: (mean - sigmas * std_dev, mean + sigmas * std_dev),
    )
    mean = col("mean_value")
    half_width = sigmas * col("std_dev")
    return clipped_stats.withColumnRenamed("mean", "mean_value").withColumns(
        {"proposed_lower": mean - half_width, "proposed_upper": mean + half_width}
    )
