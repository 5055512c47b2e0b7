"""Data quality audits for issues that bias a study without making it fail."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lag,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from gagespark.distributed.joins import broadcast_if_small, join_lookup
from gagespark.distributed.ordering import (
    with_bounded_window_columns,
    with_streak_number,
)
from gagespark.distributed.sizing import repartition_if_needed, estimate_num_partitions
from gagespark.distributed.staging import staged, stage_with_aggregates
from gagespark.functions.clock import is_loaded_late
from gagespark.functions.numbers import (
    has_tolerance,
    normalize_limits,
    percent_of_tolerance,
    is_within_limits,
)
from gagespark.functions.text import trimmed
from gagespark.operators.database import (
    READING_ORDER,
    clean_outcomes,
    clean_runs,
    has_start,
    has_tester,
    is_passing_run,
)
from gagespark.operators.validation import parse_numbers
from gagespark.settings import TWO_SIDED_COMPARATOR

INTEGRITY_CHECKS = (
    "copied_run_rows",
    "runs_without_outcomes",
    "runs_without_serial",
    "runs_without_tester",
    "runs_without_start",
    "runs_loaded_late",
    "outcomes_without_run",
    "repeated_outcomes",
)

# A parameter is expected in every run of a product if at least this percentage of its runs have it.
EXPECTED_COVERAGE_PCT = 90

# Minimum number of consecutive runs with an identical value for an instrument to be flagged as stuck.
MIN_STUCK_RUNS = 5


def find_ignored_parameters(passing_rows: DataFrame) -> DataFrame:
    """Find parameters that a study silently ignores on some tester because their comparator is not two-sided.

    `hidden` means that all of the tester's rows are filtered out; `n_two_sided` and `gele_elsewhere`
    suggest that the comparator is misconfigured.
    """
    keys = ["parameter_name", "tester_name"]
    is_ignored = col("comparator") != TWO_SIDED_COMPARATOR
    masked_columns = {
        name: when(is_ignored, col(name))
        for name in ("value_raw", "lower_raw", "upper_raw")
    }
    comparator_counts = (
        parse_numbers(
            passing_rows.where(col("parameter_name") != "").withColumns(masked_columns)
        )
        .groupBy(*keys, "comparator")
        .agg(
            count("*").alias("n"),
            count_if(isnotnull("value") & has_tolerance()).alias("two_sided"),
        )
    )
    tester_stats = comparator_counts.groupBy(*keys).agg(
        F.sum("n").alias("n_rows"),
        F.sum(when(is_ignored, col("n")).otherwise(0)).alias("n_ignored"),
        F.sum("two_sided").alias("n_two_sided"),
        F.min(when(is_ignored, struct(-col("n"), "comparator")))["comparator"].alias(
            "top_comparator"
        ),
        bool_and(is_ignored).alias("hidden"),
    )
    is_visible = ~col("hidden")
    is_visible_elsewhere = count_if(is_visible).over(
        Window.partitionBy("parameter_name")
    ) > is_visible.cast("int")
    return tester_stats.withColumn("gele_elsewhere", is_visible_elsewhere).where(
        col("n_ignored") > 0
    )


def build_limit_change_history(readings: DataFrame) -> DataFrame:
    """Return the validity periods of the limits used per tester, parameter and description."""
    keys = ["tester_name", "parameter_name", "description"]
    limits = ["lower_limit", "upper_limit"]
    valid_readings = readings.where(
        has_tester() & has_start() & (col("description") != "")
    )
    valid_readings = valid_readings.select(*keys, *limits, *READING_ORDER)
    periods = staged(
        with_streak_number(valid_readings, keys, READING_ORDER, limits, "period_no")
        .groupBy(*keys, "period_no", *limits)
        .agg(
            F.min("test_start_time").alias("valid_from"), count("*").alias("n_readings")
        )
    )
    period_ends = periods.select(
        *keys,
        (col("period_no") - 1).alias("period_no"),
        col("valid_from").alias("valid_to")
    )
    return periods.join(period_ends, [*keys, "period_no"], "left").select(
        *keys,
        col("period_no").cast("int"),
        *limits,
        "valid_from",
        "valid_to",
        "n_readings"
    )


def find_stuck_reading_streaks(
    readings: DataFrame, min_runs: int = MIN_STUCK_RUNS
) -> DataFrame:
    """Find streaks in which a tester returned the same value for at least `min_runs` consecutive runs."""
    keys = ["tester_name", "parameter_name"]
    valid_readings = readings.where(has_tester() & has_start() & has_tolerance())
    valid_readings = valid_readings.select(
        *keys, *READING_ORDER, "value", "test_id", "serial"
    )
    runs = (
        with_streak_number(
            valid_readings, keys, READING_ORDER, ["value"], "streak", min_rows=min_runs
        )
        .groupBy(*keys, "streak", "value", "test_id", "serial", "test_start_time")
        .agg(F.min("outcome_id").alias("outcome_id"))
    )
    streaks = runs.groupBy(*keys, "streak", "value").agg(
        min_by("outcome_id", struct(*READING_ORDER)).alias("first_outcome_id"),
        F.min("test_start_time").alias("first_time"),
        F.max("test_start_time").alias("last_time"),
        count("*").alias("n_runs"),
        count_distinct("serial").alias("n_units"),
    )
    return streaks.where(col("n_runs") >= min_runs).select(
        "first_outcome_id",
        *keys,
        "value",
        "first_time",
        "last_time",
        "n_runs",
        "n_units"
    )


def compute_gauge_resolution(readings: DataFrame) -> DataFrame:
    """Compute each parameter's resolution (the smallest `step` between distinct values) and most frequent value."""
    keys = ["parameter_name", "lower_limit", "upper_limit"]
    value_counts = (
        readings.where(has_tolerance())
        .groupBy(*keys, "value")
        .agg(count("*").alias("n"))
    )
    gaps = with_bounded_window_columns(
        value_counts,
        keys,
        ["value"],
        lambda window: {"gap": col("value") - lag("value").over(window)},
        before=1,
    )
    return gaps.groupBy(*keys).agg(
        F.sum("n").alias("n_readings"),
        count("*").alias("n_distinct"),
        F.min("gap").alias("step"),
        percent_of_tolerance(F.min("gap")).alias("step_pct"),
        F.min(struct(-col("n"), "value"))["value"].alias("top_value"),
        (F.max("n") / F.sum("n")).alias("top_share"),
    )


def find_out_of_limit_passes(readings: DataFrame) -> DataFrame:
    """Find readings that are outside their limits even though the run passed."""
    value = col("value")
    lower = col("lower_limit")
    upper = col("upper_limit")
    return (
        readings.where(~is_within_limits())
        .withColumns(normalize_limits())
        .select(
            "outcome_id",
            "test_id",
            "serial",
            "tester_name",
            "parameter_name",
            "value",
            when(value < lower, "below").otherwise("above").alias("side"),
            percent_of_tolerance(greatest(lower - value, value - upper)).alias(
                "excess_pct"
            ),
        )
    )


def find_incomplete_runs(
    test_runs: DataFrame,
    test_outcomes: DataFrame,
    coverage_pct: int = EXPECTED_COVERAGE_PCT,
) -> DataFrame:
    """Find passing runs that are missing a parameter present in nearly all runs of their product.

    Joining each run to its expected parameters yields barely more rows than there are outcomes,
    because expected parameters are by definition almost always present.
    """
    is_eligible = is_passing_run() & (col("product_code") != "")
    runs = staged(clean_runs(test_runs, "serial", "product_code", where=is_eligible))
    measured = staged(
        clean_outcomes(test_outcomes).select("test_id", "parameter_name").distinct()
    )
    product_run_counts = runs.groupBy("product_code").agg(count("*").alias("n_runs"))
    expected = (
        measured.join(runs, "test_id")
        .groupBy("product_code", "parameter_name")
        .agg(count("*").alias("n_having"))
        .join(product_run_counts, "product_code")
        .where(100 * col("n_having") >= coverage_pct * col("n_runs"))
        .select(
            "product_code",
            "parameter_name",
            (col("n_having") / col("n_runs")).alias("coverage"),
        )
    )
    missing = join_lookup(runs, expected, ["product_code"]).join(
        measured, ["test_id", "parameter_name"], "left_anti"
    )
    return missing.select(
        "test_id", "parameter_name", "serial", "product_code", "coverage"
    )


def find_integrity_violations(
    test_runs: DataFrame, test_outcomes: DataFrame
) -> DataFrame:
    """Return one row per check and violating `test_id` or `outcome_id`, with the violation count in `n_rows`.

    Nearly all outcomes are unique, so duplicates are detected by sorting within partitions of bounded size.
    """
    run_checks = test_runs.groupBy(
        "test_id",
        (trimmed("serial_num") == "").cast("int").alias("runs_without_serial"),
        (trimmed("tester_name") == "").cast("int").alias("runs_without_tester"),
        (~has_start()).cast("int").alias("runs_without_start"),
        is_loaded_late().cast("int").alias("runs_loaded_late"),
    ).agg((count("*") - 1).alias("copied_run_rows"))
    run_violations = run_checks.unpivot("test_id", None, "check_name", "n_rows").where(
        col("n_rows") > 0
    )

    outcome_counts, totals = stage_with_aggregates(
        test_outcomes.groupBy("test_id").count(), rows=F.sum("count")
    )
    num_partitions = estimate_num_partitions(
        outcome_counts.sparkSession, totals["rows"] or 0
    )
    content_columns = [
        name
        for name in test_outcomes.columns
        if name not in ("outcome_id", "loaded_at")
    ]
    first_id = F.min("outcome_id").over(Window.partitionBy("_digest", *content_columns))
    hashed = test_outcomes.withColumn("_digest", F.hash(*content_columns))
    with_first_id = repartition_if_needed(hashed, num_partitions, "_digest").select(
        "test_id", "outcome_id", first_id.alias("original")
    )

    outcomes = test_outcomes.select("test_id", "outcome_id")
    run_ids = test_runs.select("test_id").distinct()
    measured_ids = outcome_counts.select("test_id")
    orphan_ids = broadcast_if_small(
        measured_ids.join(run_ids, "test_id", "left_anti").toDF("unknown_id")
    )
    ids_by_check = {
        "runs_without_outcomes": run_ids.join(measured_ids, "test_id", "left_anti"),
        "outcomes_without_run": outcomes.join(
            orphan_ids, col("test_id").eqNullSafe(col("unknown_id")), "left_semi"
        ),
        "repeated_outcomes": with_first_id.where(col("outcome_id") > col("original")),
    }
    violation_dfs = [
        ids.withColumns({"check_name": lit(name), "n_rows": lit(1)})
        for name, ids in ids_by_check.items()
    ]
    violations = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        violation_dfs,
        run_violations,
    )
    return violations.select("check_name", "test_id", "outcome_id", "n_rows")


def count_integrity_violations(violations: DataFrame) -> DataFrame:
    """Return the violation count `n_found` for every integrity check, including those with no violations."""
    totals = [
        zeroifnull(F.sum(when(col("check_name") == name, col("n_rows")))).alias(name)
        for name in INTEGRITY_CHECKS
    ]
    return violations.agg(*totals).unpivot([], None, "check_name", "n_found")
