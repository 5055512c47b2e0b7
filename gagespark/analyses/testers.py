"""Tester trends over time and comparisons between testers."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    desc,
    floor,
    lag,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from gagespark.distributed.components import find_connected_components
from gagespark.distributed.joins import join_lookup, with_group_aggregates
from gagespark.distributed.ordering import (
    get_top_n_per_group,
    with_bounded_window_columns,
    with_row_index,
)
from gagespark.distributed.pairs import compute_pairwise_moments
from gagespark.distributed.staging import run_concurrently, staged
from gagespark.functions.clock import truncate_to_month
from gagespark.functions.numbers import value_range
from gagespark.operators.database import (
    READING_ORDER,
    has_start,
    has_tester,
    is_check_unit,
    is_passing_run,
    is_production_unit,
    trim_runs,
)
from gagespark.operators.repeatability import repeatability, unit_ranges
from gagespark.settings import D2, MAX_RUNS

# Control chart settings: maximum and minimum baseline size, and the alarm threshold in standard deviations.
BASELINE_READINGS = 20
MIN_BASELINE_READINGS = 5
ALARM_SIGMAS = 3

# Minimum number of runs two parameters must share for their correlation to be meaningful.
MIN_COMMON_RUNS = 20

_WORD_BITS = 64


def compute_monthly_trend(
    readings: DataFrame, max_trials: int = MAX_RUNS, d2: float = D2
) -> DataFrame:
    """Compute monthly repeatability per tester and parameter, and its ratio to the previous month."""
    series_keys = ["tester_name", "parameter_name"]
    keys = [*series_keys, "month"]
    dated_readings = readings.where(has_tester() & has_start()).withColumn(
        "month", truncate_to_month("test_start_time")
    )
    latest_readings = get_top_n_per_group(
        dated_readings,
        [*keys, "serial"],
        [desc(name) for name in READING_ORDER],
        max_trials,
    )
    monthly_stats = repeatability(
        unit_ranges(latest_readings, keys).where(col("n") >= 2), keys, d2
    )
    month_window = Window.partitionBy(*series_keys).orderBy("month")
    is_consecutive = lag("month").over(month_window) == add_months("month", -1)
    return (
        monthly_stats.select(*keys, "n_units", "repeatability")
        .withColumn(
            "previous", when(is_consecutive, lag("repeatability").over(month_window))
        )
        .withColumn("ratio", try_divide("repeatability", "previous"))
    )


def build_control_chart(readings: DataFrame) -> DataFrame:
    """Compare each check-unit reading with a rolling baseline of preceding readings and flag alarms."""
    keys = ["tester_name", "parameter_name"]
    check_readings = readings.where(is_check_unit() & has_tester() & has_start())

    def build_baseline_columns(window: WindowSpec) -> dict[str, Column]:
        baseline_window = window.rowsBetween(-BASELINE_READINGS, -1)
        has_variation = F.min("value").over(baseline_window) < F.max("value").over(
            baseline_window
        )
        is_valid_baseline = has_variation & (
            count("*").over(baseline_window) >= MIN_BASELINE_READINGS
        )
        return {
            "moving_range": F.abs(col("value") - lag("value").over(window)),
            "baseline_mean": when(
                is_valid_baseline, avg("value").over(baseline_window)
            ),
            "baseline_sd": when(
                is_valid_baseline, stddev_samp("value").over(baseline_window)
            ),
        }

    check_readings = check_readings.select(
        "outcome_id", *keys, "test_start_time", "value"
    )
    chart = with_bounded_window_columns(
        check_readings,
        keys,
        READING_ORDER,
        build_baseline_columns,
        before=BASELINE_READINGS,
    )
    abs_deviation = F.abs(col("value") - col("baseline_mean"))
    return chart.withColumn("alarm", abs_deviation > ALARM_SIGMAS * col("baseline_sd"))


def compute_pairwise_bias(readings: DataFrame) -> DataFrame:
    """Compute the bias between each pair of testers, per parameter, over the units both have measured."""
    unit_means = (
        readings.where(is_production_unit() & has_tester())
        .groupBy("parameter_name", "serial", "tester_name")
        .agg(avg("value"))
    )
    return compute_pairwise_moments(
        unit_means.toDF("scope", "group", "item", "value"), min_common=2
    ).select(
        col("scope").alias("parameter_name"),
        col("item_a").alias("tester_a"),
        col("item_b").alias("tester_b"),
        col("n").alias("n_units"),
        col("mean_diff").alias("bias"),
        sqrt(col("ss_diff") / (col("n") - 1)).alias("std_diff"),
    )


def compute_noise_correlation(
    levels: DataFrame, min_runs: int = MIN_COMMON_RUNS
) -> DataFrame:
    """Compute the correlation of measurement noise for each pair of parameters.

    A run's noise is its residual: its level minus the mean level of the same unit on the same tester.
    Correlated noise suggests a shared instrument.
    """
    group_keys = ["parameter_name", "serial", "tester_name"]
    levels = staged(levels.select(*group_keys, "test_id", "level"))
    group_stats = levels.groupBy(*group_keys).agg(
        avg("level").alias("mean"), value_range("level").alias("range")
    )
    residuals = levels.join(
        staged(group_stats.where(col("range") > 0)), group_keys
    ).select(lit(""), "test_id", "parameter_name", col("level") - col("mean"))
    return compute_pairwise_moments(
        residuals.toDF("scope", "group", "item", "value"), min_runs
    ).select(
        col("item_a").alias("parameter_a"),
        col("item_b").alias("parameter_b"),
        col("n").alias("n_runs"),
        try_divide("sp_ab", sqrt("ss_a") * sqrt("ss_b")).alias("correlation"),
    )


def find_connected_tester_groups(test_runs: DataFrame) -> DataFrame:
    """Find connected components of testers linked by shared units, each named after its smallest tester name."""
    is_eligible = is_passing_run() & is_production_unit() & has_tester()
    unit_testers = staged(
        trim_runs(test_runs)
        .where(is_eligible)
        .select("serial", "tester_name")
        .distinct()
    )
    edges = unit_testers.select(
        "tester_name",
        F.min("tester_name").over(Window.partitionBy("serial")).alias("hub"),
    )
    neighbour_counts, components = run_concurrently(
        unit_testers.sparkSession,
        lambda: _count_tester_neighbours(unit_testers),
        lambda: find_connected_components(edges),
    )
    members = neighbour_counts.join(
        components.toDF("tester_name", "root"), "tester_name", "left"
    )
    members = members.withColumn("group_name", coalesce("root", "tester_name"))
    members_with_size = with_group_aggregates(
        members, ["group_name"], count("*").alias("group_size")
    )
    return members_with_size.select(
        "tester_name", "group_name", "group_size", "n_linked"
    )


def _count_tester_neighbours(unit_testers: DataFrame) -> DataFrame:
    """Count the other testers that share at least one unit with each tester.

    Each unit's testers are encoded as a bitset, and a tester's neighbours are the union of its units'
    bitsets. This avoids materializing tester pairs.
    """
    tester_index = col("number")
    tester_bits = with_row_index(
        unit_testers.select("tester_name").distinct(), [], ["tester_name"], "number"
    ).select(
        "tester_name",
        floor(tester_index / _WORD_BITS).alias("word"),
        call_function(
            "shiftleft", lit(1).cast("bigint"), (tester_index % _WORD_BITS).cast("int")
        ).alias("bit"),
    )
    unit_tester_bits = join_lookup(unit_testers, tester_bits, ["tester_name"])
    unit_bitsets = unit_tester_bits.groupBy("serial", "word").agg(
        bit_or("bit").alias("bits")
    )
    neighbour_bitsets = (
        unit_testers.join(unit_bitsets, "serial")
        .groupBy("tester_name", "word")
        .agg(bit_or("bits").alias("bits"))
    )
    return neighbour_bitsets.groupBy("tester_name").agg(
        (F.sum(bit_count("bits")) - 1).alias("n_linked")
    )
