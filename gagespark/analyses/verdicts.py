"""Reliability of the testers' pass/fail verdicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
)

from gagespark.analyses.production import RUN_ORDER
from gagespark.distributed.joins import join_lookup
from gagespark.distributed.ordering import with_streak_number
from gagespark.distributed.staging import staged
from gagespark.functions.numbers import is_finite, is_within_limits
from gagespark.functions.text import is_fail, is_pass
from gagespark.operators.database import (
    clean_outcomes,
    clean_runs,
    has_start,
    has_tester,
    is_check_unit,
    is_production_unit,
)
from gagespark.settings import TWO_SIDED_COMPARATOR


def compute_attribute_agreement(
    test_runs: DataFrame, test_outcomes: DataFrame
) -> DataFrame:
    """Compute go/no-go agreement between pairs of a unit's runs, per parameter, within and between testers.

    `kappa` is the agreement corrected for chance, given the `reject_share`. Pair counts are derived from
    each unit's run and rejection counts, so the pairs are never materialized.
    """
    verdicts = (
        clean_outcomes(test_outcomes)
        .groupBy("test_id", "parameter_name")
        .agg(bool_and(_is_accepted()).alias("accepted"))
        .where(isnotnull("accepted"))
    )
    runs = clean_runs(
        test_runs, "serial", "tester_name", where=is_production_unit() & has_tester()
    )
    counts_by_tester = (
        verdicts.join(runs, "test_id")
        .groupBy("parameter_name", "serial", "tester_name")
        .agg(F.count("*").alias("runs"), count_if(~col("accepted")).alias("rejected"))
    )
    within_counts = {
        name: F.sum(count)
        for name, count in _build_pair_count_columns(
            col("runs"), col("rejected")
        ).items()
    }
    between_counts = {
        name: count - within_counts[name]
        for name, count in _build_pair_count_columns(
            F.sum("runs"), F.sum("rejected")
        ).items()
    }
    scope_structs = [
        struct(
            lit(scope).alias("scope"),
            *[count.alias(name) for name, count in counts.items()]
        )
        for scope, counts in {
            "within": within_counts,
            "between": between_counts,
        }.items()
    ]
    n_pairs = F.sum("pairs")
    n_differing = F.sum("differing")
    reject_rate = F.sum("rejections") / (2 * n_pairs)
    return (
        counts_by_tester.groupBy("parameter_name", "serial")
        .agg(array(*scope_structs).alias("scopes"))
        .select("parameter_name", inline("scopes"))
        .where(col("pairs") > 0)
        .groupBy("parameter_name", "scope")
        .agg(
            F.count("*").alias("n_units"),
            n_pairs.alias("n_pairs"),
            (n_pairs - n_differing).alias("n_agreed"),
            reject_rate.alias("reject_share"),
            (
                1
                - try_divide(n_differing / n_pairs, 2 * reject_rate * (1 - reject_rate))
            ).alias("kappa"),
        )
    )


def find_suspect_runs(test_runs: DataFrame) -> DataFrame:
    """Find passing runs between two passed checks of a tester that failed a check in the same period.

    A suspect run is `cleared` if its unit later passed on any tester outside a suspect period. Each
    tester's history is numbered across range partitions, so no single task has to hold all of it.
    """
    is_eligible = (
        (col("serial") != "")
        & has_tester()
        & has_start()
        & (is_pass("result") | is_fail("result"))
    )
    runs = clean_runs(
        test_runs,
        "serial",
        "tester_name",
        "result",
        "test_start_time",
        where=is_eligible,
    )
    runs = runs.where(is_check_unit() | is_pass("result")).withColumn(
        "good_check", is_check_unit() & is_pass("result")
    )
    runs = with_streak_number(
        runs, ["tester_name"], RUN_ORDER, ["good_check"], "stretch"
    )

    # A streak of passed checks ends the previous period and starts the next, so assign it to both.
    streak = col("stretch")
    period = col("period")
    start_time = col("test_start_time")
    sort_key = struct(*RUN_ORDER)
    period_ids = when(col("good_check"), array(streak - 1, streak + 1)).otherwise(
        array(streak)
    )
    periods = (
        runs.where(is_check_unit())
        .withColumn("period", explode(period_ids))
        .groupBy("tester_name", "period")
        .agg(
            F.min(when(streak == period, sort_key))["test_id"].alias("failed_check_id"),
            F.max(when(streak < period, start_time)).alias("suspect_from"),
            F.min(when(streak > period, start_time)).alias("suspect_to"),
        )
    )
    is_suspect = isnotnull("failed_check_id")
    passing_runs = runs.where(~is_check_unit()).withColumn("period", streak)
    passing_runs = join_lookup(
        passing_runs, periods.where(is_suspect), ["tester_name", "period"], "left"
    )
    latest_trusted_runs = staged(
        passing_runs.where(~is_suspect)
        .groupBy("serial")
        .agg(F.max(sort_key).alias("last_trusted"))
    )
    is_cleared = coalesce(col("last_trusted") > sort_key, lit(False)).alias("cleared")
    suspect_runs = passing_runs.where(is_suspect).join(
        latest_trusted_runs, "serial", "left"
    )
    return suspect_runs.select(
        "test_id",
        "serial",
        "tester_name",
        "failed_check_id",
        "suspect_from",
        "suspect_to",
        is_cleared,
    )


def _is_accepted() -> Column:
    """Check an outcome against its limits; null for an unsupported comparator or a non-finite value or required limit."""
    comparator, value, lower, upper = map(
        col, ["comparator", "value", "lower_limit", "upper_limit"]
    )
    has_both_limits = is_finite(lower) & is_finite(upper)
    verdict = (
        when((comparator == TWO_SIDED_COMPARATOR) & has_both_limits, is_within_limits())
        .when(
            (comparator == "GTLT") & has_both_limits,
            is_within_limits() & (value != lower) & (value != upper),
        )
        .when((comparator == "GE") & is_finite(lower), value >= lower)
        .when((comparator == "LE") & is_finite(upper), value <= upper)
    )
    return when(is_finite(value), verdict)


def _build_pair_count_columns(n_runs: Column, n_rejected: Column) -> dict[str, Column]:
    """Build columns that count all run pairs, the pairs with differing verdicts, and rejections across all pairs."""
    return {
        "pairs": shiftright(n_runs * (n_runs - 1), 1),
        "differing": n_rejected * (n_runs - n_rejected),
        "rejections": n_rejected * (n_runs - 1),
    }
