"""Studies that follow the design actually measured: its own `d2`, and several testers.

The functions take any readings, but are cheapest on `listed_readings`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    hypot,
    isnull,
    lead,
    lit,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from gagespark.distributed.joins import with_group_aggregates
from gagespark.distributed.ordering import get_top_n_per_group
from gagespark.functions.numbers import positive_or_null, value_range
from gagespark.operators.database import READING_ORDER, has_tester, get_listed_units
from gagespark.operators.repeatability import unit_ranges
from gagespark.settings import D2, MAX_RUNS

STUDY_KEYS = ["study_id", "parameter_name"]
CELL_KEYS = ["serial", "parameter_name", "tester_name"]


def with_d2_repeatability(
    results: DataFrame, d2_lookup: DataFrame, trials: str = "n_trials"
) -> DataFrame:
    """Add `d2` and `repeatability` to rows with `n_units`, `mean_range` and a number of `trials`.

    The entry with the greatest number of units not above the row's applies; without one both are null.
    """
    next_entry = lead("n_units").over(Window.partitionBy("n_trials").orderBy("n_units"))
    entries = d2_lookup.select(
        col("n_trials").alias("for_trials"),
        col("n_units").alias("from_units"),
        next_entry.alias("to_units"),
        "d2",
    )
    units = col("n_units")
    covers = (col("from_units") <= units) & (
        isnull("to_units") | (units < col("to_units"))
    )
    return results.join(
        entries, (col(trials) == col("for_trials")) & covers, "left"
    ).select(
        *results.columns,
        "d2",
        (col("mean_range") / positive_or_null("d2")).alias("repeatability"),
    )


def compute_grr_with_d2_lookup(
    readings: DataFrame, study_units: DataFrame, d2_lookup: DataFrame
) -> DataFrame:
    """Each study on the units with its most common number of repeated readings, with the matching `d2`."""
    listed = get_listed_units(study_units)
    repeated = unit_ranges(readings).where(col("n") >= 2)
    designs = (
        repeated.join(listed, "serial")
        .groupBy(*STUDY_KEYS, col("n").alias("n_trials"))
        .agg(count("*").alias("n_units"), avg("value_range").alias("mean_range"))
    )
    commonest = designs.groupBy(*STUDY_KEYS).agg(
        F.max(struct("n_units", "n_trials", "mean_range")).alias("design")
    )
    return with_d2_repeatability(commonest.select(*STUDY_KEYS, "design.*"), d2_lookup)


def compute_grr_with_reproducibility(
    readings: DataFrame,
    study_units: DataFrame,
    d2_lookup: DataFrame,
    trials: int = MAX_RUNS,
    d2: float = D2,
) -> DataFrame:
    """The full average-and-range study, from each unit's newest readings on each tester.

    Reproducibility is the spread of the testers' means, less what their own noise explains of it.
    """
    listed = get_listed_units(study_units)
    newest_first = [desc(name) for name in READING_ORDER]
    newest = get_top_n_per_group(
        readings.where(has_tester()), CELL_KEYS, newest_first, trials
    )
    testers = (
        _get_crossed_cells(newest, listed)
        .groupBy(*STUDY_KEYS, "tester_name")
        .agg(
            count("*").alias("n_units"),
            F.sum("n").alias("n_readings"),
            avg("cell_range").alias("mean_range"),
            avg("deviation").alias("offset"),
        )
    )
    studies = testers.groupBy(*STUDY_KEYS).agg(
        count("*").alias("n_testers"),
        F.max("n_units").alias("n_units"),
        (avg("mean_range") / d2).alias("repeatability"),
        avg("n_readings").alias("readings_per_tester"),
        value_range("offset").alias("offset_range"),
    )
    divisors = d2_lookup.where(col("n_units") == 1).select(
        col("n_trials").alias("n_testers"), "d2"
    )
    noise = col("repeatability")
    variance = (col("offset_range") / positive_or_null("d2")) ** 2 - noise**2 / col(
        "readings_per_tester"
    )
    reproducibility = when((col("n_testers") == 1) | (variance < 0), 0.0).otherwise(
        sqrt(variance)
    )
    return studies.join(divisors, "n_testers", "left").select(
        *STUDY_KEYS,
        "n_testers",
        "n_units",
        "repeatability",
        reproducibility.alias("reproducibility"),
        hypot(noise, reproducibility).alias("total_grr"),
    )


def compute_anova_components(readings: DataFrame, study_units: DataFrame) -> DataFrame:
    """The repeat, interaction, tester and unit variance of every crossed study, by unweighted means.

    Within one tester, the cells' deviations from their units' means vary only by interaction, and
    their mean is the tester's offset. So two plain aggregations give all sums of squares.
    """
    listed = get_listed_units(study_units)
    n = col("n")
    testers = (
        _get_crossed_cells(readings.where(has_tester()), listed)
        .groupBy(*STUDY_KEYS, "tester_name")
        .agg(
            count("*").alias("units"),
            F.sum((n - 1) * col("cell_variance")).alias("repeat_squares"),
            F.sum(n - 1).alias("repeat_freedom"),
            avg(1 / n).alias("inverse_size"),
            avg("deviation").alias("offset"),
            var_samp("deviation").alias("deviation_variance"),
            var_samp("unit_mean").alias("unit_variance"),
        )
    )
    n_testers, n_units = count("*"), F.max("units")
    repeat = F.sum("repeat_squares") / F.sum("repeat_freedom")
    interaction = try_divide(F.sum("deviation_variance"), n_testers - 1)
    components = {
        "var_repeat": repeat,
        "var_interaction": interaction - repeat * avg("inverse_size"),
        "var_tester": var_samp("offset") - interaction / n_units,
        "var_unit": avg("unit_variance") - interaction / n_testers,
    }
    studies = testers.groupBy(*STUDY_KEYS).agg(
        n_testers.alias("n_testers"),
        n_units.alias("n_units"),
        *[
            greatest(component, lit(0.0)).alias(name)
            for name, component in components.items()
        ],
    )
    return studies.where((col("n_testers") >= 2) & (col("n_units") >= 2))


def _get_crossed_cells(readings: DataFrame, listed: DataFrame) -> DataFrame:
    """Per study, the cells with repeated readings of those units that have one on each of its testers."""
    unit = Window.partitionBy("serial", "parameter_name")
    cells = (
        readings.groupBy(*CELL_KEYS)
        .agg(
            count("*").alias("n"),
            avg("value").alias("cell_mean"),
            var_samp("value").alias("cell_variance"),
            value_range("value").alias("cell_range"),
        )
        .where(col("n") >= 2)
        .withColumns(
            {
                "unit_testers": count("*").over(unit),
                "unit_mean": avg("cell_mean").over(unit),
            }
        )
        .withColumn("deviation", col("cell_mean") - col("unit_mean"))
    )
    study_testers = count_distinct("tester_name").alias("study_testers")
    in_studies = with_group_aggregates(
        cells.join(listed, "serial"), STUDY_KEYS, study_testers
    )
    return in_studies.where(col("unit_testers") == col("study_testers"))
