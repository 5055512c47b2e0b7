"""Clean and join the test database's runs and outcomes into the readings used by the analyses."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from gagespark.distributed.joins import join_lookup
from gagespark.distributed.sizing import repartition_if_needed, estimate_num_partitions
from gagespark.functions.numbers import has_tolerance, is_finite
from gagespark.functions.text import is_pass, trimmed
from gagespark.settings import (
    CHECK_UNIT_SERIAL,
    TEMPERATURE_PARAMETER,
    TWO_SIDED_COMPARATOR,
)

RUN_COLUMNS = [
    "test_id",
    "serial_num",
    "result",
    "test_start_time",
    "tester_name",
    "product_code",
]
OUTCOME_COLUMNS = [
    "outcome_id",
    "parameter_name",
    "description",
    "comparator",
    "param_value_float",
    "lower_limit",
    "upper_limit",
]

# Chronological sort order for readings. Null start times sort as oldest.
READING_ORDER = ["test_start_time", "outcome_id"]


def join_runs_outcomes(test_runs: DataFrame, test_outcomes: DataFrame) -> DataFrame:
    """Join the raw run rows to their outcomes on `test_id`."""
    return test_runs.join(test_outcomes, "test_id").select(
        *RUN_COLUMNS, *OUTCOME_COLUMNS
    )


def filter_extractable_runs(test_runs: DataFrame) -> DataFrame:
    """Return the runs eligible for an extract. Unlike a study, an extract requires the result to be exactly `pass`."""
    return test_runs.where(col("result") == "pass")


def filter_extractable_outcomes(test_outcomes: DataFrame) -> DataFrame:
    """Return the outcomes eligible for an extract: those with a two-sided raw comparator and two different limits."""
    return test_outcomes.where(
        (col("comparator") == TWO_SIDED_COMPARATOR) & has_tolerance()
    )


def extract_rows(
    test_runs: DataFrame, test_outcomes: DataFrame, units_df: DataFrame
) -> DataFrame:
    """Join the extractable runs and outcomes of the units in `units_df`, matching on the raw `serial_num`.

    Any other columns of `units_df`, such as `study_id`, identify separate unit lists and come first in the result.
    """
    listed_runs_df = join_lookup(
        filter_extractable_runs(test_runs),
        units_df.distinct(),
        ["serial_num"],
        split_by="test_id",
    )
    joined_df = join_lookup(
        filter_extractable_outcomes(test_outcomes), listed_runs_df, ["test_id"]
    )
    return joined_df.select(
        *units_df.drop("serial_num").columns, *RUN_COLUMNS, *OUTCOME_COLUMNS
    )


def trim_runs(test_runs: DataFrame) -> DataFrame:
    """Trim the string columns of the runs and rename `serial_num` to `serial`."""
    trimmed_cols = [
        trimmed("serial_num").alias("serial"),
        *map(trimmed, ["result", "tester_name", "product_code"]),
    ]
    return test_runs.select("test_id", *trimmed_cols, "test_start_time", "loaded_at")


def clean_runs(
    test_runs: DataFrame, *columns: str, where: Column | None = None
) -> DataFrame:
    """Return one row per trimmed run matching `where`, with `test_id` and the given columns.

    Duplicate run rows are exact copies, so they are deduplicated before any shuffle.
    """
    runs_df = trim_runs(test_runs)
    return (
        (runs_df if where is None else runs_df.where(where))
        .select("test_id", *columns)
        .distinct()
    )


def clean_outcomes(test_outcomes: DataFrame) -> DataFrame:
    """Trim the string columns, rename the reading to `value`, and drop outcomes without a parameter name."""
    string_cols = ("parameter_name", "description", "comparator")
    outcomes_df = test_outcomes.withColumns(
        {name: trimmed(name) for name in string_cols}
    )
    return outcomes_df.withColumnRenamed("param_value_float", "value").where(
        col("parameter_name") != ""
    )


def has_two_limits() -> Column:
    """Check whether a cleaned outcome is two-sided with finite limits."""
    return (
        (col("comparator") == TWO_SIDED_COMPARATOR)
        & is_finite("lower_limit")
        & is_finite("upper_limit")
    )


def filter_measured_outcomes(test_outcomes: DataFrame) -> DataFrame:
    """Return the cleaned two-sided outcomes with a finite value and finite limits, regardless of their run."""
    return (
        clean_outcomes(test_outcomes)
        .where(is_finite("value") & has_two_limits())
        .drop("comparator", "loaded_at")
    )


def is_passing_run() -> Column:
    """Check whether a cleaned run has a serial and passed."""
    return (col("serial") != "") & is_pass("result")


def is_production_unit() -> Column:
    """Check whether the serial identifies a single physical unit."""
    return ~col("serial").isin("", CHECK_UNIT_SERIAL)


def is_check_unit() -> Column:
    """Check whether the serial is the one shared by the testers' check units."""
    return col("serial") == CHECK_UNIT_SERIAL


def has_tester() -> Column:
    """Check whether a cleaned run has a tester name."""
    return col("tester_name") != ""


def has_start() -> Column:
    """Check whether a run has a start time."""
    return isnotnull("test_start_time")


def get_passing_runs(test_runs: DataFrame) -> DataFrame:
    """Return the deduplicated passing runs with their serial, tester, product and start time."""
    return clean_runs(
        test_runs,
        "serial",
        "tester_name",
        "product_code",
        "test_start_time",
        where=is_passing_run(),
    )


def readings(test_runs: DataFrame, test_outcomes: DataFrame) -> DataFrame:
    """Join measured outcomes to their passing runs. Runs are deduplicated; repeated outcomes are kept."""
    return filter_measured_outcomes(test_outcomes).join(
        get_passing_runs(test_runs), "test_id"
    )


def get_readings_with_temperature(
    test_runs: DataFrame, test_outcomes: DataFrame, where: Column | None = None
) -> DataFrame:
    """Return `readings` for runs matching `where`, with each run's maximum finite air `temperature`, or null."""
    is_temperature = (col("parameter_name") == TEMPERATURE_PARAMETER) & is_finite(
        "value"
    )
    temperature_outcomes_df = clean_outcomes(test_outcomes).where(is_temperature)
    temperatures_df = temperature_outcomes_df.groupBy("test_id").agg(
        F.max("value").alias("temperature")
    )
    runs_df = (
        get_passing_runs(test_runs)
        if where is None
        else get_passing_runs(test_runs).where(where)
    )
    return filter_measured_outcomes(test_outcomes).join(
        runs_df.join(temperatures_df, "test_id", "left"), "test_id"
    )


def readings_by(
    test_runs: DataFrame,
    test_outcomes: DataFrame,
    keys: Sequence[str] = ("serial", "parameter_name"),
    combine: Callable[[DataFrame, DataFrame], DataFrame] = readings,
) -> DataFrame:
    """Join runs and outcomes with `combine`, then repartition by `keys` into partitions of bounded size.

    Intended for groups with few readings each, such as per-unit groups. Otherwise Spark would run a partial
    aggregation on each input partition, holding nearly all of that partition in memory for no benefit.
    """
    num_partitions = estimate_num_partitions(
        test_outcomes.sparkSession, test_outcomes.count()
    )
    joined_df = combine(
        repartition_if_needed(test_runs, num_partitions, "test_id"),
        repartition_if_needed(test_outcomes, num_partitions, "test_id"),
    )
    return repartition_if_needed(joined_df, num_partitions, *keys)


def run_levels(test_runs: DataFrame, test_outcomes: DataFrame) -> DataFrame:
    """Return the `level` (maximum reading) of each parameter in each passing run, joined to the run."""
    levels_df = (
        filter_measured_outcomes(test_outcomes)
        .groupBy("test_id", "parameter_name")
        .agg(F.max("value").alias("level"))
    )
    return levels_df.join(get_passing_runs(test_runs), "test_id")


def get_listed_units(study_units: DataFrame) -> DataFrame:
    """Return the distinct, trimmed, non-empty `serial` values listed for each study."""
    return (
        study_units.select("study_id", trimmed("serial_num").alias("serial"))
        .where(col("serial") != "")
        .distinct()
    )


def get_listed_readings(
    test_runs: DataFrame, test_outcomes: DataFrame, study_units: DataFrame
) -> DataFrame:
    """Return `readings` for units listed in any study. Outcomes are not shuffled if these units have few runs."""
    runs_df = get_passing_runs(test_runs).join(
        get_listed_units(study_units), "serial", "left_semi"
    )
    return join_lookup(filter_measured_outcomes(test_outcomes), runs_df, ["test_id"])
