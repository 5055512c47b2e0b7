"""Point-in-time study summaries as of the end of past months."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnull, lead, lit

from gagespark.distributed.joins import join_lookup
from gagespark.distributed.staging import staged
from gagespark.functions.clock import truncate_to_month
from gagespark.operators.repeatability import unit_ranges
from gagespark.operators.selection import (
    deduplicate_runs,
    latest_runs,
    filter_passing_rows,
)
from gagespark.operators.validation import get_valid_measurements
from gagespark.settings import StudySettings


def get_load_months(raw_log: DataFrame) -> list[date]:
    """Return the first day of each month in which rows were loaded, in ascending order."""
    return sorted(
        month
        for (month,) in raw_log.select(truncate_to_month("loaded_at"))
        .distinct()
        .collect()
    )


def compute_month_end_summaries(
    log: DataFrame, months: Sequence[date], settings: StudySettings = StudySettings()
) -> DataFrame:
    """Compute the study summary for each of `months`, using all rows loaded in or before that month.

    A unit's ranges change only in months when rows are loaded for it, which for most units happens once.
    Ranges are computed once per validity interval, summed per parameter, and only then exploded by month.
    """
    passing_rows = filter_passing_rows(log).withColumn(
        "loaded_in", truncate_to_month("loaded_at")
    )
    passing_rows = passing_rows.where(col("loaded_in") <= max(months, default=None))
    interval_keys = ["since", "until"]
    is_already_loaded = col("loaded_in") <= col("since")

    monthly_runs = staged(
        deduplicate_runs(passing_rows, ["loaded_in"]).withColumnRenamed(
            "run_time", "test_time"
        )
    )
    interval_starts = monthly_runs.select(
        "serial", col("loaded_in").alias("since")
    ).distinct()
    intervals = interval_starts.withColumn(
        "until", lead("since").over(Window.partitionBy("serial").orderBy("since"))
    )
    runs = deduplicate_runs(
        join_lookup(monthly_runs, intervals, ["serial"]).where(is_already_loaded),
        interval_keys,
    )
    retained_runs = latest_runs(runs, settings.max_runs, interval_keys)

    measurements = get_valid_measurements(
        passing_rows.join(retained_runs, ["serial", "test_id"]).where(is_already_loaded)
    )
    totals = (
        unit_ranges(measurements, ["parameter_name", *interval_keys])
        .groupBy("parameter_name", *interval_keys)
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("units"),
            F.sum("value_range").alias("range_sum"),
        )
    )
    month = col("month")
    return (
        totals.withColumn("month", explode(lit(list(months)).cast("array<date>")))
        .where((col("since") <= month) & (isnull("until") | (month < col("until"))))
        .groupBy("month", "parameter_name")
        .agg(
            F.sum("n").alias("count"),
            F.sum("units").alias("n_units"),
            (F.sum("range_sum") / F.sum("units") / settings.d2).alias("repeatability"),
        )
    )
