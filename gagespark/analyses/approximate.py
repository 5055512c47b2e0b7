"""Approximate summaries of the full history, using sketches whose size is independent of the reading count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from gagespark.functions.clock import truncate_to_month
from gagespark.operators.database import has_start

# The quartiles, plus the three-sigma tails of a normal distribution.
QUANTILES = (0.00135, 0.25, 0.5, 0.75, 0.99865)

# The rank error of a quantile is at most the number of readings divided by this value.
QUANTILE_ACCURACY = 10_000

# Log2 of the number of HyperLogLog registers; gives a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def compute_value_quantiles(
    readings: DataFrame, quantiles: Sequence[float] = QUANTILES
) -> DataFrame:
    """Return one row per parameter and quantile, with the exact reading count `n` and the approximate `value`."""
    summaries = readings.groupBy("parameter_name").agg(
        count("*").alias("n"),
        percentile_approx("value", list(quantiles), QUANTILE_ACCURACY).alias("values"),
    )
    by_quantile = explode(map_from_arrays(lit(list(quantiles)), "values")).alias(
        "quantile", "value"
    )
    return summaries.select("*", by_quantile).select(
        "parameter_name", "quantile", "n", "value"
    )


def build_monthly_unit_sketches(readings: DataFrame) -> DataFrame:
    """Return the reading count and a HyperLogLog `sketch` of unit serials per parameter and month."""
    return (
        readings.where(has_start())
        .groupBy("parameter_name", truncate_to_month("test_start_time").alias("month"))
        .agg(
            count("*").alias("n_readings"),
            hll_sketch_agg("serial", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_distinct_units(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct units per parameter for each month, and across all months as period `all`."""
    periods = array(date_format("month", "yyyy-MM"), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("parameter_name", "period")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_units"),
        )
    )
