"""Aggregation of production readings by the route that each unit takes across testers.

A route lists the testers that measured a unit for a parameter, and the reading count on each. Units on
the same route share the same design in a linear model, so their sums are sufficient statistics for a fit.
The number of routes depends on the plant's testers and retest patterns, and barely on the number of units.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    posexplode,
    size,
    sort_array,
    struct,
    var_pop,
    xxhash64,
)

from gagespark.functions.numbers import zero_if_constant


def build_unit_routes(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per unit and `keys` group, with its `stops` array and `route` hash.

    Each stop holds the tester, the reading count `n`, the mean `level` and the sum of squared deviations `squares`.
    """
    sum_squares = zero_if_constant("value", var_pop("value") * count("*")).alias(
        "squares"
    )
    unit_stops = (
        readings.groupBy("serial", *keys, "tester_name")
        .agg(count("*").alias("n"), avg("value").alias("level"), sum_squares)
        .groupBy("serial", *keys)
        .agg(
            sort_array(
                collect_list(struct("tester_name", "n", "level", "squares"))
            ).alias("stops")
        )
    )
    return unit_stops.select(
        *keys, xxhash64("stops.tester_name", "stops.n").alias("route"), "stops"
    )


def aggregate_route_stops(unit_routes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the unit count, the mean and variance of unit levels, and the repeat sum of squares per route stop."""
    is_shared = (size("stops") > 1).alias("shared")
    return (
        unit_routes.select(
            *keys, "route", is_shared, posexplode("stops").alias("stop_no", "stop")
        )
        .groupBy(*keys, "route", "shared", "stop_no", "stop.tester_name", "stop.n")
        .agg(
            count("*").alias("units"),
            avg("stop.level").alias("mean_level"),
            var_pop("stop.level").alias("level_variance"),
            F.sum("stop.squares").alias("repeat_squares"),
        )
    )
