"""Estimation of each tester's bias per parameter, separated from the units' true levels.

The fit minimises the sum of `(value - level - bias) ** 2` over readings plus the sum of `bias ** 2` over
testers. Eliminating the levels gives the sparse system `(I + L) bias = rhs`, where `L` is the graph
Laplacian of testers that share units. The conjugate gradient method solves it without materialising `L`.
All eigenvalues are at least 1, so the residual norm is an upper bound on the error in the biases.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nanvl, when, zeroifnull

from gagespark.distributed.joins import with_group_aggregates
from gagespark.distributed.staging import (
    IterationCheckpoint,
    group_across_cores,
    staged,
)
from gagespark.models.routes import aggregate_route_stops, build_unit_routes
from gagespark.operators.database import has_tester, is_production_unit

# Maximum system size, in route stops, to solve in a single task. Larger systems use the distributed solver.
MAX_STOPS_PER_TASK = 2_000_000

# Convergence tolerance, relative to the largest absolute deviation from a route mean.
TOLERANCE = 1e-7

_TESTER_KEYS = ["parameter_name", "tester_name"]


def fit_tester_bias(
    readings: DataFrame, max_stops_per_task: int = MAX_STOPS_PER_TASK
) -> DataFrame:
    """Return `n_readings`, `n_shared` (units also measured by another tester) and `bias` per parameter and tester."""
    units = build_unit_routes(
        readings.where(is_production_unit() & has_tester()), ["parameter_name"]
    )
    stops = staged(aggregate_route_stops(units, ["parameter_name"]))
    shared_stops = stops.where("shared").select(
        *_TESTER_KEYS,
        "route",
        "n",
        (col("units") * col("n")).alias("weight"),
        _deviation_from_route_mean("mean_level").alias("gap"),
    )
    shared_stops = with_group_aggregates(
        shared_stops,
        ["parameter_name"],
        (count("*") <= max_stops_per_task).alias("fits_in_task"),
    )
    biases = group_across_cores(
        shared_stops.where("fits_in_task"), "parameter_name"
    ).applyInPandas(
        _solve_in_pandas, "parameter_name string, tester_name string, bias double"
    )
    large_system_stops = shared_stops.where(~col("fits_in_task"))
    if not large_system_stops.isEmpty():
        biases = biases.union(_solve_distributed(large_system_stops))

    tester_counts = stops.groupBy(*_TESTER_KEYS).agg(
        F.sum(col("units") * col("n")).alias("n_readings"),
        F.sum(when(col("shared"), col("units")).otherwise(0)).alias("n_shared"),
    )
    return tester_counts.join(biases, _TESTER_KEYS, "left").withColumn(
        "bias", zeroifnull("bias")
    )


def _deviation_from_route_mean(column_name: str) -> Column:
    """Return a stop's value minus its route's mean, weighted by the number of readings."""
    route_window = Window.partitionBy("parameter_name", "route")
    value = col(column_name)
    return value - F.sum(col("n") * value).over(route_window) / F.sum("n").over(
        route_window
    )


def _solve_in_pandas(stops: pd.DataFrame) -> pd.DataFrame:
    stops = stops.sort_values(["route", "tester_name"])
    tester_idx, tester_names = pd.factorize(stops["tester_name"])
    route_idx, _ = pd.factorize(stops["route"])
    n, weight, deviation = (
        stops[name].to_numpy(float) for name in ("n", "weight", "gap")
    )
    route_readings = np.bincount(route_idx, n)

    bias = np.zeros(len(tester_names))
    direction = residual = np.bincount(tester_idx, weight * deviation)
    while (squared_residual := residual @ residual) > (
        TOLERANCE * np.abs(deviation).max()
    ) ** 2:
        route_mean = np.bincount(route_idx, n * direction[tester_idx]) / route_readings
        matvec = direction + np.bincount(
            tester_idx, weight * (direction[tester_idx] - route_mean[route_idx])
        )
        step_size = squared_residual / (direction @ matvec)
        bias = bias + step_size * direction
        residual = residual - step_size * matvec
        direction = residual + (residual @ residual) / squared_residual * direction
    return pd.DataFrame(
        {
            "parameter_name": stops["parameter_name"].iat[0],
            "tester_name": tester_names,
            "bias": bias,
        }
    )


def _solve_distributed(stops: DataFrame) -> DataFrame:
    """Run the conjugate gradient solver on distributed stops, for all parameters at once."""
    residual, direction, matvec, squared_residual = map(
        col, ["residual", "direction", "image", "error"]
    )

    def dot(left: Column, right: Column) -> Column:
        return F.sum(left * right).over(Window.partitionBy("parameter_name"))

    convergence_threshold = (
        TOLERANCE * F.max("widest_gap").over(Window.partitionBy("parameter_name"))
    ) ** 2
    checkpoint = IterationCheckpoint("biases")
    state = checkpoint.replace(
        stops.groupBy(*_TESTER_KEYS)
        .agg(
            F.sum(col("weight") * col("gap")).alias("residual"),
            F.max(F.abs("gap")).alias("widest_gap"),
        )
        .withColumns(
            {
                "bias": lit(0.0),
                "direction": residual,
                "error": dot(residual, residual),
                "goal": convergence_threshold,
            }
        )
    )
    is_unconverged = nanvl(squared_residual, lit(0.0)) > col("goal")
    while not state.where(is_unconverged).isEmpty():
        laplacian_product = (
            stops.join(
                state.where(is_unconverged).select(*_TESTER_KEYS, "direction"),
                _TESTER_KEYS,
            )
            .withColumn("pull", col("weight") * _deviation_from_route_mean("direction"))
            .groupBy(*_TESTER_KEYS)
            .agg(F.sum("pull").alias("pull"))
        )
        updated_state = (
            state.join(laplacian_product, _TESTER_KEYS)
            .withColumn("image", direction + col("pull"))
            .withColumn("step", squared_residual / dot(direction, matvec))
            .withColumn("bias", col("bias") + col("step") * direction)
            .withColumn("residual", residual - col("step") * matvec)
            .withColumn(
                "direction",
                residual + dot(residual, residual) / squared_residual * direction,
            )
            .withColumn("error", dot(residual, residual))
        )
        state = checkpoint.replace(
            state.where(~is_unconverged).unionByName(
                updated_state.select(*state.columns)
            )
        )
    return state.select(*_TESTER_KEYS, "bias")
