"""Detection of parameters whose units come from two populations, using a two-component Gaussian mixture.

Spark bins each parameter's standardised values, a task fits the mixture to the bins by multi-start
expectation maximisation (EM), and Spark then scores that fit on the raw readings. Each bin stores its
own mean and variance, so the binned likelihood is a lower bound on the exact one.
"""

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count,
    count_distinct,
    exp,
    floor,
    greatest,
    log,
    log1p,
    stddev_pop,
    try_divide,
    var_pop,
)

from gagespark.distributed.joins import LookupTable, join_lookup
from gagespark.distributed.staging import group_across_cores, staged
from gagespark.functions.numbers import is_within_limits
from gagespark.operators.database import is_production_unit

logger = logging.getLogger(__name__)

MIN_READINGS = 100
MIN_DISTINCT_VALUES = 20

# Minimum mixture weight, which prevents a component from fitting just a few outliers.
MIN_WEIGHT = 0.1

# Bins per standard deviation near the mean. Bins widen in the tails, which limits the total to a few hundred.
_BINS_PER_DEVIATION = 64

# EM is initialised from the best split of the readings between each consecutive pair of these quantiles.
_INITIAL_WEIGHTS = (0.003, 0.03, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.97, 0.997)

_MAX_ITERATIONS = 3000

_FIT_SCHEMA = "parameter_name string, weight_low double, low double, high double, sigma double, converged boolean"


def fit_two_component_mixture(readings: DataFrame) -> DataFrame:
    """Fit two means with a shared standard deviation per parameter, and report the `gain` over a single Gaussian.

    The gain is the increase in natural log-likelihood per reading, and is near 0 for a single population.
    A fit that has not converged by the iteration limit is returned as is, and a warning is logged.
    """
    values = staged(
        readings.where(is_production_unit() & is_within_limits()).select(
            "parameter_name", "value"
        )
    )
    parameter_stats = (
        values.groupBy("parameter_name")
        .agg(
            count("*").alias("n_readings"),
            count_distinct("value").alias("n_distinct"),
            avg("value").alias("centre"),
            stddev_pop("value").alias("scale"),
        )
        .where(
            (col("n_readings") >= MIN_READINGS)
            & (col("n_distinct") >= MIN_DISTINCT_VALUES)
        )
    )
    z, centre, scale, weight, sigma = map(
        col, ["z", "centre", "scale", "weight_low", "sigma"]
    )
    values_with_stats = join_lookup(values, parameter_stats, ["parameter_name"])
    standardised = values_with_stats.withColumn(
        "z", try_divide(col("value") - centre, scale)
    )
    bins = standardised.groupBy(
        "parameter_name", floor(asinh(z) * _BINS_PER_DEVIATION).alias("bin")
    ).agg(count("*").alias("n"), avg(z).alias("mean"), var_pop(z).alias("variance"))
    fits = LookupTable(
        group_across_cores(bins, "parameter_name").applyInPandas(
            _fit_mixture, _FIT_SCHEMA
        ),
        ["parameter_name"],
    )
    for fit in (
        fits.table.where(~col("converged")).orderBy("parameter_name").toLocalIterator()
    ):
        logger.warning("the two-peak fit of %s did not converge", fit.parameter_name)

    log_prob_low = log(weight) - ((z - col("low")) / sigma) ** 2 / 2
    log_prob_high = log(1 - weight) - ((z - col("high")) / sigma) ** 2 / 2
    log_density = (
        greatest(log_prob_low, log_prob_high)
        + log1p(exp(-F.abs(log_prob_low - log_prob_high)))
        - log(sigma)
    )
    return (
        fits.join(standardised)
        .groupBy(
            "parameter_name",
            "n_readings",
            "weight_low",
            (centre + scale * col("low")).alias("mean_low"),
            (centre + scale * col("high")).alias("mean_high"),
            (scale * sigma).alias("std_dev"),
        )
        .agg(avg(log_density + z * z / 2).alias("gain"))
    )


def _fit_mixture(bins: pd.DataFrame) -> pd.DataFrame:
    bins = bins.sort_values("bin")
    bin_weights = bins["n"].to_numpy() / bins["n"].sum()
    bin_means = bins["mean"].to_numpy()
    within_variance = bin_weights @ bins["variance"].to_numpy()

    def run_em_step(resp_low: np.ndarray):
        """Run one EM iteration for a batch of fits. Each row holds the lower component's responsibility per bin."""
        low_mass = resp_low * bin_weights
        high_mass = (1 - resp_low) * bin_weights
        mean_low, mean_high = (
            mass @ bin_means / np.maximum(mass.sum(axis=1), 1e-300)
            for mass in (low_mass, high_mass)
        )
        low_squares = (bin_means - mean_low[:, None]) ** 2
        high_squares = (bin_means - mean_high[:, None]) ** 2
        variance = within_variance + (
            low_mass * low_squares + high_mass * high_squares
        ).sum(axis=1)
        weight = low_mass.sum(axis=1).clip(MIN_WEIGHT, 1 - MIN_WEIGHT)

        log_prob_low = np.log(weight)[:, None] - low_squares / (2 * variance[:, None])
        log_prob_high = np.log(1 - weight)[:, None] - high_squares / (
            2 * variance[:, None]
        )
        log_prob = np.logaddexp(log_prob_low, log_prob_high)
        gain = (
            log_prob @ bin_weights
            + (1 - np.log(variance) - within_variance / variance) / 2
        )
        return (
            np.exp(log_prob_low - log_prob),
            gain,
            np.column_stack([weight, mean_low, mean_high, np.sqrt(variance)]),
        )

    resp_low, gain, fits = run_em_step(np.tri(len(bin_weights)))
    best_splits = (
        pd.Series(np.nan_to_num(gain))
        .groupby(np.searchsorted(_INITIAL_WEIGHTS, bin_weights.cumsum()))
        .idxmax()
        .to_numpy()
    )
    resp_low, gain = resp_low[best_splits], gain[best_splits]
    for _ in range(_MAX_ITERATIONS):
        previous_gain = gain
        resp_low, gain, fits = run_em_step(resp_low)
        if converged := (gain - previous_gain).max() < 1e-6:
            break
    weight, mean_low, mean_high, sigma = (
        fits[gain.argmax()] if gain.max() > 0 else (0.5, 0.0, 0.0, 1.0)
    )
    return pd.DataFrame(
        [
            (
                bins["parameter_name"].iat[0],
                weight,
                *sorted((mean_low, mean_high)),
                sigma,
                converged,
            )
        ]
    )
