"""Sampling uncertainty and outlier sensitivity of repeatability estimates."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    get,
    lit,
    percentile,
    pmod,
    sqrt,
    stddev_samp,
    xxhash64,
)

from gagespark.distributed.clipping import clip_until_converged
from gagespark.distributed.ordering import with_row_index
from gagespark.distributed.staging import repartition_across_cores, staged
from gagespark.operators.repeatability import PARAMETER_KEYS, repeatability, unit_ranges
from gagespark.operators.selection import retained_rows
from gagespark.operators.validation import get_valid_measurements
from gagespark.settings import D2, MAX_RUNS

# For subgroups of three, a range chart's upper control limit is D4 times the mean range.
RANGE_CHART_READINGS = 3
RANGE_CHART_D4 = 2.574

BOOTSTRAP_RESAMPLES = 1000

# Maximum number of a parameter's units that a task resamples as one block.
UNITS_PER_BLOCK = 4096

_HASH_RANGE = 2**32


def compute_trimmed_repeatability(measurements: DataFrame, d2: float = D2) -> DataFrame:
    """Compute repeatability over units with three readings, after iteratively dropping out-of-control ranges."""
    ranges = unit_ranges(measurements).where(col("n") == RANGE_CHART_READINGS)
    clipped_stats = clip_until_converged(
        ranges,
        "parameter_name",
        "value_range",
        lambda mean, _: (0.0, RANGE_CHART_D4 * mean),
    )
    return clipped_stats.select(
        "parameter_name",
        col("n_values").alias("n_units"),
        (col("n_values") - col("n_kept")).alias("n_dropped"),
        "rounds",
        col("mean").alias("mean_range"),
        (col("mean") / d2).alias("repeatability"),
    )


def estimate_grr_from_sample(
    passing_rows: DataFrame,
    fraction: float = 0.1,
    seed: int = 0,
    max_runs: int = MAX_RUNS,
    d2: float = D2,
) -> DataFrame:
    """Estimate repeatability and its `standard_error` from a random sample of units.

    Units are sampled by a hash of their serial, so a unit's rows are kept or dropped together. The
    filter runs during the scan, before any shuffle.
    """
    sampled_rows = passing_rows.where(
        pmod(xxhash64("serial", lit(seed)), lit(_HASH_RANGE)) < fraction * _HASH_RANGE
    )
    ranges = unit_ranges(get_valid_measurements(retained_rows(sampled_rows, max_runs)))
    standard_error = stddev_samp("value_range") * sqrt((1 - fraction) / count("*")) / d2
    return repeatability(
        ranges, PARAMETER_KEYS, d2, standard_error.alias("standard_error")
    ).select(
        "parameter_name",
        col("n_units").alias("n_sampled"),
        "repeatability",
        "standard_error",
    )


def bootstrap_interval(
    measurements: DataFrame,
    confidence: float = 0.95,
    resamples: int = BOOTSTRAP_RESAMPLES,
    seed: int = 0,
    d2: float = D2,
    block_units: int = UNITS_PER_BLOCK,
) -> DataFrame:
    """Compute each parameter's repeatability with a percentile bootstrap confidence interval.

    Every resample draws exactly `n_units` units with replacement. Blocks of units are still processed
    independently, because each block derives its own draw count from shared seeds.
    """
    ranges = staged(unit_ranges(measurements))
    has_variation = (F.min("value_range") < F.max("value_range")).alias("varies")
    point_estimates = staged(repeatability(ranges, PARAMETER_KEYS, d2, has_variation))
    blocks = (
        with_row_index(
            ranges, PARAMETER_KEYS, [desc("value_range"), "serial"], "position"
        )
        .groupBy(
            "parameter_name", floor((col("position") - 1) / block_units).alias("block")
        )
        .agg(collect_list("value_range").alias("ranges"))
        .join(
            point_estimates.where("varies").select("parameter_name", "n_units"),
            "parameter_name",
        )
        .withColumn(
            "seed", pmod(xxhash64("parameter_name", lit(seed)), lit(_HASH_RANGE))
        )
    )

    def resample_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, parameter_blocks in batch.groupby("parameter_name"):
                partial_means = sum(
                    _bootstrap_block_means(block, resamples, block_units)
                    for block in parameter_blocks.itertuples()
                )
                yield pd.DataFrame(
                    {
                        "parameter_name": name,
                        "resample": np.arange(resamples),
                        "part": partial_means,
                    }
                )

    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
    intervals = (
        repartition_across_cores(blocks, "parameter_name", "block")
        .mapInPandas(
            resample_blocks, "parameter_name string, resample int, part double"
        )
        .groupBy("parameter_name", "resample")
        .agg((F.sum("part") / d2).alias("estimate"))
        .groupBy("parameter_name")
        .agg(percentile("estimate", quantiles).alias("ends"))
    )
    return point_estimates.join(intervals, "parameter_name", "left").select(
        "parameter_name",
        "n_units",
        "repeatability",
        coalesce(get("ends", 0), "repeatability").alias("ci_low"),
        coalesce(get("ends", 1), "repeatability").alias("ci_high"),
    )


def _bootstrap_block_means(block, resamples: int, block_units: int) -> np.ndarray:
    """Return a block's contribution to each resample's mean range. Block -1 holds only the largest-range unit."""
    draws = _compute_worst_unit_draw_counts(block.n_units, resamples)
    if block.block >= 0:
        n_other_units = block.n_units - 1
        draws = block.n_units - draws
        start = 0
        stop = math.ceil(n_other_units / block_units)
        while stop - start > 1:
            middle = (start + stop) // 2
            left_probability = (
                (middle - start)
                * block_units
                / (min(stop * block_units, n_other_units) - start * block_units)
            )
            left_draws = np.random.default_rng([block.seed, start, stop]).binomial(
                draws, left_probability
            )
            draws, start, stop = (
                (left_draws, start, middle)
                if block.block < middle
                else (draws - left_draws, middle, stop)
            )
    values, unit_counts = np.unique(block.ranges, return_counts=True)
    rng = np.random.default_rng([block.seed, block.block + 1, block.block + 1])
    return (
        rng.multinomial(draws, unit_counts / unit_counts.sum()) @ values / block.n_units
    )


def _compute_worst_unit_draw_counts(n_units: int, resamples: int) -> np.ndarray:
    """Return how often each resample draws the largest-range unit, as evenly spaced binomial quantiles.

    A single outlier often determines the interval's upper bound. With random draw counts, that bound
    would jump by the outlier's full contribution from one seed to the next.
    """
    counts = range(min(n_units, 20) + 1)
    pmf = [
        math.comb(n_units, k) * (1 / n_units) ** k * (1 - 1 / n_units) ** (n_units - k)
        for k in counts
    ]
    return np.searchsorted(np.cumsum(pmf), (np.arange(resamples) + 0.5) / resamples)
