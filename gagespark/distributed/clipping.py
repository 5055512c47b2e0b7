"""Exact iterative outlier clipping per group, in few passes over the data.

Each pass aggregates a group's remaining values into a bounded number of buckets with their moments,
minimum and maximum. Clipping can iterate on these summaries alone as long as the bounds fall between
buckets. Only a bound inside a bucket requires another pass, which re-buckets a narrower range.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    lit,
    log2,
    signum,
    try_divide,
    var_pop,
)

from gagespark.distributed.joins import join_lookup
from gagespark.distributed.staging import staged

# Maps the mean and sample standard deviation to the inclusive lower and upper bounds of the values to keep.
ClipRule = Callable[[float, float], tuple[float, float]]

NUM_BUCKETS = 16_384

# The value range is unknown in the first pass, so it uses log-scale buckets, this many per power of two.
_BUCKETS_PER_OCTAVE = 8

_STATE_SCHEMA = (
    "key string, n_values bigint, rounds int, least double, greatest double, "
    "settled boolean, n_kept bigint, mean double, std_dev double"
)


def clip_until_converged(
    df: DataFrame,
    key_col: str,
    value_col: str,
    rule: ClipRule,
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Iteratively drop each group's values outside the bounds from `rule`, until none are dropped.

    Expects string keys and finite values. Returns `n_values`, `n_kept`, the number of `rounds` that
    dropped values, and the `mean` and sample `std_dev` of the values kept. A group with a single
    distinct value is never clipped.
    """
    df = staged(df.select(col(key_col).alias("key"), col(value_col).alias("value")))
    log_bucket = floor(log2(F.abs("value")) * _BUCKETS_PER_OCTAVE)
    initial_df = df.withColumns({"n_values": lit(0), "rounds": lit(0)})
    state = staged(_run_clipping_pass(initial_df, rule, signum("value"), log_bucket))

    normalized_value = try_divide(
        col("value") - col("least"), col("greatest") - col("least")
    )
    while not (unconverged := state.where(~col("settled"))).isEmpty():
        remaining = join_lookup(df, unconverged, ["key"]).where(
            "value BETWEEN least AND greatest"
        )
        updated_state = _run_clipping_pass(
            remaining, rule, floor(normalized_value * num_buckets)
        )
        state = staged(state.where("settled").union(updated_state))
    return state.select(
        col("key").alias(key_col), "n_values", "n_kept", "rounds", "mean", "std_dev"
    )


def _run_clipping_pass(remaining: DataFrame, rule: ClipRule, *bucket_cols) -> DataFrame:
    bucket_stats = remaining.groupBy("key", "n_values", "rounds", *bucket_cols).agg(
        count("*").alias("n"),
        avg("value").alias("centre"),
        var_pop("value").alias("variance"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    bucket_stats = bucket_stats.select(
        "key", "n_values", "rounds", "n", "centre", "variance", "least", "greatest"
    )
    return bucket_stats.groupBy("key").applyInPandas(
        lambda group: _cut(group, rule), _STATE_SCHEMA
    )


def _cut(buckets: pd.DataFrame, rule: ClipRule) -> pd.DataFrame:
    """Apply the rule to one group's buckets until it converges or a bound falls inside a bucket."""
    key, n_values, rounds = (
        buckets[name].iat[0] for name in ("key", "n_values", "rounds")
    )
    n_values = n_values or buckets["n"].sum()
    bucket_stats = np.array(
        [buckets[name] for name in ("n", "centre", "variance", "least", "greatest")]
    )
    while True:
        counts, means, variances, mins, maxs = bucket_stats
        total_count = counts.sum()
        if mins.min() == maxs.max():
            mean = mins.min()
            std_dev = 0.0 if total_count > 1 else None
            break
        mean = counts @ means / total_count
        std_dev = np.sqrt(
            counts @ (variances + (means - mean) ** 2) / (total_count - 1)
        )
        low, high = rule(mean, std_dev)
        has_outliers = (mins < low) | (maxs > high)
        if not has_outliers.any():
            break
        rounds += 1
        overlaps_bounds = (maxs >= low) & (mins <= high)
        if (has_outliers & overlaps_bounds).any():
            bounds = max(low, mins[overlaps_bounds].min()), min(
                high, maxs[overlaps_bounds].max()
            )
            return pd.DataFrame(
                [(key, n_values, rounds, *bounds, False, None, None, None)]
            )
        bucket_stats = bucket_stats[:, overlaps_bounds]
    return pd.DataFrame(
        [(key, n_values, rounds, None, None, True, int(total_count), mean, std_dev)]
    )
