"""Multivariate anomaly scoring of test runs against a per-product model, using Mahalanobis distance.

A feature must occur in at least half of a product's runs, so the feature count is at most twice the
average number of parameters per run. This bounds the size of every vector and model in this module.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from gagespark.distributed.joins import join_lookup
from gagespark.distributed.staging import staged
from gagespark.functions.numbers import array_sum, value_range
from gagespark.operators.database import is_production_unit
from gagespark.sources.logs import write_table

# Added to the diagonal of the covariance matrix to keep it invertible when features are perfectly correlated.
RIDGE = 0.01

_PRODUCT_KEYS = ["product_code"]
_RUN_KEYS = ["test_id", "serial", *_PRODUCT_KEYS]


def score_anomalies(levels: DataFrame, output_path: str) -> DataFrame:
    """Fit per-product models to run levels, write them to `product_models` under `output_path`, and score the runs."""
    production_levels = levels.where(is_production_unit() & (col("product_code") != ""))
    levels = staged(production_levels.select(*_RUN_KEYS, "parameter_name", "level"))
    features = staged(_select_features(levels))
    vectors = staged(_build_feature_vectors(levels, features))
    models = write_table(
        features.join(_compute_precision_matrices(vectors), _PRODUCT_KEYS),
        f"{output_path}/product_models",
    )
    return _scores(vectors, models)


def score_runs(levels: DataFrame, models: DataFrame) -> DataFrame:
    """Score new runs with saved models. The score is the squared distance per feature, about 1 for a typical run."""
    return _scores(_build_feature_vectors(levels, models), models)


def _select_features(levels: DataFrame) -> DataFrame:
    """Select each product's non-constant parameters present in at least half of its runs, with mean and stddev."""
    run_counts = levels.groupBy(*_PRODUCT_KEYS).agg(
        count_distinct("test_id").alias("n_runs")
    )
    parameter_stats = levels.groupBy(*_PRODUCT_KEYS, "parameter_name").agg(
        count("*").alias("n"),
        avg("level").alias("mean"),
        stddev_pop("level").alias("std_dev"),
        value_range("level").alias("range"),
    )
    return (
        parameter_stats.where(col("range") > 0)
        .join(run_counts, _PRODUCT_KEYS)
        .where(2 * col("n") >= col("n_runs"))
        .groupBy(*_PRODUCT_KEYS)
        .agg(
            sort_array(collect_list(struct("parameter_name", "mean", "std_dev"))).alias(
                "features"
            )
        )
    )


def _build_feature_vectors(levels: DataFrame, models: DataFrame) -> DataFrame:
    """Build the standardised feature vector `z` for each run of a modelled product, imputing 0 for missing values."""
    features = models.select(
        *_PRODUCT_KEYS, posexplode("features").alias("index", "feature")
    )
    z_score = try_divide(col("level") - col("mean"), col("std_dev"))
    entries = collect_list(when(isnotnull("index"), struct("index", z_score)))
    runs = (
        join_lookup(
            levels,
            features.select(*_PRODUCT_KEYS, "index", "feature.*"),
            [*_PRODUCT_KEYS, "parameter_name"],
            "left",
        )
        .groupBy(*_RUN_KEYS)
        .agg(map_from_entries(entries).alias("present"))
    )
    z = transform(
        sequence(lit(0), "last"),
        lambda index: zeroifnull(try_element_at("present", index)),
    )
    last_indices = models.select(*_PRODUCT_KEYS, (size("features") - 1).alias("last"))
    return join_lookup(runs, last_indices, _PRODUCT_KEYS).select(
        *_RUN_KEYS, z.alias("z")
    )


def _compute_precision_matrices(vectors: DataFrame) -> DataFrame:
    """Compute the inverse covariance matrix of each product's feature vectors."""
    return (
        vectors.select(*_PRODUCT_KEYS, "z")
        .mapInPandas(
            _sum_outer_products,
            "product_code string, entry int, total double, n_runs bigint",
        )
        .groupBy(*_PRODUCT_KEYS, "entry")
        .agg((F.sum("total") / F.sum("n_runs")).alias("covariance"))
        .groupBy(*_PRODUCT_KEYS)
        .applyInPandas(
            _invert_covariance, "product_code string, precision array<array<double>>"
        )
    )


def _scores(vectors: DataFrame, models: DataFrame) -> DataFrame:
    z, n_features = col("z"), size("z")
    squared_distance = _dot(z, transform("precision", lambda row: _dot(row, z)))
    return join_lookup(
        vectors, models.select(*_PRODUCT_KEYS, "precision"), _PRODUCT_KEYS
    ).select(
        *_RUN_KEYS,
        n_features.alias("n_features"),
        (squared_distance / n_features).alias("score"),
    )


def _dot(left: Column, right: Column) -> Column:
    return array_sum(zip_with(left, right, lambda a, b: a * b))


def _sum_outer_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for product, runs in batch.groupby("product_code"):
            z = np.stack(runs["z"])
            totals = (z.T @ z).ravel()
            entries = pd.DataFrame({"entry": np.arange(totals.size), "total": totals})
            yield entries.assign(product_code=product, n_runs=len(z))


def _invert_covariance(entries: pd.DataFrame) -> pd.DataFrame:
    n_features = round(len(entries) ** 0.5)
    covariance = (
        entries.sort_values("entry")["covariance"]
        .to_numpy()
        .reshape(n_features, n_features)
    )
    precision = np.linalg.inv(covariance + RIDGE * np.eye(n_features))
    return pd.DataFrame(
        {
            "product_code": entries["product_code"].iat[0],
            "precision": [precision.tolist()],
        }
    )
