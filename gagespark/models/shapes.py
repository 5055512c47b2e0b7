"""K-means clustering of the histograms of all testers and parameters into a few typical shapes."""

import logging
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    zip_with,
)

from gagespark.distributed.staging import run_concurrently, staged
from gagespark.functions.numbers import (
    array_sum,
    has_tolerance,
    normalize_limits,
    fraction_where,
)
from gagespark.operators.database import has_tester
from gagespark.sources.logs import write_table

logger = logging.getLogger(__name__)

N_BINS = 10
N_CLUSTERS = 5
MIN_READINGS = 20

# k-means converges to a local optimum, so keep the best of this many seeded restarts.
N_RESTARTS = 6
MAX_ITERATIONS = 100

_SHAPES_PER_TASK = 50_000

_KEYS = ["tester_name", "parameter_name"]


def compute_histogram_shapes(readings: DataFrame) -> DataFrame:
    """Compute `shape`, a normalised ten-bin histogram across the tolerance, for each tester and parameter."""
    lower, upper = normalize_limits().values()
    bin_index = least(
        greatest(floor((col("value") - lower) / (upper - lower) * N_BINS), lit(0)),
        lit(N_BINS - 1),
    )
    shape = array(*[fraction_where(col("band") == i) for i in range(N_BINS)])
    return (
        readings.where(has_tester() & has_tolerance())
        .withColumn("band", bin_index)
        .groupBy(*_KEYS)
        .agg(count("*").alias("n_readings"), shape.alias("shape"))
        .where(col("n_readings") >= MIN_READINGS)
    )


def cluster_shapes(
    readings: DataFrame, output_dir: str, n_clusters: int = N_CLUSTERS
) -> DataFrame:
    """Assign each histogram to a `cluster` and compute its Euclidean `distance` from the centroid.

    The centroids are written to `cluster_shapes` under `output_dir`.
    """
    assignments = _with_cluster(staged(compute_histogram_shapes(readings)), n_clusters)
    mean_shape = array(*[avg(col("shape")[i]) for i in range(N_BINS)])
    centroids = assignments.groupBy("cluster").agg(
        count("*").alias("n_histograms"), mean_shape.alias("mean_shape")
    )
    squared_diffs = zip_with("shape", "mean_shape", lambda x, mean: (x - mean) ** 2)
    distance = sqrt(array_sum(squared_diffs))
    return assignments.join(
        write_table(centroids, f"{output_dir}/cluster_shapes"), "cluster"
    ).select(*_KEYS, "n_readings", "cluster", distance.alias("distance"))


def _with_cluster(shapes: DataFrame, n_clusters: int) -> DataFrame:
    n_shapes, n_distinct = shapes.select(count("*"), count_distinct("shape")).first()
    k = min(n_clusters, n_distinct)
    if k < 2:
        return staged(shapes.withColumn("cluster", lit(0)))
    # Initialisation samples by partition and row order. Derive both from the data alone so runs are reproducible anywhere.
    repartitioned = shapes.repartition(
        1 + n_shapes // _SHAPES_PER_TASK, *_KEYS
    ).sortWithinPartitions(*_KEYS)
    vectors = staged(repartitioned.withColumn("features", array_to_vector("shape")))
    # Spark's k-means fails unless initialisation samples k distinct points, so allow one init step per cluster.
    params = {
        "k": k,
        "initSteps": k,
        "maxIter": MAX_ITERATIONS,
        "predictionCol": "cluster",
    }
    fit_jobs = [
        partial(KMeans(seed=seed, **params).fit, vectors) for seed in range(N_RESTARTS)
    ]
    best_model = min(
        run_concurrently(shapes.sparkSession, *fit_jobs),
        key=lambda model: round(model.summary.trainingCost, 9),
    )
    if best_model.summary.numIter >= MAX_ITERATIONS:
        logger.warning(
            "the clusters of histogram shapes did not converge in %d iterations",
            MAX_ITERATIONS,
        )
    return best_model.transform(vectors)
