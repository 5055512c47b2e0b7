"""Prediction of whether a failed unit will pass its retest, to distinguish tester noise from real defects.

The strongest predictor is the worst limit violation, and its effect is not monotonic: a small violation
is often noise, a large one is a defect, and one that exceeds the full tolerance is a bad contact.
The model is a logistic regression on the bucketed violation and the unit's two previous results.
"""

import logging
from datetime import date
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    when,
)

from gagespark.analyses.production import get_failed_runs
from gagespark.distributed.staging import staged
from gagespark.functions.numbers import (
    normalize_limits,
    percent_of_tolerance,
    is_within_limits,
)
from gagespark.operators.database import filter_measured_outcomes
from gagespark.sources.logs import write_table

logger = logging.getLogger(__name__)

# Bucket edges for the worst limit violation, as a percentage of the tolerance.
MISS_BANDS_PCT = (0, 2, 5, 10, 100, float("inf"))

_N_FEATURES = len(MISS_BANDS_PCT) + 3


def build_failure_features(test_runs: DataFrame, test_outcomes: DataFrame) -> DataFrame:
    """Return each failed run with its `next_passed` label and the `features` available when the run ended."""
    value, (lower, upper) = col("value"), normalize_limits().values()
    violations = (
        filter_measured_outcomes(test_outcomes)
        .where(~is_within_limits())
        .groupBy("test_id")
        .agg(
            F.max(percent_of_tolerance(greatest(lower - value, value - upper))).alias(
                "worst_miss"
            ),
            (F.min("parameter_name") != F.max("parameter_name")).alias(
                "several_missed"
            ),
        )
    )
    bucket_flags = [
        (col("worst_miss") > start) & (col("worst_miss") <= end)
        for start, end in pairwise(MISS_BANDS_PCT)
    ]
    flags = [
        *bucket_flags,
        *map(
            col,
            [
                "several_missed",
                "previous_passed",
                "previous_failed",
                "failed_before_that",
            ],
        ),
    ]
    features = array_to_vector(
        array(*[when(flag, 1.0).otherwise(0.0) for flag in flags])
    )
    failures = get_failed_runs(test_runs).join(violations, "test_id", "left")
    columns = ["test_id", "serial", "test_start_time", "next_start", "next_passed"]
    return failures.select(*columns, features.alias("features"))


def train(failures: DataFrame, output_dir: str) -> None:
    """Fit the model to labelled failures and save it as `retest_model` under `output_dir`.

    One pseudo-observation per class, with weight 0.5, acts as a prior. This keeps the odds finite when
    the training set is small or contains only one class.
    """
    training_data = failures.selectExpr(
        "double(next_passed) AS label", "features", "double(1) AS weight"
    )
    zero_vector = array_to_vector(array_repeat(lit(0.0), _N_FEATURES))
    prior = failures.sparkSession.range(0, 2, 1, 1).select(
        col("id").cast("double"), zero_vector, lit(0.5)
    )
    model = LogisticRegression(
        regParam=0.01, standardization=False, weightCol="weight"
    ).fit(training_data.union(prior))
    model.write().overwrite().save(f"{output_dir}/retest_model")


def score(failures: DataFrame, output_dir: str) -> DataFrame:
    """Predict each failure's `pass_probability` using the model saved under `output_dir`."""
    predictions = LogisticRegressionModel.load(f"{output_dir}/retest_model").transform(
        failures
    )
    probability = vector_to_array("probability")[1].alias("pass_probability")
    return predictions.select("test_id", "serial", "next_passed", probability)


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics for the retested failures: counts, Brier score and ROC AUC."""
    labelled = predictions.where(isnotnull("next_passed")).withColumn(
        "label", col("next_passed").cast("double")
    )
    metrics = staged(
        labelled.agg(
            count("*").alias("n_retested"),
            count_if("next_passed").alias("n_passed"),
            avg((col("pass_probability") - col("label")) ** 2).alias("brier_score"),
        )
    )
    n_retested, n_passed, _ = metrics.first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="pass_probability")
    auc = evaluator.evaluate(labelled) if 0 < n_passed < n_retested else None
    logger.info("area under the ROC curve on %d later retests: %s", n_retested, auc)
    return metrics.withColumn("area_under_roc", lit(auc).cast("double"))


def backtest(
    test_runs: DataFrame, test_outcomes: DataFrame, output_dir: str, cutoff: date
) -> DataFrame:
    """Train on the retests started before `cutoff`, and score the failures on or after that date.

    Writes `retest_model` and its holdout metrics, `retest_model_quality`, under `output_dir`.
    """
    failures = staged(build_failure_features(test_runs, test_outcomes))
    train(failures.where(col("next_start").cast("date") < cutoff), output_dir)
    predictions = score(
        failures.where(col("test_start_time").cast("date") >= cutoff), output_dir
    )
    write_table(quality(predictions), f"{output_dir}/retest_model_quality")
    return predictions
