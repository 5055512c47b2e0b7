"""Variance component estimation from observational production data, using restricted maximum likelihood (REML).

A reading is modelled as a mean plus independent normal effects for the unit, the tester, their interaction
and the repeat. Unit effects are integrated out of the likelihood in closed form. A unit's remaining term
depends only on its design (its reading counts per tester), so Spark aggregates units by design and tester
pair. One likelihood per parameter is then maximised exactly from those sums, whose number scales with the
testers rather than the units. Each connected component of testers, linked by shared units, is solved separately.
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
    count_if,
    explode,
    isnull,
    posexplode,
    sort_array,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from gagespark.distributed.joins import LookupTable
from gagespark.distributed.sizing import repartition_if_needed, estimate_num_partitions
from gagespark.distributed.staging import group_across_cores, staged
from gagespark.functions.numbers import has_tolerance, is_near_limits
from gagespark.models.routes import build_unit_routes
from gagespark.operators.database import has_tester, is_production_unit

EFFECTS = ("unit", "tester", "interaction")

_SIZE_COLUMNS = ["n_readings", "n_units", "n_testers"]

_FIT_SCHEMA = (
    "parameter_name string, n_readings bigint, n_units bigint, n_testers bigint, "
    "var_unit double, var_tester double, var_interaction double, var_repeat double, converged boolean"
)

# Bounds on the log ratio of an effect's variance to the repeat variance. The lower bound maps to a ratio of 0.
_LOG_RATIO_BOUNDS = (-14.0, 20.0)


def fit_variance_components(readings: DataFrame) -> DataFrame:
    """Return the sample sizes, the variance of each effect and a `converged` flag for each parameter.

    Check units are excluded because they are not a single physical unit. Values more than a full tolerance
    outside their limits are excluded as bad contacts and counted in `n_excluded`. A component is null if the
    design confounds it with another one, which then absorbs it. All components are null if no unit has two
    different readings on the same tester. `grr_pct` is the gauge's percentage of the total standard deviation.
    """
    valid_value = when(is_near_limits() | ~has_tolerance(), col("value")).alias("value")
    production = readings.where(is_production_unit() & has_tester())
    production = staged(
        production.select("parameter_name", "serial", "tester_name", valid_value)
    )
    agg_exprs = [
        avg("value").alias("centre"),
        count_if(isnull("value")).alias("n_excluded"),
    ]
    parameter_stats = LookupTable(
        production.groupBy("parameter_name").agg(*agg_exprs), ["parameter_name"]
    )
    # Centre the values to avoid losing precision in the sums of products.
    centred = parameter_stats.join(production.dropna()).withColumn(
        "value", col("value") - col("centre")
    )
    by_unit = repartition_if_needed(
        centred,
        estimate_num_partitions(production.sparkSession, production.count()),
        "serial",
        "parameter_name",
    )
    sums = _tester_pair_sums(build_unit_routes(by_unit, ["parameter_name"]))
    gauge_variance = (
        col("var_repeat") + zeroifnull("var_tester") + zeroifnull("var_interaction")
    )
    return (
        group_across_cores(sums, "parameter_name")
        .applyInPandas(_fit_reml, _FIT_SCHEMA)
        .withColumn(
            "grr_pct",
            100 * sqrt(try_divide(gauge_variance, gauge_variance + col("var_unit"))),
        )
        .join(parameter_stats.table.drop("centre"), "parameter_name", "right")
        .fillna(0, _SIZE_COLUMNS)
    )


def _tester_pair_sums(unit_routes: DataFrame) -> DataFrame:
    """Aggregate units by parameter, design, tester pair (including self-pairs) and reading counts `n_a` and `n_b`."""
    return (
        unit_routes.select(
            "*",
            xxhash64(sort_array("stops.n")).alias("design"),
            explode("stops").alias("a"),
        )
        .select(
            "parameter_name", "design", "a", posexplode("stops").alias("stop_no", "b")
        )
        .groupBy(
            "parameter_name",
            "design",
            *[col(f"{side}.tester_name").alias(f"tester_{side}") for side in "ab"],
            *[col(f"{side}.n").alias(f"n_{side}") for side in "ab"],
        )
        .agg(
            count("*").alias("units"),
            count_if(col("stop_no") == 0).alias("first_stops"),
            F.sum("b.level").alias("levels"),
            F.sum(col("a.level") * col("b.level")).alias("products"),
            F.sum("b.squares").alias("repeat_squares"),
        )
    )


class _RestrictedLikelihood:
    """The restricted likelihood of one parameter, with the repeat variance profiled out."""

    def __init__(self, sums: pd.DataFrame):
        self.design = pd.factorize(sums["design"])[0]
        self.a, testers = pd.factorize(sums["tester_a"])
        self.b = testers.get_indexer(sums["tester_b"])
        self.n_a, self.n_b, self.units, self.levels, self.products = (
            sums[name].to_numpy(float)
            for name in ("n_a", "n_b", "units", "levels", "products")
        )
        # Self-pairs (the diagonal entries) hold the per-tester sums.
        self.own = self.a == self.b
        self.design_units = np.bincount(self.design, self.own * sums["first_stops"])
        self.repeat_squares = sums["repeat_squares"][self.own].sum()
        self.n_readings, self.n_units = int(self.own @ (self.units * self.n_a)), int(
            self.design_units.sum()
        )
        self.n_testers = len(testers)
        self.system = _BlockSystem(self.a, self.b)

    def identifiable(self) -> np.ndarray:
        """Return a boolean mask of the `EFFECTS` that are identifiable from the design."""
        has_shared_units = not self.own.all()
        has_multi_unit_tester = self.own @ self.units > self.n_testers
        tester_identifiable = self.n_testers > 1 and (
            has_shared_units or has_multi_unit_tester
        )
        return np.array(
            [
                self.n_units > 1,
                tester_identifiable,
                has_shared_units and has_multi_unit_tester,
            ]
        )

    def evaluate(self, ratios: np.ndarray) -> tuple[float, float]:
        """Return -2 times the log-likelihood, and the repeat variance, at the given variance ratios."""
        unit_ratio, tester_ratio, interaction_ratio = ratios
        weight_a = 1 / (interaction_ratio + 1 / self.n_a)
        weight_b = 1 / (interaction_ratio + 1 / self.n_b)
        design_weight = (
            np.bincount(self.design, self.own * self.units * weight_a)
            / self.design_units
        )
        # Inverse covariance of one unit's levels, conditional on the tester effects.
        precision = (
            self.own * weight_a
            - (unit_ratio / (1 + unit_ratio * design_weight))[self.design]
            * weight_a
            * weight_b
        )

        information = self.units * precision
        score = np.bincount(self.a, precision * self.levels)
        rhs = np.column_stack([np.bincount(self.a, information), score])
        solution, log_determinant = self.system.solve(tester_ratio * information, rhs)
        mean_weights, adjusted_scores = solution.T
        explained_squares = (
            tester_ratio * score @ adjusted_scores
            + adjusted_scores.sum() ** 2 / mean_weights.sum()
        )
        rss = self.repeat_squares + precision @ self.products - explained_squares
        total_log_determinant = (
            self.design_units @ np.log1p(unit_ratio * design_weight)
            - (self.own * self.units) @ np.log(weight_a)
            + log_determinant
            + np.log(mean_weights.sum())
        )
        return total_log_determinant + (self.n_readings - 1) * np.log(rss), rss / (
            self.n_readings - 1
        )


class _BlockSystem:
    """The linear system (I + M) x = y for a symmetric M with entries at (`a`, `b`), solved per connected component."""

    def __init__(self, a: np.ndarray, b: np.ndarray):
        component = np.arange(a.max() + 1)
        while (component[a] != component[b]).any():
            np.minimum.at(component, a, component[b])
            component = component[component]
        local_idx = pd.Series(component).groupby(component).cumcount().to_numpy()
        members_by_label, entries_by_label = (
            pd.Series(labels).groupby(labels).indices
            for labels in (component, component[a])
        )
        self.blocks = [
            (
                members_by_label[label],
                entries,
                local_idx[a[entries]] * len(members_by_label[label])
                + local_idx[b[entries]],
            )
            for label, entries in entries_by_label.items()
        ]

    def solve(self, values: np.ndarray, rhs: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the solutions and the log-determinant. Values at duplicate matrix positions are summed."""
        solution = np.empty_like(rhs)
        log_determinant = 0.0
        for members, entries, flat_indices in self.blocks:
            size = len(members)
            block = np.eye(size) + np.bincount(
                flat_indices, values[entries], size**2
            ).reshape(size, size)
            solution[members] = np.linalg.solve(block, rhs[members])
            log_determinant += np.linalg.slogdet(block)[1]
        return solution, log_determinant


def _fit_reml(sums: pd.DataFrame) -> pd.DataFrame:
    likelihood = _RestrictedLikelihood(
        sums.sort_values(["design", "tester_a", "tester_b", "n_a", "n_b"])
    )
    design_summary = (
        sums["parameter_name"].iat[0],
        likelihood.n_readings,
        likelihood.n_units,
        likelihood.n_testers,
    )
    if not likelihood.repeat_squares > 0:
        return pd.DataFrame([(*design_summary, *[None] * 5)])
    is_identifiable = likelihood.identifiable()

    def to_ratios(log_ratios: np.ndarray) -> np.ndarray:
        ratios = np.zeros(len(EFFECTS))
        ratios[is_identifiable] = np.exp(log_ratios) - np.exp(_LOG_RATIO_BOUNDS[0])
        return ratios

    log_ratios, converged = _minimise(
        lambda x: likelihood.evaluate(to_ratios(x))[0], np.zeros(is_identifiable.sum())
    )
    var_repeat = likelihood.evaluate(to_ratios(log_ratios))[1]
    return pd.DataFrame(
        [
            (
                *design_summary,
                *np.where(is_identifiable, to_ratios(log_ratios) * var_repeat, np.nan),
                var_repeat,
                converged,
            )
        ]
    )


def _minimise(
    objective: Callable[[np.ndarray], float], point: np.ndarray, max_steps: int = 100
) -> tuple[np.ndarray, bool]:
    """Minimise `objective` within `_LOG_RATIO_BOUNDS` by Newton's method, with finite differences and step halving."""
    eps = 1e-2
    offsets, value = eps * np.eye(len(point)), objective(point)
    for _ in range(max_steps):
        f_plus, f_minus = (
            np.array([objective(point + sign * offset) for offset in offsets])
            for sign in (1, -1)
        )
        second_diffs = np.diag(f_plus - 2 * value + f_minus)
        for i, j in zip(*np.triu_indices(len(point), 1)):
            second_diffs[i, j] = second_diffs[j, i] = (
                objective(point + offsets[i] + offsets[j])
                - f_plus[i]
                - f_plus[j]
                + value
            )
        if not np.isfinite(second_diffs).all():
            break
        eigvals, eigvecs = np.linalg.eigh(second_diffs / eps**2)
        step = eigvecs @ np.clip(
            eigvecs.T
            @ (f_minus - f_plus)
            / (2 * eps)
            / np.maximum(np.abs(eigvals), 1e-9),
            -3,
            3,
        )
        trials = (
            np.clip(point + step / 2**halvings, *_LOG_RATIO_BOUNDS)
            for halvings in range(12)
        )
        accepted = next(
            (
                (trial, trial_value)
                for trial in trials
                if (trial_value := objective(trial)) < value - 1e-7
            ),
            None,
        )
        if accepted is None:
            return point, True
        point, value = accepted
    return point, False
