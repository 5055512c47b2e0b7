"""Change point detection for a tester's offset and noise, based on its readings of a stable reference.

Linear drift, air temperature, isolated outliers and changes in check frequency do not warrant a new
study, so the model controls for them. Spark excludes the outliers and aggregates each series into
hourly sufficient statistics, so a task only processes one row per hour.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    lag,
    lit,
    nullifzero,
    regr_sxx,
    regr_sxy,
    shiftright,
    size,
    sort_array,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from gagespark.distributed.ordering import with_bounded_window_columns
from gagespark.distributed.staging import group_across_cores
from gagespark.functions.clock import (
    timestamp_to_micros,
    micros_to_timestamp,
    floor_timestamp,
    duration_to_micros,
)
from gagespark.functions.numbers import has_tolerance
from gagespark.functions.text import trimmed
from gagespark.operators.database import has_tester, is_check_unit

# Minimum number of non-empty hours on each side of a change point.
MIN_SEGMENT = 8

# Minimum likelihood-ratio statistic (twice the log ratio) for a change point, on top of a series length penalty.
MIN_EVIDENCE = 14.0

# Smallest changes that warrant a new study: an offset step in standard deviations, and a noise ratio.
MIN_STEP = 1.0
MIN_NOISE_FACTOR = 1.4

# A reading is an outlier if it deviates from the rolling median by more than this many median successive differences.
OUTLIER_DIFFERENCE_FACTOR = 5

# Instruments report an overload as 9.9e37.
OVERLOAD_THRESHOLD = 9e37

# Window sizes, in readings per side, for the rolling median and for the median successive difference.
_LEVEL_REACH, _NOISE_REACH = 3, 12

_CHANGE_POINT_SCHEMA = (
    "changed_at bigint, kind string, before double, after double, n_before bigint, n_after bigint, "
    "evidence double, n_wild bigint"
)


def detect_check_unit_changes(readings: DataFrame) -> DataFrame:
    """Detect change points in check unit readings by tester, parameter and description. Requires `temperature`."""
    check_readings = readings.where(is_check_unit() & has_tester() & has_tolerance())
    keys = ["tester_name", "parameter_name", "description"]
    return detect_change_points(
        check_readings.withColumnRenamed("test_start_time", "measured_at"), keys
    )


def detect_self_check_changes(monitor_readings: DataFrame) -> DataFrame:
    """Detect change points in the testers' automatic readings of their built-in standards, by tester and parameter."""
    keys = ["tester_name", "parameter_name"]
    self_checks = monitor_readings.select(
        *map(trimmed, keys), "measured_at", col("param_value_float").alias("value")
    )
    valid_checks = self_checks.where(has_tester() & (col("parameter_name") != ""))
    return detect_change_points(
        valid_checks.withColumn("temperature", lit(None).cast("double")), keys
    )


def detect_change_points(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per change point in each `value` series, timestamped at the first reading of the following hour.

    `before` and `after` hold the level on each side when `kind` is `offset`, and the standard deviation of a
    single reading when it is `noise`. `n_before` and `n_after` count the readings up to the adjacent change of
    the same kind. `n_wild` counts the series' readings that were excluded as isolated outliers, overloads or
    non-finite values. A sustained step of any size is not treated as an outlier. Readings with a null `value`
    or `measured_at` are dropped, and the rest are deduplicated.
    """
    readings = readings.select(*keys, "measured_at", "value", "temperature").dropna(
        subset=["measured_at", "value"]
    )
    value, temperature = (
        when(~col("wild"), col(name)) for name in ("value", "temperature")
    )
    hourly_stats = (
        _with_outlier_flag(readings.distinct(), keys)
        .groupBy(
            *keys, floor_timestamp("measured_at", timedelta(hours=1)).alias("hour")
        )
        .agg(
            F.min(timestamp_to_micros("measured_at")).alias("start"),
            count_if("wild").alias("n_wild"),
            F.min(nullifzero("difference")).alias("resolution"),
            count(value).alias("n"),
            avg(value).alias("level"),
            (var_pop(value) * count(value)).alias("syy"),
            avg(temperature).alias("temperature"),
            zeroifnull(regr_sxx(value, temperature)).alias("sxx"),
            zeroifnull(regr_sxy(value, temperature)).alias("sxy"),
        )
    )

    def find_changes(series: pd.DataFrame) -> pd.DataFrame:
        valid_hours = series[series["n"] > 0].sort_values("start")
        if len(valid_hours) < 2 * MIN_SEGMENT or not series["resolution"].min() > 0:
            return pd.DataFrame()
        key = series[list(keys)].iloc[0]
        n_outliers = series["n_wild"].sum()
        return pd.DataFrame(
            (*key, *change, n_outliers)
            for change in _HourlySeries(
                valid_hours, series["resolution"].min()
            ).changes()
        )

    schema = ", ".join([*(f"{key} string" for key in keys), _CHANGE_POINT_SCHEMA])
    changes = group_across_cores(hourly_stats.drop("hour"), *keys).applyInPandas(
        find_changes, schema
    )
    # Timestamps are passed as integer microseconds because pandas cannot represent sentinel dates such as year 9999.
    changed_at = micros_to_timestamp(col("changed_at"))
    return changes.withColumns(
        {"changed_at": changed_at, "change_date": changed_at.cast("date")}
    )


def _with_outlier_flag(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the outlier flag `wild` and the absolute `difference` from the previous reading.

    A rolling median tracks a sustained step without lag, so such a step is not flagged.
    """
    valid_value = when(F.abs("value") < OVERLOAD_THRESHOLD, col("value"))

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "difference": F.abs(valid_value - lag(valid_value).over(window)),
            "around": collect_list(valid_value).over(
                window.rowsBetween(-_LEVEL_REACH, _LEVEL_REACH)
            ),
            "earlier": collect_list(valid_value).over(
                window.rowsBetween(-_NOISE_REACH, -1)
            ),
            "later": collect_list(valid_value).over(
                window.rowsBetween(1, _NOISE_REACH)
            ),
        }

    def array_median(values: Column) -> Column:
        return get(sort_array(values), shiftright(size(values), 1))

    def median_successive_difference(array_col: str) -> Column:
        differences = zip_with(
            array_col, F.slice(array_col, 2, _NOISE_REACH), lambda x, y: F.abs(x - y)
        )
        return when(size(array_col) > _NOISE_REACH / 2, array_median(differences))

    order_by = ["measured_at", xxhash64("value", "temperature")]
    windowed = with_bounded_window_columns(
        readings,
        keys,
        order_by,
        build_window_columns,
        before=_NOISE_REACH,
        after=_NOISE_REACH,
    )
    threshold = OUTLIER_DIFFERENCE_FACTOR * greatest(
        median_successive_difference("earlier"), median_successive_difference("later")
    )
    return windowed.withColumn(
        "wild",
        coalesce(
            F.abs(valid_value - array_median(col("around"))) > threshold,
            valid_value.isNull(),
        ),
    )


class _HourlySeries:
    """Hourly statistics of one series. Each hourly mean is weighted by its reading count over the local variance."""

    def __init__(self, hours: pd.DataFrame, resolution: float):
        self.start = hours["start"].to_numpy()
        self.n = hours["n"].to_numpy()
        self.centre = hours["level"].median()
        self.level = hours["level"].to_numpy() - self.centre
        self.syy, self.sxy, self.sxx = (
            hours[name].to_numpy() for name in ("syy", "sxy", "sxx")
        )
        self.days = (self.start - self.start[0]) / duration_to_micros(timedelta(days=1))
        self.warmth = (
            (hours["temperature"] - hours["temperature"].mean()).fillna(0.0).to_numpy()
        )
        self.needed = MIN_EVIDENCE + 2 * np.log(len(hours))
        # Floor the noise at half the gauge resolution. Otherwise a run of identical readings would count as a change.
        self.floor = max(resolution / 2, 1e-6 * np.abs(self.level).max()) ** 2

    def changes(self) -> Iterator[tuple]:
        """Yield the offset and noise changes. Their estimates depend on each other, so each is fitted twice."""
        sum_squares, dof = self._noise_sums(0.0, [])
        is_inlier = sum_squares / dof <= np.quantile(sum_squares / dof, 0.95)
        variance = np.full(
            len(self.n), sum_squares[is_inlier].sum() / dof[is_inlier].sum()
        )
        for _ in range(2):
            offset_steps, temp_coef = self._steps(variance + self.floor)
            sum_squares, dof = self._noise_sums(temp_coef, offset_steps)
            noise_steps = _find_variance_change_points(
                sum_squares + self.floor * dof, dof, self.needed
            )
            segment_starts = [0, *noise_steps]
            segment_variances = np.add.reduceat(
                sum_squares, segment_starts
            ) / np.add.reduceat(dof, segment_starts)
            variance = np.repeat(
                segment_variances, np.diff([*segment_starts, len(self.n)])
            )

        for idx, sizes in self._with_sizes(offset_steps):
            before, after, evidence = offset_steps[idx]
            yield self.start[
                idx
            ], "offset", self.centre + before, self.centre + after, *sizes, evidence
        for idx, sizes in self._with_sizes(noise_steps):
            min_variance, max_variance = (
                np.sort(variance[idx - 1 : idx + 1]) + self.floor
            )
            if max_variance >= MIN_NOISE_FACTOR**2 * min_variance:
                yield self.start[idx], "noise", *np.sqrt(
                    variance[idx - 1 : idx + 1]
                ), *sizes, noise_steps[idx]

    def _noise_sums(
        self, temp_coef: float, steps: Iterable[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each hour's noise sum of squares and degrees of freedom.

        Both combine the within-hour variation with the difference from the previous hour. Successive differences
        overlap, so each is weighted by two thirds. Hours that may contain a step are masked out.
        """
        within_squares = np.maximum(
            self.syy - 2 * temp_coef * self.sxy + temp_coef**2 * self.sxx, 0
        )
        diff_squares = np.diff(self.level - temp_coef * self.warmth) ** 2 / (
            1 / self.n[1:] + 1 / self.n[:-1]
        )
        mask = np.ones(len(self.n))
        for idx in steps:
            mask[idx - 1 : idx + 2] = 0
        return mask * (
            within_squares + 2 / 3 * np.r_[diff_squares[0], diff_squares]
        ), mask * (self.n - 1 + 2 / 3)

    def _steps(
        self, variance: np.ndarray
    ) -> tuple[dict[int, tuple[float, float, float]], float]:
        """Return each abrupt step's (level before, level after, evidence) by index, and the temperature coefficient."""
        hour_idx = np.arange(len(self.n))
        weight = self.n / variance
        evidence, transition_hours = self._candidate_steps(np.sqrt(weight))
        weight[transition_hours] = 0
        design = np.column_stack(
            [
                np.ones(len(hour_idx)),
                self.days,
                self.warmth,
                *[hour_idx >= idx for idx in evidence],
            ]
        )
        _, drift, temp_coef, *jumps = coefs = np.linalg.lstsq(
            design * weight[:, None] ** 0.5, self.level * weight**0.5
        )[0]

        # With enough readings, nonlinear drift is also fitted as steps. A real step must show in the adjacent hours.
        detrended = self.level - drift * self.days - temp_coef * self.warmth
        steps = {}
        for idx, jump in zip(evidence, jumps):
            windows = slice(idx - MIN_SEGMENT, idx), slice(idx, idx + MIN_SEGMENT)
            before, after = (
                np.average(detrended[window], weights=weight[window])
                for window in windows
            )
            std_error = np.sqrt(sum(1 / weight[window].sum() for window in windows))
            is_abrupt = abs(after - before - jump) <= max(abs(jump) / 2, 3 * std_error)
            if is_abrupt and jump**2 >= MIN_STEP**2 * max(
                variance[window].max() for window in windows
            ):
                steps[idx] = (
                    design[idx] @ coefs - jump,
                    design[idx] @ coefs,
                    evidence[idx],
                )
        return steps, temp_coef

    def _candidate_steps(
        self, sqrt_weight: np.ndarray
    ) -> tuple[dict[int, float], list[int]]:
        """Find steps by forward selection, adding the best one to the regression until none exceeds the threshold.

        Returns each step's evidence by index, and the adjacent hours that may contain readings from both levels.
        """
        hour_idx = np.arange(len(sqrt_weight))
        residual = self.level * sqrt_weight
        step_sq_norms = _reverse_cumsum(sqrt_weight**2)
        basis = np.zeros((0, len(sqrt_weight)))
        evidence, transition_hours = {}, []
        is_candidate = (hour_idx >= MIN_SEGMENT) & (
            hour_idx <= len(hour_idx) - MIN_SEGMENT
        )
        regressors = [np.ones(len(hour_idx)), self.days, self.warmth]
        while True:
            for regressor in regressors:
                direction = regressor * sqrt_weight - basis.T @ (
                    basis @ (regressor * sqrt_weight)
                )
                if (norm := np.linalg.norm(direction)) > 1e-9 * np.linalg.norm(
                    regressor * sqrt_weight
                ):
                    basis = np.vstack([basis, direction / norm])
                    residual = residual - basis[-1] * (basis[-1] @ residual)
                    step_sq_norms = (
                        step_sq_norms - _reverse_cumsum(basis[-1] * sqrt_weight) ** 2
                    )
            rss_reduction = (
                is_candidate
                * _reverse_cumsum(residual * sqrt_weight) ** 2
                / np.maximum(step_sq_norms, 1e-3 * sqrt_weight.min() ** 2)
            )
            best_idx = int(rss_reduction.argmax())
            if not rss_reduction[best_idx] > self.needed:
                return evidence, transition_hours
            evidence[best_idx] = rss_reduction[best_idx]
            is_candidate &= np.abs(hour_idx - best_idx) >= MIN_SEGMENT
            adjacent_hours = [
                idx for idx in (best_idx - 1, best_idx) if self.n[idx] > 1
            ]
            transition_hours += adjacent_hours
            regressors = [
                hour_idx >= best_idx,
                *[hour_idx == idx for idx in adjacent_hours],
            ]

    def _with_sizes(
        self, steps: Iterable[int]
    ) -> Iterator[tuple[int, tuple[int, int]]]:
        """Pair each step index, in ascending order, with the reading counts of the segments before and after it."""
        sizes = np.add.reduceat(self.n, [0, *sorted(steps)])
        return zip(sorted(steps), zip(sizes, sizes[1:]))


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return values[::-1].cumsum()[::-1]


def _find_variance_change_points(
    sum_squares: np.ndarray, dof: np.ndarray, penalty: float
) -> dict[int, float]:
    """Return the evidence for each variance change by index, using optimal partitioning with a `penalty` per change."""
    cum_squares = np.r_[0, sum_squares.cumsum()]
    cum_dof = np.r_[0, dof.cumsum()]
    min_variance = (sum_squares[dof > 0] / dof[dof > 0]).min()

    def segment_cost(start: np.ndarray | int, stop: int) -> np.ndarray:
        """Return -2 times the log-likelihood of a constant-variance segment."""
        segment_dof = cum_dof[stop] - cum_dof[start]
        return segment_dof * np.log(
            np.maximum(
                (cum_squares[stop] - cum_squares[start]) / segment_dof, min_variance
            )
        )

    min_cost = np.r_[0, np.full(len(sum_squares), np.inf)]
    last_change = np.zeros(len(cum_squares), dtype=int)
    for stop in range(MIN_SEGMENT, len(cum_squares)):
        starts = np.arange(stop - MIN_SEGMENT + 1)
        costs = min_cost[starts] + segment_cost(starts, stop) + penalty
        min_cost[stop], last_change[stop] = costs.min(), costs.argmin()
    bounds = [len(sum_squares)]
    while bounds[0] > 0:
        bounds.insert(0, int(last_change[bounds[0]]))
    splits = zip(bounds, bounds[1:], bounds[2:])
    return {
        idx: segment_cost(start, stop)
        - segment_cost(start, idx)
        - segment_cost(idx, stop)
        for start, idx, stop in splits
    }
