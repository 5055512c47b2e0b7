"""Test the fitted models against brute-force reference fits, simulated effects and held-out data."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from gagespark.models import bias, change_points, mixture, retest, variance_components
from gagespark.plans.inputs import read_database, read_readings
from tests.comparing import assert_same_rows, get_expected_pandas
from tests.plant import BASE_TIME


def load_production_readings(data_dir):
    return get_expected_pandas("readings", data_dir).query("serial != 'CHECK-UNIT'")


def make_readings_df(spark, pdf):
    defaults = {
        "parameter_name": "volt",
        "serial": "A",
        "tester_name": "T",
        "lower_limit": -1e3,
        "upper_limit": 1e3,
    }
    return spark.createDataFrame(
        pdf.assign(
            **{name: value for name, value in defaults.items() if name not in pdf}
        )
    )


def one_hot_encode(*labels):
    return pd.get_dummies(pd.Series(list(zip(*labels)))).to_numpy(float)


@pytest.mark.parametrize(
    "tables, max_stops", [("small_dir", 10**6), ("odd_dir", 10**6), ("odd_dir", 0)]
)
def test_tester_bias_matches_penalised_least_squares(spark, request, tables, max_stops):
    data_dir = request.getfixturevalue(tables)
    fitted = bias.fit_tester_bias(read_readings(spark, data_dir), max_stops).toPandas()
    readings = load_production_readings(data_dir).query("tester_name != ''")
    assert len(fitted) == len(readings.groupby(["parameter_name", "tester_name"]))
    for name, rows in readings.groupby("parameter_name"):
        tester_dummies = one_hot_encode(rows.tester_name)
        design = np.hstack([tester_dummies, one_hot_encode(rows.serial)])
        penalty = np.eye(tester_dummies.shape[1], design.shape[1])
        targets = [*(rows.value - rows.value.iat[0]), *np.zeros(len(penalty))]
        expected_bias = np.linalg.lstsq(np.vstack([design, penalty]), targets)[0][
            : len(penalty)
        ]
        shared_serials = rows.serial.where(
            rows.groupby("serial").tester_name.transform("nunique") > 1
        )
        actual = fitted[fitted.parameter_name == name].sort_values("tester_name")
        assert list(actual.bias) == pytest.approx(
            expected_bias, abs=1e-6 * np.ptp(rows.value) + 1e-12
        )
        assert list(actual.n_readings) == list(tester_dummies.sum(axis=0))
        assert list(actual.n_shared) == list(
            shared_serials.groupby(rows.tester_name).nunique()
        )


def test_distributed_bias_solver_matches_single_task_on_long_tester_chain(spark):
    unit = np.repeat(np.arange(25), 2)
    tester = unit + np.tile([0, 1], 25)
    values = np.random.default_rng(0).normal(size=len(unit))
    pdf = pd.DataFrame(
        {"serial": unit.astype(str), "tester_name": tester.astype(str), "value": values}
    )
    # Replicating the readings couples the testers tightly, so the solver needs one iteration per tester.
    readings_df = make_readings_df(spark, pd.concat([pdf] * 40))
    single_task_bias, distributed_bias = (
        {
            row.tester_name: row.bias
            for row in bias.fit_tester_bias(readings_df, max_stops).collect()
        }
        for max_stops in (10**6, 0)
    )
    assert distributed_bias == pytest.approx(single_task_bias, abs=1e-6)


def make_unbalanced_readings(n_units, n_testers):
    """Simulate readings with unit, tester, interaction and repeatability variances of 9, 4, 1 and 0.25."""
    rng = np.random.default_rng(0)
    tester_offsets = rng.normal(size=n_testers)
    tester_offsets *= 2 / tester_offsets.std(ddof=1)
    rows = []
    for unit in range(n_units):
        unit_mean = rng.normal(500, 3)
        for tester in rng.choice(n_testers, rng.integers(1, 4), replace=False):
            values = rng.normal(
                unit_mean + tester_offsets[tester] + rng.normal(),
                0.5,
                rng.integers(1, 4),
            )
            rows += [(f"unit {unit}", f"tester {tester}", value) for value in values]
    return pd.DataFrame(rows, columns=["serial", "tester_name", "value"])


def fit_dense_reml(pdf):
    effects = [
        one_hot_encode(pdf.serial),
        one_hot_encode(pdf.tester_name),
        one_hot_encode(pdf.serial, pdf.tester_name),
    ]
    kernels = np.array([*(effect @ effect.T for effect in effects), np.eye(len(pdf))])
    y = pdf.value.to_numpy() - 500
    variances = np.array([9, 4, 1, 0.25])
    prev_variances = 0
    while not np.allclose(variances, prev_variances, rtol=1e-4):
        precision = np.linalg.inv(np.tensordot(variances, kernels, 1))
        projection = (
            precision - np.outer(precision.sum(0), precision.sum(0)) / precision.sum()
        )
        products = projection @ kernels
        prev_variances = variances
        variances = np.linalg.solve(
            np.einsum("aij,bji->ab", products, products), y @ products @ projection @ y
        )
    return variances


def get_fitted_variances(fit):
    return [fit.var_unit, fit.var_tester, fit.var_interaction, fit.var_repeat]


def test_variance_components_match_dense_reml(spark):
    disconnected_pdf = make_unbalanced_readings(n_units=15, n_testers=3).replace(
        "^", "other ", regex=True
    )
    pdf = pd.concat(
        [make_unbalanced_readings(n_units=40, n_testers=5), disconnected_pdf]
    )
    excluded_pdf = pd.DataFrame(
        {
            "serial": ["unit 0", "CHECK-UNIT"],
            "tester_name": "tester 0",
            "value": [9.9e37, 0],
        }
    )
    fit = variance_components.fit_variance_components(
        make_readings_df(spark, pd.concat([pdf, excluded_pdf]))
    ).first()
    assert (
        fit.n_readings,
        fit.n_excluded,
        fit.n_units,
        fit.n_testers,
        fit.converged,
    ) == (len(pdf), 1, 55, 8, True)
    assert get_fitted_variances(fit) == pytest.approx(fit_dense_reml(pdf), rel=2e-3)


def test_large_connected_design_matches_dense_reml_regardless_of_tester_names(spark):
    rng, n_testers = np.random.default_rng(0), 270
    unit = np.repeat(np.arange(n_testers + 60), 3)
    tester = (unit + np.tile([0, 0, 1], n_testers + 60)) % n_testers
    effects = rng.normal(500, 3, len(unit))[unit] + rng.normal(0, 2, n_testers)[tester]
    values = rng.normal(
        effects + rng.normal(size=(len(unit), n_testers))[unit, tester], 0.5
    )
    pdf = pd.DataFrame(
        {"serial": unit.astype(str), "tester_name": tester.astype(str), "value": values}
    )
    renamed_pdf = pdf.assign(
        parameter_name="renamed",
        tester_name=rng.permutation(n_testers)[tester].astype(str),
    )
    combined_df = make_readings_df(
        spark, pd.concat([pdf.assign(parameter_name="named"), renamed_pdf])
    )
    first_fit, second_fit = variance_components.fit_variance_components(
        combined_df
    ).collect()
    assert (first_fit.n_units, first_fit.n_testers, first_fit.converged) == (
        n_testers + 60,
        n_testers,
        True,
    )
    assert get_fitted_variances(first_fit) == pytest.approx(
        fit_dense_reml(pdf), rel=2e-3
    )
    assert get_fitted_variances(second_fit) == pytest.approx(
        get_fitted_variances(first_fit), rel=1e-5
    )


def test_variance_components_recover_simulated_variances(spark):
    fit = variance_components.fit_variance_components(
        make_readings_df(spark, make_unbalanced_readings(3000, 24))
    ).first()
    assert fit.n_units == 3000 and get_fitted_variances(fit) == pytest.approx(
        [9, 4, 1, 0.25], rel=0.15
    )


def test_unidentifiable_variance_components_are_null(spark):
    names = ["one tester"] * 4 + ["no repeats"] * 2 + ["one unit"] * 2
    pdf = pd.DataFrame(
        {
            "parameter_name": names,
            "serial": list("AABBABAA"),
            "value": [0.0, 2, 10, 12, 1, 2, 1, 3],
        }
    )
    fits_df = variance_components.fit_variance_components(make_readings_df(spark, pdf))
    assert_same_rows(
        fits_df.selectExpr(
            "parameter_name",
            "round(var_unit, 1)",
            "var_tester",
            "var_interaction",
            "round(var_repeat, 2)",
        ),
        [
            ("one tester", 49.0, None, None, 2.0),
            ("no repeats", *[None] * 4),
            ("one unit", None, None, None, 2.0),
        ],
    )


def mixture_log_likelihood_gain(values, weight, low, high, sigma):
    log_probs = [
        np.log(prior) - ((values - mean) / sigma) ** 2 / 2
        for prior, mean in ((weight, low), (1 - weight, high))
    ]
    return (
        np.mean(np.logaddexp(*log_probs) - np.log(sigma), axis=-1)
        + np.log(values.std())
        + 0.5,
        log_probs,
    )


def test_mixture_fit_is_as_good_as_em_with_random_restarts(spark):
    rng = np.random.default_rng(0)
    samples = {
        "one peak": rng.normal(5, 1, 300),
        "two peaks": np.r_[rng.normal(0, 1, 100), rng.normal(5, 1, 300)],
        "needles": np.r_[rng.normal(0, 1e-7, 150), rng.normal(900, 1e-7, 150)],
        "three peaks": rng.normal(np.repeat([0, 6, 20], [200, 200, 12])),
        "one stray": np.r_[rng.normal(0, 1e-3, 300), -50],
        "skewed": rng.exponential(1, 300).round(1),
    }
    insufficient = {
        "few readings": rng.normal(size=99),
        "few values": np.arange(200.0) % 19,
    }
    pdf = pd.concat(
        pd.DataFrame({"parameter_name": name, "value": x})
        for name, x in (samples | insufficient).items()
    )
    fits = mixture.fit_two_component_mixture(make_readings_df(spark, pdf)).collect()
    assert {fit.parameter_name for fit in fits} == set(samples)
    for name, n_readings, *params, gain in fits:
        values = samples[name]
        weight, (low, high), sigma = (
            0.5,
            rng.uniform(values.min(), values.max(), (2, 60, 1)),
            values.std(),
        )
        for _ in range(200):
            log_probs = mixture_log_likelihood_gain(values, weight, low, high, sigma)[1]
            posteriors = [
                np.exp(log_prob - np.logaddexp(*log_probs)) + 1e-200
                for log_prob in log_probs
            ]
            low, high = (
                (posterior @ values / posterior.sum(axis=1))[:, None]
                for posterior in posteriors
            )
            sigma = (
                posteriors[0] * (values - low) ** 2
                + posteriors[1] * (values - high) ** 2
            ).mean(1, keepdims=True) ** 0.5
            weight = posteriors[0].mean(axis=1, keepdims=True).clip(0.1, 0.9)
        assert (
            n_readings == len(values)
            and 0.1 <= params[0] <= 0.9
            and params[1] <= params[2]
        )
        assert gain == pytest.approx(
            mixture_log_likelihood_gain(values, *params)[0], abs=1e-6
        )
        assert gain >= max(
            mixture_log_likelihood_gain(values, weight, low, high, sigma)[0].max()
            - 0.003,
            -1e-9,
        ), name


def test_retest_predictions_have_no_leakage_from_later_runs(spark, odd_dir, output):
    test_runs, test_outcomes = read_database(spark, odd_dir)

    def get_predictions(runs_df):
        scored_df = retest.backtest(runs_df, test_outcomes, output, date(2025, 3, 1))
        return dict(scored_df.select("test_id", "pass_probability").collect())

    truncated = get_predictions(test_runs.where("test_start_time < '2025-03-09 05:00'"))
    full = get_predictions(test_runs)
    assert truncated and truncated == pytest.approx(
        {test_id: full[test_id] for test_id in truncated}
    )


def test_detects_abrupt_changes_and_ignores_drift_temperature_and_spikes(spark):
    rng = np.random.default_rng(0)
    day = np.arange(150)
    temperature = 22 + 4 * np.tanh((day - 70) / 5) + rng.normal(size=len(day))
    series = {
        "step": rng.normal(4.0 * (day >= 60)),
        "step on a drift": rng.normal(day / 10 - 5.0 * (day >= 100)),
        "noisier": rng.normal(0, np.where(day >= 90, 6, 1)),
        "steady": rng.normal(0 * day),
        "drift": rng.normal(day / 10),
        "weather": rng.normal(2 * temperature),
        "spikes": rng.normal(200.0 * np.isin(day, [3, 9, 20, 31])),
        "coarse": rng.normal(0 * day, 0.2).round(),
        "constant": 0.0 * day,
        "stuck for a month": rng.normal(0 * day).round(2) * ((day < 50) | (day >= 80)),
    }
    common_cols = {
        "serial": "CHECK-UNIT",
        "description": "",
        "temperature": temperature,
        "day": day,
    }
    pdf = pd.concat(
        pd.DataFrame({"tester_name": name, "value": values, **common_cols})
        for name, values in series.items()
    )
    start_time_expr = (
        f"TIMESTAMP_NTZ '{BASE_TIME}' + make_dt_interval(day) AS test_start_time"
    )
    readings_df = make_readings_df(spark, pdf).selectExpr("*", start_time_expr)
    detected = (
        change_points.detect_check_unit_changes(readings_df)
        .orderBy("tester_name", "changed_at")
        .collect()
    )

    expected = [
        ("noisier", "noise", 90, 5),
        ("step", "offset", 60, 4),
        ("step on a drift", "offset", 100, -5),
    ]
    expected += [
        ("stuck for a month", "noise", 50, -1),
        ("stuck for a month", "noise", 80, 1),
    ]
    assert [(row.tester_name, row.kind) for row in detected] == [
        change[:2] for change in expected
    ]
    for row, (_, _, change_day, magnitude) in zip(detected, expected):
        assert abs(
            row.changed_at - BASE_TIME - timedelta(days=change_day)
        ) <= timedelta(days=2)
        assert math.isclose(row.after - row.before, magnitude, rel_tol=0.3)


@pytest.fixture(scope="module")
def self_check_changes(spark):
    """Return the change points detected in simulated 400-hour series, with any true change at hour 200.5."""
    rng, series = np.random.default_rng(1), []

    def add_series(
        name,
        hourly_rate_before,
        hourly_rate_after,
        step=0.0,
        noise=1.0,
        curvature=0.0,
        outliers=(),
    ):
        hours = np.r_[
            np.arange(0, 200, 1 / hourly_rate_before),
            np.arange(200, 400, 1 / hourly_rate_after),
        ]
        after_change = hours >= 200.5
        values = rng.normal(
            step * after_change + curvature * (hours / 400) ** 2,
            np.where(after_change, noise, 1),
        )
        values[50 : 50 + 20 * len(outliers) : 20] = outliers
        series.append(
            pd.DataFrame(
                {
                    "tester_name": name,
                    "minute": (60 * hours).round(),
                    "param_value_float": values,
                }
            )
        )

    for i in range(10):
        add_series(f"more frequent {i}", 1, 12)
    add_series("curved drift", 12, 12, curvature=10)
    for density in (1, 12):
        add_series(f"noisier at {density}", density, density, noise=3)
        add_series(
            f"small step at {density}",
            density,
            density,
            step=2,
            outliers=[80, -9.9e37, np.inf],
        )
        add_series(f"huge step at {density}", density, density, step=40)
    measured_at_expr = f"TIMESTAMP_NTZ '{BASE_TIME}' + make_dt_interval(0, 0, int(minute)) AS measured_at"
    readings_df = spark.createDataFrame(pd.concat(series)).selectExpr(
        "*", "'volt' AS parameter_name", measured_at_expr
    )
    return change_points.detect_self_check_changes(readings_df).collect()


def test_higher_sampling_rate_and_nonlinear_drift_are_not_change_points(
    self_check_changes,
):
    assert len(self_check_changes) == 6 and all(
        " at " in row.tester_name for row in self_check_changes
    )


@pytest.mark.parametrize("density", [1, 12])
@pytest.mark.parametrize(
    "name, kind, levels",
    [
        ("noisier", "noise", (1, 3)),
        ("small step", "offset", (0, 2)),
        ("huge step", "offset", (0, 40)),
    ],
)
def test_change_magnitude_is_accurate_at_any_sampling_rate(
    self_check_changes, density, name, kind, levels
):
    (row,) = [
        row for row in self_check_changes if row.tester_name == f"{name} at {density}"
    ]
    assert row.kind == kind and abs(
        row.changed_at - BASE_TIME - timedelta(hours=200.5)
    ) <= timedelta(hours=4)
    assert (row.before, row.after) == pytest.approx(levels, abs=0.35)
    assert row.n_before + row.n_after + row.n_wild == 400 * density and (
        row.n_wild >= 3 or name != "small step"
    )


def test_detects_sustained_step_of_twice_the_tolerance(spark):
    values = np.random.default_rng(0).normal(40.0 * (np.arange(60) >= 30))
    constant_cols = {
        "lower_limit": -10.0,
        "upper_limit": 10.0,
        "description": "",
        "temperature": 22.0,
    }
    df = make_readings_df(
        spark,
        pd.DataFrame(
            {"serial": "CHECK-UNIT", "day": range(60), "value": values, **constant_cols}
        ),
    )
    readings_df = df.selectExpr(
        "*", f"TIMESTAMP_NTZ '{BASE_TIME}' + make_dt_interval(day) AS test_start_time"
    )
    (row,) = change_points.detect_check_unit_changes(readings_df).collect()
    assert (row.changed_at, row.after - row.before) == (
        BASE_TIME + timedelta(days=30),
        pytest.approx(40, abs=1.5),
    )
