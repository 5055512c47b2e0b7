"""Test iterative, sampled and sketch-based results against reference implementations."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from gagespark.analyses import uncertainty
from gagespark.analyses.testers import find_connected_tester_groups
from gagespark.plans import monitoring, variants
from gagespark.plans.inputs import read_passing_rows
from tests.comparing import assert_same_rows, get_expected_pandas
from tests.plant import table


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def drop_outliers_iteratively(values, is_outlier):
    iterations = 0
    while (outlier_mask := is_outlier(values)).any():
        values = values[~outlier_mask]
        iterations = iterations + 1
    return values, iterations


def make_units_with_ranges(spark, **ranges):
    rows = [
        (name, str(unit), x)
        for name in ranges
        for unit, size in enumerate(ranges[name])
        for x in (0.0, size)
    ]
    return spark.createDataFrame(
        pd.DataFrame(rows, columns=["parameter_name", "serial", "value"])
    )


def test_trimmed_repeatability_drops_out_of_control_ranges_until_converged(
    spark, data_dir
):
    expected = []
    for name, units in (
        get_expected_pandas("unit_ranges", data_dir)
        .query("n == 3")
        .groupby("parameter_name")
    ):
        inliers, iterations = drop_outliers_iteratively(
            units.value_range, lambda ranges: ranges > 2.574 * ranges.mean()
        )
        expected.append(
            (
                name,
                len(units),
                len(units) - len(inliers),
                iterations,
                inliers.mean(),
                inliers.mean() / 1.714,
            )
        )
    assert_same_rows(variants.trimmed_repeatability(spark, data_dir), expected)


def test_sigma_clipped_limits_are_four_sigma_from_clipped_mean(spark, data_dir):
    outcomes = get_expected_pandas("clean_outcomes", data_dir).query(
        "parameter_name != ''"
    )
    expected = []
    for name, rows in outcomes[np.isfinite(outcomes.value)].groupby("parameter_name"):
        inliers, iterations = drop_outliers_iteratively(
            rows.value, lambda x: (abs(x - x.mean()) > 4 * x.std()) & (x.nunique() > 1)
        )
        mean, std_dev = inliers.mean(), inliers.std()
        std_and_limits = (
            (std_dev, mean - 4 * std_dev, mean + 4 * std_dev)
            if len(inliers) > 1
            else (None, None, None)
        )
        expected.append(
            (name, len(rows), len(inliers), iterations, mean, *std_and_limits)
        )
    assert_same_rows(monitoring.sigma_clipped_limits(spark, data_dir), expected)


def test_approx_quantiles_are_readings_within_rank_tolerance(spark, data_dir):
    values = {
        name: np.sort(rows.value)
        for name, rows in get_expected_pandas("readings", data_dir).groupby(
            "parameter_name"
        )
    }
    quantiles = monitoring.approx_value_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 5 * len(values)
    for name, quantile, n, value in quantiles:
        assert n == len(values[name])
        assert (
            np.abs(np.flatnonzero(values[name] == value) + 1 - quantile * n).min()
            <= 0.0005 * n + 1
        )


def test_approx_distinct_unit_counts_are_within_five_percent(spark, data_dir):
    readings = get_expected_pandas("readings", data_dir).dropna(
        subset="test_start_time"
    )
    months = readings.test_start_time.dt.strftime("%Y-%m")
    periods = pd.concat([readings.assign(period=months), readings.assign(period="all")])
    exact = periods.groupby(["parameter_name", "period"]).serial.agg(
        ["size", "nunique"]
    )
    estimates = (
        monitoring.approx_units_tested(spark, data_dir)
        .toPandas()
        .set_index(exact.index.names)
        .sort_index()
    )
    assert estimates.n_readings.equals(exact["size"])
    assert (
        abs(estimates.approx_units - exact["nunique"])
        <= np.maximum(0.05 * exact["nunique"], 2)
    ).all()


def test_ten_percent_sample_approximates_full_study(spark, medium_dir):
    exact = (
        get_expected_pandas("unit_ranges", medium_dir)
        .groupby("parameter_name")
        .value_range.agg(["size", "mean", "std"])
    )
    estimates = (
        uncertainty.estimate_grr_from_sample(read_passing_rows(spark, medium_dir))
        .toPandas()
        .set_index("parameter_name")
    )
    joined = exact.query("size >= 300").join(estimates)
    expected_std_error = joined["std"] / 1.714 / np.sqrt(joined["size"] / 10)
    assert (
        abs(joined.n_sampled - joined["size"] / 10) <= 1.2 * np.sqrt(joined["size"])
    ).all()
    assert (
        abs(joined.repeatability - joined["mean"] / 1.714) <= 4 * expected_std_error
    ).all()
    assert (joined.standard_error / expected_std_error).median() == pytest.approx(
        1, abs=0.3
    )


def test_sampling_all_units_matches_full_study(spark, odd_dir):
    estimates_df = uncertainty.estimate_grr_from_sample(
        read_passing_rows(spark, odd_dir), fraction=1.0
    ).drop("standard_error")
    assert_same_rows(
        estimates_df,
        get_expected_pandas("repeatability", odd_dir)
        .drop(columns="mean_range")
        .to_numpy(),
    )


def test_bootstrap_intervals_are_consistent_with_standard_error(spark, data_dir):
    ranges = dict(
        list(
            get_expected_pandas("unit_ranges", data_dir)
            .groupby("parameter_name")
            .value_range
        )
    )
    intervals = variants.grr_bootstrap_interval(spark, data_dir).collect()
    assert len(intervals) == len(ranges)
    for name, n_units, estimate, low, high in intervals:
        unit_sigmas = ranges[name] / 1.714
        assert (n_units, estimate) == (
            len(unit_sigmas),
            pytest.approx(unit_sigmas.mean()),
        ) and 0 <= low <= high
        if unit_sigmas.nunique() == 1:
            assert low == estimate == high
        if (unit_sigmas > 0).sum() >= 50:
            assert [low, high] == pytest.approx(
                estimate + np.array([-1.96, 1.96]) * unit_sigmas.sem(),
                abs=unit_sigmas.sem(),
            )


@pytest.mark.parametrize("block_units", [7, 4096])
def test_blockwise_resampling_matches_plain_bootstrap(spark, block_units):
    rng = np.random.default_rng(0)
    ranges = {
        "even": rng.uniform(5, 6, 100),
        "one wild": np.r_[rng.uniform(0, 1, 99), 9.9e37],
        "two": [1.0, 3.0],
    }
    measurements_df = make_units_with_ranges(spark, **ranges)
    bootstrap = partial(
        uncertainty.bootstrap_interval,
        resamples=20_000,
        d2=1.0,
        block_units=block_units,
    )
    intervals = bootstrap(measurements_df).collect()
    for name, n_units, _, low, high in intervals:
        means = rng.choice(ranges[name], (50_000, n_units)).mean(axis=1)
        assert [low, high] == pytest.approx(
            np.percentile(means, [2.5, 97.5]), abs=0.1 * means.std()
        )
    assert_same_rows(bootstrap(measurements_df.repartition(3)), intervals)


def test_tester_groups_match_transitive_closure_of_shared_units(spark, data_dir):
    runs = get_expected_pandas("clean_runs", data_dir)
    runs = runs.query(
        "passed and tester_name != '' and serial not in ('', 'CHECK-UNIT')"
    )
    adjacency = (
        runs.merge(runs, on="serial")
        .groupby("tester_name_x")
        .tester_name_y.agg(set)
        .to_dict()
    )
    reachable = dict(adjacency)
    for _ in adjacency:
        reachable = {
            tester: set().union(*map(adjacency.get, group))
            for tester, group in reachable.items()
        }
    expected = [
        (tester, min(group), len(group), len(adjacency[tester]) - 1)
        for tester, group in reachable.items()
    ]
    assert_same_rows(monitoring.comparable_tester_groups(spark, data_dir), expected)


def test_widely_shared_unit_connects_all_its_testers(spark):
    golden_unit_runs = [
        {"serial_num": "golden", "tester_name": f"T{number:03}"}
        for number in range(150)
    ]
    check_unit_runs = [
        {"serial_num": "CHECK-UNIT", "tester_name": name} for name in ("T000", "alone")
    ]
    runs_df = table(
        spark,
        "test_runs",
        [*golden_unit_runs, *check_unit_runs, {"tester_name": "alone"}],
    )
    expected = [(run["tester_name"], "T000", 150, 149) for run in golden_unit_runs]
    assert_same_rows(
        find_connected_tester_groups(runs_df), [*expected, ("alone", "alone", 1, 0)]
    )
