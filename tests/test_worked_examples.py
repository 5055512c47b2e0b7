"""Test each analysis on a few synthetic rows against hand-calculated results, without using SQL."""

import math
from datetime import date, timedelta

import pytest

from gagespark.plans import audits, monitoring, variants
from tests.comparing import assert_same_rows
from tests.plant import BASE_TIME, write_tables

D2 = 1.714
CHECK_UNIT_SERIAL = "CHECK-UNIT"


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, *args, **tables: query(
        spark, write_tables(tmp_path / "tables", **tables), *args
    )


def timestamp_at_day(day):
    return BASE_TIME + timedelta(days=day)


def make_log_rows(serial, values, **overrides):
    """Build log rows for one unit, with one run per value in chronological order."""
    runs = [
        {"test_id": str(n), "test_start_time": f"2025-0{n}"}
        for n in range(1, len(values) + 1)
    ]
    return [
        {"serial_num": serial, "param_value_float": str(value), **run, **overrides}
        for run, value in zip(runs, values)
    ]


def read(serial, values, tester="BENCH", **overrides):
    """Build readings for one unit, to be passed to `make_database_tables`."""
    return [
        {
            "serial_num": serial,
            "tester_name": tester,
            "param_value_float": value,
            **overrides,
        }
        for value in values
    ]


def make_database_tables(*reading_groups):
    """Build the database tables with one run per reading, a day apart unless a reading sets its own start time."""
    rows = [
        {"test_id": n, "test_start_time": timestamp_at_day(n), **row}
        for n, row in enumerate(sum(reading_groups, []))
    ]
    return {"test_runs": rows, "test_outcomes": rows}


def make_study_unit_rows(*serial_lists):
    return [
        {"study_id": study_id, "serial_num": serial}
        for study_id, serials in enumerate(serial_lists)
        for serial in serials
    ]


def make_d2_rows(*entries):
    return [dict(zip(("n_units", "n_trials", "d2"), entry)) for entry in entries]


def test_grr_by_tester_selects_runs_per_tester_and_compares_with_median_of_positive_values(
    run,
):
    log_rows = make_log_rows("A", [9, 1, 2, 3], tester_name="T1") + make_log_rows(
        "A", [1, 5], tester_name="T2"
    )
    log_rows += make_log_rows("A", [7], tester_name="t1") + make_log_rows(
        "A", [0, 9], tester_name=" "
    )
    assert_same_rows(
        run(variants.grr_by_tester, raw_measurements=log_rows).drop(
            "parameter_name", "lower_limit", "upper_limit"
        ),
        [
            ("T1", 3, 1, 2 / D2, 20 / D2, 2 / 3),
            ("T2", 2, 1, 4 / D2, 40 / D2, 4 / 3),
            ("t1", 1, 1, 0.0, 0.0, 0.0),
        ],
    )


def test_limit_versions_compare_numerically_and_inverted_limits_are_not_swapped(run):
    log_rows = make_log_rows("A", [1, 3]) + make_log_rows(
        "B", [5], lower_limit="-0", upper_limit="1e1"
    )
    log_rows += make_log_rows(
        "A", [9], lower_limit="10", upper_limit="0"
    ) + make_log_rows("C", [4, 6], lower_limit="10")
    assert_same_rows(
        run(variants.grr_by_limit_version, raw_measurements=log_rows).drop(
            "parameter_name", "description"
        ),
        [
            (0.0, 10.0, 3, 2, 1 / D2, 10 / D2, 3),
            (10.0, 0.0, 1, 1, 0.0, 0.0, 3),
            (10.0, 10.0, 2, 1, 2 / D2, None, 3),
        ],
    )


def test_run_count_sweep_uses_d2_of_nearest_smaller_design(run):
    d2_rows = make_d2_rows(
        (1, 2, 1.0), (2, 2, 2.0), (3, 2, 9.0), (1, 3, 3.0), (3, 4, 5.0), (2, 5, 0.0)
    )
    log_rows = make_log_rows("A", [0, 10, 4, 5]) + make_log_rows("B", [3])
    assert_same_rows(
        run(
            variants.grr_run_count_sweep, raw_measurements=log_rows, d2_lookup=d2_rows
        ).drop("parameter_name", "n_units"),
        [
            (2, 3, 0.5, 2.0, 0.25),
            (3, 4, 3.0, 3.0, 1.0),
            (4, 5, 5.0, None, None),
            (5, 5, 5.0, 0.0, None),
        ]
        + [(6, 5, 5.0, None, None)],
    )


def test_five_worst_units_break_ties_by_smallest_serial(run):
    log_rows = [
        row
        for serial, spread in zip("ABCDEFG", [3, 3, 5, 1, 2, 1, 0])
        for row in make_log_rows(serial, [0, spread])
    ]
    log_rows += make_log_rows("A", [0, 2], parameter_name="lone") + make_log_rows(
        "A", [1, 1], parameter_name="flat"
    )
    ranked = enumerate(zip("CABED", [5.0, 3.0, 3.0, 2.0, 1.0]), 1)
    expected = [
        ("volt", rank, serial, spread, spread / 15, (15 - spread) / 6 / D2)
        for rank, (serial, spread) in ranked
    ]
    result_df = run(variants.worst_units_per_parameter, raw_measurements=log_rows)
    assert_same_rows(result_df, [*expected, ("lone", 1, "A", 2.0, 1.0, None)])


def test_readings_between_limit_and_guard_band_are_at_risk(run):
    log_rows = (
        make_log_rows("A", [0, 5 * D2])
        + make_log_rows("B", [2.99])
        + make_log_rows("C", [3.01])
        + make_log_rows("D", [10])
    )
    log_rows += make_log_rows(
        "E", [10.01], lower_limit="10", upper_limit="0"
    ) + make_log_rows("A", [0], parameter_name="quiet")
    assert_same_rows(
        run(variants.guard_band_risk, raw_measurements=log_rows),
        [
            ("volt", 0.0, 10.0, 6, 1.0, 3.0, 7.0, 4, 3, 1),
            ("quiet", 0.0, 10.0, 1, 0.0, 0.0, 10.0, 0, 0, 0),
        ],
    )


def test_ignored_comparators_break_ties_lexicographically(run):
    log_rows = [{"comparator": "LE", "lower_limit": "10"}, {"comparator": "EQ"}, {}]
    log_rows += [{"comparator": "gele", "tester_name": ""}]
    assert_same_rows(
        run(
            audits.ignored_parameter_audit,
            raw_measurements=[*log_rows, {"comparator": "LE", "result": "fail"}],
        ),
        [
            ("volt", "BENCH", 3, 2, 1, "EQ", False, False),
            ("volt", "", 1, 1, 1, "gele", True, True),
        ],
    )


def test_reverted_limits_start_new_validity_period(run):
    tables = make_database_tables(
        read("A", [5, 5]),
        read("A", [5], upper_limit=11, test_start_time=timestamp_at_day(1)),
        read("A", [5]),
    )
    assert_same_rows(
        run(audits.limit_change_history, **tables).drop(
            "tester_name", "parameter_name", "description", "lower_limit"
        ),
        [
            (1, 10.0, timestamp_at_day(0), timestamp_at_day(1), 2),
            (2, 11.0, timestamp_at_day(1), timestamp_at_day(3), 1),
            (3, 10.0, timestamp_at_day(3), None, 1),
        ],
    )


def test_parameter_is_expected_when_present_in_at_least_90_percent_of_runs(run):
    outcomes = [{"test_id": n, "comparator": "LOG"} for n in range(9)]
    outcomes += [{"test_id": n % 8, "parameter_name": "amp"} for n in range(12)]
    result_df = run(
        audits.incomplete_runs,
        test_runs=[{}] * 10 + [{"result": "fail"}],
        test_outcomes=outcomes,
    )
    assert_same_rows(result_df, [(9, "volt", "A", "P", 0.9)])


def test_out_of_limit_passes_treats_limits_as_inclusive(run):
    inverted_limits = read("A", [-1], lower_limit=10, upper_limit=0)
    equal_limits = read("A", [9], lower_limit=10)
    tables = make_database_tables(
        read("A", [0, 10, 12]),
        inverted_limits,
        equal_limits,
        read("A", [99], result="fail"),
    )
    result_df = run(audits.out_of_limit_passes, **tables).select(
        "outcome_id", "side", "excess_pct"
    )
    assert_same_rows(
        result_df, [(2, "above", 20.0), (3, "below", 10.0), (4, "below", None)]
    )


def test_resolution_audit_breaks_mode_ties_by_smallest_value(run):
    tables = make_database_tables(
        read("A", [2.5, 0.0, 3, -0.0, 2.5]),
        read("A", [1], upper_limit=20),
        read("A", [1], upper_limit=0),
    )
    assert_same_rows(
        run(audits.gauge_resolution_audit, **tables),
        [
            ("volt", 0.0, 10.0, 5, 3, 0.5, 5.0, 0.0, 0.4),
            ("volt", 0.0, 20.0, 1, 1, None, None, 1.0, 1.0),
        ],
    )


def test_stuck_reading_streak_requires_five_distinct_runs(run):
    tables = make_database_tables(
        read("A", [1, 1]), read("B", [1, 1, 1, 2, 3, 3, 3, 3, 1])
    )
    tables["test_outcomes"] = [
        *tables["test_outcomes"],
        {"test_id": 9, "param_value_float": 3},
    ]
    assert_same_rows(
        run(audits.stuck_reading_streaks, **tables),
        [(0, "BENCH", "volt", 1.0, timestamp_at_day(0), timestamp_at_day(4), 5, 2)],
    )


def test_monthly_trend_compares_only_with_previous_calendar_month(run):
    february = read("A", [50, 0, 6, 1], test_start_time=timestamp_at_day(31))
    april = read("A", [0, 1], test_start_time=timestamp_at_day(90))
    result_df = run(
        monitoring.grr_monthly_trend,
        **make_database_tables(
            read("A", [100, 1, 2, 3]), read("B", [7]), february, april
        ),
    )
    assert_same_rows(
        result_df.drop("tester_name", "parameter_name", "n_units"),
        [
            (date(2025, 1, 1), 2 / D2, None, None),
            (date(2025, 2, 1), 6 / D2, 2 / D2, 3.0),
        ]
        + [(date(2025, 4, 1), 1 / D2, None, None)],
    )


def test_control_chart_alarms_beyond_three_sigma_of_previous_5_to_20_readings(run):
    baseline = [-1, -1, 0, 1, 1]
    outlier_leaves_window = read(CHECK_UNIT_SERIAL, [20, *[0] * 20, 9], "T3")
    tables = make_database_tables(
        read(CHECK_UNIT_SERIAL, [*baseline, 3], "T1"),
        read(CHECK_UNIT_SERIAL, [*baseline, 3.01], "T2"),
        outlier_leaves_window,
    )
    chart_df = run(monitoring.check_unit_control_chart, **tables).where(
        "outcome_id IN (0, 4, 5, 11, 32, 33)"
    )
    assert_same_rows(
        chart_df.select(
            "outcome_id", "moving_range", "baseline_mean", "baseline_sd", "alarm"
        ),
        [
            (0, None, None, None, None),
            (4, 0.0, None, None, None),
            (5, 2.0, 0.0, 1.0, False),
            (11, 2.01, 0.0, 1.0, True),
        ]
        + [(32, 0.0, 1.0, math.sqrt(20), False), (33, 9.0, None, None, None)],
    )


def test_first_pass_yield_attributes_unit_to_tester_of_first_run(run):
    undated_failure = read("A", [0], "T1", result="fail", test_start_time=None)
    tied_runs = read("B", [0], "T2", test_start_time=timestamp_at_day(9)) + read(
        "B", [0], "T1", result="aborted", test_start_time=timestamp_at_day(9)
    )
    result_df = run(
        monitoring.first_pass_yield,
        **make_database_tables(
            read("A", [0], "T2"),
            undated_failure,
            tied_runs,
            read(CHECK_UNIT_SERIAL, [0]),
        ),
    )
    assert_same_rows(
        result_df,
        [("P", "T1", 1, 2, 0.0, 1.0), ("P", "T2", 1, 2, 1.0, 0.0)]
        + [("P", None, 2, 4, 0.5, 0.5), (None, None, 2, 4, 0.5, 0.5)],
    )


def test_retest_recovery_considers_only_next_run(run):
    aborted_retest = (
        read("B", [-1], result="FALSE")
        + read("B", [11], result="aborted")
        + read("B", [5])
    )
    first_run_at_limit = read("C", [10, 11], result="fail")
    tables = make_database_tables(
        read("A", [11, 12], result="fail"),
        read("A", [5]),
        aborted_retest,
        first_run_at_limit,
    )
    assert_same_rows(
        run(monitoring.retest_recovery, **tables), [("volt", 4, 3, 1, 1 / 3)]
    )


def test_attribute_agreement_pairs_verdicts_within_and_between_testers(run):
    bench_readings = (
        read("A", [10])
        + read("A", [10], comparator="GTLT")
        + read("A", [0], comparator="GE", upper_limit=None)
    )
    t2_readings = read("A", [11], "T2", comparator="LE", result="fail") + read(
        "A", [5], "T2", comparator="EQ"
    )
    assert_same_rows(
        run(
            monitoring.attribute_agreement,
            **make_database_tables(
                bench_readings,
                t2_readings,
                read("B", [1, 2, math.nan]),
                read(CHECK_UNIT_SERIAL, [1, 99]),
            ),
        ),
        [
            ("volt", "within", 2, 4, 2, 0.25, -1 / 3),
            ("volt", "between", 1, 3, 1, 2 / 3, -0.5),
        ],
    )


def test_passes_around_failed_check_are_suspect_until_retested_on_trusted_tester(
    spark, run, output
):
    before = read("B", [0], "T2") + read(CHECK_UNIT_SERIAL, [0, 0])
    suspect_period = (
        read("A", [0])
        + read(CHECK_UNIT_SERIAL, [0, 0], result="fail")
        + read("B", [0, 0])
        + read("C", [0], result="fail")
    )
    after = (
        read(CHECK_UNIT_SERIAL, [0, 0])
        + read("A", [0])
        + read(CHECK_UNIT_SERIAL, [0], "T3", result="false")
        + read("D", [0], "T3")
    )
    assert_same_rows(
        run(
            monitoring.suspect_unit_recall,
            output,
            **make_database_tables(before, suspect_period, after),
        ),
        [
            (3, "A", "BENCH", 4, timestamp_at_day(2), timestamp_at_day(9), True),
            (13, "D", "T3", 12, None, None, False),
        ]
        + [
            (test_id, "B", "BENCH", 4, timestamp_at_day(2), timestamp_at_day(9), False)
            for test_id in (6, 7)
        ],
    )
    assert_same_rows(spark.read.parquet(f"{output}/retest_list"), [("B",), ("D",)])
