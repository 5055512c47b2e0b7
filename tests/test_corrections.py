"""Tests for correcting readings with offsets derived from tester self-checks."""

import random
from datetime import timedelta

from gagespark.analyses import corrections
from gagespark.distributed.ordering import forward_fill
from tests.comparing import assert_same_rows
from tests.plant import BASE_TIME, table


def timestamp_at_hour(hour):
    return None if hour is None else BASE_TIME + timedelta(hours=hour)


def test_corrects_readings_with_latest_offset_as_of_run_start(spark):
    # The series median is 1. The rolling median over three checks stays at 1 until the second 3.
    values = [
        (1, 1.0),
        (2, 1.0),
        (3, 9e37),
        (4, 1.0),
        (5, 1.0),
        (6, 3.0),
        (6, 3.0),
        (7, float("nan")),
        (None, 5.0),
    ]
    series_key = {"tester_name": " BENCH", "parameter_name": "volt"}
    checks = [
        {
            **series_key,
            "measured_at": timestamp_at_hour(hour),
            "param_value_float": value,
        }
        for hour, value in values
    ]
    runs = [
        {"test_start_time": timestamp_at_hour(hour)} for hour in (0, 3, 6, 900, None)
    ] + [{"tester_name": "bench"}]
    readings = [
        (0, 1.0),
        (1, 1.0),
        (2, 1.0),
        (3, 12.0),
        (3, 13.0),
        (4, 1.0),
        (5, 1.0),
        (99, 1.0),
    ]
    inverted_limits = {"lower_limit": 10.0, "upper_limit": 0.0}
    outcomes = [
        {**inverted_limits, "test_id": test_id, "param_value_float": value}
        for test_id, value in readings
    ]

    offsets_df = corrections.compute_tester_offsets(
        table(spark, "monitor_readings", checks), recent_checks=3
    )
    runs = table(spark, "test_runs", runs)
    corrected_df = corrections.apply_tester_offsets(
        runs.union(runs), table(spark, "test_outcomes", outcomes), offsets_df
    )
    assert_same_rows(
        corrected_df.select(
            "outcome_id", "reading_id", "tester_offset", "corrected", "verdict_change"
        ),
        [
            (0, None, None, 1.0, "same"),
            (1, 2, 0.0, 1.0, "same"),
            (2, 6, 2.0, -1.0, "now_out"),
            (3, 6, 2.0, 10.0, "now_in"),
            (4, 6, 2.0, 11.0, "same"),
            (5, None, None, 1.0, "same"),
            (6, None, None, 1.0, "same"),
        ],
    )


def test_forward_fill_propagates_across_partitions_of_large_group(
    spark, like_a_cluster, configure
):
    configure("spark.sql.shuffle.partitions", "20")
    rng = random.Random(0)
    rows = [
        (rng.choice("aaaabc"), time, time if rng.random() < 0.01 else None)
        for time in range(1000)
    ]
    last_value_by_key, expected = {}, []
    for key, time, value in rows:
        last_value_by_key[key] = last_value_by_key.get(key) if value is None else value
        expected.append((key, time, last_value_by_key[key]))
    history_df = spark.createDataFrame(rows, "key string, time long, value long")
    assert_same_rows(forward_fill(history_df, ["key"], ["time"], "value"), expected)
