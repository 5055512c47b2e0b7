import re
from pathlib import Path

import numpy as np
import pytest
from gagespark.operators.charts import Charts
from gagespark.operators.columns import normalize_log
from gagespark.operators.validation import parse_numbers
from gagespark.plans.charts import chart_images, scatter_sample
from tests.comparing import assert_same_rows
from tests.plant import table


def build_charts(spark, rows):
    return Charts(parse_numbers(normalize_log(table(spark, "raw_measurements", rows))))


def test_histogram_matches_numpy_at_and_around_bin_edges(spark):
    rows, expected = [], []
    for lower, upper in [
        (0, 1),
        (0, 10),
        (4.5, 5.5),
        (-12.6, -11.4),
        (0, 4e-7),
        (1e16, 1e16 + 8),
    ]:
        name, margin = f"{lower} to {upper}", (upper - lower) * 0.1
        y_min, y_max = lower - margin, upper + margin
        edges = np.linspace(
            y_min, y_max, int(np.ceil((y_max - y_min) / ((upper - lower) * 0.05))) + 1
        )
        values = np.concatenate(
            [edges, np.nextafter(edges, -np.inf), np.nextafter(edges, np.inf)]
        )
        limits = {
            "parameter_name": name,
            "lower_limit": str(lower),
            "upper_limit": str(upper),
        }
        rows += [{**limits, "param_value_float": str(value)} for value in values]
        counts = np.histogram(values, edges)[0].tolist()
        expected += [
            (name, i, *edges[i : i + 2].tolist(), count)
            for i, count in enumerate(counts)
        ]
    assert sorted(
        map(tuple, build_charts(spark, rows).histogram().collect())
    ) == sorted(expected)


def test_charts_without_limits_tolerance_or_values_have_no_bins(spark):
    charts = build_charts(
        spark,
        [
            {"parameter_name": "a-b", "lower_limit": "none"},
            {"parameter_name": "a/b", "lower_limit": "5", "upper_limit": "5"},
            {"parameter_name": "c", "param_value_float": "open", "description": ""},
            {"parameter_name": "d", "lower_limit": "-1e308", "upper_limit": "1e308"},
        ],
    )
    assert charts.histogram().isEmpty()
    zones_df = charts.scatter_points().select("parameter_name", "zone")
    assert_same_rows(zones_df, [("a-b", None), ("a/b", "in"), ("d", "in")])
    assert_same_rows(
        charts.catalog().select("file_stem", "has_data"),
        [
            ("a_b_Voltage_png", True),
            ("a_b_Voltage_png", True),
            ("c_png", False),
            ("d_Voltage_png", True),
        ],
    )


def count_plotted_readings(svg, css_class):
    return sum(
        int(marker[0].text.split()[0])
        for marker in svg.iterfind(f"*[@class='{css_class}']")
    )
