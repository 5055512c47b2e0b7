import math
import re
from datetime import datetime, timedelta

import pyarrow as pa
from hypothesis import example, given
from hypothesis import strategies as st

from gagespark.functions.clock import (
    timestamp_to_micros,
    floor_timestamp,
    is_loaded_late,
    truncate_to_month,
)
from gagespark.functions.numbers import finite_decimal
from gagespark.functions.text import trimmed
from tests.plant import table

DECIMAL_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")

# Exclude the four separator control characters (0x1C-0x1F): Python treats them as whitespace, but Unicode does not.
WHITESPACE_CHARS = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)


def evaluate(spark, column_fn, texts):
    df = spark.createDataFrame(pa.table({"cell": pa.array(texts, pa.string())}))
    return df.select(column_fn("cell")).toArrow()[0].to_pylist()


def test_trimmed_strips_only_unicode_whitespace(spark):
    characters = [chr(code) for code in [*range(0x3100), 0xFEFF, 0x1F600]]
    texts = [
        text for c in characters for text in (c, f"{c}a", f"a{c}", f" {c}a{c}b{c} ")
    ]
    assert evaluate(spark, trimmed, [*texts, None, ""]) == [
        text.strip(WHITESPACE_CHARS) for text in texts
    ] + ["", ""]


@given(
    st.lists(
        st.text("0123456789+-.eE dDfFxXpP,_\x01", max_size=7),
        min_size=400,
        max_size=400,
    )
)
@example(["NaN", "Inf", "-inf", "+Infinity", "1e999", "-1e999", "1e-999"])
@example(["0x1p2", "-0X.8P1", "\N{FULLWIDTH DIGIT ONE}"])
@example(
    [
        a + b + c + d
        for a in ["", *"+-.1\x01"]
        for b in "1.e"
        for c in "1.e+-d"
        for d in ["", *"1.fD\x01"]
    ]
)
def test_parses_only_finite_decimals(spark, texts):
    expected = [
        (
            float(text)
            if DECIMAL_PATTERN.fullmatch(text) and math.isfinite(float(text))
            else None
        )
        for text in texts
    ]
    assert evaluate(spark, finite_decimal, texts) == expected


def test_timestamp_functions_ignore_session_time_zone_dst(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 7)
    day = timedelta(days=1)
    starts = [dst_gap_time, dst_gap_time, datetime(1969, 12, 31, 23, 59)]
    delays = [day, day + timedelta(microseconds=1), day]
    rows = [
        {"test_start_time": start, "loaded_at": start + delay}
        for start, delay in zip(starts, delays)
    ]
    start_col = "test_start_time"
    columns = [
        timestamp_to_micros(start_col),
        floor_timestamp(start_col, timedelta(hours=2)),
        truncate_to_month(start_col),
        is_loaded_late(),
    ]
    micros, floors, months, late_flags = (
        table(spark, "test_runs", rows).select(*columns).toArrow().to_pydict().values()
    )
    assert micros == [
        (start - datetime(1970, 1, 1)) // timedelta(microseconds=1) for start in starts
    ]
    assert floors == [
        datetime(2025, 3, 9, 2),
        datetime(2025, 3, 9, 2),
        datetime(1969, 12, 31, 22),
    ]
    assert list(map(str, months)) == ["2025-03-01", "2025-03-01", "1969-12-01"]
    assert late_flags == [False, True, False]
