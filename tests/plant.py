"""Builders for small manufacturing test tables. All rows, including the corrupted ones, are synthetic."""

import csv
import io
import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gagespark.sources.tables import SCHEMAS

BASE_TIME = datetime(2025, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

DEFAULT_LOG_ROW = {
    "serial_num": "A",
    "test_id": "1",
    "test_start_time": "2025-01-01 08:00:00",
    "result": "pass",
    "tester_name": "BENCH",
    "parameter_name": "volt",
    "description": "Voltage",
    "comparator": "GELE",
    "param_value_float": "5",
    "lower_limit": "0",
    "upper_limit": "10",
}

# Per-unit ranges: 0.25, 0.5 and 0 for vout, and 9.75 and 0 for iq.
WORKED_EXAMPLE_CSV = f"""{",".join(DEFAULT_LOG_ROW)}
SN-A,A1,2024-01-01 08:00:00,pass,BENCH-1,vout,Output voltage,GELE,4.625,4.5,5.5
SN-A,A2,2024-01-02 08:00:00,PASS,BENCH-1,vout,Output voltage,GELE,4.875,4.5,5.5
SN-A,A2,2024-01-02 08:00:00,PASS,BENCH-1,iq,Idle current (mA),GELE,2.25,0,10
SN-A,A3,2024-01-03 08:00:00,true,BENCH-1,vout,Output voltage,GELE,5.125,4.5,5.5
SN-A,A3,2024-01-03 08:00:00,true,BENCH-1,iq,Idle current (mA),GELE,11,0,10
SN-A,A4,2024-01-04 08:00:00,pass,BENCH-1,vout,Output voltage,GELE,5.125,4.5,5.5
SN-A,A4,2024-01-04 08:00:00,pass,BENCH-1,iq,Idle current (mA),GELE,12,0,10
SN-A,A5,2024-01-05 08:00:00,fail,BENCH-1,vout,Output voltage,GELE,9,4.5,5.5
SN-B,B1,2024-01-01 09:00:00,pass,BENCH-2,vout,Output voltage,GELE,4.875,4.5,5.5
SN-B,B1,2024-01-01 09:00:00,pass,BENCH-2,iq,Idle current (mA),GELE,-2,0,10
SN-B,B2,2024-01-02 09:00:00,pass,BENCH-2,vout,Output voltage,GELE,5.375,4.5,5.5
SN-B,B2,2024-01-02 09:00:00,pass,BENCH-2,iq,Idle current (mA),GELE,,0,10
SN-B,B2,2024-01-02 09:00:00,pass,BENCH-2,fw,Firmware ok,EQ,1,0,1
SN-C,C1,2024-01-01 10:00:00,pass,BENCH-1,vout,Output voltage,GELE,5.375,4.5,5.5
SN-C,C1,2024-01-01 10:00:00,pass,BENCH-1,iq,Idle current (mA),GELE,abc,0,10
,D1,2024-01-01 11:00:00,pass,BENCH-1,vout,Output voltage,GELE,5,4.5,5.5
"""

# Default values for columns that a test omits. A missing ID defaults to the row index.
_DEFAULT_ROWS = {
    "raw_measurements": {**DEFAULT_LOG_ROW, "loaded_at": BASE_TIME},
    "export_files": {"file_name": "bench.csv", "exported_at": BASE_TIME},
    "test_runs": {
        "serial_num": "A",
        "result": "pass",
        "test_start_time": BASE_TIME,
        "tester_name": "BENCH",
        "product_code": "P",
        "loaded_at": BASE_TIME,
    },
    "test_outcomes": {
        "parameter_name": "volt",
        "description": "Voltage",
        "comparator": "GELE",
        "param_value_float": 5.0,
        "lower_limit": 0.0,
        "upper_limit": 10.0,
        "loaded_at": BASE_TIME,
    },
}


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of `table_name`, filling omitted columns with defaults."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    filled_rows = [
        {columns[0][0]: index, **_DEFAULT_ROWS.get(table_name, {}), **row}
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        filled_rows,
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the schema of `table_name`, filling omitted columns with defaults."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to `data_dir` as Parquet and return the path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def make_csv_text(
    rows: Iterable[dict], header: Sequence[str] = tuple(DEFAULT_LOG_ROW), **dialect
) -> str:
    """Serialise log rows as the CSV content of an export file."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
    writer.writerows(
        [
            header,
            *(
                [{**DEFAULT_LOG_ROW, **row}.get(column) for column in header]
                for row in rows
            ),
        ]
    )
    return buffer.getvalue()


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables from small value pools, so ties, duplicates, blanks and boundary cases are common."""
    rng = random.Random(seed)
    test_runs, test_outcomes = _generate_edge_case_database(rng)
    serials = ["A", "B", "C", "a", " A\t", "CHECK-UNIT", "unknown", "", None]
    return {
        "raw_measurements": _generate_edge_case_log(rng, 150),
        "export_files": [_generate_edge_case_file(rng) for _ in range(70)],
        "test_runs": test_runs,
        "test_outcomes": test_outcomes,
        "studies": [
            {
                "max_runs": rng.choice([None, -1, 0, 1, 3, 40]),
                "d2": rng.choice([None, 0.0, -2.0, math.nan, math.inf, 2.558]),
                "force_limits": rng.choice([None, False, True, True]),
            }
            for _ in range(30)
        ],
        "study_units": [
            {"study_id": rng.randrange(2, 33), "serial_num": rng.choice(serials)}
            for _ in range(110)
        ],
        "monitor_readings": [
            {
                "tester_name": ["T1", " T1", "", None][i % 4],
                "parameter_name": ["volt", "volt", "fixed", "fixed", " ", None][i % 6],
                "measured_at": (
                    None if i % 17 == 0 else BASE_TIME + timedelta(hours=i // 7)
                ),
                "param_value_float": [
                    5.0,
                    5.0,
                    5.0,
                    i % 6 / 9,
                    None,
                    math.nan,
                    math.inf,
                    1e300,
                ][i % 11 % 8],
            }
            for i in range(900)
        ],
        "d2_lookup": [
            {
                "n_units": n_units,
                "n_trials": n_trials,
                "d2": 0.0 if n_trials == 5 else n_trials**0.5 + 1 / n_units,
            }
            for n_units in (1, 2, 5)
            for n_trials in range(2, 30)
            if (n_units, n_trials) != (1, 4)
        ],
    }


_SERIALS = [
    "A",
    "A",
    "B",
    "B",
    "C",
    "a",
    "007",
    "7",
    " A\t",
    "\xa0B\N{IDEOGRAPHIC SPACE}",
    "\N{ZERO WIDTH SPACE}A",
    "",
]
_SERIALS += ["CHECK-UNIT"] * 4 + [
    "\N{GRINNING FACE}",
    "\N{REPLACEMENT CHARACTER}",
    None,
]
_RESULTS = ["pass"] * 12 + [
    "PASS",
    " True ",
    "fail",
    "fail",
    "False",
    "passed",
    "aborted",
    "",
    None,
]
_TESTERS = (
    ["T1"] * 4 + ["T2"] * 3 + ["t1", " T1", "Pr\xfcf/\N{GRINNING FACE}", " ", None]
)
_DESCRIPTIONS = ["Rail"] * 12 + ['Rail, "hot"\nside', " ", None]
_COMPARATORS = ["GELE"] * 16 + [" GELE ", "gele", "EQ", "", None]
_BAD_NUMBERS = [
    "",
    " ",
    None,
    "NaN",
    "-Inf",
    "1,25",
    "7d",
    "2f",
    "1e999",
    "0x1p2",
    "1_0",
    ".",
    "1e",
    "\x015",
    "+-1",
]
_LIMITS = {
    "volt": [("0", "10"), ("-0", "1e1"), (" 0.0", "+10.")],
    "Volt": [("10", "0")],
    "gain/x": [("0", "1")],
    "fixed": [("5", "5.0")],
    "revised": [("4.5", "5.5"), ("4.5", "5.5"), ("4.5", "6"), ("5.5", "4.5")],
    "note": [(None, "1")],
    " ": [("0", "1")],
}


def _generate_edge_case_log(
    rng: random.Random, n_runs: int, parameters: Sequence[str] = tuple(_LIMITS)
) -> list[dict]:
    start_times = [
        "2025-03-09 14:05:00",
        "2025-03-09T14:05:00.000",
        "3/9/2025 14:05",
        "10/1/2025",
        " 9/1/2025",
        "",
        None,
    ]
    values = [
        "5",
        "+5",
        ".5",
        "4.75",
        "4.5",
        "-0",
        "11",
        "-1",
        "1.1",
        "12.5",
        "-3e0",
        " 5.25\t",
        "1e-7",
        "9.9e+37",
    ]
    rows = []
    for _ in range(n_runs):
        run = {
            "serial_num": rng.choice(_SERIALS),
            "test_id": rng.choice([*map(str, range(7, 13)), " 9", "", None]),
            "test_start_time": rng.choice(start_times),
            "result": rng.choice(_RESULTS),
            "tester_name": rng.choice(_TESTERS),
        }
        for name in rng.choices(parameters, k=7):
            limits = dict(
                zip(("lower_limit", "upper_limit"), rng.choice(_LIMITS[name]))
            )
            row = {
                **run,
                **limits,
                "parameter_name": name,
                "description": rng.choice(_DESCRIPTIONS),
                "comparator": rng.choice(_COMPARATORS),
                "param_value_float": rng.choice(
                    values[:-1] if name != "Volt" else values
                ),
                "remark": rng.choice([None, "", ' "a",\\\r\nb\\', "\r", "#", '""']),
                "loaded_at": BASE_TIME
                + timedelta(days=rng.choice([0, 30, 31, 100]), hours=rng.randrange(24)),
            }
            corruptions = {"test_start_time": start_times, "result": _RESULTS}
            corruptions |= dict.fromkeys(["param_value_float", *limits], _BAD_NUMBERS)
            row |= {
                column: rng.choice(choices)
                for column, choices in corruptions.items()
                if rng.random() < 0.06
            }
            rows.append(row)
    return rows


def _generate_edge_case_file(rng: random.Random) -> dict:
    header = rng.sample(
        [*DEFAULT_LOG_ROW, "remark", "", "result"], k=len(DEFAULT_LOG_ROW) + 3
    )
    rows = _generate_edge_case_log(
        rng, rng.randrange(1, 9), rng.sample(list(_LIMITS), k=rng.randrange(1, 4))
    )
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    text = make_csv_text(
        rows, header, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n", "\n\n"])
    )
    pos = rng.randrange(len(text))
    corrupted = [
        None,
        "",
        "\r\n\n",
        text.split("\n")[0],
        "\N{ZERO WIDTH NO-BREAK SPACE}" + text,
        text[:pos],
    ]
    corrupted += [
        text[:pos] + '"' + text[pos:],
        text[:pos] + "," + text[pos:],
        text.replace("comparator", "Comparator"),
    ]
    valid = [
        text,
        text.rstrip("\n"),
        text.replace("serial_num", "serial").replace("param_value_float", "value"),
    ]
    return {
        "content": rng.choice(corrupted + valid * 5),
        "exported_at": BASE_TIME + timedelta(days=rng.randrange(4)),
    }


def _generate_edge_case_database(rng: random.Random) -> tuple[list[dict], list[dict]]:
    base_times = [
        datetime(2025, 1, 31, 23),
        datetime(2025, 3, 9, 1),
        datetime(2025, 3, 9, 7),
        datetime(2025, 4, 30, 23),
    ]
    epsilon = timedelta(microseconds=1)
    day = timedelta(days=1)
    limits = {
        name: [
            tuple(None if limit is None else float(limit) for limit in pair)
            for pair in pairs
        ]
        for name, pairs in _LIMITS.items()
    }
    runs, outcomes = [], []
    for test_id in rng.sample(range(1000), k=400):
        start = (
            rng.choice(base_times)
            + timedelta(minutes=30 * rng.randrange(7))
            + rng.choice([0, 0, 0, 1]) * epsilon
        )
        loaded_at = start + rng.choice([epsilon, epsilon, day, day + epsilon, 20 * day])
        run = {
            "test_id": test_id,
            "serial_num": rng.choice(_SERIALS),
            "result": rng.choice(_RESULTS),
            "test_start_time": (
                rng.choice([None, None, datetime(9999, 12, 1)])
                if rng.random() < 0.08
                else start
            ),
            "tester_name": rng.choice(_TESTERS),
            "product_code": rng.choice(["P", "P", " P", "Q", "", None]),
            "loaded_at": loaded_at,
        }
        runs += [run] * rng.choice([0] + [1] * 20 + [3])
        parameter_names = [
            "volt",
            "gain/x",
            "ambient_temp",
            *rng.choices(list(limits), k=3),
        ]
        for name in parameter_names if rng.random() < 0.97 else []:
            lower, upper = rng.choice(limits.get(name, [(None, None)]))
            values = (
                [0.0, -0.0] * 3 + [0.5]
                if name == "gain/x"
                else [round(rng.gauss(5, 3), 3), 10.0, 4.5]
            )
            outcome = {
                "test_id": None if rng.random() < 0.02 else test_id,
                "parameter_name": rng.choice([name] * 9 + [f"\t{name} "]),
                "description": rng.choice(_DESCRIPTIONS),
                "comparator": rng.choice(_COMPARATORS),
                "loaded_at": loaded_at
                + rng.choice(
                    [epsilon] * 4 + [day, -day, day + epsilon, -day - epsilon]
                ),
            }
            numeric_fields = {
                "param_value_float": rng.choice(values),
                "lower_limit": lower,
                "upper_limit": upper,
            }
            for column, value in numeric_fields.items():
                outcome[column] = (
                    rng.choice([None, math.nan, -math.inf])
                    if rng.random() < 0.04
                    else value
                )
            outcomes += [outcome] * rng.choice([1] * 15 + [2])
    rng.shuffle(outcomes)
    return runs, outcomes
