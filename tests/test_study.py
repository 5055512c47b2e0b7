"""Test the study job on logs that are small enough to verify by hand."""

import shutil
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from gagespark import MissingColumnsError, StudyError, StudySettings
from gagespark.errors import FailedChecksError
from gagespark.jobs import study as job
from gagespark.operators.columns import FILE_POSITION, normalize_log
from gagespark.operators.repeatability import compute_grr_summary
from gagespark.operators.selection import filter_passing_rows, retained_rows
from gagespark.operators.validation import get_valid_measurements
from gagespark.sources.logs import read_csv
from tests.comparing import assert_same_rows, with_read_counter, get_expected_pandas
from tests.plant import DEFAULT_LOG_ROW, WORKED_EXAMPLE_CSV, make_csv_text, table


def read_output_text(directory):
    (file,) = Path(directory).glob("*.csv")
    return file.read_text()


def get_retained_row_ords(spark, rows, max_runs):
    retained_df = retained_rows(
        filter_passing_rows(normalize_log(table(spark, "raw_measurements", rows))),
        max_runs,
    )
    return sorted(row.row_ord for row in retained_df.select("row_ord").collect())


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    study_dir = tmp_path_factory.mktemp("example")
    (study_dir / "log.csv").write_text(WORKED_EXAMPLE_CSV)
    return job.run_study(spark, str(study_dir / "log.csv"), str(study_dir)), study_dir


def test_summary_file_lists_worst_parameter_first(example):
    assert read_output_text(example[1] / "summary").splitlines() == [
        "parameter_name,count,lower_limit,upper_limit,Repeatability [units],Reproducability [units],"
        "TotalGRR [units],GRRTolerancePercentage [%]",
        "iq,4,0.00000,10.00000,2.84422,0.00000,2.84422,28.44224",
        "vout,6,4.50000,5.50000,0.14586,0.00000,0.14586,14.58576",
    ]


def test_filtered_file_drops_failed_unidentified_and_superseded_rows(example):
    lines = [
        line
        for file in (example[1] / "filtered").glob("*.csv")
        for line in file.read_text().splitlines()
    ]
    dropped_test_ids = {
        line.split(",")[1] for line in set(WORKED_EXAMPLE_CSV.splitlines()) ^ set(lines)
    }
    assert dropped_test_ids == {"A1", "A5", "D1"}


def test_reports_account_for_every_row(spark, example):
    def read_report(name):
        return spark.read.parquet(str(example[1] / "reports" / name))

    assert_same_rows(read_report("totals"), [(13, 10, 3, 3)])
    assert_same_rows(
        read_report("run_retention"), [("SN-A", 4, 3), ("SN-B", 2, 2), ("SN-C", 1, 1)]
    )
    assert_same_rows(
        read_report("serial_summary"), [("SN-A", 3, 3), ("SN-B", 2, 2), ("SN-C", 1, 1)]
    )
    assert_same_rows(
        read_report("rejected_rows").select("row_no", "status", "param_value_float"),
        [
            (13, "empty_value", None),
            (14, "other_comparator", "1"),
            (16, "invalid_value", "abc"),
        ],
    )
    assert_same_rows(
        read_report("faulty_cells"), [(16, "SN-C", "C1", "iq", "invalid_value", "abc")]
    )
    assert read_report("failed_checks").isEmpty()


def test_only_reject_report_scans_retained_rows(spark, output, written_plans):
    job.write_reports(job.Study(table(spark, "raw_measurements", [{}])), output)
    assert [name for name, plan in written_plans.items() if "/retained-" in plan] == [
        "rejected_rows"
    ]


def test_reports_account_for_null_padded_and_duplicate_rows(spark, output):
    # The malformed cells are synthetic, created for this test.
    rows = [
        *[
            {
                "row_ord": 0,
                "serial_num": " A\t",
                "test_id": " 1",
                "param_value_float": " x ",
            }
        ]
        * 2,
        {"test_id": None},
        {"serial_num": "B", "test_id": None, "parameter_name": None},
        {"serial_num": None, "lower_limit": "x"},
        *[
            {"serial_num": "C", "test_id": test_id, "param_value_float": None}
            for test_id in "1234"
        ],
        {"serial_num": "D", "result": None},
    ]
    job.write_reports(job.Study(table(spark, "raw_measurements", rows)), output)
    invalid_cells = [
        *[(0, "A", "1", "volt", "invalid_value", " x ")] * 2,
        (3, "B", "", "", "missing_field", None),
    ]
    expected = {
        "totals": [(7, 1, 6, 2)],
        "serial_summary": [("A", 1, 1), ("C", 3, 3)],
        "faulty_cells": invalid_cells,
    }
    for name, expected_rows in expected.items():
        assert_same_rows(spark.read.parquet(f"{output}/reports/{name}"), expected_rows)


@pytest.mark.parametrize("rows", [[], [{"result": "fail"}]])
def test_totals_are_zero_when_no_rows_are_retained(spark, output, rows):
    job.write_reports(job.Study(table(spark, "raw_measurements", rows)), output)
    totals_df = spark.read.parquet(f"{output}/reports/totals")
    assert totals_df.collect() == [(0, 0, 0, 0)] and {
        dtype for _, dtype in totals_df.dtypes
    } == {"bigint"}


def test_bundle_is_named_after_first_tester(example):
    counts = {
        "raw": 16,
        "filtered": 13,
        "summary": 2,
        "chart_catalog": 3,
        "scatter_points": 11,
        "histogram": 73,
    }
    assert_same_rows(
        example[0].manifest,
        [("grr_summary_BENCH-1", *count) for count in counts.items()],
    )
    assert (example[1] / "log.csv").exists()


def test_settings_override_max_runs_and_d2(spark, example):
    study = job.Study(
        job.read_log(spark, str(example[1] / "log.csv")),
        StudySettings(max_runs=6, d2=2.353),
    )
    summary_df = study.summary.selectExpr(
        "parameter_name", "count", "round(tolerance_pct, 5)"
    )
    assert_same_rows(summary_df, [("iq", 4, 20.71823), ("vout", 7, 14.16631)])


@pytest.mark.parametrize(
    "rows, expected",
    [
        pytest.param(
            [
                {"test_id": "1", "test_start_time": "9/1/2024"},
                {"test_id": "2", "test_start_time": "10/1/2024"},
            ],
            [0],
            id="times compare as text",
        ),
        pytest.param(
            [{"test_id": "9"}, {"test_id": "10"}],
            [0],
            id="the greater id text breaks a tie",
        ),
        pytest.param(
            [{"test_id": "1"}, {"test_id": "2", "comparator": "EQ"}],
            [1],
            id="an unusable run takes a place",
        ),
        pytest.param(
            [{}, {"result": "fail"}, {"result": " TRUE "}],
            [0, 2],
            id="each row passes on its own",
        ),
        pytest.param(
            [{"serial_num": "007"}, {"serial_num": "7", "test_id": "2"}],
            [0, 1],
            id="serials are text",
        ),
        pytest.param(
            [{"serial_num": "\tA\t"}, {"test_id": "2"}],
            [1],
            id="padding makes no new unit",
        ),
    ],
)
def test_retains_latest_run_per_serial(spark, rows, expected):
    assert get_retained_row_ords(spark, rows, max_runs=1) == expected


def test_conflicting_limits_resolve_to_latest_row_of_smallest_serial(spark):
    rows = [
        {"serial_num": "B", "test_start_time": "2026", "upper_limit": "30"},
        {
            "test_start_time": "2025-02",
            "lower_limit": "20",
            "upper_limit": "0",
            "param_value_float": "7",
        },
        {},
    ]
    measurements_df = get_valid_measurements(
        normalize_log(table(spark, "raw_measurements", rows))
    )
    assert_same_rows(
        compute_grr_summary(measurements_df, d2=2.0),
        [("volt", 3, 20.0, 0.0, 0.5, 0.0, 0.5, 2.5)],
    )


@given(
    readings=st.lists(
        st.tuples(st.sampled_from("ABC"), st.integers(0, 5), st.integers(-50, 50)),
        min_size=30,
    ),
    shift=st.integers(-1000, 1000),
    scale=st.sampled_from([-2, 1e-7, 2.5e7]),
)
def test_tolerance_pct_is_invariant_to_unit_conversion_and_partitioning(
    spark, readings, shift, scale
):
    def compute_tolerance_pct(convert, num_partitions):
        limits = {"lower_limit": str(convert(0)), "upper_limit": str(convert(10))}
        rows = [
            {
                "serial_num": serial,
                "test_id": str(test_id),
                "param_value_float": str(convert(value)),
                **limits,
            }
            for serial, test_id, value in readings
        ]
        log_df = normalize_log(
            table(spark, "raw_measurements", rows).repartition(num_partitions)
        )
        return compute_grr_summary(
            get_valid_measurements(retained_rows(filter_passing_rows(log_df)))
        ).select("count", "tolerance_pct")

    assert_same_rows(
        compute_tolerance_pct(lambda value: (value + shift) * scale, 5),
        compute_tolerance_pct(float, 1),
    )


@pytest.mark.parametrize(
    "rows, force, check",
    [
        ([], True, "empty_input"),
        ([{"comparator": "gele"}], True, "no_valid_measurement"),
        ([{"tester_name": " "}], True, "no_tester_name"),
        ([{}, {"upper_limit": "11"}], False, r"inconsistent_upper \(volt has 2\)"),
    ],
)
def test_failed_check_aborts_study_after_writing_filtered_rows(
    spark, output, rows, force, check
):
    with pytest.raises(StudyError, match=check):
        job.run_study(
            spark,
            table(spark, "raw_measurements", rows),
            output,
            StudySettings(force=force),
        )
    assert sorted(path.name for path in Path(output).iterdir()) == [
        "filtered",
        "reports",
    ]
    assert read_csv(spark, f"{output}/filtered").count() == len(rows)


def test_forced_study_logs_warnings_and_rerun_overwrites_bundle(
    spark, output, caplog, monkeypatch
):
    rows = [{"tester_name": "../a b"}, {"tester_name": "other", "lower_limit": "11"}]
    settings = StudySettings(force=True)
    job.run_study(spark, table(spark, "raw_measurements", rows), output, settings)
    assert "inconsistent_lower (volt has 2)" in caplog.text
    assert "tester names differ: ../a b and other" in caplog.text
    assert "limits of volt are inverted: 11.0 > 10.0" in caplog.text

    monkeypatch.setattr(job.distribution, "write_chart_table", lambda *_: 1 / 0)
    result = job.run_study(
        spark, table(spark, "raw_measurements", rows[:1]), output, settings
    )
    assert "the distribution analysis failed" in caplog.text
    counts = {
        "raw": 1,
        "filtered": 1,
        "summary": 1,
        "chart_catalog": 0,
        "scatter_points": 0,
        "histogram": 0,
    }
    assert_same_rows(
        result.manifest, [("grr_summary____a_b", *count) for count in counts.items()]
    )
    assert spark.read.parquet(f"{output}/grr_summary____a_b/scatter_points").isEmpty()
    assert (
        spark.read.parquet(f"{output}/grr_summary____a_b/manifest")
        .first()
        .chart_error.startswith("ZeroDivision")
    )


def test_fallback_chart_schemas_match_written_chart_tables(spark, example):
    bundle_dir = example[1] / "grr_summary_BENCH-1"
    assert spark.read.parquet(f"{bundle_dir}/manifest").first().chart_error is None
    for name, schema in job.distribution.CHART_SCHEMAS.items():
        assert spark.read.parquet(f"{bundle_dir}/{name}").schema == StructType.fromDDL(
            schema
        )


def test_publish_raises_on_chart_failure_and_leaves_manifest_empty(
    spark, output, monkeypatch
):
    monkeypatch.setattr(job.distribution, "write_chart_table", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        job.publish_study(job.Study(table(spark, "raw_measurements", [{}])), output)
    assert spark.read.parquet(f"{output}/grr_summary_BENCH/manifest").isEmpty()


@pytest.mark.parametrize(
    "step, written",
    [("write_filtered", []), ("write_rejects", ["filtered", "reports"])],
)
def test_checks_are_enforced_only_after_writing_filtered_rows_then_rejects(
    spark, output, monkeypatch, step, written
):
    enforce_calls = []
    monkeypatch.setattr(job, step, lambda *_: 1 / 0)
    monkeypatch.setattr(job.checks, "enforce", enforce_calls.append)
    with pytest.raises(ZeroDivisionError):
        job.run_study(spark, table(spark, "raw_measurements", [{}]), output)
    assert (
        not enforce_calls
        and sorted(path.name for path in Path(output).glob("*")) == written
    )


def test_failure_after_writing_bundle_leaves_manifest_empty(spark, output, monkeypatch):
    monkeypatch.setattr(job, "write_summary", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        job.run_study(spark, table(spark, "raw_measurements", [{}]), output)
    assert spark.read.parquet(f"{output}/grr_summary_BENCH/manifest").isEmpty()


def test_image_rendering_failure_preserves_chart_tables(spark, output, monkeypatch):
    monkeypatch.setattr(job.distribution, "write_chart_pages", lambda *_: 1 / 0)
    result = job.run_study(
        spark, table(spark, "raw_measurements", [{}]), output, StudySettings(draw=True)
    )
    assert all(row.n_rows for row in result.manifest.collect())
    assert (
        spark.read.parquet(f"{output}/grr_summary_BENCH/manifest")
        .first()
        .chart_error.startswith("ZeroDivision")
    )


@pytest.mark.parametrize(
    "log",
    [make_csv_text([{}, {"upper_limit": "11"}]), make_csv_text([{}]) + "ragged\n"],
    ids=len,
)
def test_failed_run_leaves_no_published_bundle_for_its_tester(
    spark, tmp_path, output, log
):
    published_testers = ["BENCH"] if "ragged" in log else ["BENCH", "later"]
    for tester in published_testers:
        job.publish_study(
            job.Study(table(spark, "raw_measurements", [{"tester_name": tester}])),
            output,
        )
    (tmp_path / "log.csv").write_text(log)
    with pytest.raises(StudyError):
        job.run_study(spark, str(tmp_path / "log.csv"), output)
    assert not list(Path(output).glob("grr_summary_BENCH/*"))


@pytest.mark.parametrize("cell", ["seventh", "70"])
def test_extra_columns_with_internal_names_pass_through_without_affecting_row_numbers(
    spark, tmp_path, output, cell
):
    header, record = make_csv_text([{"param_value_float": "x"}]).splitlines()
    csv_text = (
        f"{header},row_ord,{FILE_POSITION},status,source\n{record},{cell},{cell},a,b\n"
    )
    (tmp_path / "log.csv").write_text(csv_text)
    with pytest.raises(StudyError, match="no_valid_measurement"):
        job.run_study(spark, str(tmp_path / "log.csv"), output)
    assert csv_text in [
        file.read_text() for file in Path(output).glob("filtered/*.csv")
    ]
    assert spark.read.parquet(f"{output}/reports/faulty_cells").first().row_no == 2


@pytest.mark.parametrize(
    "log",
    [make_csv_text([{}, {"upper_limit": "11"}]), make_csv_text([{}]) + "ragged\n"],
)
def test_failed_rerun_leaves_no_stale_output(spark, example, tmp_path, log):
    output_dir = Path(shutil.copytree(example[1], tmp_path / "output"))
    (tmp_path / "log.csv").write_text(log)
    with pytest.raises(StudyError):
        job.run_study(spark, str(tmp_path / "log.csv"), str(output_dir))
    assert not list(output_dir.glob("summary/part-*"))
    assert not any(
        "SN-A" in file.read_text() for file in output_dir.glob("filtered/part-*")
    )
    assert not list(output_dir.glob("grr_summary_*/*"))
    assert read_output_text(
        *output_dir.glob("_superseded/*/summary")
    ) == read_output_text(example[1] / "summary")


def test_reports_row_number_of_every_invalid_record_in_large_csv(
    spark, small_dir, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "100k")
    rows = (
        pq.read_table(f"{small_dir}/raw_measurements.parquet")
        .sort_by("row_ord")
        .to_pylist()
    )
    (tmp_path / "log.csv").write_bytes(
        make_csv_text(
            rows, [*DEFAULT_LOG_ROW, "remark"], lineterminator="\r\n"
        ).encode()
    )
    with suppress(FailedChecksError):
        job.run_study(spark, str(tmp_path / "log.csv"), str(tmp_path))
    row_numbers = {row["row_ord"]: row_no for row_no, row in enumerate(rows, 2)}
    invalid_pdf = get_expected_pandas("classify_rows", small_dir).query(
        "status.str.match('invalid|missing')"
    )
    reported_df = spark.read.parquet(f"{tmp_path}/reports/faulty_cells").select(
        "row_no", "status"
    )
    assert len(invalid_pdf) and sorted(reported_df.collect()) == sorted(
        zip(invalid_pdf.row_ord.map(row_numbers), invalid_pdf.status)
    )


def test_study_refuses_to_overwrite_its_input(spark, example):
    with pytest.raises(StudyError, match="another folder"):
        job.run_study(spark, str(example[1] / "filtered"), str(example[1]))
    assert read_output_text(example[1] / "summary")


def test_study_scans_log_three_times(spark, output):
    log_df, rows_read = with_read_counter(table(spark, "raw_measurements", [{}] * 10))
    job.run_study(spark, log_df, output)
    assert rows_read.value == 3 * 10


@pytest.mark.parametrize("entry_point", ["run", "publish", "charts"])
def test_reports_all_inverted_limits_and_failed_checks(
    spark, tmp_path, output, caplog, entry_point
):
    rows = [
        {"parameter_name": f"p{i}", "lower_limit": lower}
        for i in range(1200)
        for lower in ("11", "12")
    ]
    log_df = table(spark, "raw_measurements", rows)
    settings = StudySettings(force=True)
    charts_dir = f"{output}/grr_summary_BENCH"
    if entry_point == "charts":
        (tmp_path / "log.csv").write_text(make_csv_text(rows))
        job.distribution.analyse_distributions(
            spark, str(tmp_path / "log.csv"), charts_dir
        )
    elif entry_point == "run":
        job.run_study(spark, log_df, output, settings)
    else:
        job.publish_study(job.Study(log_df, settings), output)
    assert caplog.text.count("are inverted: 12.0 > 10.0") == 1200
    assert spark.read.parquet(f"{charts_dir}/inverted_limits").count() == 1200
    assert (
        entry_point == "charts"
        or spark.read.parquet(f"{output}/reports/failed_checks").count() == 1200
    )


def test_preserves_duplicate_column_names_in_header(spark, tmp_path, output):
    (tmp_path / "log.csv").write_text(
        csv_text := make_csv_text(
            [{"upper_limit": " x "}], [*DEFAULT_LOG_ROW, "test_id", ""]
        )
    )
    with pytest.raises(StudyError, match="no_valid_measurement"):
        job.run_study(spark, str(tmp_path / "log.csv"), output)
    assert csv_text in [
        file.read_text() for file in Path(output).glob("filtered/*.csv")
    ]
    invalid_cells_df = spark.read.parquet(f"{output}/reports/faulty_cells")
    assert_same_rows(invalid_cells_df, [(2, "A", "1", "volt", "invalid_upper", " x ")])


def test_column_aliases_resolve_by_priority_then_leftmost_position(spark):
    header = "serial serial_num pon.test_id start_time pon.result tester_name"
    header += " param_name desc comp value value lower upper"
    cells = [f"cell {i}" for i in range(13)]
    row = (
        normalize_log(
            spark.createDataFrame([(*cells, 0)]).toDF(*header.split(), "row_ord")
        )
        .drop("source")
        .first()
    )
    assert (row.serial, row.test_id, row.value_raw, row.upper_raw) == (
        "cell 1",
        "cell 2",
        "cell 9",
        "cell 12",
    )


def test_missing_columns_error_lists_missing_and_available_columns(spark):
    raw_df = (
        table(spark, "raw_measurements", [])
        .drop("tester_name")
        .withColumnRenamed("serial_num", "Serial_Num")
    )
    with pytest.raises(
        MissingColumnsError,
        match="columns: serial, tester_name; available: row_ord, Serial_Num",
    ):
        normalize_log(raw_df)


@pytest.mark.parametrize(
    "setting", [{"max_runs": 0}, {"d2": float("nan")}, {"bin_fraction": -1}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(StudyError):
        StudySettings(**setting)
