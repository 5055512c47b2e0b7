"""Tests for packaging export file studies as ZIP archives. All files, including the invalid ones, are synthetic."""

import zipfile
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import col

from gagespark.cli import main
from gagespark.jobs import archives
from tests.plant import DEFAULT_LOG_ROW, WORKED_EXAMPLE_CSV, make_csv_text, table

HEADER, RECORD = make_csv_text([{"tester_name": "../b\xfcro 1"}]).splitlines()
EXTRA_COLUMNS_CSV = f'{HEADER},row_ord,,test_id\n{RECORD}, x ,"a ""b"",\nc","\r\r\n"\n'
CONFLICTING_LIMITS_CSV = make_csv_text([{}, {"upper_limit": "11"}])


def list_files(directory):
    return sorted(
        str(path.relative_to(directory))
        for path in Path(directory).rglob("*")
        if path.is_file()
    )


@pytest.fixture(scope="module")
def handed_over(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inbox")
    output_dir = tmp_path_factory.mktemp("handed over")
    csv_by_name = {
        "example": WORKED_EXAMPLE_CSV,
        "extra": EXTRA_COLUMNS_CSV,
        "limits": CONFLICTING_LIMITS_CSV,
        "broken": 'a,"b',
    }
    for name, text in csv_by_name.items():
        (input_dir / f"{name}.csv").write_bytes(text.encode())
    assert main(["archives", str(input_dir), str(output_dir)]) == 0
    return output_dir / "studies"


def test_writes_zip_for_valid_study_and_only_filtered_rows_for_invalid_study(
    handed_over,
):
    assert list_files(handed_over) == [
        *["example.csv/data_filtered.csv", "example.csv/grr_summary_BENCH-1.zip"],
        *["extra.csv/data_filtered.csv", "extra.csv/grr_summary____b_ro_1.zip"],
        "limits.csv/data_filtered.csv",
    ]
    assert (
        handed_over / "limits.csv/data_filtered.csv"
    ).read_text() == CONFLICTING_LIMITS_CSV


def test_zip_contains_raw_rows_summary_and_all_charts(handed_over):
    with zipfile.ZipFile(
        handed_over / "example.csv/grr_summary_BENCH-1.zip"
    ) as archive:
        members = {name: archive.read(name).decode() for name in archive.namelist()}
    assert members.pop("data_raw.csv") == WORKED_EXAMPLE_CSV
    assert len(members.pop("data_filtered.csv").splitlines()) == 14
    assert members.pop("grr_summary.csv").splitlines()[1:] == [
        "iq,4,0.00000,10.00000,2.84422,0.00000,2.84422,28.44224",
        "vout,6,4.50000,5.50000,0.14586,0.00000,0.14586,14.58576",
    ]
    limit_line_counts = {
        name: len(ElementTree.fromstring(svg).findall("*[@class='limit']"))
        for name, svg in members.items()
    }
    stems = ("fw_Firmware_ok", "iq_Idle_current_mA", "vout_Output_voltage")
    assert limit_line_counts == {f"scatter_plots/{stem}_png.svg": 2 for stem in stems}


def test_extra_columns_pass_through_unchanged(handed_over):
    assert (
        handed_over / "extra.csv/data_filtered.csv"
    ).read_bytes() == EXTRA_COLUMNS_CSV.encode()


def test_rerun_replaces_file_outputs_and_writes_filtered_rows_before_validation(
    spark, tmp_path, monkeypatch
):
    for existing_path in (
        "0/grr_summary_OLD.zip",
        "0/data_filtered.csv",
        "7/data_filtered.csv",
    ):
        (tmp_path / "studies" / existing_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "studies" / existing_path).write_text("earlier")
    monkeypatch.setattr(archives, "judge_files", lambda *_: 1 / 0)
    files_df = table(
        spark, "export_files", [{"content": make_csv_text([{"result": "fail"}])}]
    )
    with pytest.raises(ZeroDivisionError):
        archives.archive_studies(files_df, str(tmp_path))
    assert list_files(tmp_path / "studies") == [
        "0/data_filtered.csv",
        "7/data_filtered.csv",
    ]
    assert (tmp_path / "studies/0/data_filtered.csv").read_text() == ",".join(
        DEFAULT_LOG_ROW
    ) + "\n"
    assert len(list_files(tmp_path / "_superseded")) == 2


def test_python_worker_builds_one_archive_at_a_time(spark, output, monkeypatch):
    original_zipped = archives._zipped

    def zip_single_archive(members):
        assert len(members["file_id"].unique()) == 1
        return original_zipped(members)

    monkeypatch.setattr(archives, "_zipped", zip_single_archive)
    written_df = archives.archive_studies(
        table(spark, "export_files", [{"content": WORKED_EXAMPLE_CSV}] * 6), output
    )
    members = archives.read_members(
        written_df.where(col("path").endswith(".zip")), output
    ).collect()
    assert len(members) == 6 * 6
    assert [row.content.decode() for row in members if row.member == archives.RAW] == [
        WORKED_EXAMPLE_CSV
    ] * 6
