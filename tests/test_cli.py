from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gagespark.cli import main
from tests.plant import WORKED_EXAMPLE_CSV, make_arrow_table, make_csv_text

pytestmark = pytest.mark.usefixtures("spark")


def test_study_fails_on_inconsistent_limits_unless_forced(tmp_path, output, capsys):
    log_path = tmp_path / "log.csv"
    log_path.write_text(
        make_csv_text([{}, {"upper_limit": "20", "param_value_float": "8"}])
    )
    assert main(["study", str(log_path), output]) == 1
    assert "inconsistent_upper (volt has 2)" in capsys.readouterr().err
    assert main(["study", "-f", "--d2", "2", str(log_path), output]) == 0
    assert " 7.5|" in capsys.readouterr().out


def test_exports_processes_each_file_and_quarantines_malformed_files(
    spark, tmp_path, output, capsys
):
    (tmp_path / "sound.csv").write_text(WORKED_EXAMPLE_CSV)
    # Synthetic bytes that are neither valid UTF-8 nor valid CSV.
    (tmp_path / "broken.csv").write_bytes(b'\xff\xfe"')
    assert main(["exports", str(tmp_path), output]) == 0
    assert "28.4422" in capsys.readouterr().out
    assert spark.read.parquet(f"{output}/quarantine").first().file_name == "broken.csv"


def test_lists_named_query_and_writes_its_result(spark, small_dir, output, capsys):
    assert main(["list"]) == 0
    assert "processing_totals" in capsys.readouterr().out
    assert main(["query", "processing_totals", small_dir, output]) == 0
    assert spark.read.parquet(f"{output}/processing_totals").count() == 1


def test_stream_resumes_from_checkpoint(tmp_path, output):
    (tmp_path / "test_runs").mkdir()
    for batch_id in range(2):
        pq.write_table(
            make_arrow_table("test_runs", [{"test_id": batch_id}]),
            tmp_path / "test_runs" / f"{batch_id}.parquet",
        )
        assert main(["stream", "tester_yield", str(tmp_path), output]) == 0
    assert pq.read_table(Path(output) / "shifts" / "batch=1")["n_runs"].to_pylist() == [
        2
    ]
