"""Test incremental and streaming jobs with out-of-order data and interruptions just before or after a commit."""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from gagespark.jobs import incremental
from gagespark.jobs.history import backfill_history
from gagespark.settings import StudySettings
from gagespark.sources.exports import read_export_folder
from gagespark.sources.replay import split_into_loads
from gagespark.sources.store import Batch, Store
from gagespark.sources.tables import read_input_table
from gagespark.streaming.catalog import STREAMS
from gagespark.streaming.inbox import PUBLISHED_SUMMARIES, QUARANTINED_FILES
from gagespark.streaming.runner import read_inbox_stream, run_available_now
from tests.comparing import assert_matches_definition, assert_same_rows
from tests.plant import BASE_TIME, make_arrow_table, make_csv_text, table
from tests.stopping import stopped_after_commit, stopped_before_commit


class StreamingJobHarness:
    """Run a streaming job against input directories that the test populates."""

    def __init__(self, spark, folder, name):
        self.spark = spark
        self.folder = folder
        self.job = STREAMS[name]
        self.output = str(folder / "output")
        for table_name in self.job.tables:
            (folder / table_name).mkdir()

    def deliver(self, table_name, rows):
        input_dir = self.folder / table_name
        pq.write_table(rows, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")

    def run(self, **rows):
        for table_name in rows:
            self.deliver(table_name, make_arrow_table(table_name, rows[table_name]))
        streams = [
            read_inbox_stream(self.spark, str(self.folder / name), name)
            for name in self.job.tables
        ]
        run_available_now(self.job.writers(streams, self.output))
        return self.job.result(self.spark, self.output)


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_arrival_order_or_interruption(
    spark, odd_dir, tmp_path, name
):
    harness = StreamingJobHarness(spark, tmp_path, name)
    interruptions = (
        {}
        if name == "ingest_measurements"
        else {0: stopped_before_commit, 1: stopped_after_commit}
    )
    for load_index in range(3):
        for table_name in harness.job.tables:
            rows = pq.read_table(f"{odd_dir}/{table_name}.parquet")
            harness.deliver(
                table_name,
                rows.take(
                    random.Random(0).sample(range(len(rows)), k=len(rows))[
                        load_index::3
                    ]
                ),
            )
        if load_index in interruptions:
            with interruptions[load_index]():
                harness.run()
        result_df = harness.run()
    assert_matches_definition(result_df, f"stream_{name}", odd_dir)


def test_replayed_batch_does_not_duplicate_rows(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "ingest_measurements")
    harness.run(
        raw_measurements=[
            {"param_value_float": " 5.5 "},
            {"param_value_float": " 1,25 "},
        ]
    )
    for commit_file in Path(harness.output).glob("_checkpoints/*/commits/*"):
        commit_file.unlink()
    assert_same_rows(
        harness.run(),
        [(BASE_TIME.date(), "ok", 1), (BASE_TIME.date(), "invalid_value", 1)],
    )
    assert_same_rows(
        spark.read.parquet(f"{harness.output}/measurements").select("value"), [(5.5,)]
    )
    assert_same_rows(
        spark.read.parquet(f"{harness.output}/quarantine").select("param_value_float"),
        [(" 1,25 ",)],
    )


def test_loads_contain_each_row_once_and_are_independent_of_partitioning(
    spark, small_dir
):
    def get_row_ids_per_load(df):
        return [
            sorted(load_df.toArrow()["row_ord"].to_pylist())
            for load_df in split_into_loads(df, "loaded_at", 3)
        ]

    raw_df = read_input_table(spark, small_dir, "raw_measurements")
    first, second, third = get_row_ids_per_load(raw_df)
    assert sorted(first + second + third) == sorted(
        raw_df.toArrow()["row_ord"].to_pylist()
    )
    assert len(first) == pytest.approx(len(third), rel=0.2)
    assert get_row_ids_per_load(raw_df.repartition(9)) == [first, second, third]


def test_interrupted_backfill_resumes(spark, odd_dir, output):
    job = STREAMS["tester_yield"]
    with stopped_after_commit():
        job.backfill(spark, odd_dir, output)
    for _ in range(2):
        assert_matches_definition(
            job.backfill(spark, odd_dir, output), "stream_tester_yield", odd_dir
        )
    assert Store(spark, output).finished_batches() == 3


def test_multi_file_table_is_backfilled_without_copying(
    spark, odd_dir, tmp_path, output
):
    read_input_table(spark, odd_dir, "test_runs").repartition(6).write.parquet(
        f"{tmp_path}/test_runs.parquet"
    )
    result_df = STREAMS["tester_yield"].backfill(spark, str(tmp_path), output)
    assert_matches_definition(result_df, "stream_tester_yield", odd_dir)
    assert (
        Store(spark, output).finished_batches() == 3
        and not Path(output, "replay").exists()
    )


def test_late_arriving_run_merges_two_sessions(spark, tmp_path):
    def make_runs(*minutes):
        return [
            {
                "test_id": minute,
                "test_start_time": BASE_TIME + timedelta(minutes=minute),
            }
            for minute in minutes
        ]

    harness = StreamingJobHarness(spark, tmp_path, "repeat_sessions")
    assert harness.run(test_runs=make_runs(0, 1, 2, 62, 63, 64)).count() == 2
    merged_df = harness.run(test_runs=make_runs(32, 32, 1))
    assert_same_rows(
        merged_df, [("A", "BENCH", BASE_TIME, BASE_TIME + timedelta(minutes=64), 7, 7)]
    )


def test_limit_conflict_alert_fires_on_second_distinct_limit_pair(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "limit_conflicts")
    assert harness.run(test_outcomes=[{}, {"lower_limit": -0.0}]).isEmpty()
    alerts_df = harness.run(test_outcomes=[{"outcome_id": 2, "upper_limit": 11.0}])
    assert_same_rows(
        alerts_df.select("upper_limit", "n_outcomes", "is_first"),
        [(10.0, 2, True), (11.0, 1, False)],
    )


def test_redelivered_file_is_published_once(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "export_inbox")
    for _ in range(2):
        file_status_df = harness.run(
            export_files=[{"content": make_csv_text([{}])}, {"content": '"'}]
        )
    assert_same_rows(
        file_status_df, [(0, "ok", 1, 1, 0.0), (1, "malformed", 0, 0, None)]
    )
    store = Store(spark, harness.output)
    assert (
        store.read(PUBLISHED_SUMMARIES).count(),
        store.read(QUARANTINED_FILES).count(),
    ) == (1, 1)


def test_streams_new_csv_files_from_folder(spark, tmp_path, output):
    job = STREAMS["export_inbox"]
    (tmp_path / "inbox").mkdir()
    for file_index, rows in enumerate([[{}], [{"result": "fail"}]]):
        (tmp_path / "inbox" / f"{file_index}.csv").write_text(make_csv_text(rows))
        run_available_now(
            job.writers(
                [read_export_folder(spark, str(tmp_path / "inbox"), streaming=True)],
                output,
            )
        )
    assert_same_rows(
        job.result(spark, output).select("verdict"), [("ok",), ("no_valid_rows",)]
    )


@pytest.mark.parametrize("max_picked", [incremental.MAX_PICKED_FOLDERS, 1])
def test_evicted_run_is_removed_and_can_be_restored_with_all_readings(
    spark, output, monkeypatch, max_picked
):
    monkeypatch.setattr(incremental, "MAX_PICKED_FOLDERS", max_picked)
    store = Store(spark, output)

    def load_and_read_ranges(load_id, row):
        incremental.apply_load(
            store,
            load_id,
            table(spark, "raw_measurements", [row]),
            StudySettings(max_runs=1),
        )
        return store.read(incremental.UNIT_RANGES).select("n", "value_range")

    assert_same_rows(load_and_read_ranges("first", {}), [(1, 0.0)])
    assert_same_rows(load_and_read_ranges("first", {}), [(1, 0.0)])
    assert load_and_read_ranges(
        "unusable", {"test_id": "2", "test_start_time": "2026", "comparator": "EQ"}
    ).isEmpty()
    assert store.read(incremental.SUMMARY).isEmpty()
    assert_same_rows(
        load_and_read_ranges(
            "revival", {"test_start_time": "2027", "param_value_float": "7"}
        ),
        [(2, 2.0)],
    )
    assert_same_rows(
        store.read(incremental.SUMMARY).select("count", "repeatability"),
        [(2, 2 / 1.714)],
    )


def test_single_unit_load_reads_small_fraction_of_store(spark, output, monkeypatch):
    def load_units(load_id, units, **overrides):
        rows = [
            {"serial_num": str(unit), "parameter_name": name, **overrides}
            for unit in units
            for name in "abcde"
        ]
        incremental.apply_load(
            Store(spark, output), load_id, table(spark, "raw_measurements", rows)
        )

    def count_parquet_rows(*folders):
        return sum(
            pq.read_metadata(file).num_rows
            for folder in folders
            for file in Path(folder).rglob("*.parquet")
        )

    load_units("first", range(2000))
    load_units("second", range(2000, 4000))
    scanned_folders = []
    original_read = Batch._read_folders
    monkeypatch.setattr(
        Batch,
        "_read_folders",
        lambda *args: scanned_folders.extend(args[2]) or original_read(*args),
    )
    load_units("one unit", [7], test_id="2", param_value_float="9")
    assert count_parquet_rows(*scanned_folders) < count_parquet_rows(output) / 15
    assert not any("passing_rows/batch=1" in folder for folder in scanned_folders)
    summary_df = (
        Store(spark, output).read(incremental.SUMMARY).select("count", "repeatability")
    )
    assert_same_rows(summary_df, [(4001, 4 / 4000 / 1.714)] * 5)


def test_new_run_rewrites_only_adjacent_sessions(spark, tmp_path):
    def make_runs(*minutes):
        return [
            {
                "test_id": minute,
                "test_start_time": BASE_TIME + timedelta(minutes=minute),
            }
            for minute in minutes
        ]

    harness = StreamingJobHarness(spark, tmp_path, "repeat_sessions")
    harness.run(test_runs=make_runs(*range(0, 30_000, 300)))
    assert_same_rows(
        harness.run(test_runs=make_runs(570, 630)).select("n_runs"), [(3,)]
    )
    assert pq.read_table(f"{harness.output}/sessions/batch=1").num_rows == 2


def test_backfill_rerun_overwrites_only_requested_month(spark, odd_dir, output):
    raw_df = read_input_table(spark, odd_dir, "raw_measurements")
    february = date(2025, 2, 1)
    history = backfill_history(raw_df, output).collect()
    without_february_df = backfill_history(raw_df.where(lit(False)), output, [february])
    assert_same_rows(
        without_february_df, [row for row in history if row.month != february]
    )
    assert_same_rows(backfill_history(raw_df, output, [date(2025, 2, 14)]), history)
