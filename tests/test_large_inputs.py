"""Test the large-input code paths by forcing them on small tables. All data is synthetic."""

import gzip
import re
from pathlib import Path

import pytest

from gagespark.jobs import study
from gagespark.plans.catalog import get_named_queries
from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    get_physical_plan,
)
from tests.plant import table
from tests.sessions import session_settings

QUERIES = get_named_queries()

LARGE_INPUT_CONF = {
    "spark.gagespark.largeInputBytes": "0",
    "spark.gagespark.rowsPerTask": "200",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_INPUT_CONF):
        yield


def verify_query_and_get_plan(spark, name, data_dir, *output):
    """Assert that a query matches its reference result and return its physical plan without expression IDs."""
    result_df = QUERIES[name](spark, data_dir, *output)
    plan = re.sub(r"#\d+L?", "", get_physical_plan(result_df))
    assert_matches_definition(result_df, name, data_dir)
    return plan


def test_classified_rows_are_materialized_as_parquet(spark, odd_dir):
    assert "FileScan parquet" in verify_query_and_get_plan(
        spark, "classify_rows", odd_dir
    )


def test_large_study_writes_zstd_compressed_tables(spark, odd_dir, output):
    verify_query_and_get_plan(spark, "run_study", odd_dir, output)
    assert {
        file.suffixes[-2] for file in Path(output).glob("grr_summary_*/*/part-*")
    } == {".zstd"}


def test_publish_study_sizes_partitions_without_recounting(
    spark, output, written_plans, counted_tables
):
    edge_case_rows = [
        {"parameter_name": None},
        {"serial_num": None},
        {"param_value_float": None},
        *[{"row_ord": 0}] * 2,
    ]
    raw_df = table(spark, "raw_measurements", [{}] * 1000 + edge_case_rows)
    manifest_df = study.publish_study(study.Study(raw_df), output)
    expected_counts = {
        "raw": 1005,
        "filtered": 1004,
        "summary": 1,
        "chart_catalog": 1,
        "scatter_points": 1002,
        "histogram": 24,
    }
    assert_same_rows(manifest_df.drop("folder"), expected_counts.items())
    assert re.search(
        r"serial#\d+, 6\), REPARTITION_BY_NUM", written_plans["scatter_points"]
    )
    assert not counted_tables


def test_stored_ranges_are_read_without_shuffle(spark, odd_dir):
    assert "hashpartitioning" not in verify_query_and_get_plan(
        spark, "incremental_unit_ranges", odd_dir
    )


def test_long_serial_axis_is_split_into_bounded_chunks(spark, odd_dir):
    verify_query_and_get_plan(spark, "serial_axis", odd_dir)
    chunk_counts_df = (
        spark.read.parquet(*QUERIES["serial_axis"](spark, odd_dir).inputFiles())
        .groupBy("_chunk")
        .count()
    )
    sizes = [size for _, size in chunk_counts_df.collect()]
    assert len(sizes) > 1 and max(sizes) <= 200


def test_retained_rows_avoid_shuffle_when_runs_exceed_broadcast_limit(
    spark, odd_dir, configure
):
    configure("spark.sql.files.maxPartitionBytes", "4k")
    configure("spark.gagespark.broadcastBytes", "1500")
    plan = verify_query_and_get_plan(spark, "retained_rows", odd_dir)
    assert "_word" in plan and "hashpartitioning" not in plan


def test_large_filtered_output_is_gzipped(spark, odd_dir, output):
    verify_query_and_get_plan(spark, "write_filtered", odd_dir, output)
    assert {file.suffix for file in Path(output).glob("filtered/part-*")} == {".gz"}


def test_latest_readings_shuffle_uses_explicit_partition_count(spark, odd_dir):
    plan = verify_query_and_get_plan(spark, "process_capability", odd_dir)
    assert re.findall(r"hashpartitioning\(.*serial.*\), (\w+)", plan) == [
        "REPARTITION_BY_NUM"
    ]


def test_streaming_summary_shuffles_readings_once_and_never_shuffles_ranges(
    spark, odd_dir, monkeypatch
):
    plans = []

    def capturing_writer(df, folder):
        plans.extend([get_physical_plan(df)] if "/unit_ranges/" in folder else [])
        return df.write.mode("overwrite").option("path", folder)

    monkeypatch.setattr("gagespark.sources.store.replacing", capturing_writer)
    verify_query_and_get_plan(spark, "stream_grr_summary", odd_dir)
    assert plans[-1].count("Exchange hashpartitioning") == 1


def test_streaming_summary_sorts_by_hash_and_lists_runs_without_rescanning(
    spark, odd_dir, monkeypatch
):
    plans = {}

    def capturing_writer(df, folder):
        plans[Path(folder).parent.name] = get_physical_plan(df)
        return df.write.mode("overwrite").option("path", folder)

    monkeypatch.setattr("gagespark.sources.store.replacing", capturing_writer)
    verify_query_and_get_plan(spark, "stream_grr_summary", odd_dir)
    assert "FileScan" not in plans["run_batches"]
    for name in ("unit_ranges", "bucket_sums"):
        assert set(re.findall(r"Sort \[(\w+)", plans[name])) == {"sort_hash"}


def test_scatter_sample_is_unchanged_when_materialized_as_parquet(spark, odd_dir):
    with session_settings(spark, {"spark.gagespark.largeInputBytes": "1000000000"}):
        expected = QUERIES["scatter_sample"](spark, odd_dir).collect()
    sample_df = QUERIES["scatter_sample"](spark, odd_dir)
    assert "FileScan parquet" in get_physical_plan(sample_df)
    assert_same_rows(sample_df, expected)


def test_histogram_reads_only_name_and_value_columns(spark, odd_dir):
    assert (
        "ReadSchema: struct<parameter_name:string,value:double>"
        in verify_query_and_get_plan(spark, "histogram", odd_dir)
    )


def test_limit_windows_read_materialized_parquet(spark, odd_dir):
    assert "ExistingRDD" not in verify_query_and_get_plan(
        spark, "limit_windows", odd_dir
    )


def test_parameter_specs_read_materialized_parquet(spark, odd_dir):
    assert "ExistingRDD" not in verify_query_and_get_plan(
        spark, "parameter_specs", odd_dir
    )
