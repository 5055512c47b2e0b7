"""Tests for skew handling and zero-variance inputs in the database jobs."""

from pathlib import Path

from pyspark.sql.functions import spark_partition_id

from gagespark.analyses.production import process_capability
from gagespark.analyses.testers import compute_noise_correlation
from gagespark.distributed import joins
from gagespark.jobs.study import Study
from gagespark.operators.database import extract_rows
from tests.comparing import assert_same_rows
from tests.plant import table


def test_skewed_unit_spans_multiple_partitions_without_broadcast(
    spark, like_a_cluster, monkeypatch
):
    runs_df = table(spark, "test_runs", [{"serial_num": "CHECK-UNIT"}] * 700).coalesce(
        1
    )
    lookup_dfs = []
    original_init = joins.LookupTable.__init__
    monkeypatch.setattr(
        joins.LookupTable,
        "__init__",
        lambda self, *args: original_init(self, *args) or lookup_dfs.append(self.table),
    )
    units_df = spark.createDataFrame([("CHECK-UNIT",)], "serial_num string")
    assert (
        extract_rows(
            runs_df, table(spark, "test_outcomes", [{"test_id": 3}]), units_df
        ).count()
        == 1
    )
    partition_sizes = [
        row["count"]
        for row in lookup_dfs[-1].groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 700 and max(partition_sizes) < 400


def test_correlation_is_null_for_constant_noise(spark):
    levels = [
        ("a", str(unit), "", 3 * unit + run, float(run))
        for unit in range(20)
        for run in (0, 1)
    ]
    levels += [
        ("b", str(unit), "", 3 * unit + run, run * (unit + 0.1))
        for unit in range(20)
        for run in (1, 2)
    ]
    levels = spark.createDataFrame(
        levels, ["parameter_name", "serial", "tester_name", "test_id", "level"]
    )
    assert_same_rows(compute_noise_correlation(levels), [("a", "b", 20, None)])


def test_capability_is_null_for_constant_values_regardless_of_partitioning(
    spark, like_a_cluster
):
    readings_df = spark.range(0, 3000, 1, 7).selectExpr(
        "string(id % 50) AS parameter_name",
        "string(id) AS serial",
        "id AS outcome_id",
        "0 AS test_start_time",
        "0.1d * (id % 50) AS value",
        "0d AS lower_limit",
        "9d AS upper_limit",
    )
    assert_same_rows(
        process_capability(readings_df).select("std_dev", "pp", "ppk").distinct(),
        [(0.0, None, None)],
    )
