"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from gagespark.plans import monitoring, study, variants
from gagespark.sources.tables import read_input_table
from tests.comparing import get_physical_plan


@pytest.fixture(autouse=True)
def many_splits(configure):
    configure("spark.sql.files.maxPartitionBytes", "4k")


def test_summary_shuffles_measurements_once_and_windows_only_over_runs(
    spark, small_dir, like_a_cluster
):
    plan = re.sub(
        r"#\d+L?",
        "",
        get_physical_plan(study.grr_summary(spark, small_dir), "formatted"),
    )
    assert sorted(re.findall(r"hashpartitioning\((.*?), \d+\)", plan)) == [
        "parameter_name",
        "parameter_name, serial",
        "serial",
        "serial, test_id",
        "serial, test_id",
        "test_id, serial",
    ]
    assert "row_number(), 3, Partial" in plan
    assert "description" not in "".join(re.findall(r"\) Exchange\nInput .*", plan))
    assert not re.search("Python|Pandas|Arrow|SinglePartition", plan)


def test_scans_prune_unused_columns(spark, small_dir):
    schemas = re.findall(
        "ReadSchema: (.*)",
        get_physical_plan(study.unit_ranges(spark, small_dir), "formatted"),
    )
    assert sorted(schema.count(":") for schema in schemas) == [4, 9]


@pytest.mark.parametrize(
    "query",
    [
        study.valid_measurements,
        study.grr_summary,
        variants.grr_by_tester,
        monitoring.grr_monthly_trend,
    ],
)
def test_codegen_methods_fit_within_jit_size_limit(spark, small_dir, configure, query):
    configure("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        get_physical_plan(query(spark, small_dir), "codegen"),
    )
    assert 0 < max(map(int, method_sizes)) <= 8000
