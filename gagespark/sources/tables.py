"""Schemas and readers for the plant's input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftright

SCHEMAS = {
    "raw_measurements": (
        "row_ord bigint, serial_num string, test_id string, test_start_time string, result string, "
        "tester_name string, parameter_name string, description string, comparator string, "
        "param_value_float string, lower_limit string, upper_limit string, unit_label string, "
        "remark string, loaded_at timestamp_ntz"
    ),
    "export_files": "file_id bigint, file_name string, exported_at timestamp_ntz, content string",
    "test_runs": (
        "test_id bigint, serial_num string, result string, test_start_time timestamp_ntz, "
        "tester_name string, product_code string, loaded_at timestamp_ntz"
    ),
    "test_outcomes": (
        "outcome_id bigint, test_id bigint, parameter_name string, description string, comparator string, "
        "param_value_float double, lower_limit double, upper_limit double, loaded_at timestamp_ntz"
    ),
    "studies": "study_id bigint, requested_at timestamp_ntz, max_runs int, d2 double, force_limits boolean",
    "study_units": "study_id bigint, serial_num string",
    "d2_lookup": "n_units int, n_trials int, d2 double",
    "monitor_readings": (
        "reading_id bigint, tester_name string, parameter_name string, measured_at timestamp_ntz, "
        "param_value_float double, loaded_at timestamp_ntz"
    ),
}

_BLOCK_BITS = 11


def read_input_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def repartition_if_few_splits(df: DataFrame, parts: int = 1) -> DataFrame:
    """Repartition a newly read table by blocks of its leading ID column if its splits would leave most cores idle.

    Test logs compress so well that a million rows can fit in a single split, leaving one core to do
    all the trimming and parsing. `parts` is the number of chunks in which the table will be processed
    sequentially. Tables that already have enough splits are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= n_cores * parts:
        return df
    return df.repartition(n_cores, shiftright(df.columns[0], _BLOCK_BITS))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema).limit(0)
