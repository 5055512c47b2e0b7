"""Incremental and streaming jobs, backfilled from the stored tables. Each returns its final state."""

from pyspark.sql import DataFrame, SparkSession

from gagespark.jobs import incremental
from gagespark.sources.folders import new_temp_path
from gagespark.sources.replay import split_into_loads
from gagespark.sources.store import Store
from gagespark.sources.tables import read_input_table, repartition_if_few_splits
from gagespark.streaming.catalog import STREAMS


def incremental_unit_ranges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the per-unit ranges used by the summary over three loads."""
    output = output or new_temp_path(spark, "incremental_unit_ranges")
    store = Store(spark, output)
    raw_df = repartition_if_few_splits(
        read_input_table(spark, data_dir, "raw_measurements"), parts=3
    )
    for load_index, load_df in enumerate(split_into_loads(raw_df, "loaded_at", 3)):
        incremental.apply_load(store, f"backfill-{load_index}", load_df)
    return store.read(incremental.UNIT_RANGES).drop("newest")


def stream_ingest_measurements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest rows by load date as typed measurements, quarantining invalid rows with a reason."""
    return _backfill("ingest_measurements", spark, data_dir, output)


def stream_latest_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each unit's three latest passing runs as rows arrive."""
    return _backfill("latest_runs", spark, data_dir, output)


def stream_grr_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the summary of the forced study as rows are appended to the log."""
    return _backfill("grr_summary", spark, data_dir, output)


def stream_limit_conflicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit alerts for parameters seen with more than one pair of limits."""
    return _backfill("limit_conflicts", spark, data_dir, output)


def stream_extract_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the run stream to the outcome stream, applying the extract's filter."""
    return _backfill("extract_join", spark, data_dir, output)


def stream_tester_yield(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each tester's yield per eight-hour shift, counting late-arriving runs separately."""
    return _backfill("tester_yield", spark, data_dir, output)


def stream_repeat_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize back-to-back runs of a unit on one tester, which can serve as study data."""
    return _backfill("repeat_sessions", spark, data_dir, output)


def stream_export_inbox(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a strict study on each file that arrives in the inbox, and return the processing ledger."""
    return _backfill("export_inbox", spark, data_dir, output)


def _backfill(
    name: str, spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    return STREAMS[name].backfill(
        spark, data_dir, output or new_temp_path(spark, f"stream_{name}")
    )
