"""Streaming jobs over the flat measurement log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import DataStreamWriter

from gagespark.functions.text import is_pass
from gagespark.jobs.incremental import update_latest_runs, update_study_incrementally
from gagespark.operators.columns import normalize_log
from gagespark.operators.selection import filter_passing_rows
from gagespark.operators.validation import (
    MEASUREMENT_COLUMNS,
    OK,
    classify_rows,
    filter_without_pushdown,
)
from gagespark.settings import MAX_RUNS, StudySettings
from gagespark.sources.store import Store
from gagespark.streaming.runner import build_store_writer

LANDED_TABLES = ("measurements", "quarantine")


def ingest_measurements(raw: DataFrame, store: Store) -> list[DataStreamWriter]:
    """Append typed valid rows to `measurements`, and invalid rows with their raw values to `quarantine`.

    Both tables are partitioned by load date. Spark's file sink records the files of each committed
    batch, so readers never see a row twice.
    """
    status = (
        when(col("serial") == "", "no_serial")
        .when(~is_pass("result"), "not_passing")
        .otherwise(col("status"))
    )
    classified_df = classify_rows(normalize_log(raw)).withColumns(
        {"status": status, "load_date": col("loaded_at").cast("date")}
    )
    valid_df = filter_without_pushdown(classified_df, col("status") == OK).select(
        "load_date", "status", *MEASUREMENT_COLUMNS, "loaded_at"
    )
    invalid_df = filter_without_pushdown(classified_df, col("status") != OK).select(
        "load_date", "status", "source.*"
    )
    return [
        df.writeStream.format("parquet")
        .partitionBy("load_date")
        .options(
            path=f"{store.root}/{name}",
            checkpointLocation=f"{store.root}/_checkpoints/{name}",
        )
        for name, df in zip(LANDED_TABLES, (valid_df, invalid_df))
    ]


def landed_rows(store: Store) -> DataFrame:
    """Count the rows written by `ingest_measurements` per load date and status."""
    reader = store.spark.read.schema("status string, load_date date")
    valid_df, invalid_df = (
        reader.parquet(f"{store.root}/{name}") for name in LANDED_TABLES
    )
    return (
        valid_df.union(invalid_df)
        .groupBy("load_date", "status")
        .agg(count("*").alias("n_rows"))
    )


def track_latest_runs(
    raw: DataFrame, store: Store, max_runs: int = MAX_RUNS
) -> list[DataStreamWriter]:
    """Update `LATEST_RUNS` incrementally, handling arbitrarily late and out-of-order rows."""
    passing_df = filter_passing_rows(normalize_log(raw)).select(
        "serial", "test_id", "test_time"
    )
    return [
        build_store_writer(
            passing_df,
            store,
            lambda batch, batch_df: update_latest_runs(batch, batch_df, max_runs),
        )
    ]


def track_summary(
    raw: DataFrame, store: Store, settings: StudySettings = StudySettings()
) -> list[DataStreamWriter]:
    """Update the forced study's `SUMMARY` incrementally, retracting the readings of superseded runs."""
    passing_df = filter_passing_rows(normalize_log(raw)).drop(
        "source", "result", "tester_name"
    )
    return [
        build_store_writer(
            passing_df,
            store,
            lambda batch, batch_df: update_study_incrementally(
                batch, batch_df, settings
            ),
        )
    ]
