"""Streaming job that runs a strict study on each exported file as it arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from gagespark.distributed.staging import run_concurrently
from gagespark.jobs.export_loads import QUARANTINED_FILES
from gagespark.jobs.exports import build_quarantine_records
from gagespark.operators.file_studies import run_file_studies
from gagespark.sources.store import Batch, AppendOnlyTable, Store
from gagespark.streaming.runner import build_store_writer

LEDGER = AppendOnlyTable(
    "ledger",
    "file_id bigint, verdict string, n_parameters bigint, n_measurements bigint, worst_tolerance_pct double",
)

PUBLISHED_SUMMARIES = AppendOnlyTable(
    "summaries",
    "file_id bigint, parameter_name string, count bigint, lower_limit double, upper_limit double, "
    "repeatability double, tolerance_pct double",
)


def watch_inbox(export_files: DataFrame, store: Store) -> list[DataStreamWriter]:
    """Publish each valid file's summary exactly once, quarantine invalid files, and record every file in `LEDGER`."""
    return [build_store_writer(export_files, store, _process_files)]


def _process_files(batch: Batch, arrived: DataFrame) -> None:
    new_files_df = arrived.join(batch.before(LEDGER), "file_id", "left_anti")
    studies = run_file_studies(new_files_df)
    file_stats_df = studies.summaries.groupBy("file_id").agg(
        count("*").alias("n_parameters"),
        F.sum("count").alias("n_measurements"),
        F.max("tolerance_pct").alias("worst_tolerance_pct"),
    )
    ledger_df = studies.verdicts.join(file_stats_df, "file_id", "left").fillna(
        0, ["n_parameters", "n_measurements"]
    )
    run_concurrently(
        batch.store.spark,
        lambda: batch.write(PUBLISHED_SUMMARIES, studies.summaries),
        lambda: batch.write(
            QUARANTINED_FILES, build_quarantine_records(new_files_df, studies.verdicts)
        ),
        lambda: batch.write(LEDGER, ledger_df),
    )
