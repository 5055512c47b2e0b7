"""Incremental batch loads of export files into stored tables.

Both loaders track processed files and skip them. The latest export always takes precedence, so loads
are idempotent and the result does not depend on batch boundaries or batch order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, isnotnull, isnull, struct, when

from gagespark.distributed.joins import LookupTable
from gagespark.distributed.ordering import get_top_n_per_group
from gagespark.distributed.staging import run_concurrently, staged
from gagespark.jobs.exports import build_quarantine_records
from gagespark.operators.columns import FIELD_COLUMNS
from gagespark.operators.file_studies import (
    get_failed_files,
    run_file_studies,
    with_read_verdict,
)
from gagespark.operators.validation import OK
from gagespark.sources.exports import scan_files
from gagespark.sources.store import Batch, AppendOnlyTable, KeyedTable, Store

LOADED_FILES = AppendOnlyTable(
    "loaded_files", "file_id bigint, file_name string, verdict string, detail string"
)

QUARANTINED_FILES = AppendOnlyTable(
    "quarantined_files",
    "file_id bigint, file_name string, verdict string, detail string, content string",
)

QUARANTINED_RECORDS = AppendOnlyTable(
    "quarantined_records",
    "file_id bigint, record_no bigint, reason string, "
    + ", ".join(f"{name} string" for name in FIELD_COLUMNS),
)

TESTER_SUMMARIES = KeyedTable(
    "tester_summaries",
    "tester_name string, file_id bigint, exported_at timestamp_ntz, parameter_name string, count bigint, "
    "lower_limit double, upper_limit double, repeatability double, tolerance_pct double",
    key=("tester_name",),
)

MERGED_MEASUREMENTS = KeyedTable(
    "measurements",
    "serial string, test_id string, parameter_name string, description string, test_time string, "
    "result string, tester_name string, comparator string, value_raw string, lower_raw string, "
    "upper_raw string, file_id bigint, exported_at timestamp_ntz",
    key=("serial", "test_id", "parameter_name", "description"),
    bucket_by="test_id",
)


def load_tester_summaries(store: Store, export_files: DataFrame) -> None:
    """Replace each tester's rows in `TESTER_SUMMARIES` with those from its latest successful file."""
    with store.next_batch() as batch:
        studies = run_file_studies(_filter_unloaded_files(batch, export_files))
        passed_df = studies.verdicts.where(col("verdict") == OK).select(
            "tester_name", "file_id", "exported_at"
        )
        latest_files_df = _select_upsert_rows(batch, TESTER_SUMMARIES, passed_df)
        run_concurrently(
            store.spark,
            lambda: batch.upsert(
                TESTER_SUMMARIES, studies.summaries.join(latest_files_df, "file_id")
            ),
            lambda: batch.write(LOADED_FILES, studies.verdicts),
        )


def merge_measurements(store: Store, export_files: DataFrame) -> None:
    """Upsert the files' records into `MERGED_MEASUREMENTS`, overwriting only records from older exports."""
    with store.next_batch() as batch:
        files_df, records_df = scan_files(
            _filter_unloaded_files(batch, export_files), FIELD_COLUMNS
        )
        verdicts_df = staged(with_read_verdict(files_df).fillna({"verdict": OK}))
        empty_key_reasons = [
            when(col(name) == "", f"empty_{name}")
            for name in ("serial", "test_id", "parameter_name")
        ]
        records_df = records_df.join(
            get_failed_files(verdicts_df), "file_id", "left_anti"
        ).withColumn("reason", coalesce(*empty_key_reasons))
        upserts_df = _select_upsert_rows(
            batch, MERGED_MEASUREMENTS, records_df.where(isnull("reason")), "record_no"
        )
        run_concurrently(
            store.spark,
            lambda: batch.upsert(MERGED_MEASUREMENTS, upserts_df),
            lambda: batch.write(
                QUARANTINED_RECORDS, records_df.where(isnotnull("reason"))
            ),
            lambda: batch.write(
                QUARANTINED_FILES, build_quarantine_records(export_files, verdicts_df)
            ),
            lambda: batch.write(LOADED_FILES, verdicts_df),
        )


def _filter_unloaded_files(batch: Batch, export_files: DataFrame) -> DataFrame:
    return export_files.join(batch.before(LOADED_FILES), "file_id", "left_anti")


def _select_upsert_rows(
    batch: Batch, table: KeyedTable, incoming_df: DataFrame, *tie_breakers: str
) -> DataFrame:
    """Return the latest incoming row per key, unless the table has that key from the same or a newer export."""
    version_cols = ["exported_at", "file_id"]
    latest_df = get_top_n_per_group(
        incoming_df,
        table.key,
        [desc(name) for name in (*version_cols, *tie_breakers)],
        1,
    )
    incoming_keys = LookupTable(incoming_df.select(*table.key).distinct(), table.key)
    buckets = (
        batch.store.buckets_of(incoming_keys.table, table.bucket_by)
        if table.bucket_by
        else None
    )
    existing_df = incoming_keys.join(batch.before(table, buckets=buckets), "left_semi")
    existing_df = existing_df.select(
        *table.key, struct(*version_cols).alias("stored_export")
    ).distinct()
    is_newer = isnull("stored_export") | (struct(*version_cols) > col("stored_export"))
    return latest_df.join(existing_df, list(table.key), "left").where(is_newer)
