"""Incrementally update a study as new log rows arrive.

A new run evicts an older one, and a range cannot be updated by subtracting readings. The store therefore
persists the parsed readings, and each load recomputes the ranges of the affected units only. It reads just
the batches and buckets that contain their readings, then refreshes the summary from per-bucket partial
aggregates. All loads into a store must use the same `max_runs`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, xxhash64

from gagespark.distributed.sieve import bitmap_semi_join
from gagespark.distributed.sizing import (
    repartition_if_needed,
    is_large_input,
    estimate_num_partitions,
)
from gagespark.distributed.staging import run_concurrently, staged
from gagespark.functions.numbers import percent_of_tolerance
from gagespark.operators.columns import normalize_log
from gagespark.operators.repeatability import PARAMETER_KEYS, latest_limits, unit_ranges
from gagespark.operators.selection import (
    deduplicate_runs,
    latest_runs,
    filter_passing_rows,
)
from gagespark.operators.validation import OK, classify_rows
from gagespark.settings import MAX_RUNS, StudySettings
from gagespark.sources.store import (
    Batch,
    AppendOnlyTable,
    KeyedTable,
    SnapshotTable,
    Store,
)

# Maximum number of (batch, bucket) partitions to read individually. Above this, a load scans whole batches.
MAX_PICKED_FOLDERS = 4096

APPLIED_LOADS = AppendOnlyTable("applied_loads", "load_id string")

PASSING_ROWS = AppendOnlyTable(
    "passing_rows",
    "row_ord bigint, serial string, test_id string, test_time string, parameter_name string, value double, "
    "lower_limit double, upper_limit double, status string, loaded_at timestamp_ntz",
    bucket_by="serial",
)

# Maps each run to the batches that contain its valid rows.
RUN_BATCHES = KeyedTable(
    "run_batches",
    "serial string, test_id string, batch_no int",
    ("serial", "test_id", "batch_no"),
    bucket_by="serial",
)

LATEST_RUNS = KeyedTable(
    "latest_runs",
    "serial string, test_id string, run_time string, run_rank int",
    key=("serial",),
    bucket_by="serial",
)

UNIT_RANGES = KeyedTable(
    "unit_ranges",
    "parameter_name string, serial string, n bigint, min_value double, max_value double, value_range double, "
    "last_loaded_at timestamp_ntz, "
    "newest struct<test_time: string, row_ord: bigint, lower_limit: double, upper_limit: double>",
    key=("serial",),
    bucket_by="serial",
    many_rows=True,
)

BUCKET_SUMS = KeyedTable(
    "bucket_sums",
    "bucket int, parameter_name string, n bigint, n_units bigint, range_sum double, "
    "first_unit struct<serial: string, lower_limit: double, upper_limit: double>",
    key=("bucket",),
)

SUMMARY = SnapshotTable(
    "summary",
    "parameter_name string, count bigint, lower_limit double, upper_limit double, "
    "repeatability double, tolerance_pct double",
)


def apply_load(
    store: Store,
    load_id: str,
    raw: DataFrame,
    settings: StudySettings = StudySettings(),
) -> bool:
    """Apply a load of log rows idempotently. Return True if applied, or False if `load_id` was already processed."""
    if not store.read(APPLIED_LOADS).where(col("load_id") == load_id).isEmpty():
        return False
    with store.next_batch() as batch:
        update_study_incrementally(
            batch, filter_passing_rows(normalize_log(raw)), settings
        )
        batch.write(
            APPLIED_LOADS,
            store.spark.sql("SELECT :load_id AS load_id", {"load_id": load_id}),
        )
    return True


def update_latest_runs(
    batch: Batch, passing_df: DataFrame, max_runs: int = MAX_RUNS
) -> DataFrame:
    """Upsert the runs of new passing rows into `LATEST_RUNS` and return its rows for the affected units.

    Evicted runs do not need to be stored. An evicted run can only re-enter through a row that is newer
    than all its earlier rows, and that row alone then determines the run time.
    """
    incoming_runs = staged(deduplicate_runs(passing_df))
    existing_runs = batch.before(
        LATEST_RUNS, only=incoming_runs.select("serial").distinct()
    ).drop("run_rank")
    merged_runs = deduplicate_runs(
        incoming_runs.unionByName(existing_runs).withColumnRenamed(
            "run_time", "test_time"
        )
    )
    latest_df = staged(latest_runs(merged_runs, max_runs))
    batch.upsert(LATEST_RUNS, latest_df)
    return latest_df


def update_study_incrementally(
    batch: Batch, passing_df: DataFrame, settings: StudySettings = StudySettings()
) -> None:
    """Merge new passing rows into `UNIT_RANGES` and recompute `SUMMARY` from the ranges, as in a forced study."""
    run_keys = ["serial", "test_id"]
    is_valid = col("status") == OK
    incoming_df = batch.write(PASSING_ROWS, classify_rows(passing_df))
    run_times = staged(
        incoming_df.groupBy(*run_keys, "test_time").agg(
            bool_or(is_valid).alias("has_valid")
        )
    )
    new_run_batches = (
        run_times.where("has_valid")
        .select(*run_keys, lit(batch.number).alias("batch_no"))
        .distinct()
    )
    latest_df, buckets, _ = run_concurrently(
        batch.store.spark,
        lambda: update_latest_runs(batch, run_times, settings.max_runs),
        lambda: batch.store.buckets_of(run_times, "serial"),
        lambda: batch.upsert(RUN_BATCHES, new_run_batches),
    )
    readings = _read_batches_for_runs(
        batch, batch.after(RUN_BATCHES, latest_df.select(*run_keys), buckets)
    )
    n_partitions = (
        estimate_num_partitions(batch.store.spark, readings.count())
        if is_large_input(readings)
        else 1
    )
    retained_df = bitmap_semi_join(
        readings.where(is_valid), latest_df.select(*run_keys)
    )
    ranges_df = unit_ranges(
        _with_sort_hash(
            repartition_if_needed(retained_df, n_partitions, "serial"), "serial"
        ),
        ["sort_hash", *PARAMETER_KEYS],
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max("loaded_at").alias("last_loaded_at"),
        latest_limits(),
    )
    batch.upsert(
        UNIT_RANGES,
        ranges_df,
        touched=latest_df.where(col("run_rank") == 1),
        gather=n_partitions == 1,
    )
    _refresh_summary(batch, buckets, settings.d2)


def _with_sort_hash(rows: DataFrame, key: str) -> DataFrame:
    """Add a `sort_hash` of `key` to use as the first grouping key. Groups that include `key` are unchanged.

    Min and max over structs use sort-based aggregation. Serials and names often share a prefix, so most
    comparisons would have to fetch both rows, whereas a leading hash resolves them from the sort prefix.
    """
    return rows.withColumn("sort_hash", xxhash64(key))


def _read_batches_for_runs(batch: Batch, run_batches: DataFrame) -> DataFrame:
    """Read the passing rows of every partition that contains one of the given runs."""
    partitions_df = (
        run_batches.select("batch_no", batch.store.bucket_of("serial"))
        .distinct()
        .orderBy("batch_no")
    )
    earliest_partitions = partitions_df.take(MAX_PICKED_FOLDERS + 1)
    if len(earliest_partitions) <= MAX_PICKED_FOLDERS:
        return batch.parts(PASSING_ROWS, earliest_partitions)
    return batch.added_by(
        PASSING_ROWS, range(earliest_partitions[0].batch_no, batch.number + 1)
    )


def _refresh_summary(batch: Batch, buckets: list[int], d2: float) -> None:
    """Recompute the partial aggregates of the affected buckets, then rebuild the summary from all buckets."""
    bucket_sums = (
        _with_sort_hash(batch.after(UNIT_RANGES, buckets=buckets), "parameter_name")
        .groupBy("sort_hash", batch.store.bucket_of("serial"), "parameter_name")
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("n_units"),
            F.sum("value_range").alias("range_sum"),
            F.min(struct("serial", "newest.lower_limit", "newest.upper_limit")).alias(
                "first_unit"
            ),
        )
    )
    all_buckets = batch.store.spark.range(batch.store.n_buckets).select(
        col("id").cast("int").alias("bucket")
    )
    batch.upsert(
        BUCKET_SUMS,
        bucket_sums,
        all_buckets.where(col("bucket").isin(buckets)).coalesce(1),
    )
    summary = (
        batch.after(BUCKET_SUMS)
        .groupBy("parameter_name")
        .agg(
            F.sum("n").alias("count"),
            (F.sum("range_sum") / F.sum("n_units") / d2).alias("repeatability"),
            F.min("first_unit").alias("first_unit"),
        )
        .select("*", "first_unit.*")
    )
    batch.write(
        SUMMARY,
        summary.withColumn("tolerance_pct", percent_of_tolerance("repeatability")),
    )
