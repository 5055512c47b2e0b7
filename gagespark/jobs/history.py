"""Backfill of a study's history table, partitioned by month."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gagespark.analyses.history import get_load_months, compute_month_end_summaries
from gagespark.distributed.staging import run_concurrently, staged
from gagespark.operators.columns import normalize_log
from gagespark.settings import StudySettings
from gagespark.sources.folders import make_folder
from gagespark.sources.logs import write_table


def backfill_history(
    raw_df: DataFrame,
    output_dir: str,
    months: Sequence[date] | None = None,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Write a month-end snapshot of the summary for each of `months`, and return the full history table.

    `months` defaults to every month in which a row was loaded. Other partitions are left unchanged.
    """
    spark = raw_df.sparkSession
    history_path = f"{output_dir}/history"
    months = (
        get_load_months(raw_df)
        if months is None
        else sorted({month.replace(day=1) for month in months})
    )
    summaries_df = staged(
        compute_month_end_summaries(normalize_log(raw_df), months, settings)
    )

    def overwrite_partition(month: date) -> None:
        write_table(
            summaries_df.where(col("month") == month).drop("month"),
            f"{history_path}/month={month}",
        )

    make_folder(spark, history_path)
    run_concurrently(spark, *[partial(overwrite_partition, month) for month in months])
    return (
        spark.read.schema(summaries_df.schema)
        .parquet(history_path)
        .select(*summaries_df.columns)
    )
