"""Replay a stored table in arrival order to backfill an incremental or streaming job."""

from collections.abc import Iterator, Mapping
from datetime import timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, percentile

from gagespark.distributed.staging import run_concurrently, get_shuffle_parallelism
from gagespark.functions.clock import (
    timestamp_to_micros,
    micros_to_timestamp,
    duration_to_micros,
)
from gagespark.sources.folders import (
    list_entry_names,
    make_folder,
    move_path,
    replacing,
)

_HOUR_MICROS = duration_to_micros(timedelta(hours=1))
_MIN_ROWS_PER_FILE = 50_000


def split_into_loads(df: DataFrame, arrival_col: str, n_loads: int) -> list[DataFrame]:
    """Split `df` into `n_loads` consecutive loads of similar size by the timestamp column `arrival_col`."""
    cutoff_conditions = [
        lit(True),
        *_build_load_cutoff_conditions(df, arrival_col, n_loads),
        lit(False),
    ]
    return [
        df.where(after_start & ~after_end)
        for after_start, after_end in pairwise(cutoff_conditions)
    ]


class Replay:
    """Delivers tables, one load at a time, to inbox directories under `folder` for a stream to read.

    `tables` maps each table name to its DataFrame, and `inbox(name)` is its destination. If the loads
    have already been written, the replay resumes with the pending ones, so none is delivered twice.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        folder: str,
        arrival_col: str,
        n_loads: int,
    ):
        self.spark = next(iter(tables.values())).sparkSession
        self.folder = folder
        self.names = list(tables)
        self.n_loads = n_loads
        if "inbox" not in list_entry_names(self.spark, folder):
            cutoff_conditions = _build_load_cutoff_conditions(
                tables[self.names[0]], arrival_col, n_loads
            )
            load_id = sum(
                (condition.cast("int") for condition in cutoff_conditions), lit(0)
            )
            run_concurrently(
                self.spark,
                *[partial(self._cut, name, df, load_id) for name, df in tables.items()],
            )
        for name in self.names:
            make_folder(self.spark, self.inbox(name))

    def inbox(self, table_name: str) -> str:
        """Return the directory that the table's loads are delivered to."""
        return f"{self.folder}/inbox/{table_name}"

    def deliveries(self) -> Iterator[int]:
        """On each iteration, move the next load of every table to its inbox and yield the load ID."""
        for load_id in range(self.n_loads):
            for name in self.names:
                if f"load={load_id}" in list_entry_names(
                    self.spark, self._waiting(name)
                ):
                    move_path(
                        self.spark,
                        f"{self._waiting(name)}/load={load_id}",
                        f"{self.inbox(name)}/{load_id}",
                    )
            yield load_id

    def _cut(self, table_name: str, df: DataFrame, load_id: Column) -> None:
        """Write `df` partitioned by load, with enough files per load for full parallelism despite few input splits."""
        rows_per_file = max(
            df.count() // (self.n_loads * get_shuffle_parallelism(self.spark)),
            _MIN_ROWS_PER_FILE,
        )
        writer = replacing(df.withColumn("load", load_id), self._waiting(table_name))
        writer.save(
            format="parquet", partitionBy="load", maxRecordsPerFile=rows_per_file
        )

    def _waiting(self, table_name: str) -> str:
        return f"{self.folder}/waiting/{table_name}"


def _build_load_cutoff_conditions(
    df: DataFrame, arrival_col: str, n_loads: int
) -> list[Column]:
    """Return one condition per load except the last, true for rows that arrived after that load.

    Cutoffs are computed from exact hourly counts, so a resumed job produces the same loads.
    """
    if n_loads == 1:
        return []
    hourly_counts_df = df.groupBy(
        floor(timestamp_to_micros(arrival_col) / _HOUR_MICROS).alias("hour")
    ).count()
    last_hours = percentile(
        "hour", [i / n_loads for i in range(1, n_loads)], col("count")
    )
    cutoffs = [
        (int(hour) + 1) * _HOUR_MICROS
        for hour in hourly_counts_df.select(last_hours).first()[0] or []
    ]
    return [col(arrival_col) >= micros_to_timestamp(lit(cutoff)) for cutoff in cutoffs]
