"""Append-only streaming state, indexed by load date.

A long-running stream accumulates many batches, but a new batch only needs those loaded around the
same time. Each batch therefore writes an empty marker `_days/<day>/<batch>` for each of its load
days, and readers list only the days they need. A stale marker from a failed attempt is harmless:
it only causes readers to scan one extra batch.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, date_from_unix_date, lit, unix_date

from gagespark.sources.folders import list_entry_names, make_folder
from gagespark.sources.store import Batch, AppendOnlyTable

# Marker key for the first batch that wrote markers. Earlier batches are unindexed and may contain any day.
_FIRST_MARKED_KEY = "since"


@dataclass(frozen=True)
class DatedAppendOnlyTable(AppendOnlyTable):
    """An append-only table with `loaded_at` and a derived `load_date`. Days are counted from the Unix epoch.

    The date column is needed because Parquet row groups can be skipped by date, but not by `timestamp_ntz`.
    """

    def add(self, batch: Batch, rows: DataFrame, days: Collection[int]) -> DataFrame:
        """Append `rows` and return them as stored. Every row must have been loaded on one of `days`."""
        if not self._marked(batch, _FIRST_MARKED_KEY):
            self._mark(batch, _FIRST_MARKED_KEY)
        for day in days:
            self._mark(batch, day)
        return batch.write(
            self, rows.withColumn("load_date", col("loaded_at").cast("date"))
        )

    def loaded_on(self, batch: Batch, days: Collection[int]) -> DataFrame:
        """Read the rows from earlier batches that were loaded on one of `days`."""
        unindexed_ids = range(
            min(self._marked(batch, _FIRST_MARKED_KEY), default=batch.number)
        )
        matching_ids = {
            batch_id
            for day in days
            for batch_id in self._marked(batch, day)
            if batch_id < batch.number
        }
        dates = [date_from_unix_date(lit(day)) for day in days]
        return batch.added_by(self, sorted({*unindexed_ids, *matching_ids})).where(
            col("load_date").isin(dates)
        )

    def _markers(self, batch: Batch, day: int | str) -> str:
        return f"{batch.store.root}/{self.name}/_days/{day}"

    def _mark(self, batch: Batch, day: int | str) -> None:
        make_folder(batch.store.spark, f"{self._markers(batch, day)}/{batch.number}")

    def _marked(self, batch: Batch, day: int | str) -> list[int]:
        return list(
            map(int, list_entry_names(batch.store.spark, self._markers(batch, day)))
        )


def get_load_days(rows: DataFrame) -> list[int]:
    """Return the distinct load dates of `rows`, as days since the Unix epoch."""
    return rows.select(collect_set(unix_date(col("loaded_at").cast("date")))).first()[0]


def get_days_within(days: Collection[int], tolerance: timedelta) -> set[int]:
    """Expand `days` in both directions by `tolerance`, rounded up to whole days."""
    n_days = ceil(tolerance / timedelta(days=1))
    return {day + offset for day in days for offset in range(-n_days, n_days + 1)}
