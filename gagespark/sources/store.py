"""Incrementally updated Parquet tables that need no table format library on the classpath.

A batch writes one directory per table, `<root>/<table>/batch=<n>`, followed by a commit marker. Readers
only see committed batches, so a job that fails midway neither loses nor duplicates data: the retry
reuses the batch ID and overwrites the uncommitted directories.

Tables that grow with the data are partitioned into buckets by a hash of their `bucket_by` column, so
that a small batch reads only the affected buckets.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from gagespark.distributed.sieve import bitmap_semi_join
from gagespark.distributed.sizing import is_large_input
from gagespark.distributed.staging import staged
from gagespark.sources.folders import (
    exists,
    list_entry_names,
    make_folder,
    remove_folder,
    replacing,
)

# A keyed table is written in full at this batch interval, and as deltas in between. Readers start
# from the latest full version, so older directories can be expired.
FULL_VERSION_INTERVAL = 16

# Session config key and default for the bucket count of a new store. An existing store's count never changes.
NUM_BUCKETS_KEY = "spark.gagespark.storeBuckets"
DEFAULT_NUM_BUCKETS = 16

# Small row groups let several tasks read one file, and let a filter on load date skip most of it.
ROWS_PER_ROW_GROUP = 250_000

_COMMIT_MARKERS_DIR = "_batches"
_METADATA_SCHEMA = "_version int, _deleted boolean"


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table that each batch appends rows to."""

    name: str
    schema: str
    bucket_by: str | None = None


@dataclass(frozen=True)
class SnapshotTable:
    """A table that each batch fully overwrites."""

    name: str
    schema: str
    bucket_by = None


@dataclass(frozen=True)
class KeyedTable:
    """A table updated by upsert, where a batch replaces all rows of a key together.

    Set `many_rows` if keys are non-null and have many rows each, so readers resolve versions without shuffling rows.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    bucket_by: str | None = None
    many_rows: bool = False


Table = AppendOnlyTable | SnapshotTable | KeyedTable


class Store:
    """The tables that one job maintains under `root`. Each batch must write to all of them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.own_versions: dict[str, int] = {}
        self._n_finished = 0

    @cached_property
    def n_buckets(self) -> int:
        """The bucket count recorded in the commit markers, or the configured count for a new store."""
        for marker in list_entry_names(
            self.spark, f"{self.root}/{_COMMIT_MARKERS_DIR}"
        )[:1]:
            if "-" not in marker:
                raise RuntimeError(
                    f"{self.root} was written without buckets; load it again into a new folder"
                )
            return int(marker.split("-")[1])
        return int(self.spark.conf.get(NUM_BUCKETS_KEY, str(DEFAULT_NUM_BUCKETS)))

    def bucket_of(self, column: str) -> Column:
        """Return the `bucket` expression for tables bucketed by `column`."""
        return pmod(xxhash64(column), self.n_buckets).cast("int").alias("bucket")

    def buckets_of(self, rows: DataFrame, column: str) -> list[int]:
        """Return the distinct buckets that the values of `column` in `rows` hash to."""
        return [
            row.bucket
            for row in rows.select(self.bucket_of(column)).distinct().collect()
        ]

    def finished_batches(self) -> int:
        """Return the number of committed batches, which is also the next batch ID.

        Commit markers are listed once; later calls only check for newer ones.
        """
        n_committed = self._n_finished or len(
            list_entry_names(self.spark, f"{self.root}/{_COMMIT_MARKERS_DIR}")
        )
        while n_committed and exists(self.spark, self._marker(n_committed)):
            n_committed += 1
        self._n_finished = n_committed
        return n_committed

    def read(self, table: Table, only: DataFrame | None = None) -> DataFrame:
        """Read the table as of the last committed batch; see `Batch.before`."""
        return Batch(self, self.finished_batches()).before(table, only)

    @contextmanager
    def next_batch(self) -> Iterator["Batch"]:
        """Yield a batch whose writes are committed atomically when the block exits without an error."""
        batch = Batch(self, self.finished_batches())
        yield batch
        make_folder(self.spark, self._marker(batch.number))
        self._expire(
            before=(batch.number // FULL_VERSION_INTERVAL - 1) * FULL_VERSION_INTERVAL
        )

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/{_COMMIT_MARKERS_DIR}/{batch_id}-{self.n_buckets}"

    def _expire(self, before: int) -> None:
        """Delete superseded versions written by this run. One generation is retained for in-flight readers."""
        for folder in [
            folder
            for folder, batch_id in self.own_versions.items()
            if batch_id < before
        ]:
            remove_folder(self.spark, folder)
            del self.own_versions[folder]


@dataclass(frozen=True)
class Batch:
    """Reads and writes a store's tables within a single batch."""

    store: Store
    number: int

    def before(
        self,
        table: Table,
        only: DataFrame | None = None,
        buckets: list[int] | None = None,
    ) -> DataFrame:
        """Read the table as of the previous batch, optionally restricted to `buckets`.

        For a keyed table, `only` filters rows by a semi join on its columns, which must be a subset of the key.
        """
        if isinstance(table, AppendOnlyTable):
            return self._read(table, range(self.number), buckets)
        if isinstance(table, SnapshotTable) or self.number == 0:
            return self._read(table, range(self.number)[-1:])

        if buckets is None and only is not None and table.bucket_by in only.columns:
            buckets = self.store.buckets_of(only, table.bucket_by)
        base_id = (self.number - 1) // FULL_VERSION_INTERVAL * FULL_VERSION_INTERVAL
        key_cols = list(table.key)
        delta_ids = range(base_id + 1, self.number)
        base_df, delta_df = (
            self._read(table, ids, buckets, _METADATA_SCHEMA)
            for ids in ([base_id], delta_ids)
        )
        if only is not None:
            base_df, delta_df = (
                df.join(only, only.columns, "left_semi") for df in (base_df, delta_df)
            )
        if (
            delta_ids
            and table.many_rows
            and is_large_input(history_df := base_df.unionByName(delta_df))
        ):
            versions_df = staged(history_df.select(*key_cols, "_version").distinct())
            latest_df = versions_df.groupBy(*key_cols).agg(
                F.max("_version").alias("_version")
            )
            return bitmap_semi_join(
                history_df.where(~col("_deleted")), latest_df, versions_df
            ).select(*_get_column_names(table))
        if len(delta_ids) > 1:
            is_latest = col("_version") == F.max("_version").over(
                Window.partitionBy(*key_cols)
            )
            delta_df = delta_df.withColumn("_deleted", col("_deleted") | ~is_latest)
        current_df = (
            base_df.join(delta_df, key_cols, "left_anti").unionByName(delta_df)
            if delta_ids
            else base_df
        )
        return current_df.where(~col("_deleted")).select(*_get_column_names(table))

    def write(
        self, table: AppendOnlyTable | SnapshotTable, rows: DataFrame
    ) -> DataFrame:
        """Append `rows` to an append-only table or overwrite a snapshot table, and return them as stored."""
        self._save(table, rows.select(*_get_column_names(table)))
        return self._read(table, [self.number])

    def upsert(
        self,
        table: KeyedTable,
        rows: DataFrame,
        touched: DataFrame | None = None,
        gather: bool = True,
    ) -> None:
        """Upsert `rows`, replacing all existing rows of their keys. Keys in `touched` but not in `rows` are deleted.

        If `gather` is false, rows are not rebalanced by bucket, which avoids a shuffle but produces more files.
        """
        changes_df = rows.select(*_get_column_names(table)).withColumn(
            "_deleted", lit(False)
        )
        if touched is not None and self.number > 0:
            tombstones_df = touched.select(*table.key).withColumn("_deleted", lit(True))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if self.number > 0 and self.number % FULL_VERSION_INTERVAL == 0:
            unchanged_df = self.before(table).join(
                changes_df.select(*table.key), list(table.key), "left_anti"
            )
            changes_df = changes_df.unionByName(
                unchanged_df.withColumn("_deleted", lit(False))
            )
        self._save(table, changes_df.withColumn("_version", lit(self.number)), gather)
        self.store.own_versions[self._folder(table, self.number)] = self.number

    def after(
        self,
        table: Table,
        only: DataFrame | None = None,
        buckets: list[int] | None = None,
    ) -> DataFrame:
        """Read the table, including this batch's writes."""
        return Batch(self.store, self.number + 1).before(table, only, buckets)

    def added_by(self, table: AppendOnlyTable, batch_ids: Iterable[int]) -> DataFrame:
        """Read the rows appended by the given batches, which may include this one."""
        return self._read(table, batch_ids)

    def parts(
        self, table: AppendOnlyTable, partitions: Iterable[tuple[int, int]]
    ) -> DataFrame:
        """Read the given (batch ID, bucket) partitions of an append-only table, which may include this batch's."""
        return self._read_folders(table.schema, self._bucket_folders(table, partitions))

    def _folder(self, table: Table, batch_id: int) -> str:
        return f"{self.store.root}/{table.name}/batch={batch_id}"

    def _bucket_folders(
        self, table: Table, partitions: Iterable[tuple[int, int]]
    ) -> list[str]:
        requested_dirs = {
            f"{self._folder(table, batch_id)}/bucket={bucket}"
            for batch_id, bucket in partitions
        }
        batch_dirs = {folder.rpartition("/")[0] for folder in requested_dirs}
        return sorted(
            requested_dirs
            & {
                f"{path}/{name}"
                for path in batch_dirs
                for name in list_entry_names(self.store.spark, path)
            }
        )

    def _save(self, table: Table, rows: DataFrame, gather: bool = True) -> None:
        partition_cols = ["bucket"] if table.bucket_by else []
        if partition_cols:
            rows = rows.select("*", self.store.bucket_of(table.bucket_by))
            rows = rows.hint("rebalance", *partition_cols) if gather else rows
        writer = replacing(rows, self._folder(table, self.number)).partitionBy(
            partition_cols
        )
        writer.option("parquet.block.row.count.limit", ROWS_PER_ROW_GROUP).save(
            format="parquet", compression="zstd"
        )

    def _read(
        self,
        table: Table,
        batch_ids: Iterable[int],
        buckets: list[int] | None = None,
        *extra: str,
    ) -> DataFrame:
        schema = ", ".join([table.schema, *extra])
        if buckets is None or len(buckets) == self.store.n_buckets:
            return self._read_folders(
                schema, [self._folder(table, batch_id) for batch_id in batch_ids]
            )
        return self._read_folders(
            schema, self._bucket_folders(table, product(batch_ids, buckets))
        )

    def _read_folders(self, schema: str, folders: list[str]) -> DataFrame:
        return (
            self.store.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )


def _get_column_names(table: Table) -> list[str]:
    return StructType.fromDDL(table.schema).fieldNames()
