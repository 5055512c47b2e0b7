"""Registry of streaming jobs, mapping each name to its input tables, writers and result reader."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gagespark.jobs.incremental import LATEST_RUNS, SUMMARY
from gagespark.sources.replay import Replay
from gagespark.sources.store import Store, Table
from gagespark.sources.tables import read_input_table, repartition_if_few_splits
from gagespark.streaming import database, inbox, log
from gagespark.streaming.runner import read_inbox_stream, run_available_now


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job definition. `connect` takes one stream per entry in `tables`, followed by the output store."""

    tables: Sequence[str]
    connect: Callable[..., list[DataStreamWriter]]
    read: Callable[[Store], DataFrame]
    arrival: str = "loaded_at"

    def writers(
        self, streams: Sequence[DataFrame], output_dir: str
    ) -> list[DataStreamWriter]:
        """Build the job's stream writers, ready to be started with any trigger."""
        return self.connect(*streams, Store(streams[0].sparkSession, output_dir))

    def result(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the job's current result."""
        return self.read(Store(spark, output_dir))

    def backfill(
        self, spark: SparkSession, data_dir: str, output_dir: str, n_loads: int = 3
    ) -> DataFrame:
        """Stream the stored tables through the job in at least `n_loads` batches, and return its result.

        Tables are read in place if they have enough files. Otherwise they are first split into loads by arrival
        time and written to `<output_dir>/replay`. An interrupted backfill resumes when called again.
        """
        input_dfs = {
            name: read_input_table(spark, data_dir, name) for name in self.tables
        }
        files_per_load = {
            name: len(df.inputFiles()) // n_loads for name, df in input_dfs.items()
        }
        if n_loads > 1 and all(files_per_load.values()):
            streams = [
                read_inbox_stream(
                    spark, f"{data_dir}/{name}.parquet", name, files_per_load[name]
                )
                for name in input_dfs
            ]
            run_available_now(self.writers(streams, output_dir))
        else:
            repartitioned_dfs = {
                name: repartition_if_few_splits(df) for name, df in input_dfs.items()
            }
            replay = Replay(
                repartitioned_dfs, f"{output_dir}/replay", self.arrival, n_loads
            )
            writers = self.writers(
                [
                    read_inbox_stream(spark, replay.inbox(name), name)
                    for name in input_dfs
                ],
                output_dir,
            )
            for _ in replay.deliveries():
                run_available_now(writers)
        return self.result(spark, output_dir)


def _stored(table: Table) -> Callable[[Store], DataFrame]:
    return methodcaller("read", table)


STREAMS = {
    "ingest_measurements": StreamingJob(
        ["raw_measurements"], log.ingest_measurements, log.landed_rows
    ),
    "latest_runs": StreamingJob(
        ["raw_measurements"], log.track_latest_runs, _stored(LATEST_RUNS)
    ),
    "grr_summary": StreamingJob(
        ["raw_measurements"], log.track_summary, _stored(SUMMARY)
    ),
    "limit_conflicts": StreamingJob(
        ["test_outcomes"], database.alert_on_conflicts, _stored(database.LIMIT_ALERTS)
    ),
    "extract_join": StreamingJob(
        ["test_runs", "test_outcomes"], database.join_extract, _stored(database.EXTRACT)
    ),
    "tester_yield": StreamingJob(
        ["test_runs"], database.track_shift_yield, _stored(database.SHIFTS)
    ),
    "repeat_sessions": StreamingJob(
        ["test_runs"], database.track_sessions, database.repeat_sessions
    ),
    "export_inbox": StreamingJob(
        ["export_files"], inbox.watch_inbox, _stored(inbox.LEDGER), "exported_at"
    ),
}
