"""Streaming jobs over the test database's runs and outcomes."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    min_by,
    sequence,
    struct,
    try_divide,
)
from pyspark.sql.streaming import DataStreamWriter

from gagespark.distributed.joins import join_lookup, with_group_aggregates
from gagespark.distributed.staging import run_concurrently, staged
from gagespark.functions.clock import (
    timestamp_to_micros,
    floor_timestamp,
    duration_to_micros,
    is_loaded_late,
)
from gagespark.functions.text import is_pass
from gagespark.operators.database import (
    clean_outcomes,
    filter_extractable_outcomes,
    filter_extractable_runs,
    has_start,
    has_tester,
    has_two_limits,
    trim_runs,
)
from gagespark.sources.store import Batch, AppendOnlyTable, KeyedTable, Store
from gagespark.sources.tables import SCHEMAS
from gagespark.streaming.dated_journal import (
    DatedAppendOnlyTable,
    get_days_within,
    get_load_days,
)
from gagespark.streaming.runner import build_store_writer

SHIFT_DURATION = timedelta(hours=8)

# Maximum gap between consecutive runs in a session, and minimum passing runs for it to qualify as study data.
SESSION_GAP = timedelta(minutes=30)
MIN_SESSION_PASSES = 3

# Maximum difference in load time for a run and its outcome to be joined.
MATCH_WINDOW = timedelta(hours=24)

_LIMIT_PAIR_SCHEMA = (
    "parameter_name string, lower_limit double, upper_limit double, n_outcomes bigint, "
    "first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz"
)
_LIMIT_KEY = ("parameter_name", "lower_limit", "upper_limit")

LIMIT_PAIRS = KeyedTable(
    "limit_pairs", f"{_LIMIT_PAIR_SCHEMA}, first_outcome_id bigint", key=_LIMIT_KEY
)

LIMIT_ALERTS = KeyedTable(
    "limit_alerts", f"{_LIMIT_PAIR_SCHEMA}, is_first boolean", key=_LIMIT_KEY
)

SHIFTS = KeyedTable(
    "shifts",
    "tester_name string, shift_start timestamp_ntz, n_runs bigint, n_passed bigint, n_late bigint, pass_rate double",
    key=("tester_name", "shift_start"),
)

SESSIONS = KeyedTable(
    "sessions",
    "serial string, tester_name string, session_start timestamp_ntz, session_end timestamp_ntz, "
    "n_runs bigint, n_passed bigint",
    key=("serial", "tester_name", "session_start"),
    bucket_by="serial",
)

SEEN_RUNS = DatedAppendOnlyTable("seen_runs", SCHEMAS["test_runs"] + ", load_date date")

EARLY_OUTCOMES = DatedAppendOnlyTable(
    "early_outcomes", SCHEMAS["test_outcomes"] + ", load_date date"
)

EXTRACT = AppendOnlyTable(
    "extract",
    "outcome_id bigint, test_id bigint, serial_num string, test_start_time timestamp_ntz, tester_name string, "
    "parameter_name string, description string, param_value_float double, lower_limit double, upper_limit double",
)


def alert_on_conflicts(
    test_outcomes: DataFrame, store: Store
) -> list[DataStreamWriter]:
    """Upsert into `LIMIT_ALERTS` all limit pairs of parameters that have more than one distinct pair."""
    limit_pairs_df = (
        clean_outcomes(test_outcomes)
        .where(has_two_limits())
        .groupBy(*_LIMIT_KEY)
        .agg(
            count("*").alias("n_outcomes"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            min_by("outcome_id", struct("loaded_at", "outcome_id")).alias(
                "first_outcome_id"
            ),
        )
    )
    return [
        build_store_writer(limit_pairs_df, store, _update_alerts).outputMode("update")
    ]


def join_extract(
    test_runs: DataFrame, test_outcomes: DataFrame, store: Store
) -> list[DataStreamWriter]:
    """Join each extractable outcome to its run and append it to `EXTRACT`, regardless of which arrives first.

    Each outcome has only one run, so only outcomes that arrive before their run need to be buffered. Spark's
    symmetric stream-stream join would keep every outcome in state, with all of a run's outcomes in one task.
    """
    runs_df = filter_extractable_runs(test_runs).select(struct("*").alias("run"))
    outcomes_df = (
        filter_extractable_outcomes(test_outcomes)
        .where(isnotnull("test_id"))
        .select(struct("*").alias("outcome"))
    )
    return [
        build_store_writer(
            runs_df.unionByName(outcomes_df, allowMissingColumns=True),
            store,
            _update_extract,
        )
    ]


def track_shift_yield(test_runs: DataFrame, store: Store) -> list[DataStreamWriter]:
    """Maintain the pass rate per tester and shift in `SHIFTS`. Late runs are counted separately in their shift."""
    return [build_store_writer(test_runs.where(has_start()), store, _update_shifts)]


def track_sessions(test_runs: DataFrame, store: Store) -> list[DataStreamWriter]:
    """Sessionize runs by unit and tester, and maintain the result in `SESSIONS`.

    Spark's session windows emit a session only after the watermark has finalized it. Here sessions
    are visible immediately, and a run that arrives weeks late can still merge two of them.
    """
    return [build_store_writer(test_runs.where(has_start()), store, _update_sessions)]


def repeat_sessions(store: Store, min_passes: int = MIN_SESSION_PASSES) -> DataFrame:
    """Return the stored sessions with enough passing runs to serve as study data."""
    return store.read(SESSIONS).where(col("n_passed") >= min_passes)


def _update_alerts(batch: Batch, changed: DataFrame) -> None:
    changed = staged(changed)
    batch.upsert(LIMIT_PAIRS, changed)
    affected_df = batch.after(LIMIT_PAIRS).join(
        changed.select("parameter_name").distinct(), "parameter_name", "left_semi"
    )
    arrival_order = struct("first_loaded_at", "first_outcome_id")
    agg_exprs = [count("*").alias("n_pairs"), F.min(arrival_order).alias("earliest")]
    pairs_df = with_group_aggregates(affected_df, ["parameter_name"], *agg_exprs)
    batch.upsert(
        LIMIT_ALERTS,
        pairs_df.where(col("n_pairs") > 1).withColumn(
            "is_first", arrival_order == col("earliest")
        ),
    )


def _deduplicate_runs(batch: Batch, test_runs: DataFrame) -> DataFrame:
    """Record and return the distinct runs not seen in earlier batches. Duplicates are exact, so share a load time."""
    load_days = get_load_days(test_runs)
    new_runs_df = test_runs.distinct().join(
        SEEN_RUNS.loaded_on(batch, load_days), "test_id", "left_anti"
    )
    return SEEN_RUNS.add(batch, new_runs_df, load_days)


def _update_extract(batch: Batch, arrived: DataFrame) -> None:
    arrived = staged(arrived)
    runs_df, outcomes_df = (
        arrived.where(isnotnull(side)).select(f"{side}.*")
        for side in ("run", "outcome")
    )
    new_runs_df = _deduplicate_runs(batch, runs_df)
    outcome_days = get_load_days(outcomes_df)
    known_runs_df = SEEN_RUNS.loaded_on(
        batch, get_days_within(outcome_days, MATCH_WINDOW)
    ).unionByName(new_runs_df)
    buffered_df = EARLY_OUTCOMES.loaded_on(
        batch, get_days_within(get_load_days(new_runs_df), MATCH_WINDOW)
    )

    def join_runs(outcomes_df: DataFrame, runs_df: DataFrame) -> DataFrame:
        joined_df = outcomes_df.join(
            runs_df.withColumnRenamed("loaded_at", "run_loaded_at"), "test_id"
        ).drop("load_date")
        return joined_df.where(
            F.abs(col("loaded_at") - col("run_loaded_at")) <= MATCH_WINDOW
        )

    run_concurrently(
        batch.store.spark,
        lambda: batch.write(
            EXTRACT,
            join_runs(outcomes_df, known_runs_df).unionByName(
                join_runs(buffered_df, new_runs_df)
            ),
        ),
        lambda: EARLY_OUTCOMES.add(
            batch, outcomes_df.join(known_runs_df, "test_id", "left_anti"), outcome_days
        ),
    )


def _update_shifts(batch: Batch, test_runs: DataFrame) -> None:
    is_late = is_loaded_late()
    count_conditions = {
        "n_runs": ~is_late,
        "n_passed": ~is_late & is_pass("result"),
        "n_late": is_late,
    }
    incoming_df = trim_runs(_deduplicate_runs(batch, test_runs)).select(
        "tester_name",
        floor_timestamp("test_start_time", SHIFT_DURATION).alias("shift_start"),
        *[
            condition.cast("bigint").alias(name)
            for name, condition in count_conditions.items()
        ],
    )
    existing_df = batch.before(
        SHIFTS, only=incoming_df.select(*SHIFTS.key).distinct()
    ).drop("pass_rate")
    shifts_df = (
        existing_df.unionByName(incoming_df)
        .groupBy(*SHIFTS.key)
        .agg(*[F.sum(name).alias(name) for name in count_conditions])
    )
    batch.upsert(
        SHIFTS, shifts_df.withColumn("pass_rate", try_divide("n_passed", "n_runs"))
    )


def _update_sessions(batch: Batch, test_runs: DataFrame) -> None:
    """Merge new runs with overlapping or adjacent stored sessions, leaving a unit's other sessions unchanged.

    Runs in the same tumbling window of length `SESSION_GAP` always share a session, so they are pre-aggregated.
    This leaves at most two rows per hour for each unit and tester, regardless of the number of runs.
    """
    key_cols = ["serial", "tester_name"]
    runs_df = trim_runs(_deduplicate_runs(batch, test_runs)).where(
        (col("serial") != "") & has_tester()
    )
    incoming_df = runs_df.groupBy(
        *key_cols, floor_timestamp("test_start_time", SESSION_GAP).alias("period")
    ).agg(
        F.min("test_start_time").alias("session_start"),
        F.max("test_start_time").alias("session_end"),
        count("*").alias("n_runs"),
        count_if(is_pass("result")).alias("n_passed"),
    )
    incoming_df = staged(incoming_df)
    gap_micros = duration_to_micros(SESSION_GAP)
    first_period, last_period = (
        floor(timestamp_to_micros(name) / gap_micros)
        for name in ("session_start", "session_end")
    )
    affected_periods_df = incoming_df.select(
        *key_cols,
        explode(sequence(first_period - 1, last_period + 1)).alias("period_no"),
    )
    existing_df = batch.before(
        SESSIONS, buckets=batch.store.buckets_of(incoming_df, "serial")
    )
    exploded_df = existing_df.withColumn(
        "period_no", explode(sequence(first_period, last_period))
    )
    candidates_df = staged(
        join_lookup(
            exploded_df, affected_periods_df, [*key_cols, "period_no"], "left_semi"
        )
        .drop("period_no")
        .distinct()
    )

    window = Window.partitionBy(*key_cols).orderBy("session_start")
    max_previous_end = F.max(timestamp_to_micros("session_end")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessions_df = (
        candidates_df.unionByName(incoming_df.drop("period"))
        .withColumn(
            "opens",
            timestamp_to_micros("session_start") - max_previous_end > gap_micros,
        )
        .withColumn("session_no", count_if("opens").over(window))
        .groupBy(*key_cols, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_runs").alias("n_runs"),
            F.sum("n_passed").alias("n_passed"),
        )
    )
    batch.upsert(SESSIONS, sessions_df, touched=candidates_df)
