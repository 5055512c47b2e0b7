"""Tests that streaming state reads are pruned to the load dates a batch needs, however long the stream has run."""

import re
from datetime import datetime, timedelta

import pytest

from gagespark.sources.store import Batch, Store
from gagespark.streaming.dated_journal import (
    DatedAppendOnlyTable,
    get_days_within,
    get_load_days,
)
from tests.comparing import assert_same_rows
from tests.stopping import stopped_before_commit

SEEN_TABLE = DatedAppendOnlyTable(
    "seen", "name string, loaded_at timestamp_ntz, load_date date"
)


def make_loads_df(spark, **day_by_name):
    rows = [
        (name, datetime(1970, 1, 1, 23, 59) + timedelta(days=day))
        for name, day in day_by_name.items()
    ]
    return spark.createDataFrame(rows, "name string, loaded_at timestamp_ntz").coalesce(
        1
    )


def add(store, **day_by_name):
    with store.next_batch() as batch:
        SEEN_TABLE.add(
            batch, make_loads_df(store.spark, **day_by_name), day_by_name.values()
        )


def loaded_on(store, *days):
    return SEEN_TABLE.loaded_on(Batch(store, store.finished_batches()), days).select(
        "name"
    )


def test_reads_only_batches_containing_requested_days(spark, output):
    store = Store(spark, output)
    assert loaded_on(store, 1).isEmpty()
    for day_by_name in ({"a": 1, "b": 2}, {}, {"c": 3}, {"late": 1, "d": 4}):
        add(store, **day_by_name)
    first_day_df = loaded_on(store, 1)
    assert_same_rows(first_day_df, [("a",), ("late",)])
    assert {
        re.search(r"batch=(\d+)", path)[1] for path in first_day_df.inputFiles()
    } == {"0", "3"}
    assert loaded_on(store).isEmpty() and not loaded_on(store, 9).inputFiles()
    assert store.read(SEEN_TABLE).count() == 5


def test_markers_from_uncommitted_batch_expose_no_rows(spark, output):
    store = Store(spark, output)
    with stopped_before_commit():
        add(store, lost=1)
    assert loaded_on(store, 1).isEmpty()
    add(store, kept=2)
    assert_same_rows(loaded_on(store, 1, 2), [("kept",)])


def test_reads_batches_written_without_markers(spark, output):
    store = Store(spark, output)
    with store.next_batch() as batch:
        batch.write(
            SEEN_TABLE,
            make_loads_df(spark, old=1).selectExpr("*", "date(loaded_at) AS load_date"),
        )
    assert_same_rows(loaded_on(store, 1), [("old",)])
    add(store, new=1)
    assert_same_rows(loaded_on(store, 1), [("old",), ("new",)])


def test_load_days_use_plant_local_time_regardless_of_session_time_zone(
    spark, like_a_cluster
):
    assert sorted(get_load_days(make_loads_df(spark, a=-1, b=7, c=7))) == [-1, 7]
    assert get_load_days(make_loads_df(spark)) == []


@pytest.mark.parametrize(
    "hours, days", [(0, {5}), (1, {4, 5, 6}), (24, {4, 5, 6}), (25, {3, 4, 5, 6, 7})]
)
def test_get_days_within_includes_all_days_overlapping_window(hours, days):
    assert get_days_within([5], timedelta(hours=hours)) == days
