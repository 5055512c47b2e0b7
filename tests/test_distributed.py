"""Test the distributed primitives against plain windows, joins and loops on skewed data (one key has half the rows)."""

import itertools
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    nullif,
    repeat,
    row_number,
    spark_partition_id,
)

from gagespark.distributed.clipping import clip_until_converged
from gagespark.distributed.components import (
    _large_star,
    _small_star,
    find_connected_components,
)
from gagespark.distributed.joins import LookupTable, salted_join, with_group_aggregates
from gagespark.distributed.ordering import (
    get_top_n_per_group,
    with_bounded_window_columns,
    with_row_index,
    with_streak_number,
)
from gagespark.distributed.pairs import compute_pairwise_moments
from gagespark.distributed.staging import IterationCheckpoint, staged
from gagespark.sources.folders import list_entry_names
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def ordered_window():
    return Window.partitionBy("key").orderBy("time")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(0)
    keys = ["hot"] * 300 + ["lone"] + [f"key {rng.randrange(12)}" for _ in range(299)]
    values = [
        7.0 if 60 < time < 250 else float(rng.random() < 0.2)
        for time in range(len(keys))
    ]
    shuffled = rng.sample(list(zip(keys, range(len(keys)), values)), k=len(keys))
    return staged(
        spark.createDataFrame(
            shuffled, "key string, time int, value double"
        ).repartition(12, "time")
    )


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().select(F.max("count")).first()[0]


@pytest.mark.parametrize("keys", [["key"], []])
def test_row_index_matches_zero_based_row_number(rows, keys):
    indexed_df = with_row_index(rows, keys, [desc("time")], "position")
    expected_index = (
        row_number().over(Window.partitionBy(*keys).orderBy(desc("time"))) - 1
    )
    assert_same_rows(indexed_df, rows.withColumn("position", expected_index))
    assert max_partition_size(indexed_df) < 300


def test_top_n_is_unchanged_above_window_group_limit_threshold(rows, configure):
    expected = get_top_n_per_group(rows, ["key"], ["time"], 30).collect()
    configure("spark.sql.optimizer.windowGroupLimitThreshold", "10")
    assert_same_rows(get_top_n_per_group(rows, ["key"], ["time"], 30), expected)


def test_bounded_windows_span_block_boundaries(rows):
    def build_window_columns(window):
        return {
            "recent": F.sum("time").over(window.rowsBetween(-4, -1)),
            "next": lead("time", 2).over(window),
        }

    actual_df = with_bounded_window_columns(
        rows, ["key"], ["time"], build_window_columns, before=4, after=2, block_rows=5
    )
    assert_same_rows(
        actual_df, rows.withColumns(build_window_columns(ordered_window()))
    )


@pytest.mark.parametrize("min_rows", [1, 4])
def test_streaks_span_chunk_boundaries(rows, min_rows):
    changes_df = rows.withColumn(
        "opens", ~col("value").eqNullSafe(lag("value").over(ordered_window()))
    )
    expected_df = changes_df.withColumn(
        "stretch", count_if("opens").over(ordered_window())
    ).drop("opens")

    def filter_long_streaks(streaks_df):
        length = count("*").over(Window.partitionBy("key", "stretch"))
        return streaks_df.withColumn("length", length).where(col("length") >= min_rows)

    actual_df = with_streak_number(
        rows, ["key"], ["time"], ["value"], "stretch", min_rows
    )
    assert_same_rows(filter_long_streaks(actual_df), filter_long_streaks(expected_df))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, rows, how):
    labels_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("key 3", 3), (None, 4)], "key string, label int"
    )
    rows = rows.withColumn("key", nullif("key", lit("lone")))
    assert_same_rows(
        salted_join(rows, labels_df, ["key"], how), rows.join(labels_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(rows):
    joined_df = salted_join(rows, rows.groupBy("key").count(), ["key"])
    assert max_partition_size(staged(joined_df).where("key = 'hot'")) < 200


def test_salted_join_spreads_null_keys_across_partitions(rows):
    null_skewed_df = rows.withColumn("key", nullif("key", lit("hot")))
    joined_df = salted_join(
        null_skewed_df, rows.groupBy("key").count(), ["key"], "left"
    )
    assert max_partition_size(staged(joined_df).where("key IS NULL")) < 200


def test_iteration_checkpoint_keeps_only_latest_version_across_self_joins(spark):
    checkpoint = IterationCheckpoint("sums")
    folders = []
    sums_df = spark.createDataFrame([("a", 1), ("a", 1)], "key string, n long")
    for _ in range(3):
        sums_df = checkpoint.replace(
            with_group_aggregates(sums_df, ["key"], F.sum("n"))
            .drop("n")
            .toDF("key", "n")
        )
        folders.append(checkpoint.folder)
    assert_same_rows(sums_df, [("a", 8), ("a", 8)])
    assert [bool(list_entry_names(spark, folder)) for folder in folders] == [
        False,
        False,
        True,
    ]


def test_lookup_table_is_broadcast_only_within_size_limit(spark, configure):
    configure("spark.gagespark.broadcastBytes", "5000")
    small_df = spark.range(10)
    assert LookupTable(small_df, ["id"]).is_small
    assert not LookupTable(spark.range(1000), ["id"]).is_small
    assert not LookupTable(
        small_df.withColumn("text", repeat(lit("x"), 1000)), ["id"]
    ).is_small
    assert not LookupTable(
        small_df.withColumn("numbers", array_repeat("id", 100)), ["id"]
    ).is_small


def test_finds_connected_components_of_long_chains_stars_and_cycles(spark):
    nodes = random.Random(0).sample(range(1000), k=130)
    chain = nodes[:70]
    star = nodes[70:120]
    cycle = nodes[120:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], node) for node in star),
        *itertools.pairwise(cycle * 2),
    ]
    expected = [
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    ]
    assert_same_rows(
        find_connected_components(spark.createDataFrame(edges, "a int, b int")),
        expected,
    )


@pytest.mark.parametrize("step, hub", [(_large_star, 1), (_small_star, 600)])
def test_star_steps_spread_hub_edges_across_partitions(spark, step, hub):
    edges = [(max(hub, node), min(hub, node)) for node in range(601) if node != hub]
    assert (
        max_partition_size(
            staged(step(spark.createDataFrame(edges, "node int, root int")))
        )
        < 300
    )


def test_connected_components_iterations_do_not_inflate_size_estimate(spark, configure):
    configure("spark.gagespark.broadcastBytes", "100000")
    roots_df = find_connected_components(
        spark.range(12).select("id", (col("id") + 1).alias("next"))
    )
    assert roots_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**20


@pytest.mark.parametrize("buckets", [4, 16_384])
def test_sigma_clipping_matches_reference_implementation(spark, buckets):
    rng = np.random.default_rng(0)
    groups = {
        "heavy tails": [*(1e6 + rng.standard_t(3, 400)).tolist(), 9.9e37, -1e9, 0.0],
        "around zero": rng.standard_t(3, 300).round(1).tolist(),
        "settles on one value": [0.1] * 50 + [0.2],
        "lone": [3.0],
    }

    def compute_bounds(mean, std_dev):
        return mean - 3.5 * std_dev, mean + 3.5 * std_dev

    def sigma_clip(values, iterations=0):
        mean = statistics.mean(values)
        std_dev = statistics.stdev(values) if len(values) > 1 else None
        low, high = compute_bounds(mean, std_dev or 0)
        inliers = [value for value in values if low <= value <= high]
        return (
            (len(inliers), iterations, mean, std_dev)
            if inliers == values
            else sigma_clip(inliers, iterations + 1)
        )

    values_df = spark.createDataFrame(
        [(name, value) for name in groups for value in groups[name]], ["name", "x"]
    )
    expected = [
        (name, len(group), *sigma_clip(group)) for name, group in groups.items()
    ]
    assert_same_rows(
        clip_until_converged(values_df, "name", "x", compute_bounds, buckets), expected
    )


@pytest.mark.parametrize("narrow_group", [2, 256])
def test_pairwise_moments_match_brute_force(
    spark, configure, monkeypatch, narrow_group
):
    monkeypatch.setattr("gagespark.distributed.pairs.HELD_PAIRS", 20)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rng = random.Random(0)
    observations = []
    pairs = defaultdict(list)
    for scope, group in itertools.product("xy", range(60)):
        items = sorted(
            rng.sample("abcdefghij", k=10 if group < 3 else rng.randrange(1, 4))
        )
        values = {item: 0.1 if item == "a" else 1e7 + rng.random() for item in items}
        observations += [(scope, group, *item_value) for item_value in values.items()]
        for a, b in itertools.combinations(items, 2):
            pairs[scope, a, b].append((values[a], values[b], values[a] - values[b]))

    expected = []
    for pair, series in pairs.items():
        centred = np.array(series) - np.mean(series, axis=0)
        products = centred.T @ centred
        moments = [*np.mean(series, axis=0), *products.diagonal(), products[0, 1]]
        expected += [(*pair, len(series), *moments)] * (len(series) >= 4)
    observations = spark.createDataFrame(
        observations, "scope string, group int, item string, value double"
    )
    actual = compute_pairwise_moments(
        observations, min_common=4, narrow_group=narrow_group
    ).collect()
    float_spacing = np.spacing(1e7)
    assert sorted(actual) == [
        pytest.approx(row, abs=4 * float_spacing) for row in sorted(expected)
    ]
    assert {row.ss_a for row in actual if row.item_a == "a"} == {0.0}
