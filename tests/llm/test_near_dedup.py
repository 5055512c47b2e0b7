"""Tests for near-duplicate detection with the Chosen Path similarity join on word shingles."""

import random

import numpy as np
import pytest

from gagespark.llm import group_check
from gagespark.llm.arrays import label_connected_components
from gagespark.llm.chosen_paths import ChosenPathSearch
from gagespark.llm.near_dedup import find_near_duplicates
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, documents, replace_random_words, random_text


@pytest.fixture(scope="module")
def texts():
    """Texts with a large near-duplicate cluster, a chain, near-threshold pairs, a shared passage and edge cases."""
    rng = random.Random(0)
    base_text = random_text(rng, 150)
    passage = random_text(rng, 40)
    chain = random_text(rng, 400).split()
    texts = [replace_random_words(rng, base_text, rng.randrange(4)) for _ in range(130)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{passage} {random_text(rng, 60)}" for _ in range(90)]
    for _ in range(40):
        original = random_text(rng, 120)
        texts += [original, replace_random_words(rng, original, rng.randint(1, 4))]
    long_text = random_text(rng, 120_000)
    texts += [
        long_text,
        replace_random_words(rng, long_text, 50),
        long_text[:300_000] + random_text(rng, 60_000),
    ]
    texts += [
        None,
        "",
        " \n",
        "two words",
        "Two\xa0 WORDS ",
        "two",
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    rng.shuffle(texts)
    return texts


def test_clusters_and_link_counts_match_brute_force(spark, texts):
    result_df = find_near_duplicates(documents(spark, texts))
    assert collect_by_id(
        result_df, "class_id", "n_links", "kept"
    ) == brute_force.near_copies(texts)


def test_oversized_buckets_and_groups_match_brute_force(spark, like_a_cluster, texts):
    search = ChosenPathSearch(
        small_bucket=4, task_bucket=20, max_depth=3, recall=0.9999
    )
    result_df = find_near_duplicates(documents(spark, texts), search, block_sets=25)
    assert collect_by_id(
        result_df, "class_id", "n_links", "kept"
    ) == brute_force.near_copies(texts)


@pytest.fixture
def sent(monkeypatch):
    """Capture the profile DataFrames passed to `group_check._compare`."""
    compare, captured_dfs = group_check._compare, []
    monkeypatch.setattr(
        group_check,
        "_compare",
        lambda tiles, *args: captured_dfs.append(tiles) or compare(tiles, *args),
    )
    return captured_dfs


def count_links_in_one_group(spark, texts):
    members_df = spark.createDataFrame(enumerate(texts), "set_id long, text string")
    links_df = group_check.find_verified_links(
        members_df.selectExpr("*", "0L AS group", "1L AS copies", "99 AS n_shingles"),
        0.8,
        5,
    )
    return (
        links_df.toPandas()
        .groupby("set_id")
        .partners.sum()
        .reindex(range(len(texts)), fill_value=0)
        .tolist()
    )


def test_disabling_link_counts_preserves_clusters(spark, texts):
    result_df = find_near_duplicates(
        documents(spark, texts), count_links=False, block_sets=40
    )
    assert result_df.columns == ["doc_id", "class_id", "kept"]
    assert collect_by_id(result_df, "class_id") == {
        doc_id: row[0] for doc_id, row in brute_force.near_copies(texts).items()
    }


def test_sparse_group_is_compared_by_distinct_profiles_without_text(spark, sent):
    slots = (
        np.random.default_rng(0)
        .permuted(np.tile(np.arange(5, 145, 5), (8000, 1)), axis=1)[:, :2]
        .tolist()
    )
    texts = [
        " ".join(
            f"own{n}.{pos}" if pos in doc_slots else f"w{pos}" for pos in range(150)
        )
        for n, doc_slots in enumerate(slots)
    ]
    slot_mask = np.eye(150, dtype=np.float32)[slots].sum(axis=1)
    assert (
        count_links_in_one_group(spark, texts)
        == (np.count_nonzero(slot_mask @ slot_mask.T, axis=1) - 1).tolist()
    )
    assert "text" not in sent[0].columns and sent[0].count() <= 28 * 27 / 2


def test_long_chain_is_replicated_only_to_neighbouring_blocks(spark, sent):
    texts = [
        " ".join(f"w{pos}" for pos in range(8 * i, 8 * i + 100)) for i in range(8000)
    ]
    assert count_links_in_one_group(spark, texts) == [1, *[2] * 7998, 1]
    assert sent[0].count() <= 3.5 * len(texts)


@pytest.mark.parametrize("n_loose", [0, 12])
def test_large_group_core_is_counted_without_pairwise_comparison(spark, sent, n_loose):
    rng = random.Random(1)
    page = random_text(rng, 300)
    texts = [f"{page} visitor {i}" for i in range(400)] + [f"{page} visitor 7"]
    texts += [replace_random_words(rng, page, 3 + i // 2) for i in range(n_loose)]
    result_df = find_near_duplicates(documents(spark, texts), block_sets=20)
    assert collect_by_id(
        result_df, "class_id", "n_links", "kept"
    ) == brute_force.near_copies(texts)
    assert sent[0].count() <= (400 + 22 * n_loose if n_loose else 0)


@pytest.mark.parametrize("recall", [0.7, 0.95])
def test_search_reaches_target_recall_for_pairs_at_threshold(recall):
    search = ChosenPathSearch(recall=recall, max_depth=6)
    n_pairs = 2000
    shingles = np.random.default_rng(0).integers(0, 2**64, (n_pairs, 100), np.uint64)
    sets = np.stack([shingles[:, :90], shingles[:, 10:]], axis=1)
    signatures = search.min_hashes(sets.ravel(), np.arange(2 * n_pairs + 1) * 90)
    rows = np.tile(np.arange(2 * n_pairs), search.runs())
    buckets = np.arange(len(rows)) // 2
    for _ in range(search.max_depth):
        buckets, rows = search.split(buckets, rows, signatures)
    _, first_indices, sizes = np.unique(buckets, return_index=True, return_counts=True)
    assert recall - 0.02 <= len(set(rows[first_indices[sizes > 1]] // 2)) / n_pairs < 1


def test_long_chain_is_labelled_as_one_connected_component():
    path = np.random.default_rng(0).permutation(np.arange(1, 5000))
    assert (
        label_connected_components(5000, path[1:], path[:-1]).tolist()
        == [0] + [1] * 4999
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input_produces_no_links(spark, texts):
    result_df = find_near_duplicates(documents(spark, texts))
    assert collect_by_id(
        result_df, "class_id", "n_links", "kept"
    ) == brute_force.near_copies(texts)


def test_rejects_infeasible_search_settings():
    for settings in ({"threshold": 0}, {"recall": 1}, {"threshold": 0.01}):
        with pytest.raises(ValueError):
            ChosenPathSearch(**settings)
