"""Tests for removing repeated passages with run-length indexes."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gagespark.llm import sharding
from gagespark.llm.arrays import flatten_to_bytes
from gagespark.llm.repeats import remove_repeated_spans
from gagespark.llm.run_length_index import RunLengthIndex
from gagespark.llm.segments import PIECE_WINDOWS, Passages, Segmenter
from tests.comparing import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, documents, replace_random_words, random_text

BYTE_STRINGS = st.lists(
    st.lists(st.sampled_from([0, 97, 255]), max_size=40).map(bytes),
    min_size=1,
    max_size=6,
)


def build_index(strings, copy_counts):
    return RunLengthIndex(*flatten_to_bytes(pa.array(strings)), np.array(copy_counts))


def assert_equals_brute_force(result_df, texts, min_length, shared_words=51):
    actual = collect_by_id(result_df, "n_bytes", "removed", "kept", "shared")
    assert {
        doc_id: row[:3] for doc_id, row in actual.items()
    } == brute_force.find_repeated_spans(texts, min_length)
    assert {
        doc_id: row[3] for doc_id, row in actual.items()
    } == brute_force.find_shared_passages(texts, min_length, shared_words)
    return actual


@settings(max_examples=200)
@given(BYTE_STRINGS, st.lists(st.sampled_from([1, 1, 2, 5]), min_size=6, max_size=6))
def test_matching_statistics_match_brute_force(strings, copy_counts):
    def substrings_by_start(text):
        return [
            [text[start:end] for end in range(start + 1, len(text) + 1)]
            for start in range(len(text))
        ]

    counts = Counter(
        substring
        for text, n in zip(strings, copy_counts)
        for substrings in substrings_by_start(text)
        for substring in substrings * n
    )
    expected = [
        sum(counts[substring] > 1 for substring in substrings)
        for text in strings
        for substrings in substrings_by_start(text)
    ]
    assert (
        build_index(strings, copy_counts[: len(strings)])
        .matching_statistics()
        .longest.tolist()
        == expected
    )


def test_index_size_does_not_grow_with_duplicates():
    text = random_text(random.Random(0), 300)
    single = build_index([text], [1])
    duplicated = build_index([text] * 100, [1] * 100)
    weighted = build_index([text], [100])
    assert (
        duplicated.bounds.tolist()
        == weighted.bounds.tolist()
        == (100 * single.bounds).tolist()
    )


@settings(max_examples=200)
@given(BYTE_STRINGS, st.integers(1, 6), st.integers(0, 6))
def test_each_window_is_in_one_segment_and_equal_windows_share_an_anchor(
    strings, anchor_size, extra_bytes
):
    window_size = anchor_size + extra_bytes
    anchors = {}
    covered = []
    for segments in Segmenter(window_size, anchor_size).cut(
        *flatten_to_bytes(pa.array(strings))
    ):
        for text_idx, start, length, anchor, n_anchors in zip(*segments):
            windows = [
                strings[text_idx][pos : pos + window_size]
                for pos in range(start, start + length - window_size + 1)
            ]
            covered += [(text_idx, start + offset) for offset in range(len(windows))]
            assert all(
                anchors.setdefault(content, anchor) == anchor for content in windows
            )
            assert n_anchors > 1 or len(set(windows)) == len(windows)
    assert covered == [
        (text_idx, pos)
        for text_idx, text in enumerate(strings)
        for pos in range(len(text) - window_size + 1)
    ]


@settings(max_examples=200)
@given(
    st.lists(st.text("ab ", max_size=60).map(str.encode), min_size=1),
    st.integers(2, 13),
    st.integers(2, 4),
)
def test_equal_passages_are_contained_in_segments_with_same_anchor(
    strings, window_size, n_words
):
    passage_spec, (data, offsets) = Passages(n_words, window_size), flatten_to_bytes(
        pa.array(strings)
    )
    batches = Segmenter(window_size, max(1, window_size // 4), passage_spec).cut(
        data, offsets
    )
    segments = [
        (offsets[text_idx] + start, length, anchor)
        for batch in batches
        for text_idx, start, length, anchor, _ in zip(*batch)
    ]
    anchors = {}
    for _, start, end in zip(*passage_spec.spans(data, offsets)):
        segment_start, length, anchor = max(
            segment for segment in segments if segment[0] <= start
        )
        assert (
            end <= segment_start + length
            and anchors.setdefault(data[start:end].tobytes(), anchor) == anchor
        )


def test_removed_spans_match_brute_force(spark):
    rng = random.Random(1)
    passage = random_text(rng, 300)
    original = random_text(rng, 900, "fr")
    long_text = random_text(rng, 25_000)
    texts = [
        original,
        original,
        replace_random_words(rng, original, 6),
        None,
        "",
        "short",
        "short",
        "z" * 400,
        "y" * 401,
    ]
    texts += [
        f"A{passage[:400]}B",
        f"C{passage[:400]}D",
        f"E{passage[500:899]}F",
        f"G{passage[500:899]}H",
    ]
    texts += [
        passage[1000:1200],
        passage[1200:1400],
        f"I{passage[1000:1400]}J",
        "ab" * 50_000,
        "é" * 150 + "!",
    ]
    texts += [
        long_text + long_text[1000:1450],
        long_text[PIECE_WINDOWS - 250 : PIECE_WINDOWS + 500],
    ]
    actual = assert_equals_brute_force(
        remove_repeated_spans(documents(spark, texts)), texts, 400
    )
    assert [actual[doc_id][1] for doc_id in (7, 8, 9, 11, 15)] == [
        [],
        [(0, 401)],
        [(1, 401)],
        [],
        [],
    ]


def test_short_passage_over_fifty_words_is_reported_only_if_shared_across_documents(
    spark,
):
    rng = random.Random(4)
    over_fifty_words, forty_words, self_repeated = (
        random_text(rng, n_words) for n_words in (55, 40, 55)
    )
    passages = [
        over_fifty_words,
        over_fifty_words,
        forty_words,
        forty_words,
        f"{self_repeated} and {self_repeated}",
        "",
    ]
    texts = [
        f"{random_text(rng, 80)} {passage} {random_text(rng, 80)}"
        for passage in passages
    ]
    actual = assert_equals_brute_force(
        remove_repeated_spans(documents(spark, texts)), texts, 400
    )
    assert [(row[1], len(row[3])) for _, row in sorted(actual.items())] == [
        ([], 1)
    ] * 2 + [([], 0)] * 4


def test_every_occurrence_of_rare_repeat_is_indexed_in_long_spans(spark):
    text = random_text(random.Random(5), 3000).encode()
    duplicates_df = spark.createDataFrame(
        [(key, text) for key in range(3)], "key long, text binary"
    )
    assignments = sharding.assign_spans_to_shards(
        duplicates_df, Passages(51, 400)
    ).toPandas()
    assert assignments.name.is_unique and 3 * len(text) <= (
        assignments.end - assignments.start
    ).sum() <= 4 * len(text)


def test_skewed_anchors_match_brute_force_with_single_search_pass(
    spark, like_a_cluster, monkeypatch
):
    rng = random.Random(2)
    passage = random_text(rng, 40, "de")
    fragments = [
        passage[rng.randrange(30) :][: rng.choice([40, 60, 150])] for _ in range(150)
    ]
    texts = [
        random_text(rng, 12, "de") + fragment + random_text(rng, 12, "de")
        for fragment in fragments
    ]
    docs, udf_names = documents(spark, texts), []
    monkeypatch.setattr(sharding, "_RARER_CUTS", 2)
    map_in_arrow = type(docs).mapInArrow
    monkeypatch.setattr(
        type(docs),
        "mapInArrow",
        lambda *args: udf_names.append(args[1].__name__) or map_in_arrow(*args),
    )
    assert_equals_brute_force(
        remove_repeated_spans(docs, 64, shared_words=7, anchor_bytes=150), texts, 64, 7
    )
    assert udf_names == ["cut", "receive", "receive", "cut", "search"]


def test_high_frequency_passage_produces_few_segments_per_text(spark):
    rng = random.Random(6)
    passage = random_text(rng, 62)
    texts = [
        f"{random_text(rng, 70)} {passage} {random_text(rng, 70)}" for _ in range(1500)
    ]
    texts_df = spark.createDataFrame(
        enumerate(map(str.encode, texts)), "key long, text binary"
    )
    assignments = sharding.assign_spans_to_shards(
        texts_df, Passages(51, 400)
    ).toPandas()
    distinct = assignments.drop_duplicates(["shard", "name"])
    assert len(assignments) < 20 * len(texts)
    assert (distinct.end - distinct.start).groupby(
        distinct.shard
    ).sum().max() < 1.5 * sharding.ANCHOR_BYTES


def test_removes_thousands_of_spans_from_very_long_text(spark):
    rng = random.Random(3)
    passages = [rng.randbytes(500).hex() for _ in range(3000)]
    result_df = remove_repeated_spans(
        documents(spark, ["<".join(passages), ">".join(passages)])
    )
    spans = [(1001 * i, 1001 * i + 1000) for i in range(3000)]
    assert collect_by_id(result_df, "removed", "kept") == {
        0: (spans, b"<" * 2999),
        1: (spans, b">" * 2999),
    }


def test_texts_are_shuffled_only_once(spark, small_dir, like_a_cluster):
    result_df = remove_repeated_spans(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    result_df.collect()
    final_plan = get_physical_plan(result_df).partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_removes_nothing_from_empty_or_short_input(spark, texts):
    result_df = remove_repeated_spans(documents(spark, texts))
    assert collect_by_id(
        result_df, "n_bytes", "removed", "kept"
    ) == brute_force.find_repeated_spans(texts, 400)


@pytest.mark.parametrize(
    "setting", [{"min_length": 1}, {"min_length": 10**5}, {"shared_words": 1}]
)
def test_rejects_invalid_settings(spark, setting):
    with pytest.raises(ValueError, match="min_length must"):
        remove_repeated_spans(documents(spark, []), **setting)


def test_rejects_shard_exceeding_index_capacity():
    with pytest.raises(ValueError, match="fewer than"):
        build_index([bytes(2**21)], [1])
