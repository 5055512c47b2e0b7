"""Tests for quality rules and compression-ratio thresholds. All texts, including junk, are synthetic."""

import base64
import random

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from gagespark.llm import text_counts
from gagespark.llm.quality import (
    fit_quality_thresholds,
    evaluate_quality,
    compute_text_metrics,
)
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, random_text, create_df_with_conflicts

SCHEMA = "doc_id long, text string"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def random_noise_text(rng, n_words):
    return " ".join(base64.b85encode(rng.randbytes(8)).decode() for _ in range(n_words))


def make_repetitive_text(n_lines):
    """Return repetitive text that contains no duplicate lines or repeated word 8-grams."""
    return "".join(f"click here to view item {i}\n" for i in range(n_lines))


@pytest.fixture(scope="module")
def clean():
    rng = random.Random(0)
    return [
        random_text(rng, int(25 * 200 ** rng.random()), rng.choice(["en", "de", "fr"]))
        for _ in range(600)
    ]


@settings(max_examples=300)
@given(
    st.lists(st.text("aaabé  \n\r\x0b\x1c\xa0", max_size=40), min_size=1),
    st.integers(1, 5),
)
def test_repeats_are_counted_per_text(texts, ngram_size):
    column = pa.array(["sliced off", *texts])[1:]
    n_words, n_repeat_words = text_counts.count_repeated_words(column, ngram_size)
    expected = [brute_force.compute_quality_counts(text, ngram_size) for text in texts]
    actual = zip(n_words, text_counts.count_repeated_lines(column), n_repeat_words)
    assert list(actual) == [(counts[0], *counts[3:]) for counts in expected]


def test_keeps_prose_of_any_length_and_rejects_junk_with_reason(spark, clean):
    rng = random.Random(1)
    junk_reasons = {
        make_repetitive_text(12): "repetitive",
        make_repetitive_text(3000): "repetitive",
        random_noise_text(rng, 60): "incompressible",
        random_noise_text(rng, 100_000): "incompressible",
        f"{make_repetitive_text(300)}{random_noise_text(rng, 500)}": "odd_chunks",
    }
    result_df = evaluate_quality(
        create_df_with_conflicts(spark, enumerate([*junk_reasons, *clean]), SCHEMA)
    )
    expected = [(False, False, reason) for reason in junk_reasons.values()] + [
        (False, True, None)
    ] * len(clean)
    assert collect_by_id(result_df, "base_failed", "kept", "reason") == dict(
        enumerate(expected)
    )


def test_thresholds_decrease_with_length_ignore_partitioning_and_apply_to_new_texts(
    spark, clean
):
    docs = create_df_with_conflicts(spark, enumerate(clean), SCHEMA)
    thresholds = fit_quality_thresholds(compute_text_metrics(docs))
    assert thresholds == fit_quality_thresholds(
        compute_text_metrics(docs.repartition(7))
    )
    assert (
        thresholds.texts.highest[2 * 8]
        > thresholds.texts.highest[2 * 11]
        > thresholds.texts.highest[2 * 14]
    )
    new_docs = create_df_with_conflicts(
        spark,
        enumerate([random_text(random.Random(2), 400), make_repetitive_text(80)]),
        SCHEMA,
    )
    assert collect_by_id(evaluate_quality(new_docs, limits=thresholds), "kept") == {
        0: True,
        1: False,
    }


def test_chunks_have_fixed_size_and_cover_whole_text(spark):
    text = random_text(random.Random(3), 900).encode()
    compress = zstandard.ZstdCompressor(3, write_content_size=False).compress
    starts_by_size = {1023: [], 1024: [0], 2048: [0, 1024], 2500: [0, 1024, 1476]}
    metrics_df = compute_text_metrics(
        create_df_with_conflicts(
            spark, [(size, text[:size].decode()) for size in starts_by_size], SCHEMA
        )
    )
    assert collect_by_id(metrics_df, "compressed", "chunks") == {
        size: (
            len(compress(text[:size])),
            [len(compress(text[start : start + 1024])) for start in starts],
        )
        for size, starts in starts_by_size.items()
    }


def test_base_rules_handle_boundary_values_and_edge_cases(spark):
    rng = random.Random(4)
    phrase = random_noise_text(rng, 15)
    texts = [
        None,
        "",
        " \n",
        random_noise_text(rng, 19),
        random_noise_text(rng, 20),
        random_text(rng, 300_000) + "\n<|> #" * 5,
    ]
    texts += [
        f"{phrase} {random_noise_text(rng, n_filler_words)} {phrase}"
        for n_filler_words in (70, 69)
    ]
    rows = [*enumerate(texts), (4, texts[4])]
    actual = (
        evaluate_quality(
            create_df_with_conflicts(spark, rows + [(None, "no id")], SCHEMA)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(map(row.__getitem__, COUNT_COLUMNS)) for row in actual[1:]] == [
        brute_force.compute_quality_counts(text or "") for _, text in sorted(rows)
    ]
    assert [row.doc_id for row in actual if row.base_failed] == [None, 0, 1, 2, 3, 7]
    assert (
        not any(row.kept for row in actual if row.base_failed)
        and actual[1].ratio is None
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_df_with_conflicts(spark, [], SCHEMA)).collect() == []
