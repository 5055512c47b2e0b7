"""Tests for language identification using prediction by partial matching (PPM)."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from gagespark.llm import ppm
from gagespark.llm.language import identify_language, train_language_model
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    random_text,
    create_df_with_conflicts,
)

SCHEMA = "doc_id long, text string, lang string"


def make_labelled_docs(seed, n_docs, n_words):
    rng = random.Random(seed)
    return [
        (doc_id, random_text(rng, n_words, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * n_docs)
    ]


def reference_ppm_bits(training_texts, text, order):
    """Compute the code length of `text` in bits, byte by byte, using PPM method C with exclusion."""
    context_counts = defaultdict(Counter)
    for sample in training_texts:
        for i, byte in enumerate(sample):
            for length in range(min(i, order) + 1):
                context_counts[sample[i - length : i]][byte] += 1
    bits = 0.0
    for i, byte in enumerate(text):
        excluded = set()
        for counts in filter(
            None,
            (
                context_counts.get(text[i - length : i])
                for length in range(min(i, order), -1, -1)
            ),
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_df_with_conflicts(spark, make_labelled_docs(0, 20, 80), SCHEMA)
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_implementation(spark, order):
    training_rows = make_labelled_docs(1, 4, 60) + [
        (None, "x", "en"),
        (90, "", "de"),
        (91, None, "fr"),
        (92, "unlabelled", None),
    ]
    texts = [text for _, text, _ in make_labelled_docs(2, 2, 20)] + [
        "t",
        "th",
        "\x00\x00th",
        "Zoo \N{GRINNING FACE} thth",
    ]
    model = train_language_model(
        create_df_with_conflicts(spark, training_rows, SCHEMA), order=order
    )
    result_df = identify_language(
        create_df_with_conflicts(spark, enumerate(texts), "doc_id long, text string"),
        model,
    )
    for row in result_df.collect():
        text = row.text.encode()
        bits = {
            lang: reference_ppm_bits(
                [
                    sample.encode()
                    for _, sample, label in training_rows
                    if sample and label == lang
                ],
                text,
                order,
            )
            for lang in SYLLABLES
        }
        min_bits = min(bits.values())
        assert (
            bits[row.lang_pred]
            == min_bits
            == pytest.approx(row.bits_per_byte * len(text))
        )
        assert row.score == pytest.approx(
            1 / sum(2 ** (min_bits - lang_bits) for lang_bits in bits.values())
        )


@pytest.mark.parametrize("order, task_nodes", [(0, 10), (3, 900)])
def test_sharded_model_scores_match_unsharded_model(
    spark, like_a_cluster, order, task_nodes
):
    model = train_language_model(
        create_df_with_conflicts(spark, make_labelled_docs(0, 20, 80), SCHEMA),
        order=order,
    )
    edge_cases = [
        (None, text, None)
        for text in (
            None,
            "",
            "12",
            "t",
            "t",
            "\x00Zoo \N{GRINNING FACE}",
            "the ü " * 400_000,
        )
    ]
    docs_df = create_df_with_conflicts(
        spark, make_labelled_docs(5, 9, 30) + edge_cases, SCHEMA
    )
    unsharded_df, sharded_df = (
        identify_language(docs_df, model, task_nodes=n_nodes)
        for n_nodes in (model.n_nodes, task_nodes)
    )
    assert model.n_nodes > 3 * task_nodes and sorted(sharded_df.columns) == sorted(
        unsharded_df.columns
    )
    assert Counter(sharded_df.select(unsharded_df.columns).collect()) == Counter(
        unsharded_df.collect()
    )


def test_adding_languages_leaves_existing_trees_unchanged(spark, model):
    extra_rows = [(None, f"x{i}", f"z{i}") for i in range(96)]
    extended_model = train_language_model(
        create_df_with_conflicts(
            spark, make_labelled_docs(0, 20, 80) + extra_rows, SCHEMA
        )
    )
    assert len(extended_model.names) == 99
    np.testing.assert_equal(extended_model.trees()[:3], model.trees())


def test_probabilities_sum_to_one_for_each_context(model):
    for tree in model.trees():
        for context in (b"", b"th", b"ion", b"e e", b"qqq"):
            ngrams = int.from_bytes(b"\x01" + context + b"\x00", "big") + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_identifies_held_out_texts(spark, model):
    held_out = make_labelled_docs(3, 50, 8)
    actual = collect_by_id(
        identify_language(create_df_with_conflicts(spark, held_out, SCHEMA), model),
        "lang_pred",
    )
    assert actual == {doc_id: lang for doc_id, _, lang in held_out}


def test_text_longer_than_window_is_scored_in_full(spark, model):
    rng = random.Random(4)
    english, german = (random_text(rng, 1000, lang) + " " for lang in ("en", "de"))
    repeats = ppm.WINDOW_BYTES // len(english) + 1
    texts = [english * repeats + german * 3 * repeats, english + german * 3]
    result_df = identify_language(
        create_df_with_conflicts(spark, enumerate(texts), "doc_id long, text string"),
        model,
    )
    long_row, short_row = sorted(
        result_df.select("doc_id", "lang_pred", "bits_per_byte").collect()
    )
    assert (long_row.lang_pred, long_row.bits_per_byte) == (
        "de",
        pytest.approx(short_row.bits_per_byte, rel=1e-3),
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = create_df_with_conflicts(
        spark,
        [(None, text, "en") for text in (None, "", "", " 12 \N{GRINNING FACE}!")],
        SCHEMA,
    )
    actual = (
        identify_language(docs_df, model)
        .select("lang_pred", "score", "bits_per_byte")
        .collect()
    )
    assert list(map(tuple, actual)) == [("und", 0.0, None)] * 4


def test_breaks_ties_by_language_name(spark):
    docs_df = create_df_with_conflicts(
        spark, [(1, "same words", "zz"), (2, "same words", "aa")], SCHEMA
    )
    result_df = identify_language(docs_df, train_language_model(docs_df))
    assert collect_by_id(result_df, "lang_pred", "score") == {
        1: ("aa", 0.5),
        2: ("aa", 0.5),
    }


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = create_df_with_conflicts(spark, [], SCHEMA)
    assert identify_language(empty_df, model).collect() == []
    result_df = identify_language(
        create_df_with_conflicts(spark, [(1, "words", None)], SCHEMA),
        train_language_model(empty_df),
    )
    assert collect_by_id(result_df, "lang_pred", "score") == {1: ("und", 0.0)}
