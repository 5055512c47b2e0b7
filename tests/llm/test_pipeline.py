"""Tests for the corpus pipeline stages, individually and end to end."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from gagespark.distributed.staging import stage_as_parquet
from tests.llm.corpus import (
    collect_by_id,
    replace_random_words,
    random_text,
    create_df_with_conflicts,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NO_TEXT, BLANK, NO_LETTER, UNLABELLED, LONG, SPACED_COPY, NEAR_COPY, FOREIGN = range(
    100, 108
)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    langs = ["en", "en", "de", "fr"] * 25
    rows = [
        (n, random_text(rng, 120, lang), lang, "big" if n % 5 < 3 else "small", 0)
        for n, lang in enumerate(langs)
    ]
    rows += [
        (NO_TEXT, None, None, None, None),
        (BLANK, " ", "en", "big", 1),
        (NO_LETTER, "12 + 30", "en", "big", 7),
        (UNLABELLED, random_text(rng, 50, "de"), None, None, None),
        (LONG, random_text(rng, 30_000), "en", "big", 0),
        (SPACED_COPY, rows[0][1] + "\n", "en", "big", 0),
        (NEAR_COPY, replace_random_words(rng, rows[1][1], 1), "en", "small", 0),
        (FOREIGN, "ένα κείμενο σε άγνωστη γλώσσα", None, None, 0),
    ]
    return create_df_with_conflicts(
        spark, [*rows, rows[2], (None, "no id", "en", "big", 5)], SCHEMA
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", {NO_TEXT, BLANK, NO_LETTER, FOREIGN}),
        ("exact_dedup", {NO_TEXT, 0}),
        ("near_dedup", {SPACED_COPY, NEAR_COPY}),
    ],
)
def test_filter_stage_drops_only_expected_documents(spark, docs, name, dropped):
    filtered_df = dict(STAGES)[name](spark, docs, "")
    assert tuple(filtered_df.columns) == DOCUMENT_COLUMNS
    langs = collect_by_id(filtered_df, "lang")
    assert langs.keys() == set(range(108)) - dropped
    assert langs[UNLABELLED] == ("de" if name == "language_id" else None)


def test_mixing_downsamples_large_source(spark, docs):
    mixed_df = corpus_pipeline.mix_sources(spark, docs, "")
    sources = list(collect_by_id(mixed_df, "source").values())
    assert tuple(mixed_df.columns) == DOCUMENT_COLUMNS
    assert 0 < sources.count("big") / 64 < sources.count("small") / 41


def test_mixing_samples_null_and_blank_texts_at_same_rate_as_others(spark):
    rows = [(n, [None, " ", "words"][n % 3], "en", "web", 0) for n in range(900)]
    sampled_counts = Counter(
        collect_by_id(
            corpus_pipeline.mix_sources(
                spark, create_df_with_conflicts(spark, rows, SCHEMA), ""
            ),
            "text",
        ).values()
    )
    assert sampled_counts == pytest.approx(
        dict.fromkeys([None, " ", "words"], 0.6 * 300), abs=30
    )


def test_packing_includes_every_document_once(spark, docs):
    first_pieces = collect_by_id(
        corpus_pipeline.pack_sequences(spark, docs, "").where("piece = 0"), "length"
    )
    assert first_pieces.keys() == set(range(108))
    assert (first_pieces[NO_TEXT], first_pieces[LONG]) == (1, 2048)


def test_pipeline_packs_only_documents_that_pass_every_stage(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert 30 < len(packed_ids) < 102
    assert not packed_ids & {NO_TEXT, BLANK, NO_LETTER, FOREIGN, 0, NEAR_COPY}


def test_every_stage_handles_empty_input(spark):
    docs = create_df_with_conflicts(spark, [], SCHEMA)
    for name, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, ""), name)
        assert docs.isEmpty()
