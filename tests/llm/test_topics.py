"""Tests for token counting and topic assignment."""

import random

import pytest
from tokenizers import Tokenizer

from gagespark.llm import topics
from gagespark.llm.recipe import TOKENIZER_NAME
from gagespark.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import collect_by_id, random_text, create_df_with_conflicts

SCHEMA = "doc_id long, text string, lang string"
TOPIC_KEYWORDS = [
    "goal team match coach league",
    "flour sugar oven butter dough",
    "planet orbit rocket comet lunar",
]


def describe_docs_by_id(docs_df, *args):
    return collect_by_id(
        topics.assign_topics(docs_df, resolve_tokenizer_path(TOKENIZER_NAME), *args),
        "n_tokens",
        "topic",
    )


def test_uses_existing_topic_column_when_specified(spark):
    docs_df = create_df_with_conflicts(
        spark, [(1, "two words", "en", "sport")], f"{SCHEMA}, topic string"
    )
    assert describe_docs_by_id(docs_df, 8, "topic") == {1: (2, "sport")}


def test_recovers_synthetic_topics_across_languages_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(topics, "SEED_DOCUMENTS", 40)
    rng, rows = random.Random(0), []
    for doc_id in range(300):
        lang = rng.choice(["en", "en", "de", "fr"])
        keywords = rng.choices(TOPIC_KEYWORDS[doc_id % 3].split(), k=25)
        rows.append(
            (
                doc_id,
                " ".join([random_text(rng, rng.randint(60, 200), lang), *keywords]),
                lang,
            )
        )
    actual = describe_docs_by_id(create_df_with_conflicts(spark, rows, SCHEMA), 3)
    assert len({(doc_id % 3, topic) for doc_id, (_, topic) in actual.items()}) == 3
    assert {topic for _, topic in actual.values()} == {0, 1, 2}
    assert (
        describe_docs_by_id(
            create_df_with_conflicts(spark, rows[::-1], SCHEMA).repartition(7), 3
        )
        == actual
    )


@pytest.mark.parametrize(
    "texts",
    [[], [None, "", " \n", "One wörd's 42", random_text(random.Random(1), 200_000)]],
    ids=len,
)
def test_token_counts_match_tokenizer_for_edge_case_texts(spark, texts):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    actual = describe_docs_by_id(
        create_df_with_conflicts(
            spark, rows + rows[3:4] + [(None, "no id", "en")], SCHEMA
        ),
        8,
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_NAME))
    expected = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    assert {doc_id: n_tokens for doc_id, (n_tokens, _) in actual.items()} == dict(
        enumerate(expected)
    )
    assert all(topic == 0 for n_tokens, topic in actual.values() if n_tokens == 0)
