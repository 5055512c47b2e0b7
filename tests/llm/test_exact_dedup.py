"""Tests for sort-based exact deduplication."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower

from gagespark.llm import exact_dedup, recipe
from gagespark.llm.exact_dedup import find_exact_duplicates
from tests.comparing import get_physical_plan
from tests.llm.corpus import collect_by_id, documents, random_text


def brute_force_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append(doc_id)
    expected = {}
    for content, doc_ids in groups.items():
        keep_id = min(doc_ids, key=lambda doc_id: (-len(texts[doc_id] or ""), doc_id))
        digest = hashlib.sha256(content.encode()).hexdigest()
        expected |= {
            doc_id: (keep_id, len(doc_ids), doc_id == keep_id, digest)
            for doc_id in doc_ids
        }
    return expected


def test_groups_match_brute_force_with_hot_key_and_edge_cases(
    spark, like_a_cluster, configure
):
    configure("spark.sql.shuffle.partitions", "16")
    rng = random.Random(0)
    long_text = random_text(rng, 200_000)
    texts = [random_text(rng, rng.randint(1, 2)) for _ in range(400)]
    texts += ["hot" + " " * rng.randrange(4) + "text" for _ in range(250)]
    texts += [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "\xa0",
        "A b",
        "a b",
        "é",
        "e\u0301",
        long_text,
        f" {long_text}",
        f"{long_text}.",
    ]
    rng.shuffle(texts)
    result_df = recipe.exact_copies(documents(spark, texts))
    assert collect_by_id(
        result_df, "keep_id", "group_size", "kept", "text_sha256"
    ) == brute_force_dedup(texts)


def test_compares_full_text_when_all_hashes_collide(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(0))
    texts = [f"{'the same long beginning ' * 3}{i % 7}" for i in range(200)]
    result_df = recipe.exact_copies(documents(spark, texts))
    assert collect_by_id(
        result_df, "keep_id", "group_size", "kept", "text_sha256"
    ) == brute_force_dedup(texts)


def test_distributes_hot_key_in_one_shuffle_without_python_udfs(
    spark, like_a_cluster, monkeypatch
):
    staged_dfs = []
    monkeypatch.setattr(exact_dedup, "staged", lambda df: staged_dfs.append(df) or df)
    find_exact_duplicates(
        spark.range(2000).select(
            col("id").alias("doc_id"), lit("one text").alias("text")
        )
    )
    (runs_df,) = staged_dfs
    plan = get_physical_plan(runs_df)
    assert plan.count("Exchange") == 1 and not re.search("Python|Pandas|Arrow", plan)
    assert runs_df.agg(F.max("run_size")).first()[0] < 2000 / 4


def test_keeps_smallest_id_by_default(spark):
    result_df = find_exact_duplicates(
        documents(spark, ["ab", "AB", "a b"]), content=lower("text")
    )
    assert collect_by_id(result_df, "keep_id") == {0: 0, 1: 0, 2: 2}


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
