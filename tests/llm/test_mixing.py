"""Tests for mixing data to target shares using iterative proportional fitting (raking)."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from gagespark.llm.mixing import mix_to_targets
from gagespark.llm.raking import Target
from tests.llm.corpus import collect_by_id, create_df_with_conflicts

SCHEMA = "doc_id long, source string, lang string, n_tokens long"


@pytest.fixture(scope="module")
def docs(spark):
    """Create documents skewed toward one source, with language and topic correlated with the source."""
    rng, n_docs = np.random.default_rng(0), 30_000
    source = rng.choice(["web", "books", "code"], n_docs, p=[0.6, 0.25, 0.15])
    lang = np.where(
        rng.random(n_docs) < np.where(source == "web", 0.8, 0.4), "en", "de"
    )
    topic = np.where(
        rng.random(n_docs) < np.where(source == "code", 0.7, 0.3), "science", "news"
    )
    rows = zip(
        range(n_docs),
        source.tolist(),
        lang.tolist(),
        rng.integers(1, 200, n_docs).tolist(),
        topic.tolist(),
    )
    return create_df_with_conflicts(spark, rows, f"{SCHEMA}, topic string")


def test_marginals_match_targets_in_expectation_and_approximately_in_sample(
    docs, like_a_cluster
):
    shares = {
        "source": {"web": 0.4, "books": 0.4, "code": 0.2},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {"science": 0.6, "news": 0.4},
    }
    mixture = mix_to_targets(
        docs,
        {name: Target(target_shares) for name, target_shares in shares.items()},
        budget_share=0.45,
    )
    result_pdf = mixture.documents.toPandas()
    assert (
        mixture.converged
        and result_pdf.rate.max() == 1
        and set(result_pdf.copies) == {0, 1}
    )
    weight = result_pdf.n_tokens / (0.45 * result_pdf.n_tokens.sum())
    for name, expected in shares.items():
        assert (weight * result_pdf.rate).groupby(
            result_pdf[name]
        ).sum().to_dict() == pytest.approx(expected, abs=1e-6)
        assert (weight * result_pdf.copies).groupby(
            result_pdf[name]
        ).sum().to_dict() == pytest.approx(expected, abs=0.015)


def test_rates_match_reference_raking_loop(docs):
    shares = {
        "topic": {"science": 0.5, "news": 0.5},
        "lang": {"en": 0.55, "de": 0.45},
        "source": {"web": 0.45, "books": 0.35, "code": 0.2},
    }
    expected_pdf = docs.toPandas().set_index("doc_id").assign(rate=0.3)
    budget = 0.3 * expected_pdf.n_tokens.sum()
    for name in list(shares) * 30:
        sampled_tokens = (
            (expected_pdf.rate * expected_pdf.n_tokens)
            .groupby(expected_pdf[name])
            .transform("sum")
        )
        expected_pdf["rate"] *= (
            budget * expected_pdf[name].map(shares[name]) / sampled_tokens
        )
    mixture = mix_to_targets(
        docs,
        {name: Target(target_shares) for name, target_shares in shares.items()},
        budget_share=0.3,
    )
    np.testing.assert_allclose(
        mixture.documents.toPandas().sort_values("doc_id").rate,
        expected_pdf.sort_index().rate,
        1e-8,
    )


def test_raking_preserves_odds_ratio_of_two_by_two_table(spark):
    rows = [
        (0, "a", "en", 400),
        (1, "a", "de", 100),
        (2, "b", "en", 100),
        (3, "b", "de", 100),
    ]
    uniform_targets = {"source": Target(exponent=0), "lang": Target(exponent=0)}
    rates = collect_by_id(
        mix_to_targets(
            create_df_with_conflicts(spark, rows, SCHEMA),
            uniform_targets,
            budget_share=150 / 700,
        ).documents,
        "rate",
    )
    assert rates == pytest.approx({0: 50 / 400, 1: 25 / 100, 2: 25 / 100, 3: 50 / 100})


def test_sampling_depends_on_seed_not_partitioning(docs):
    def sample_copies(df, seed):
        return collect_by_id(
            mix_to_targets(
                df, {"source": Target()}, budget_share=0.5, seed=seed
            ).documents,
            "copies",
        )

    assert (
        sample_copies(docs, 0)
        == sample_copies(docs.repartition(7), 0)
        != sample_copies(docs, 1)
    )


def test_scarce_source_is_upsampled_if_allowed_and_logged_otherwise(docs, caplog):
    targets = {"source": Target({"code": 0.5})}
    upsampled = mix_to_targets(docs, targets, budget_share=1, max_rate=4)
    assert upsampled.converged
    assert {
        row.copies for row in upsampled.documents.where("source = 'code'").collect()
    } == {3, 4}
    capped = mix_to_targets(docs, targets, budget_share=1)
    assert (
        capped.worst_gap == pytest.approx(0.35, abs=0.01)
        and "cannot meet" in caplog.text
    )


def test_handles_nulls_and_duplicate_rows(spark):
    rows = [
        (1, None, None, 300),
        (1, None, None, 300),
        (2, "a", None, 100),
        (3, "a", None, None),
        (4, "b", None, -5),
    ]
    docs_df = create_df_with_conflicts(spark, [*rows, (None, "a", None, 999)], SCHEMA)
    targets = {"source": Target({"absent": 0.2}, exponent=0), "lang": Target()}
    rates = collect_by_id(
        mix_to_targets(docs_df, targets, budget_share=0.3).documents, "rate"
    )
    assert rates == pytest.approx({1: 0.2, 2: 0.6, 3: 0.6, 4: 0.3})


def assert_distributed_raking_matches_local(docs_df, targets, **options):
    local = mix_to_targets(docs_df, targets, **options)
    distributed = mix_to_targets(docs_df, targets, **options, memory_bytes=0)
    assert collect_by_id(distributed.documents, "rate") == pytest.approx(
        collect_by_id(local.documents, "rate")
    )
    assert collect_by_id(distributed.documents, "copies") == collect_by_id(
        local.documents, "copies"
    )
    assert distributed.worst_gap == pytest.approx(local.worst_gap, abs=1e-9)


def test_distributed_raking_matches_local_when_cells_exceed_memory(docs):
    high_cardinality_df = docs.withColumn("source", col("doc_id") % 500)
    targets = {"lang": Target({"en": 0.5}), "source": Target(exponent=0.5)}
    assert_distributed_raking_matches_local(
        high_cardinality_df, targets, budget_share=0.4
    )


def test_distributed_raking_matches_local_with_nulls_empty_cells_and_unmet_targets(
    spark, like_a_cluster
):
    rows = [
        (1, None, None, 300),
        (2, "a", None, 10),
        (3, "b", None, 0),
        (4, "unwanted", None, 50),
    ]
    targets = {"source": Target({"absent": 0.2, "unwanted": 0, None: 0.3}, exponent=0)}
    assert_distributed_raking_matches_local(
        create_df_with_conflicts(spark, rows, SCHEMA), targets, budget_share=0.5
    )


def test_empty_input_returns_no_rows(spark):
    mixture = mix_to_targets(
        create_df_with_conflicts(spark, [], SCHEMA),
        {"source": Target()},
        budget_share=0.5,
    )
    assert mixture.converged and mixture.documents.collect() == []
