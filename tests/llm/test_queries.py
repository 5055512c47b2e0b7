"""Tests that compare corpus queries on the sample tables with their SQL definitions or a reference implementation."""

import hashlib
import html
import re
import zlib
from functools import partial

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from gagespark.distributed.staging import run_concurrently
from gagespark.llm import definitions, queries
from gagespark.llm.recipe import MIX_BUDGET_SHARE, TOKENIZER_NAME
from gagespark.llm.tokens import ID_TYPE, resolve_tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id

SQL_BY_QUERY = {
    queries.nearest_embeddings: definitions.NEAREST_EMBEDDINGS_SQL,
    queries.exact_copies: definitions.EXACT_DUPLICATES_SQL,
    queries.url_verdicts: definitions.URL_RULES_SQL,
    queries.vector_codes: definitions.VECTOR_CODES_SQL,
    queries.quality_verdicts: definitions.QUALITY_COUNTS_SQL,
    queries.filter_interactions: definitions.FILTER_INTERACTIONS_SQL,
}
OTHER_QUERIES = [
    queries.document_languages,
    queries.near_copies,
    queries.page_texts,
    queries.packed_pieces,
    queries.repeated_passages,
    queries.source_mixture,
]


@pytest.fixture(scope="module", params=["small_dir", "odd_corpus_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    assert table["doc_id"].to_pylist() == list(range(len(table)))
    return table["text"].to_pylist()


def get_expected_rows(sql, data_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages", "labels"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


@pytest.mark.parametrize("tables", ["medium_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql_definition(spark, request, tables, query):
    data_dir = request.getfixturevalue(tables)
    expected = get_expected_rows(SQL_BY_QUERY[query], data_dir)
    result_df = query(spark, data_dir)
    result_df = (
        result_df.dropna(subset="rule") if query is queries.url_verdicts else result_df
    ).select(expected.column_names)
    assert len(expected) and result_df.toArrow().schema.types == expected.schema.types
    assert_same_rows(result_df, (row.values() for row in expected.to_pylist()))


def test_all_queries_return_no_rows_for_empty_tables(spark, empty_corpus_dir):
    def run_query(query):
        return query(spark, empty_corpus_dir).collect()

    assert not any(
        run_concurrently(
            spark,
            *(partial(run_query, query) for query in [*SQL_BY_QUERY, *OTHER_QUERIES]),
        )
    )


def test_edge_case_documents_get_a_language_only_if_they_contain_a_letter(
    spark, odd_corpus_dir
):
    texts = pq.read_table(f"{odd_corpus_dir}/documents.parquet")["text"].to_pylist()
    actual = collect_by_id(
        queries.document_languages(spark, odd_corpus_dir), "lang_pred"
    )
    assert [actual[doc_id] != "und" for doc_id in sorted(actual)] == [
        any(map(str.isalpha, text or "")) for text in texts
    ]


def test_edge_case_pages_return_extracted_text_or_empty_string(spark, odd_corpus_dir):
    expected = {
        page_id: ["", "", "", "a & b", "\x00 é"][page_id % 5] for page_id in range(35)
    }
    assert collect_by_id(queries.page_texts(spark, odd_corpus_dir), "text") == expected


def test_source_mixture_uses_exact_token_counts_and_reports_target_gap(
    spark, data_dir, texts
):
    mixture = queries.source_mixture(spark, data_dir).toPandas().sort_values("doc_id")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_NAME))
    assert mixture.n_tokens.tolist() == [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    gaps = (
        (mixture.n_tokens * (mixture.probability / MIX_BUDGET_SHARE - 1))
        .groupby(mixture.topic)
        .sum()
    )
    assert gaps.abs().max() / mixture.n_tokens.sum() <= mixture.worst_gap.min() + 1e-12
    assert (
        mixture.probability.between(0, 1).all()
        and (mixture.targets_met == (mixture.worst_gap <= 1e-7)).all()
    )


def test_compression_thresholds_keep_documents_labelled_high_quality(spark, medium_dir):
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    results = (
        queries.quality_verdicts(spark, medium_dir)
        .toPandas()
        .merge(labels, on="doc_id")
    )
    assert results.kept[~results.base_failed & (results.quality == 1)].mean() >= 0.99


def test_page_with_multiple_document_labels_is_evaluated_once(spark, tmp_path):
    pages = {"page_id": [1, 2], "url": ["http://a.org/doc/7", None]}
    labels = {"doc_id": [7, 7, None], "quality": [1, 0, 0], "toxic": [0, 0, 0]}
    pq.write_table(pa.table(pages), tmp_path / "pages.parquet")
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    assert collect_by_id(
        queries.url_verdicts(spark, str(tmp_path)), "purity"
    ) == pytest.approx({1: 2 / 4, 2: 1 / 3})


def test_language_id_is_accurate_on_held_out_documents(spark, medium_dir):
    ground_truth = pq.read_table(f"{medium_dir}/documents.parquet").to_pandas()
    predictions = (
        queries.document_languages(spark, medium_dir)
        .toPandas()
        .merge(ground_truth, on="doc_id", validate="1:1")
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions.doc_id
    ]
    assert (
        len(predictions) == len(ground_truth) and predictions.score.between(0, 1).all()
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98


def test_near_duplicates_match_brute_force(spark, data_dir, texts):
    actual = collect_by_id(
        queries.near_copies(spark, data_dir), "class_id", "n_links", "kept"
    )
    assert actual == brute_force.near_copies(texts)


def test_repeated_passages_match_brute_force(spark, data_dir, texts):
    assert collect_by_id(
        queries.repeated_passages(spark, data_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ) == {
        doc_id: (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in brute_force.find_repeated_spans(
            texts, 400
        ).items()
    }


def test_packed_pieces_cover_every_token_without_gaps(spark, data_dir, texts):
    packed = (
        queries.packed_pieces(spark, data_dir)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    ends = packed.groupby("sequence_id").length.cumsum()
    assert (packed.offset + packed.length == ends).all() and ends.max() <= 2048
    assert packed.sequence_id.nunique() <= packed.length.sum() / 2048 + 2
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_NAME))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(ids[start:][:2048]),
            zlib.crc32(ids[start:][:2048]),
        )
        for doc_id, ids in enumerate(
            np.array([*encoding.ids, 0], ID_TYPE) for encoding in encodings
        )
        for start in range(0, len(ids), 2048)
    ]
    assert (
        sorted(
            packed[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(
                index=False
            )
        )
        == expected
    )


def test_page_texts_match_article_blocks(spark, medium_dir):
    expected = {}
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<p>", page["html"].partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert (
        collect_by_id(queries.page_texts(spark, medium_dir), "url", "text", "n_chars")
        == expected
    )


def test_source_mixture_meets_token_budget_and_english_share(spark, medium_dir):
    mixture = queries.source_mixture(spark, medium_dir).toPandas()
    expected_tokens = mixture.n_tokens * mixture.probability
    assert expected_tokens.sum() == pytest.approx(
        MIX_BUDGET_SHARE * mixture.n_tokens.sum()
    )
    assert expected_tokens[mixture.lang == "en"].sum() == pytest.approx(
        expected_tokens.sum() / 2
    )
    assert mixture.kept.mean() == pytest.approx(mixture.probability.mean(), abs=0.05)
