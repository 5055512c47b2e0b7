"""Fixtures for directories of edge-case and empty corpus tables. All rows are synthetic."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import replace_random_words, random_text

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    },
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
}


def write_corpus(output_dir, **rows_by_table):
    for name, fields in SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in rows_by_table.get(name, [])],
            pa.schema(fields),
        )
        if name == "documents":
            table = table.append_column("n_chars", pa.nulls(len(table), pa.int64()))
        for conflicting_col in ("part", "mask", "code", "kept"):
            table = table.append_column(conflicting_col, pa.repeat("clash", len(table)))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    rng = random.Random(0)
    langs = ["en", "de", "fr"] * 20
    texts = [random_text(rng, rng.choice([5, 90, 300]), lang) for lang in langs]
    texts += [
        *texts[:6],
        *(replace_random_words(rng, text, 1) for text in texts[6:12]),
        texts[12].upper(),
        random_text(rng, 30_000),
    ]
    texts += [
        None,
        None,
        "",
        " \t\x0b\x0c\r\n",
        "12 + 30",
        "a\xa0b\x1fc\x85d \N{GRINNING FACE}",
        "<b> | #1 & 2%",
    ]
    texts += ["word " * 300, "a line\n\n \na line\r\na line\n \n" * 9, "\x00 \x00"]
    sources = ["web", "web", "books", "", None]
    documents = [
        (doc_id, text, langs[doc_id] if doc_id < 60 else None, rng.choice(sources))
        for doc_id, text in enumerate(texts)
    ]

    vectors = [
        [rng.choice([-0.5, 0.0, 0.3, rng.uniform(-1, 1)]) for _ in range(16)]
        for _ in range(160)
    ]
    vectors[60::3] = [vectors[0]] * len(vectors[60::3])
    for vec_id, component in {2: None, 3: math.nan, 50: math.inf}.items():
        vectors[vec_id][5] = component
    vectors[1], vectors[4] = vectors[0], None
    embeddings = [
        (vec_id, vector, rng.choice([1, 2, None]))
        for vec_id, vector in enumerate(vectors)
    ]

    urls = [
        None,
        "",
        "no address",
        "http://A.example.NET/en/1",
        "http://b.net",
        "x://org/fr/2?q",
        "http://b.net/3",
    ]
    markup = [
        None,
        "",
        "<p>",
        "<article><p>a &amp; b</article>",
        "<article><p>\x00 é</article>",
    ]
    pages = [(page_id, urls[page_id % 7], markup[page_id % 5]) for page_id in range(35)]
    labels = [
        (
            rng.choice([None, *range(99)]),
            rng.choice([0, 1, None]),
            rng.choice([0, 1, None]),
        )
        for _ in texts
    ]
    output_dir = tmp_path_factory.mktemp("odd_corpus")
    return write_corpus(
        output_dir,
        documents=documents,
        embeddings=embeddings,
        pages=pages,
        labels=labels,
    )
