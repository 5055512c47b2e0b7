"""Tests for tokenisation and best-fit sequence packing."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gagespark.llm import tokens
from gagespark.llm.packing import assemble_sequences, pack_best_fit, pack_pieces
from gagespark.llm.recipe import TOKENIZER_NAME
from gagespark.llm.tokens import (
    ID_TYPE,
    Encoder,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    random_text,
    create_df_with_conflicts,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"
# Synthetic fragments that normalisers and pre-tokenizers treat specially.
EDGE_CASE_STRINGS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0\u2028\u0301\x00Σσİé4.'",
    "it",
    "'s",
    "ΟΔΟΣ",
    "<|endoftext|>",
    "\U0001f600",
]


def brute_force_best_fit(lengths, capacity):
    """Yield each piece's best-fit (sequence, offset) by scanning every open sequence."""
    used = np.zeros(len(lengths), int)
    for length in lengths:
        sequence = np.where(used + length <= capacity, used, -1).argmax()
        yield sequence, used[sequence]
        used[sequence] += length


@settings(max_examples=200)
@given(
    st.integers(1, 70),
    st.lists(st.tuples(st.integers(0, 69), st.sampled_from([1, 1, 2, 7, 30]))),
)
def test_best_fit_packing_matches_brute_force(capacity, raw_counts):
    counts = [(length % capacity + 1, count) for length, count in raw_counts]
    runs = list(pack_best_fit(counts, capacity))
    placements = []
    for length, count in counts:
        for rank in range(count):
            if runs and runs[0].first_rank == rank:
                run = runs.pop(0)
            sequence, slot = divmod(rank - run.first_rank, run.each)
            placements.append((run.first_sequence + sequence, run.used + slot * length))
    assert placements == list(
        brute_force_best_fit(
            [length for length, count in counts for _ in range(count)], capacity
        )
    )


def test_packing_plan_stays_small_for_100_billion_pieces():
    counts = np.random.default_rng(0).integers(1, 10**8, 2048).tolist()
    assert len(list(pack_best_fit(zip(range(2048, 0, -1), counts), 2048))) < 20_000


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER_NAME, True), ("byte_bpe_50k.json", False)]
)
def test_per_word_encoding_requires_tokenizer_that_splits_on_whitespace(name, by_word):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    assert tokens.supports_per_word_encoding(tokenizer) == by_word
    tokenizer.add_tokens(["new york"])
    assert not tokens.supports_per_word_encoding(tokenizer)


@pytest.mark.parametrize("memory", [0, 3000, tokens.MEMORY_BYTES])
def test_cached_word_encoding_matches_tokenizer_ids(monkeypatch, memory):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", memory)
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_NAME))
    encoder = Encoder(tokenizer)
    assert encoder.by_word
    for _ in range(30):
        texts = [
            "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(30)))
            for _ in range(20)
        ]
        ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    rng = random.Random(1)
    path = resolve_tokenizer_path(name)
    texts = [random_text(rng, rng.randrange(60), "fr") for _ in range(200)] + [
        None,
        "",
        "a " * 63,
        "a " * 64,
    ]
    texts.append(random_text(rng, 20_000))
    pieces_df = tokenize_into_pieces(
        documents(spark, texts), path, max_tokens=64, end_id=7
    )
    restored = {}
    for sequence in assemble_sequences(pack_pieces(pieces_df, 64)).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        assert sum(piece.length for piece in sequence.pieces) == len(ids) <= 64
        restored |= {
            (piece.doc_id, piece.piece): ids[piece.offset : piece.offset + piece.length]
            for piece in sequence.pieces
        }
    tokenizer = Tokenizer.from_file(path)
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [7]
        for text in texts
    ]
    assert restored == {
        (doc_id, start // 64): ids[start : start + 64]
        for doc_id, ids in enumerate(expected_ids)
        for start in range(0, len(ids), 64)
    }


@pytest.mark.parametrize("hot_length", [None, 300])
def test_distributed_packing_matches_global_best_fit_decreasing(
    spark, like_a_cluster, hot_length
):
    lengths = np.random.default_rng(0).lognormal(6, 1, 20_000).astype(int) % 2048 + 1
    lengths[::3] = hot_length or lengths[::3]
    pieces_df = create_df_with_conflicts(
        spark,
        [(doc_id, 0, size) for doc_id, size in enumerate(lengths.tolist())],
        PIECES_SCHEMA,
    )
    actual = collect_by_id(
        pack_pieces(pieces_df.repartition(5)), "sequence_id", "offset"
    )
    order = np.argsort(-lengths, stable=True)
    assert actual == dict(zip(order, brute_force_best_fit(lengths[order], 2048)))
    if not hot_length:
        assert len({sequence for sequence, _ in actual.values()}) <= 1.002 * math.ceil(
            lengths.sum() / 2048
        )


def test_invalid_pieces_are_unassigned_and_duplicates_share_a_placement(spark):
    rows = [
        (1, 0, 6),
        (1, 0, 6),
        (2, 0, 4),
        (3, 0, 11),
        (4, 0, 0),
        (5, 0, None),
        (6, None, 1),
    ]
    packed_df = pack_pieces(create_df_with_conflicts(spark, rows, PIECES_SCHEMA), 10)
    assert sorted(
        (row.doc_id, row.sequence_id, row.offset) for row in packed_df.collect()
    ) == [
        *[(1, 0, 0), (1, 0, 0), (2, 0, 6)],
        *[(doc_id, None, None) for doc_id in (3, 4, 5, 6)],
    ]


def test_empty_input_produces_no_sequences(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, []),
        resolve_tokenizer_path(TOKENIZER_NAME),
        max_tokens=8,
        end_id=0,
    )
    assert assemble_sequences(pack_pieces(pieces_df, 8)).collect() == []
