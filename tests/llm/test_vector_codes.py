"""Tests for product quantisation with adaptive distance bounds."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gagespark.llm.adaptive_bounds import Bounds, adapt_bound_count
from gagespark.llm.vector_codes import (
    Quantiser,
    compress_vectors,
    encode_vectors,
    decode_vectors,
)
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, create_df_with_conflicts

SCHEMA = "vec_id long, embedding array<double>"


@settings(max_examples=150)
@given(st.integers(0, 999), st.integers(1, 16), st.sampled_from([2, 50, 10**8]))
def test_bounds_hold_and_find_first_nearest_centroid_as_bound_count_changes(
    seed, n_centroids, extent
):
    rng = np.random.default_rng(seed)
    points = rng.integers(-extent, extent, (80, 3))
    centroids = rng.integers(-extent, extent, (n_centroids, 3))
    bounds = Bounds.unknown(len(points))
    for n_bounds in rng.integers(0, n_centroids, 8):
        shifts = rng.integers(-1 - extent // 20, 2 + extent // 20, centroids.shape) * (
            rng.random((n_centroids, 1)) < 0.4
        )
        centroids = centroids + shifts
        bounds, _ = bounds.loosened(
            np.linalg.norm(shifts, axis=1), n_bounds
        ).reassigned(points, centroids)
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert bounds.closest[:, 0].tolist() == sq_distances.argmin(axis=1).tolist()
        distances = np.sqrt(sq_distances)
        assert (
            bounds.limits.shape[1] == n_bounds + 2
            and (distances.min(axis=1) <= bounds.limits[:, 0]).all()
        )
        for rank in range(n_bounds + 1):
            distances[np.arange(len(points)), bounds.closest[:, rank]] = np.inf
            assert (bounds.limits[:, rank + 1] <= distances.min(axis=1)).all()


@pytest.mark.parametrize(
    "failures, b",
    [
        ([50, 10, 10, 5, 5, 20], 5),
        ([50, 20, 10, 10, 5, 5], 4),
        ([700, 200, 50, 40, 5, 5], 3),
        ([100, 0, 0, 0, 0, 0], 2),
        ([0] * 9 + [100], 8),
    ],
)
def test_bound_count_adapts_to_bound_usage(failures, b):
    assert adapt_bound_count(np.array(failures), 16) == b


def test_codes_match_brute_force_and_converged_clusters_skip_distance_computations(
    spark, like_a_cluster
):
    rng = np.random.default_rng(0)
    vectors = rng.uniform(-1, 1, (16, 32))[np.arange(600) % 16] + rng.normal(
        0, 0.03, (600, 32)
    )
    vectors[30::3] = vectors[0]
    compression = compress_vectors(
        create_df_with_conflicts(spark, enumerate(vectors.tolist()), SCHEMA)
    )
    codes, codebooks = brute_force.quantize_vectors(
        np.floor(4096 * vectors).astype(int).tolist(), 8, 16, 6
    )
    assert (
        collect_by_id(compression.codes, "code", "error") == codes
        and compression.codebooks.tolist() == codebooks
    )
    assert [len(failures) - 2 for failures in compression.failures] == [
        4,
        4,
        2,
        2,
        2,
        2,
    ]
    assert compression.failures[-1][0] > 0.98 * 8 * 600

    decoded = collect_by_id(
        decode_vectors(compression.codes, compression.codebooks), "embedding"
    )
    residuals = np.floor(4096 * vectors) - np.floor(
        4096 * np.array([decoded[vec_id] for vec_id in range(600)])
    )
    assert (residuals**2).sum(axis=1).tolist() == [error for _, error in codes.values()]


def test_components_beyond_64_bits_get_exact_codes_and_null_error(spark):
    points = [
        [0, -1],
        [2**140, 1],
        [2**140 + 2**100, 2],
        [-3, -(2**70)],
        [5, 7],
        [4, 7],
    ]
    vectors_df = create_df_with_conflicts(
        spark, enumerate(np.array(points, float).tolist()), SCHEMA
    )
    compression = compress_vectors(
        vectors_df, Quantiser(scale=1, n_parts=2, n_entries=2, n_rounds=2)
    )
    codes, codebooks = brute_force.quantize_vectors(points, 2, 2, 2)
    expected = {
        vec_id: (code, error if error < 2**63 else None)
        for vec_id, (code, error) in codes.items()
    }
    assert (
        collect_by_id(compression.codes, "code", "error") == expected
        and compression.codebooks.tolist() == codebooks
    )
    assert [error is None for _, error in expected.values()] == [
        False,
        True,
        True,
        False,
        False,
        False,
    ]


def test_drops_invalid_rows_pads_short_vectors_and_breaks_ties_by_lowest_index(spark):
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [9.0]),
    ]
    rows = [
        (0, [1.0, 2.0, -0.5]),
        (1, [1.0, 2.0, -0.5]),
        (2, [3.0]),
        (2, [3.0]),
        (3, []),
        *invalid_rows,
    ]
    compression = compress_vectors(
        create_df_with_conflicts(spark, rows, SCHEMA),
        Quantiser(scale=1, n_parts=2, n_rounds=1),
    )
    codes, codebooks = brute_force.quantize_vectors(
        [[1, 2, -1, 0], [1, 2, -1, 0], [3, 0, 0, 0], [0] * 4], 2, 16, 1
    )
    assert (
        collect_by_id(compression.codes, "code", "error") == codes
        and compression.codebooks.tolist() == codebooks
    )
    assert codes[1] == (b"\0\0", 0)


@pytest.mark.parametrize("rows, expected", [([], {}), ([(1, [])], {1: (bytes(8), 0)})])
def test_empty_input_returns_no_codes_and_empty_vector_gets_zero_code(
    spark, rows, expected
):
    compression = compress_vectors(
        create_df_with_conflicts(spark, rows, SCHEMA), Quantiser(n_rounds=2)
    )
    assert (
        collect_by_id(compression.codes, "code", "error") == expected
        and compression.codebooks.size == 0
    )


def test_rejects_codebook_with_more_than_256_entries():
    with pytest.raises(ValueError, match="256"):
        Quantiser(n_entries=257)


def test_encodes_new_vectors_with_nearest_centroids_of_trained_codebooks(spark):
    rng = np.random.default_rng(0)
    quantiser = Quantiser(scale=4, n_parts=2, n_entries=5, n_rounds=1)
    points = rng.integers(-3, 4, (90, 4))
    vectors_df = spark.createDataFrame(list(enumerate((points / 4).tolist())), SCHEMA)
    trained = compress_vectors(vectors_df.where("vec_id < 30"), quantiser)
    encoded = sorted(
        map(tuple, encode_vectors(vectors_df, trained.codebooks, quantiser).collect())
    )
    sq_distances = (
        (points.reshape(90, 2, 1, 2) - trained.codebooks.astype(int)) ** 2
    ).sum(axis=3)
    assert encoded == [
        (n, bytes(row.argmin(axis=1).tolist()), row.min(axis=1).sum())
        for n, row in enumerate(sq_distances)
    ]
    assert encoded[:30] == sorted(map(tuple, trained.codes.collect()))


def test_encode_vectors_handles_edge_case_inputs(spark):
    quantiser = Quantiser(scale=1, n_parts=2)
    codebooks = np.array([[[0], [2]], [[5], [0]]], object)
    rows = [
        (1, [1.0]),
        (1, [1.0]),
        (2, []),
        (3, [2.0, 5.0, 0.0]),
        (4, None),
        (5, [math.nan]),
        (None, [1.0]),
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'clash' AS code")
    encoded = sorted(
        map(tuple, encode_vectors(vectors_df, codebooks, quantiser).collect())
    )
    assert encoded == [(1, b"\0\1", 1), (2, b"\0\1", 0), (3, None, None)]
    assert encode_vectors(vectors_df.limit(0), codebooks, quantiser).isEmpty()
    with pytest.raises(ValueError, match="at least one entry"):
        encode_vectors(vectors_df, codebooks[:, :0], quantiser)
