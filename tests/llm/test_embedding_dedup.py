"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from feedyard.llm.binary_codes import (
    fit_hamming_index,
    fit_itq_rotation,
    l2_normalize_rows,
)
from feedyard.llm.embedding_dedup import find_near_duplicate_vectors
from feedyard.llm.queries import quantised_embedding_dedup
from tests.llm.support import (
    reference_connected_components,
    query_duckdb_rows,
    with_conflicting_columns,
)
from tests.support import sort_records, create_df, rows, write_parquet

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def rotate_vectors(rng, unit_vectors, cosine):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def clustered_vectors():
    """Generate random vectors, a third of which are exact, close or loose duplicates of a single vector."""
    rng = np.random.default_rng(0)
    background = l2_normalize_rows(rng.standard_normal((300, 32)))
    centre = np.repeat(background[:1], 50, axis=0)
    vectors = np.vstack(
        [
            background,
            centre,
            3 * rotate_vectors(rng, centre, 0.998),
            rotate_vectors(rng, centre, 0.97),
        ]
    )
    return rng.permutation(vectors).astype(np.float32)


def test_itq_rotation_reduces_quantisation_error_and_balances_bits():
    points = np.random.default_rng(0).standard_normal((2000, 16)) * np.geomspace(
        3, 0.1, 16
    )
    initial, fitted = (
        fit_itq_rotation(points, np.random.default_rng(1), iterations)
        for iterations in (0, 30)
    )
    assert np.allclose(fitted.T @ fitted, np.eye(16))
    assert np.abs(points @ fitted).sum() > np.abs(points @ initial).sum()
    assert np.abs((points @ fitted > 0).mean(axis=0) - 0.5).max() < 0.05


@pytest.mark.parametrize(
    ("dimension", "offset", "count"),
    [(64, 0, 10**4), (64, 0, 10**9), (200, 1, 10**6), (3, 0, 99)],
)
def test_pairs_at_threshold_are_retrieved_at_any_corpus_size(dimension, offset, count):
    rng = np.random.default_rng(2)
    sample, holdout = np.split(
        l2_normalize_rows(rng.standard_normal((2000, dimension)) + offset), 2
    )
    index = fit_hamming_index(sample, count, 0.95, 0.999)
    bits = index.bits(holdout)
    rotated_bits = index.bits(rotate_vectors(rng, holdout, 0.95))
    is_retrieved = (index.keys(bits) == index.keys(rotated_bits)).any(axis=1) & (
        (bits != rotated_bits).sum(axis=1) <= index.radius
    )
    assert is_retrieved.mean() >= 0.99


def test_unreachable_recall_target_raises():
    # A few vectors lie outside the principal axes of the others, so their binary codes are just noise.
    rng = np.random.default_rng(3)
    sample = np.pad(rng.standard_normal((4000, 64)), ((0, 0), (0, 64)))
    sample[:40] = np.roll(sample[:40], 64, axis=1)
    with pytest.raises(ValueError, match="lower recall"):
        fit_hamming_index(l2_normalize_rows(sample), 10**6, 0.95, 0.999)


def test_pairs_match_just_above_threshold_but_not_just_below(spark):
    rng = np.random.default_rng(4)
    unit_vectors = l2_normalize_rows(rng.standard_normal((100, 64)))
    vectors = np.vstack(
        [
            unit_vectors,
            rotate_vectors(rng, unit_vectors[:50], 0.95001),
            rotate_vectors(rng, unit_vectors[50:], 0.94999),
        ]
    )
    result_df = find_near_duplicate_vectors(
        create_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    )
    assert rows(result_df.where("NOT kept"), "vec_id", "component_id") == sort_records(
        (100 + n, n) for n in range(50)
    )


def test_skewed_buckets_match_brute_force(spark):
    vectors = clustered_vectors()
    is_similar = l2_normalize_rows(vectors) @ l2_normalize_rows(vectors).T >= 0.95
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(is_similar).tolist()
    )
    expected = [
        (n, int(is_similar[n].sum()) - 1, component_id, component_id == n)
        for n, component_id in components.items()
    ]
    result_df = find_near_duplicate_vectors(
        create_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())),
        block_weight=16,
    )
    assert rows(result_df) == sort_records(expected)


def test_query_matches_duckdb(spark, tmp_path):
    write_parquet(
        tmp_path / "embeddings.parquet",
        EMBEDDINGS_SCHEMA,
        enumerate([*clustered_vectors().tolist(), None]),
    )
    expected = query_duckdb_rows(quantised_embedding_dedup, str(tmp_path), "embeddings")
    assert rows(quantised_embedding_dedup(spark, str(tmp_path))) == expected


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    cases = [
        ((n, vector), (0, n, True)) for n, vector in enumerate(invalid_vectors)
    ] + [
        ((10, [1.0, 2.0]), (3, 10, True)),
        ((10, [1.0, 2.0]), (3, 10, True)),
        ((11, [1e30, 2e30]), (3, 10, False)),
        ((None, [1e-30, 2e-30]), (3, 10, False)),
        ((12, [-1.0, -2.0]), (0, 12, True)),
        ((13, [1.0, 2.0, 0.0]), (0, 13, True)),
    ]
    embeddings_df = with_conflicting_columns(
        create_df(spark, EMBEDDINGS_SCHEMA, [row for row, _ in cases])
    )
    assert rows(find_near_duplicate_vectors(embeddings_df)) == sort_records(
        (row[0], *result) for row, result in cases
    )


@pytest.mark.parametrize("records", [[], [(1, [5.0])]], ids=["no rows", "one row"])
def test_handles_too_few_rows_to_fit_index(spark, records):
    assert rows(
        find_near_duplicate_vectors(create_df(spark, EMBEDDINGS_SCHEMA, records))
    ) == [(1, 0, 1, True)] * len(records)
