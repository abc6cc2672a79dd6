"""Tests for nearest-neighbour search, using a double-precision brute-force search as the reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_tables_equal
from tests.llm.corpus import get_expected_result, add_conflicting_columns
from tillroll.llm import neighbours, queries
from tillroll.llm.neighbours import (
    Quantised,
    find_top_k_matches,
    cosine_bounds,
    find_nearest_neighbours,
)
from tillroll.workspace import create_small_table

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def quantise_vectors(vectors):
    return Quantised.of(pa.table({"id": range(len(vectors)), "vector": list(vectors)}))


def cosine_similarities(query_vectors, candidate_vectors):
    dot_products = np.array(
        [(candidate_vectors * query).sum(axis=1) for query in query_vectors]
    )
    return dot_products / np.outer(
        np.linalg.norm(query_vectors, axis=1), np.linalg.norm(candidate_vectors, axis=1)
    )


def brute_force_neighbours(vectors, num_queries, k):
    ranked = np.argsort(
        -cosine_similarities(vectors[:num_queries], vectors), kind="stable"
    ).tolist()
    return [
        [vec_id for vec_id in row if vec_id != query_id][:k]
        for query_id, row in enumerate(ranked)
    ]


@pytest.mark.parametrize("length", [2, 64, 1_500])
def test_cosine_bounds_are_valid_and_tight(length):
    vectors = np.random.default_rng(length).standard_t(3, (200, length))
    lower, upper = cosine_bounds(quantise_vectors(vectors), quantise_vectors(vectors))
    exact = cosine_similarities(vectors, vectors)
    assert (
        (lower <= exact).all()
        and (exact <= upper).all()
        and np.median(upper - lower) < 0.15
    )


def test_ranks_vectors_closer_than_quantisation_error():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(5_000, 16))
    vectors[::3] = vectors[0] + rng.normal(scale=1e-4, size=vectors[::3].shape)
    matches = find_top_k_matches(
        quantise_vectors(vectors[:300]), quantise_vectors(vectors), 5
    )
    ranked = (
        matches.sort_by([("query_id", "ascending"), ("score", "descending")])["vec_id"]
        .to_numpy()
        .reshape(-1, 5)
    )
    assert ranked.tolist() == brute_force_neighbours(vectors, 300, 5)


@pytest.mark.parametrize("noise", [0, 1e-4], ids=["copies", "near copies"])
def test_duplicate_cluster_avoids_pairwise_rescoring(monkeypatch, noise):
    rng = np.random.default_rng(3)
    candidate_masks = []
    original_fn = neighbours._survivors
    monkeypatch.setattr(
        neighbours,
        "_survivors",
        lambda *args: candidate_masks.append(original_fn(*args)) or candidate_masks[-1],
    )
    vectors = rng.normal(size=(6_000, 16))
    vectors[::3] = vectors[0] + noise * rng.normal(size=vectors[::3].shape)
    matches = find_top_k_matches(
        quantise_vectors(vectors[:300]),
        quantise_vectors(vectors).take(rng.permutation(6_000)),
        5,
    )
    ranked = matches.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    assert ranked["vec_id"].to_numpy().reshape(
        -1, 5
    ).tolist() == brute_force_neighbours(vectors, 300, 5)
    assert sum(map(np.count_nonzero, candidate_masks)) < 300 * 25


def test_multi_block_search_with_duplicates_matches_brute_force(shuffling_spark):
    vectors = np.random.default_rng(2).normal(size=(240, 8))
    vectors[::3] = vectors[0]
    df = create_small_table(
        shuffling_spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA
    )
    actual = sorted(
        find_nearest_neighbours(
            df.filter("vec_id < 100"), df, 4, block_components=400
        ).collect()
    )
    assert np.reshape(
        [row.vec_id for row in actual], (-1, 4)
    ).tolist() == brute_force_neighbours(vectors, 100, 4)


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [1e300, 1e300]),
        (12, [-1e-300, 0.0]),
        (13, [1.0, 2.0, 3.0]),
    ]
    df = add_conflicting_columns(
        create_small_table(
            spark,
            [*enumerate(invalid_vectors), (None, [1.0, 0.0]), *valid_rows],
            EMBEDDINGS_SCHEMA,
        ),
        "id",
    )
    actual = sorted(
        find_nearest_neighbours(df.filter("vec_id NOT IN (11, 12)"), df).collect()
    )
    assert actual == [(10, 1, 11, pytest.approx(math.sqrt(0.5))), (10, 2, 12, -1.0)]
    assert (
        find_nearest_neighbours(df.limit(0), df).isEmpty()
        and find_nearest_neighbours(df, df.limit(0)).isEmpty()
    )


def test_query_matches_reference_sql(spark, sample_data):
    assert_tables_equal(
        queries.embedding_neighbours(spark, sample_data),
        get_expected_result("embedding_neighbours", sample_data),
    )
