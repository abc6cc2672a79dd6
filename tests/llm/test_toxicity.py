"""Test the block-max index against brute-force search, and toxicity scores against held-out labels."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    replace_random_words,
    create_documents_df,
    prose,
    add_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.arrays import lengths_to_offsets, sigmoid
from tillroll.llm.block_max import NO_ROW, BlockMaxIndex, SparseRows
from tillroll.llm.tables import read_labels
from tillroll.llm.toxicity import (
    train_toxicity_model,
    fit_platt_scaling,
    score_toxicity,
    vote,
)
from tillroll.workspace import create_small_table

LABELS_SCHEMA = "doc_id bigint, toxic int"


def to_sparse_rows(dense):
    return SparseRows(
        lengths_to_offsets((dense > 0).sum(axis=1)),
        np.nonzero(dense)[1],
        dense[dense > 0],
    )


def random_unit_vectors(rng, num_rows, num_terms):
    dense = rng.random((num_rows, num_terms)) * (
        rng.random((num_rows, num_terms)) < 0.9 / np.arange(1, num_terms + 1)
    )
    return dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)


@pytest.mark.parametrize("size", [0, 3, 4_000])
def test_index_matches_brute_force_search(size):
    rng = np.random.default_rng(size)
    indexed_vectors = random_unit_vectors(rng, size, 30)
    query_vectors = random_unit_vectors(rng, 300, 30)
    neighbour_indices, scores = BlockMaxIndex(to_sparse_rows(indexed_vectors)).nearest(
        to_sparse_rows(query_vectors), 5
    )
    dot_products = np.pad(query_vectors @ indexed_vectors.T, ((0, 0), (0, 5)))
    np.testing.assert_allclose(scores, -np.sort(-dot_products)[:, :5])
    np.testing.assert_allclose(
        scores, np.take_along_axis(dot_products, neighbour_indices, axis=1)
    )
    assert ((neighbour_indices == NO_ROW) == (scores == 0)).all()


def test_index_prunes_most_blocks(monkeypatch):
    rng, scored_blocks = np.random.default_rng(1), []
    index = BlockMaxIndex(
        to_sparse_rows(random_unit_vectors(rng, 8_000, 30)), block_rows=16
    )
    original_scores = index._scores
    monkeypatch.setattr(
        index,
        "_scores",
        lambda query_vectors, blocks: scored_blocks.extend(blocks)
        or original_scores(query_vectors, blocks),
    )
    index.nearest(to_sparse_rows(random_unit_vectors(rng, 100, 30)), 5)
    assert len(scored_blocks) < 0.4 * 100 * index.blocks


def test_vote_is_distance_weighted_and_limited_to_k_neighbours():
    similarities = np.array([[0.91, 0.81, 0.8], [0.0, 0.0, 0.0]])
    vote_shares = vote(
        similarities,
        np.array([[1, 4, 50], [0, 0, 0]]),
        np.array([[1, 0, 50], [0, 0, 0]]),
        seats=3,
    )
    assert vote_shares.tolist() == pytest.approx([100 / (100 + 2 * 25), 0])


def test_platt_scaling_recovers_known_coefficients():
    vote_shares = np.linspace(0, 1, 11)
    toxic_counts = 100_000 * sigmoid(6 * vote_shares - 4)
    coefficients = fit_platt_scaling(
        np.tile(vote_shares, 2),
        np.repeat([0, 1], 11),
        np.append(100_000 - toxic_counts, toxic_counts),
    )
    assert coefficients == pytest.approx((6, -4), abs=0.01)


@pytest.fixture(scope="module")
def examples(shuffling_spark):
    rng = random.Random(5)
    texts = [
        replace_random_words(rng, prose(rng, 80), 3 * (doc_id % 5 == 0), INSULTS)
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return create_documents_df(shuffling_spark, [*texts, None]), create_small_table(
        shuffling_spark, [*labels, (300, 0)], LABELS_SCHEMA
    )


def test_detects_insults_anywhere_in_text_and_returns_evidence(
    shuffling_spark, examples
):
    rng = random.Random(6)
    model = train_toxicity_model(*examples)
    texts = [
        f"{prose(rng, 300)} “Nitwits”, DUNCE! oaf, oaf",
        prose(rng, 300),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(shuffling_spark, texts), "score", "evidence"
    )
    toxic_row, *non_toxic_rows = collect_sorted_by_id(score_toxicity(docs_df, model))
    assert toxic_row.predicted == 1 and {"nitwit*", "dunce", "oaf"} <= set(
        toxic_row.markers
    )
    assert [example.doc_id % 5 for example in toxic_row.evidence] == [0, 0, 0]
    assert all(row.predicted == 0 and 0 <= row.score < 0.05 for row in non_toxic_rows)
    assert score_toxicity(docs_df.limit(0), model).collect() == []


def test_learns_rare_language_insult_from_three_examples(shuffling_spark, examples):
    rng, (docs_df, labels_df) = random.Random(7), examples
    *training_texts, held_out_text = (
        replace_random_words(rng, prose(rng, 80), 4, ["zhvork"]) for _ in range(4)
    )
    docs_df = docs_df.union(
        create_small_table(
            shuffling_spark, enumerate(training_texts, 400), docs_df.schema
        )
    )
    labels_df = labels_df.union(
        create_small_table(
            shuffling_spark, [(400, 1), (401, 1), (402, 1)], LABELS_SCHEMA
        )
    )
    scored_df = score_toxicity(
        create_documents_df(shuffling_spark, [held_out_text, prose(rng, 80)]),
        train_toxicity_model(docs_df, labels_df),
    )
    assert [
        (row.predicted, "zhvork" in row.markers)
        for row in collect_sorted_by_id(scored_df)
    ] == [(1, True), (0, False)]


def test_training_respects_max_examples(examples):
    assert train_toxicity_model(*examples, max_examples=120).examples.sum() == 120


@pytest.mark.parametrize("kept", ["false", "toxic = 0"])
def test_predicts_no_toxicity_without_positive_examples(examples, kept):
    docs_df, labels_df = examples
    assert (
        score_toxicity(docs_df, train_toxicity_model(docs_df, labels_df.filter(kept)))
        .filter("predicted = 1")
        .isEmpty()
    )


def test_held_out_f1_and_calibration_meet_thresholds(spark, large_data):
    held_out_df = (
        queries.toxicity_scores(spark, large_data)
        .filter("held_out")
        .join(read_labels(spark, large_data), "doc_id")
    )
    score, predicted, toxic = np.array(
        held_out_df.select("score", "predicted", "toxic").collect()
    ).T
    assert 2 * (predicted * toxic).sum() / (predicted.sum() + toxic.sum()) >= 0.9
    assert abs(score.mean() - toxic.mean()) < 0.02
