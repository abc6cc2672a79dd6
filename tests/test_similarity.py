"""Tests for fuzzy matching against a brute-force reference. The misspelled texts are synthetic."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import get_expected_result, to_row_counter
from tillroll.matching import fuzzy
from tillroll.operators.best_matches import (
    _search_tile,
    _assign_tiles,
    find_best_matches,
)
from tillroll.operators.close_pairs import (
    CHANCE_OVERLAP,
    choose_lsh_bands,
    find_similar_pairs,
)
from tillroll.operators.subsequence import KeyBatch
from tillroll.workspace import create_small_table


def reference_similarity_score(left: str, right: str) -> int:
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row, row = row, [0]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_char == right_char
                else max(prev_row[j + 1], row[-1])
            )
    return (
        100 if left == right else round(Fraction(200 * row[-1], len(left) + len(right)))
    )


def plain_key(text: str) -> str:
    return " ".join(
        sorted(re.sub(r"\W", " ", re.sub("[\x80-\xff]", "", text)).lower().split())
    )


def brute_force_similar_pairs(texts) -> set[tuple[str, str, int]]:
    keyed_texts = [
        (text, key, Counter(key)) for text in sorted(texts) if (key := plain_key(text))
    ]
    return {
        (text_b, text_a, score)
        for (text_a, key_a, counts_a), (text_b, key_b, counts_b) in combinations(
            keyed_texts, 2
        )
        if 200 * (counts_a & counts_b).total() >= 89 * len(key_a + key_b)
        and (score := reference_similarity_score(key_a, key_b)) >= 90
    }


def create_keyed_df(spark, texts):
    return create_small_table(
        spark,
        [(text, plain_key(text)) for text in sorted(texts)],
        "text string, key string",
    )


def add_random_typo(rng: random.Random, text: str) -> str:
    position = rng.randrange(len(text))
    return (
        text[:position]
        + rng.choice(["", "e", "s", "ž"])
        + text[position + rng.randrange(2) :]
    )


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.lists(
        st.builds(mul, st.text("ab ž😀", max_size=9), st.integers(1, 16)), max_size=4
    )
)
def test_scores_match_reference_lcs_implementation(keys):
    keys = [*keys, "a" * 63, "ab" * 32]
    left, right = np.indices((len(keys), len(keys))).reshape(2, -1)
    batch = KeyBatch(keys)
    expected = [
        reference_similarity_score(key_a, key_b) for key_a in keys for key_b in keys
    ]
    assert list(batch.scores(left, right)) == expected

    score_matrix = np.full((len(keys), len(keys)), -1)
    for row_indices, scores in batch.score_tables(
        np.arange(len(keys)), np.arange(len(keys))
    ):
        score_matrix[row_indices] = scores
    assert list(score_matrix.ravel()) == expected
    assert (
        batch.score_bounds(np.arange(len(keys)), np.arange(len(keys))) >= score_matrix
    ).all()


def test_scores_round_half_to_even():
    batch = KeyBatch(["abcxxxxx", "ayyyyyyy", "abcyyyyy"])
    assert list(batch.scores(np.array([0, 0]), np.array([1, 2]))) == [12, 38]


@pytest.mark.parametrize("tile_letters, min_score", [(400_000, 0), (300, 0), (300, 70)])
def test_find_best_matches_equals_brute_force(shuffling_spark, tile_letters, min_score):
    rng = random.Random(3)
    base_texts = [
        "wet",
        "damaged",
        "lost in post",
        "sold on market stall",
        "wrong barcode on outer box",
    ]
    texts = {
        add_random_typo(rng, add_random_typo(rng, rng.choice(base_texts)))
        for _ in range(70)
    }
    texts |= {
        "",
        "?",
        "??",
        "破",
        "q" * 150,
        "pallet fell " * 12,
        *("wet" + "!" * n for n in range(8)),
    }

    expected = Counter()
    for text in texts:
        top_matches = sorted(
            (-reference_similarity_score(plain_key(text), plain_key(other)), other)
            for other in texts
        )[:5]
        expected.update(
            (text, rank, match, -neg_score)
            for rank, (neg_score, match) in enumerate(top_matches, 1)
            if -neg_score >= min_score
        )
    assert (
        to_row_counter(
            find_best_matches(
                create_keyed_df(shuffling_spark, texts), 5, min_score, tile_letters
            )
        )
        == expected
    )


def test_min_score_of_70_prunes_most_note_pairs(sample_data, monkeypatch):
    scored_indices = []
    original_scores = KeyBatch.scores
    monkeypatch.setattr(
        KeyBatch,
        "scores",
        lambda batch, left, right: scored_indices.extend(left)
        or original_scores(batch, left, right),
    )
    keys = sorted(
        set(
            map(
                plain_key,
                get_expected_result("classify_issues", sample_data)[
                    "description"
                ].to_pylist(),
            )
        )
    )
    _search_tile(
        pa.table({"key": keys, "floor": [70] * len(keys)}),
        pa.table({"key": keys, "text": keys}),
        5,
    )
    assert len(keys) < len(scored_indices) < 0.15 * len(keys) ** 2


def test_assign_tiles_skips_shards_with_no_shared_characters(spark):
    rng = random.Random(5)
    texts = {
        "".join(rng.choices(alphabet, k=12))
        for alphabet in ("abc", "klm", "xyz")
        for _ in range(100)
    }
    targets = create_keyed_df(spark, texts)
    tiled_probes, _ = _assign_tiles(
        targets.withColumn("floor", F.lit(70)),
        targets,
        probe_shards=1,
        target_shards=12,
    )
    assert len(texts) <= tiled_probes.count() <= 6 * len(texts)


def test_fewer_than_five_texts_all_match_each_other(spark):
    matches = find_best_matches(create_keyed_df(spark, ["wet", "?"]))
    assert set(to_row_counter(matches)) == {
        ("wet", 1, "wet", 100),
        ("wet", 2, "?", 0),
        ("?", 1, "?", 100),
        ("?", 2, "wet", 0),
    }


def test_suggestions_are_deduplicated_and_sorted_by_score(spark):
    texts = ["damaged", "damages", "Damaged", "wet damaged", "missing", "damaged", None]
    notes = create_small_table(spark, [(text,) for text in texts], "description string")
    assert fuzzy.build_review_list(fuzzy.suggested_pairs(notes)).collect() == [
        ("damaged", 100, "Damaged"),
        ("damages", 86, "Damaged, damaged"),
        ("wet damaged", 78, "Damaged, damaged"),
    ]


def test_tiling_skewed_buckets_preserves_all_similar_pairs(spark):
    rng = random.Random(4)
    texts = {
        add_random_typo(rng, "LARGE OTTER LANTERN WITH BRASS HANDLE") for _ in range(60)
    }
    texts |= {"RED MUG", "MUG, RED", "mug red", "A", "a", "?", "??"}
    untiled, tiled = (
        to_row_counter(
            find_similar_pairs(create_keyed_df(spark, texts), tile_keys=size)
        )
        for size in (2_000, 7)
    )
    assert untiled == tiled == Counter(brute_force_similar_pairs(texts))


@pytest.mark.parametrize("keys", [10, 10**5, 10**9])
def test_lsh_bands_scale_with_key_count_and_meet_target_recall(keys):
    num_bands, band_size = choose_lsh_bands(keys, overlap=0.7, recall=0.95)
    assert (
        1 - (1 - 0.7**band_size) ** num_bands >= 0.95
        and keys * CHANCE_OVERLAP**band_size <= 1
    )


def test_pairs_for_hot_key_are_spread_across_partitions(shuffling_spark):
    texts = create_keyed_df(shuffling_spark, ["RED MUG" + "!" * n for n in range(120)])
    partition_sizes = [
        size
        for _, size in find_similar_pairs(texts, tile_keys=10)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 120 * 119 // 2 and max(partition_sizes) < 0.6 * sum(
        partition_sizes
    )
