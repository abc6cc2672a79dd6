"""Tests for source mixing: targets against hand-computed values, and thresholds against a sort by sampling hash."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import to_row_counter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    add_conflicting_columns,
)
from tillroll.llm import mixing, queries
from tillroll.llm.mixing import mix_sources, repeat_rows
from tillroll.workspace import create_small_table


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents from four sources, totalling 60,000, 30,000, 300 and 0 words."""
    rng = random.Random(4)
    pair_counts = {"big": 3_000, None: 1_500, "tiny": 15}
    doc_sizes = [
        (source, rng.randint(0, 20))
        for source, count in pair_counts.items()
        for _ in range(count)
    ]
    doc_sizes += [(source, 20 - size) for source, size in doc_sizes]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate([*doc_sizes, ("Void", 0), ("Void", None)])
    ]
    return create_small_table(spark, rows, "doc_id bigint, source string, words int")


def mix_by_word_count(docs, weights, budget_fraction):
    return mix_sources(docs, weights, budget_fraction, size="words", keys=["doc_id"])


def test_mix_matches_sorting_by_sampling_hash(docs):
    sampling_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(0), "doc_id"), 64 - mixing.SAMPLING_HASH_BITS
    )
    rows = mix_by_word_count(docs, (1, 2, 3), 1.0).orderBy(sampling_hash).collect()
    # "Void" and "tiny" are capped at 0 and 900 words. The remaining 89,400 are split 2:1.
    targets = {"Void": 0, "big": 59_600, "tiny": 900, None: 29_800}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert {row.copies for row in rows if row.source == "tiny"} == {3}
    for source in ("big", None):
        source_rows = [row for row in rows if row.source == source]
        assert [row.copies for row in source_rows] == sorted(
            (row.copies for row in source_rows), reverse=True
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - targets[source])
            <= 10
        )


def test_larger_budget_selects_superset_of_smaller_budget(docs):
    small_mix, large_mix = (
        collect_sorted_by_id(mix_by_word_count(docs, {"big": 1, None: 4}, fraction))
        for fraction in (0.3, 0.9)
    )
    assert all(
        small_row.copies <= large_row.copies
        for small_row, large_row in zip(small_mix, large_mix)
    )
    words_by_source = Counter()
    for row in large_mix:
        words_by_source[row.source] += row.size * row.copies
    assert words_by_source == pytest.approx(
        {"big": 16_254, None: 65_016, "tiny": 0, "Void": 0}, abs=10
    )


def test_budget_above_all_caps_yields_three_copies_of_each_document(docs):
    assert to_row_counter(
        mix_by_word_count(docs, [1], 5.0).filter("size > 0").select("copies").distinct()
    ) == {(3,): 1}


def test_edge_case_mix_is_independent_of_partitioning(spark, shuffling_spark):
    rows = [
        (doc_id, text, "ab"[doc_id % 2]) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [(None, "no id", None)]
    input_dfs = (
        create_small_table(session, rows, "doc_id bigint, text string, source string")
        for session in (spark, shuffling_spark)
    )
    mixed_df, shuffled_df = (
        mix_sources(add_conflicting_columns(df, "size", "quota", "lot", "copy"), (1, 2))
        for df in input_dfs
    )
    assert to_row_counter(mixed_df) == to_row_counter(
        shuffled_df
    ) and mixed_df.count() == len(rows)
    assert to_row_counter(repeat_rows(mixed_df).select("quota", "copy")) == {
        ("mine", "mine"): mixed_df.agg(F.sum("copies")).first()[0]
    }
    assert mix_sources(mixed_df.limit(0), (1, 2)).collect() == []


def test_query_samples_each_source_close_to_target(spark, sample_data):
    by_source = queries.source_mix(spark, sample_data).groupBy(
        "source", "source_size", "target"
    )
    totals = by_source.agg(
        F.sum("taken").alias("taken"), F.max("size").alias("largest")
    ).collect()
    assert sum(row.target for row in totals) == pytest.approx(
        sum(row.source_size for row in totals)
    )
    assert all(abs(row.taken - row.target) <= row.largest / 2 for row in totals)
