"""Tests for lookup joins, group totals, cardinality-checked joins and the as-of join."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparison import to_row_counter
from tillroll.operators.asof import as_of_join, prefilter_events
from tillroll.operators.groups import DEFAULT_WINDOW_ROWS, with_group_totals
from tillroll.operators.joins import (
    BROADCAST_SETTING,
    CardinalityError,
    Lookup,
    checked_join,
    estimate_key_counts,
)
from tillroll.operators.sparse_joins import join_present, join_rare
from tillroll.workspace import create_small_table


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_lookup_matches_plain_join(shuffling_spark, how, null_safe):
    facts_df = shuffling_spark.range(0, 6_000, 1, 6).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 50 END AS key"
    )
    rows = [(1, "hot"), (1, "again"), (2, "cold"), (None, "none")]
    lookup_df = create_small_table(shuffling_spark, rows, "key bigint, name string")
    join_condition = F.expr("key <=> other" if null_safe else "key = other")
    expected_df = facts_df.join(
        lookup_df.withColumnRenamed("key", "other"), join_condition, how
    ).drop("other")
    assert to_row_counter(
        Lookup.of(lookup_df, "key", null_safe=null_safe).join(facts_df, how)
    ) == to_row_counter(expected_df)


@pytest.mark.parametrize(
    "join, null_safe, most",
    [(join_present, False, 2_000), (join_rare, False, 110), (join_rare, True, 1_110)],
)
def test_facts_that_cannot_match_skip_the_shuffle(
    shuffling_spark, monkeypatch, join, null_safe, most
):
    facts_df = shuffling_spark.range(3_000).selectExpr("if(id < 2000, id, NULL) AS key")
    lookup_df = (
        facts_df.filter("key < 100 OR key IS NULL")
        .distinct()
        .withColumn("name", F.lit("x"))
    )
    name_lookup = Lookup.of(lookup_df, "key", null_safe=null_safe)
    expected = to_row_counter(name_lookup.join(facts_df))
    shuffled_counts = []
    original_join = Lookup.join

    def spy_join(lookup, df, **options):
        shuffled_counts.append(df.count())
        return original_join(lookup, df, **options)

    monkeypatch.setattr(Lookup, "join", spy_join)
    assert (
        to_row_counter(
            join(name_lookup, facts_df, estimate_key_counts(facts_df, "key"))
        )
        == expected
    )
    assert sum(shuffled_counts) <= most


@pytest.mark.parametrize("hot_key", ["1", "NULL"])
def test_hot_key_rows_are_spread_across_partitions(shuffling_spark, hot_key):
    facts_df = shuffling_spark.range(0, 48_000, 1, 16).selectExpr(
        f"if(id % 4 = 0, id, {hot_key}) AS key"
    )
    joined_df = Lookup.of(
        shuffling_spark.range(100).selectExpr("id AS key", "-id AS value"), "key"
    ).join(facts_df)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 48_000
    assert max(partition_sizes) < 24_000


def test_key_count_estimates_are_deterministic(spark):
    first, second = (
        to_row_counter(estimate_key_counts(spark.range(5_000), "id")) for _ in range(2)
    )
    assert first == second


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "100000")
    small_df, large_df = (
        session.range(100).withColumn("text", F.repeat(F.lit("x"), size))
        for size in (10, 2_000)
    )
    assert Lookup.of(small_df, "id").is_broadcast
    assert not Lookup.of(large_df, "id").is_broadcast


@pytest.mark.parametrize(
    "row_count, windowed",
    [(DEFAULT_WINDOW_ROWS, True), (DEFAULT_WINDOW_ROWS + 1, False)],
)
def test_group_totals_use_window_only_for_small_tables(
    spark, capsys, row_count, windowed
):
    expected = [
        ("a", 1, 4),
        ("a", 3, 4),
        (None, 5, 12),
        (None, 7, 12),
        ("b", None, None),
    ]
    df = create_small_table(
        spark, [row[:2] for row in expected], "key string, value int"
    )
    totals_df = with_group_totals(df, "key", row_count, total=F.sum("value"))
    totals_df.explain()
    assert ("Window" in capsys.readouterr().out) == windowed
    assert to_row_counter(totals_df) == Counter(expected)


@pytest.mark.parametrize(
    "cardinality, left, right, culprit",
    [
        ("many_to_one", [1, 1], [1, 2], None),
        ("many_to_one", [1], [1, 2, 2], "right"),
        ("many_to_one", [1], [None, None], "right"),
        ("one_to_many", [1, 2], [1, 1], None),
        ("one_to_many", [1, 1], [1], "left"),
        ("one_to_one", [1, 2], [1, 2], None),
        ("one_to_one", [1], [3, 3], "right"),
    ],
)
def test_checked_join_rejects_duplicate_keys_even_if_unmatched(
    spark, cardinality, left, right, culprit
):
    left, right = (
        create_small_table(spark, [(key,) for key in keys], "key int")
        for keys in (left, right)
    )
    if culprit:
        with pytest.raises(CardinalityError, match=culprit):
            checked_join(left, right, ["key"], cardinality)
    else:
        assert checked_join(left, right, ["key"], cardinality, "inner").count() == 2


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(1)

    def generate_rows(count):
        timestamps = (
            datetime(1970, 1, 1) + timedelta(hours=6 * rng.randrange(-300, 300))
            for _ in range(count)
        )
        return [
            (
                rng.choice(["a", "a", "b", None]),
                rng.choice([ts] * 9 + [None]),
                rng.randrange(3),
            )
            for ts in timestamps
        ]

    def find_latest_event(key, ts):
        candidates = [
            event[1:]
            for event in events
            if key and ts and event[0] == key and event[1] and event[1] <= ts
        ]
        return max(candidates, key=lambda event: (event[0], -event[1]), default=None)

    requests = generate_rows(40) * 2 + [("unknown", datetime(1970, 1, 1), 0)]
    events = generate_rows(1_500)
    requests_df = create_small_table(
        spark, requests, "key string, at timestamp_ntz, own int"
    )
    events_df = create_small_table(
        spark, events, "key string, at timestamp_ntz, price int"
    )
    prefiltered_df = prefilter_events(requests_df, events_df, ["key"], "at")

    expected = Counter(
        (*request, find_latest_event(*request[:2])) for request in requests
    )
    assert (
        to_row_counter(as_of_join(requests_df, events_df, ["key"], "at", "event"))
        == expected
    )
    assert (
        to_row_counter(as_of_join(requests_df, prefiltered_df, ["key"], "at", "event"))
        == expected
    )
    assert prefiltered_df.count() < len(events) / 5
