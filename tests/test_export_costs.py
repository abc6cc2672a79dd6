"""Test the join that lets the reporting export avoid shuffling most corrected lines when the lookup is too large to broadcast."""

import pytest

from tests.comparison import to_row_counter
from tillroll.operators import sparse_joins
from tillroll.operators.joins import BROADCAST_SETTING, Lookup, estimate_key_counts
from tillroll.workspace import create_small_table


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize(
    "limit, filter_words", [(10, 2**20), (2_000, 2**20), (2_000, 2)]
)
def test_partial_broadcast_join_matches_shuffle_join(
    spark, monkeypatch, null_safe, limit, filter_words
):
    monkeypatch.setattr(sparse_joins, "FILTER_WORDS", filter_words)
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, str(limit))
    facts_df = session.range(600).selectExpr("nullif(id % 200, 199) AS key")
    edge_case_rows = [
        (None, "none", 500),
        (1, "again", 1),
        (2, "again", 400),
        (100, "unused", 0),
        (101, "uncounted", None),
    ]
    lookup_rows = [
        *((key, "first", 100 // (key + 1)) for key in range(100)),
        *edge_case_rows,
    ]
    lookup = Lookup.of(
        create_small_table(
            session, lookup_rows, "key bigint, name string, uses bigint"
        ),
        "key",
        null_safe=null_safe,
    )
    joined_df = sparse_joins.join_rare(
        lookup, facts_df, estimate_key_counts(facts_df, "key"), uses="uses"
    )
    assert to_row_counter(joined_df) == to_row_counter(lookup.join(facts_df))
