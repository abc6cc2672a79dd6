"""Test RFM metrics, scores and segments against hand-computed expected results."""

from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import product

import pytest

from tests.comparison import to_row_counter
from tests.tables import line, table
from tillroll.customers import rfm
from tillroll.operators.joins import CardinalityError
from tillroll.settings import ScoreScale, ScoreRules
from tillroll.workspace import create_small_table

SCHEMA = "customer_id bigint, days_since_last_purchase int, number_of_orders bigint, total_spent decimal(38,3)"
LEDGER = [
    line("1", customer=1, at="2011-12-09 09:00", quantity=10, price="5"),
    line("2", customer=1, at="2011-12-09 17:00", quantity=2, price="25"),
    line("3", customer=2, at="2011-11-09", quantity=100, price="10"),
    line("4", customer=3, at="2011-11-08", price="1000.01"),
    line("5", customer=4, at="2010-12-13", price="5"),
    line(None, customer=5, at="2010-12-13", price="100000.01"),
    line("6", customer=6, at=None, price=None),
    line("C7", customer=4, at="2011-12-20", quantity=-1, price="5"),
    line("C8", customer=7, at="2011-12-20", quantity=-1),
    line("9", customer=None, at="2011-12-31"),
]


def measures(spark, rfm_values):
    rows = [
        (customer_id, days, orders, Decimal(spent))
        for customer_id, (days, orders, spent) in enumerate(rfm_values)
    ]
    return create_small_table(spark, rows, SCHEMA)


def test_rfm_metrics_include_only_purchases(spark):
    customers_df = rfm.segment_customers(table(spark, "invoice_lines", LEDGER))
    assert sorted(
        to_row_counter(
            customers_df.select(
                "customer_id", *rfm.MEASURE_COLUMNS, "rfm_score", "segment"
            )
        )
    ) == [
        (1, 0, 1, 100, "411", "Recent Customers"),
        (2, 30, 1, 1000, "411", "Recent Customers"),
        (3, 31, 1, Decimal("1000.01"), "312", "Infrequent Shoppers"),
        (4, 361, 1, 5, "111", "Worst Customers"),
        (5, 361, 1, Decimal("100000.01"), "114", "Big Spenders"),
        (6, None, 0, 0, None, None),
    ]


def test_as_of_date_excludes_later_lines(spark):
    metrics_df = rfm.measure(
        table(spark, "invoice_lines", LEDGER), as_of=date(2011, 11, 30)
    )
    recency_by_customer = dict(
        metrics_df.select("customer_id", "days_since_last_purchase").collect()
    )
    assert recency_by_customer == {2: 21, 3: 22, 4: 352, 5: 352, 6: None}


def test_thresholds_are_inclusive_and_outliers_are_clamped(spark):
    expected_scores = {
        (30, 3, "1000"): "411",
        (31, 4, "1000.001"): "322",
        (90, 8, "10000"): "322",
        (91, 9, "10000.001"): "233",
        (360, 35, "100000"): "233",
        (361, 36, "100000.001"): "144",
        (801, 301, "1000000.001"): "144",
        (0, 0, "-1"): "411",
    }
    scored_df = rfm.score(measures(spark, expected_scores)).orderBy("customer_id")
    assert [row.rfm_score for row in scored_df.collect()] == list(
        expected_scores.values()
    )


def test_all_64_rfm_scores_map_to_ten_segments(spark):
    grid = product((400, 100, 50, 0), (1, 5, 10, 50), (1, 5_000, 50_000, 500_000))
    segment_by_score = dict(
        rfm.score(measures(spark, grid)).select("rfm_score", "segment").collect()
    )
    assert Counter(segment_by_score.values()) == {
        "Best Customers": 1,
        "Big Spenders": 15,
        "Frequent Shoppers": 12,
        "Recent Customers": 9,
        "Worst Customers": 1,
        "Small Spenders": 8,
        "Infrequent Shoppers": 6,
        "Lost Customers": 4,
        "Bad Customers": 1,
        "Average Customers": 7,
    }
    assert [segment_by_score[score] for score in ("444", "111", "222")] == [
        "Best Customers",
        "Worst Customers",
        "Bad Customers",
    ]


@pytest.mark.parametrize(
    "outlier",
    [(801, 1, "1"), (None, 0, "1"), (0, 301, "1"), (0, 1, "-1"), (0, 1, "1000000.001")],
)
def test_strict_scoring_raises_on_out_of_range_values(spark, outlier):
    with pytest.raises(rfm.OutOfRangeError):
        rfm.score(measures(spark, [(0, 1, "1"), outlier]), ScoreRules(strict=True))


def test_strict_scoring_accepts_boundary_values(spark):
    assert (
        rfm.score(
            measures(spark, [(800, 300, "1000000"), (0, 0, "-0.999")]),
            ScoreRules(strict=True),
        ).count()
        == 2
    )


def test_score_scale_requires_ascending_thresholds():
    with pytest.raises(ValueError, match="ascending"):
        ScoreScale((90, 30, 360), ceiling=800)


def test_segment_lookup_rejects_duplicate_join_keys(spark):
    customers_df = create_small_table(
        spark, [(1, "Bad Customers")] * 2, "customer_id bigint, segment string"
    )
    with pytest.raises(CardinalityError, match="customer_id=1 2 times"):
        rfm.build_segment_lookup(customers_df)
