"""Tests for the sales, invoice and customer reports, using small ledgers with hand-computed results."""

from datetime import date, datetime

import pytest

from tests.comparison import assert_rows
from tests.tables import create_ledger_df, line
from tillroll.customers import alternatives, distribution, history, rfm, survival
from tillroll.reports import bridge, invoices, sales
from tillroll.workspace import create_small_table

JANUARY, FEBRUARY, MARCH = (date(2023, month, 1) for month in (1, 2, 3))
RECENT = "Recent Customers"
SMALL = "Small Spenders"


@pytest.fixture(scope="module")
def quarter(spark):
    """Customer 1 spends 30 in January and 10 in March. Customer 2 spends 60 in January and returns 20 of it."""
    return create_ledger_df(
        spark,
        line("1", "10", "MUG", 2, "2023-01-10", "10", 1),
        line("1", "20", "TIN", 1, "2023-01-10", "10", 1),
        line("2", "20", "TIN", 6, "2023-01-20", "10", 2),
        line("C3", "20", "TIN", -2, "2023-01-25", "10", 2),
        line("4", "10", "MUG", 1, "2023-03-11", "10", 1),
    )


def test_country_trends_include_months_without_sales(quarter):
    assert_rows(
        sales.country_trends(quarter).drop("country"),
        (JANUARY, 90, 2, 2, None, None, 90),
        (FEBRUARY, 0, 0, 0, 90, None, 90),
        (MARCH, 10, 1, 1, 0, None, 100),
    )


def test_category_sales_include_uncategorized_products(spark, quarter):
    categories = create_small_table(
        spark, [("10", "kitchen")], "stock_code string, category string"
    )
    assert_rows(
        sales.category_sales(quarter, categories),
        ("kitchen", JANUARY, 1, 2, 20),
        (None, JANUARY, 1, 7, 70),
        ("kitchen", MARCH, 1, 1, 10),
    )


def test_invoice_with_two_customers_is_inconsistent(spark):
    lines = create_ledger_df(
        spark,
        line("1"),
        line(" 1", customer=None),
        line("C2", quantity=-1),
        line("C2", "20", customer=2),
    )
    assert_rows(
        invoices.invoice_headers(lines).drop("opened_ts", "country"),
        ("1", False, 1, 2, 1, 2, True),
        ("C2", True, None, 2, 2, 0, False),
    )


def test_cancellation_matches_latest_prior_purchase(spark):
    purchases = [
        line(invoice, at=f"2023-01-0{day}")
        for invoice, day in zip("13224", (1, 2, 2, 2, 9))
    ]
    matches = invoices.match_cancellations(
        create_ledger_df(
            spark, *purchases, line("C5", at="2023-01-05"), line("C6", customer=2)
        )
    )
    assert_rows(
        matches.select("invoice", *matches.columns[5:]),
        ("C5", "2", datetime(2023, 1, 2), 2, 3),
        ("C6", None, None, None, None),
    )


def test_revenue_bridge_splits_change_into_volume_price_and_product_range(spark):
    prior_year_lines = [
        line(quantity=2, price="5"),
        line(code="old", price="7"),
        line(country=None),
    ]
    current_year_lines = [
        line(quantity=6, price="10", at="2024-01-02"),
        line(code="new", price="4", at="2024-01-03"),
    ]
    assert_rows(
        bridge.revenue_bridge(
            create_ledger_df(
                spark,
                *prior_year_lines,
                *current_year_lines,
                line("C1", at="2024-02-01"),
            )
        ),
        ("Aldermark", date(2024, 1, 1), 64, 17, 4, 7, 3.0, 2.0),
        (None, date(2024, 1, 1), 0, 1, 0, 1, None, None),
    )


def test_monthly_snapshots_update_recency_and_segment_of_inactive_customers(quarter):
    snapshots = history.build_monthly_snapshots(quarter)
    inactive_snapshots = snapshots.filter("customer_id = 2").select(
        "days_since_last_purchase", "segment"
    )
    assert_rows(inactive_snapshots, (11, RECENT), (39, SMALL), (70, SMALL))
    assert_rows(
        history.segment_transitions(snapshots),
        (date(2023, 1, 31), "New", RECENT, 2, 1.0),
        (date(2023, 2, 28), RECENT, SMALL, 2, 1.0),
        (date(2023, 3, 31), SMALL, RECENT, 1, 0.5),
        (date(2023, 3, 31), SMALL, SMALL, 1, 0.5),
    )


def test_cohort_retention_rolling_active_customers_and_repurchase_curves(quarter):
    cohorts = history.cohort_retention(quarter)
    assert_rows(
        cohorts,
        (JANUARY, 0, 2, 2, 1.0, 90),
        (JANUARY, 1, 2, 0, 0.0, 0),
        (JANUARY, 2, 2, 1, 0.5, 10),
    )
    active_counts = (
        history.count_rolling_active_customers(quarter, [30])
        .orderBy("as_of_date")
        .collect()
    )
    assert [row.customers_30d for row in active_counts] == [1] * 10 + [2] * 21 + [
        1
    ] * 10 + [0] * 19 + [1]
    assert_rows(
        survival.estimate_repurchase_curves(quarter),
        (1, 0, 3, 0, 1, 1.0),
        (1, 50, 2, 0, 1, 1.0),
        (1, 60, 1, 1, 0, 0.0),
    )


def test_customers_are_summarized_ranked_and_binned(quarter):
    customers = rfm.segment_customers(quarter)
    summary = distribution.summarize_segments(customers)
    assert_rows(
        summary,
        (RECENT, 1, 0.5, 40, 0.4, 40, 0, 2),
        (SMALL, 1, 0.5, 60, 0.6, 60, 50, 1),
    )
    assert_rows(
        distribution.spend_concentration(customers),
        (2, SMALL, 60, 1, 60, 0.6),
        (1, RECENT, 40, 2, 100, 1.0),
    )
    score_counts = distribution.count_customers_by_score(customers).filter(
        "customers > 0"
    )
    assert_rows(
        score_counts,
        ("recency", 3, 1),
        ("recency", 4, 1),
        ("frequency", 1, 2),
        ("monetary", 1, 2),
    )
    spend_histogram = distribution.build_measure_histograms(customers).filter(
        "measure = 'total_spent' AND customers > 0"
    )
    assert_rows(spend_histogram.drop("measure"), (1, 40, 42, 1), (10, 58, 60, 1))
    trimmed_histogram = distribution.build_trimmed_histograms(
        customers, {"total_spent": 40}
    ).filter("customers > 0")
    assert_rows(trimmed_histogram.drop("measure"), (6, 40, 40.1, 1))


def test_quartile_scoring_spreads_four_customers_over_all_scores(spark):
    lines = create_ledger_df(
        spark,
        *(line(customer=n, price=str(n), at=f"2023-01-0{n}") for n in (1, 2, 3, 4)),
    )
    assert_rows(
        alternatives.score_by_quartiles(rfm.measure(lines)).select(
            "customer_id", "rfm_score", "segment", "fixed_segment"
        ),
        (1, "111", "Worst Customers", RECENT),
        (2, "212", "Infrequent Shoppers", RECENT),
        (3, "313", "Infrequent Shoppers", RECENT),
        (4, "414", "Big Spenders", RECENT),
    )


def test_refund_can_change_customer_segment(spark):
    lines = create_ledger_df(
        spark,
        line(quantity=200_000),
        line("C2", quantity=-199_000),
        line("C3", quantity=-1, customer=2),
    )
    assert_rows(
        alternatives.compare_gross_and_net_spend(lines),
        (1, 200_000, -199_000, 1_000, "Big Spenders", RECENT),
    )
