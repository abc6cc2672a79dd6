"""Test cleaning on small ledgers with hand-computed expected results."""

from collections import Counter
from datetime import date

import pytest

from tests.comparison import to_row_counter
from tests.tables import line, table
from tillroll.cleaning.lines import clean, impute_prices
from tillroll.cleaning.normalize import split_timestamp
from tillroll.cleaning.reconciliation import Reconciliation
from tillroll.settings import TextRules
from tillroll.sources.tables import built_in_rules

FLAGS = (
    "cancelled_order",
    "quantity_leq_zero",
    "no_description_or_price",
    "price_is_credit",
)

# Stock code -> (net quantity per description, expected final descriptions in the same order).
VOTE_CASES = {
    "ABSORBED PLACEHOLDER UNSEATS": (
        {"CUP": 10, "MUG": 8, "check": -5},
        ["MUG", "MUG", "MUG"],
    ),
    "PLACEHOLDER WINS": ({"check": 9, "CUP": 2}, ["check", "check"]),
    "ONLY PLACEHOLDERS": ({"check": 1, "recheck": 2}, ["recheck", "recheck"]),
    "TIE GOES TO SMALLEST": ({"MUG": 5, "CUP": 5}, ["CUP", "CUP"]),
    "TWO PLACEHOLDERS": ({"CUP": 5, "check": 1, "check?": 1}, ["CUP", "CUP", "CUP"]),
    "BARRED TEXT LOSES TIE": ({"BARRED": 5, "TREE": 5}, ["TREE", "TREE"]),
    "RUNNER-UP STAYS DOWN": (
        {"BARRED": 9, "TREE": 5, "check": 1},
        ["BARRED", "TREE", "check"],
    ),
    "BARRED IN SECOND VOTE": (
        {"CUP": 10, "BARRED": 8, "check": -5},
        ["CUP", "BARRED", "CUP"],
    ),
    "ALL NEGATIVE": ({"CUP": -3, "MUG": -1}, ["MUG", "MUG"]),
    "NULL TEXT HAS NO VOTE": ({None: 9, "CUP": 1, "MUG": 2}, [None, "MUG", "MUG"]),
}


def test_clean_sets_description_category_and_flags_per_line(spark):
    cases = [
        (line("1001", "10a", "  RED MUG ", 10), ("RED MUG", None)),
        (line("1002", "10A", "check", 1), ("RED MUG", None)),
        (
            line("1003", "10A", "wet damaged", -3),
            ("RED MUG", "Damaged", "quantity_leq_zero"),
        ),
        (
            line("C1004", "10A", "RED MUG", -2),
            ("RED MUG", None, "cancelled_order", "quantity_leq_zero"),
        ),
        (line("1005", "10A", None, 5), (None, None, "no_description_or_price")),
        (line("1006", "20", "MAT 40x40cm", 4), ("MAT 40X40CM", None)),
        (line("1007", "20", "wrongly coded", 1), ("MAT 40X40CM", "Mix up")),
        (line("1008", "30", "wet damaged", 2), ("wet damaged", "Damaged")),
        (line("1009", "40", "Notebook", 1, price=None), ("NOtebook", None)),
        (line("1010", "50", "?", 9), ("?", "Unclassified")),
        (line("1011", "50", "BLUE PEN", 2), ("?", None)),
        (line("1012", "84968b", None, 1), ("SET OF 16 VINTAGE IVORY CUTLERY", None)),
        (
            line("A1013", "B", "Adjustment", 1, price="-100"),
            ("Adjustment", None, "price_is_credit"),
        ),
        (line("1014", "60", "TIN", 5), ("TIN", None)),
        (line("1014", "60", "TIN", 5), ("TIN", None)),
        (line("c1015", "60", "TIN V2", 0), ("TIN", None, "quantity_leq_zero")),
        (line(None, None, "wet damaged", None), ("wet damaged", "Damaged")),
    ]
    lines_df = table(spark, "invoice_lines", [raw_line for raw_line, _ in cases])
    cleaned_rows = clean(
        lines_df, Reconciliation.of(lines_df, built_in_rules(spark))
    ).collect()

    actual = [
        (
            row.invoice,
            row.description,
            row.issue_category,
            *filter(row.__getitem__, FLAGS),
        )
        for row in cleaned_rows
    ]
    assert Counter(actual) == Counter(
        (raw_line[0], *expected) for raw_line, expected in cases
    )
    assert all(
        row.issue_with_item == (row.issue_category is not None) for row in cleaned_rows
    )


@pytest.fixture(scope="module")
def final_texts(spark):
    lines = [
        line(code=code, text=description, quantity=quantity)
        for code in VOTE_CASES
        for description, quantity in VOTE_CASES[code][0].items()
    ]
    rules_df = table(
        spark,
        "description_rules",
        [(1, "exclude", None, "BARRED"), (2, "exclude", "ELSEWHERE", "CUP")],
    )
    mapping_df = Reconciliation.of(
        table(spark, "invoice_lines", lines), rules_df
    ).mapping
    return {
        (row.stock_code, row.description): row.final_description
        for row in mapping_df.collect()
    }


@pytest.mark.parametrize("code", VOTE_CASES)
def test_descriptions_are_reconciled_by_two_round_vote(final_texts, code):
    descriptions, expected = VOTE_CASES[code]
    assert [final_texts[code, description] for description in descriptions] == expected


def test_supports_custom_placeholder_and_keywords(spark):
    text_rules = TextRules(
        placeholder="tbc",
        issue_keywords=(("Stolen", ("theft",)),),
        fallback_category="Other",
    )
    lines_df = table(
        spark,
        "invoice_lines",
        [
            line(quantity=5),
            *(line(text=description) for description in ("tbc", "theft?", "check")),
        ],
    )
    notes_df = Reconciliation.of(lines_df, built_in_rules(spark), text_rules).notes
    assert dict(notes_df.collect()) == {"theft?": "Stolen", "check": "Other"}


def test_timestamps_are_split_without_timezone_conversion(shuffling_spark):
    timestamps = [
        "2023-03-26 02:30:00",
        "1969-12-31 23:59:59.999999",
        "0001-01-01 00:00:00",
        None,
    ]
    lines_df = split_timestamp(
        table(
            shuffling_spark,
            "invoice_lines",
            [line(at=timestamp) for timestamp in timestamps],
        )
    )
    assert set(to_row_counter(lines_df.select("invoice_date", "invoice_time"))) == {
        (date(2023, 3, 26), "02:30:00"),
        (date(1969, 12, 31), "23:59:59"),
        (date(1, 1, 1), "00:00:00"),
        (None, None),
    }


def test_imputes_missing_price_with_lowest_price_at_latest_sale(spark):
    lines = [
        line("sale", at="2020-01-01", price="9"),
        line("sale", at="2021-06-01 10:00", price="3"),
        line("sale", at="2021-06-01 10:00", price="2"),
        line("C1", at="2021-07-01", price="7"),
        line("gift", at="2021-08-01", price="0"),
        line("too early", at="2019-12-31", price=None),
        line("just before", at="2021-06-01 09:59", price=None),
        line("same moment", at="2021-06-01 10:00", price=None),
        line("years later", at="2024-01-01", price=None),
        line("undated", at=None, price=None),
    ]
    imputed_df = impute_prices(table(spark, "invoice_lines", lines)).select(
        "invoice", "imputed_price"
    )
    expected_prices = {
        "too early": None,
        "just before": 9,
        "same moment": 2,
        "years later": 2,
        "undated": None,
    }
    assert dict(imputed_df.collect()) == expected_prices
