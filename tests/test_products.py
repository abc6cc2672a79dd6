"""Tests for the product tables against hand-computed results."""

from datetime import date

from tests.comparison import assert_rows
from tests.tables import create_ledger_df, line
from tillroll.products import history, relations


def test_reverting_to_previous_name_starts_new_period(spark):
    descriptions_by_day = {
        1: ["CUP", "MUG"],
        5: ["CUP"],
        6: ["wet"],
        7: ["MUG", "MUG", "CUP"],
        9: ["CUP"],
    }
    lines_df = create_ledger_df(
        spark,
        *(
            line(text=text, at=f"2023-01-0{day}")
            for day, texts in descriptions_by_day.items()
            for text in texts
        ),
    )
    assert_rows(
        history.build_name_history(lines_df),
        ("10", date(2023, 1, 1), date(2023, 1, 7), "CUP", 2),
        ("10", date(2023, 1, 7), date(2023, 1, 9), "MUG", 1),
        ("10", date(2023, 1, 9), None, "CUP", 1),
    )


def test_colour_variants_roll_up_into_code_family(spark):
    sales = [
        line(code="10b", quantity=2, price="3"),
        line(code="10"),
        line(code="SHIP"),
    ]
    lines_df = create_ledger_df(spark, *sales, line("C1", "10C"))
    assert_rows(relations.code_families(lines_df), ("10", 2, "10, 10B", 3, 7))


def test_codes_are_linked_transitively_by_shared_names_but_not_notes(spark):
    code_descriptions = [
        ("1", "CUP"),
        ("2", "CUP"),
        ("2", "MUG"),
        ("3", "MUG"),
        ("3", "wet"),
        ("4", "wet"),
        ("4", "JUG"),
    ]
    lines_df = create_ledger_df(
        spark,
        *(line(code=code, text=text) for code, text in code_descriptions),
        line(code="4", price="0"),
    )
    assert_rows(
        relations.identity_groups(lines_df),
        *((code, "1", 3, 2) for code in "123"),
        ("4", "4", 1, 1),
    )


def test_confidence_and_lift_count_baskets_not_lines(spark):
    baskets = {"1": "AAB", "2": "AB", "3": "A", "4": "AD", "C5": "BD"}
    lines_df = create_ledger_df(
        spark,
        *(line(invoice, code) for invoice, codes in baskets.items() for code in codes),
    )
    assert_rows(
        relations.pair_affinity(lines_df),
        ("A", 1, "B", 2, 0.5, 1.0),
        ("A", 2, "D", 1, 0.25, 1.0),
        ("B", 1, "A", 2, 1.0, 1.0),
        ("D", 1, "A", 1, 1.0, 1.0),
    )
