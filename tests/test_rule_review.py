"""Tests for description voting, conflicts, rule audits, issue reports and merges, with hand-computed results."""

from datetime import date

import pytest

from tests.comparison import assert_rows
from tests.tables import create_ledger_df, line, table
from tillroll.cleaning import issues, rule_review, variants
from tillroll.cleaning.lines import clean
from tillroll.cleaning.reconciliation import Reconciliation
from tillroll.matching.merges import apply_merges


@pytest.fixture(scope="module")
def pairs(spark):
    entries_by_code = {
        "clear": [("CUP", 5), ("CUP ", -1), ("MUG", 3)],
        "tied": [("MUG", 2), ("CUP", 2), ("JUG", 1)],
        "tie broken": [("CUP", 2), ("MUG", 2)],
        "barred": [("found", 9), ("MUG", 1)],
        "alone": [("MUG", 1), (None, 7)],
        None: [("CUP", 1), ("found", 1)],
    }
    lines = [
        line(code=code, text=text, quantity=quantity)
        for code, entries in entries_by_code.items()
        for text, quantity in entries
    ]
    return variants.aggregate_pair_totals(create_ledger_df(spark, *lines))


@pytest.fixture(scope="module")
def rules(spark):
    rule_rows = [
        ("exclude", None, "found"),
        ("exclude", "TIE BROKEN", "CUP"),
        ("exclude", "CLEAR", "JUG"),
    ]
    rule_rows += [("override", "ALONE", "OLD NAME"), ("override", "ALONE", "NEW NAME")]
    return table(
        spark,
        "description_rules",
        [(rule_id, *rule) for rule_id, rule in enumerate(rule_rows)],
    )


def test_winners_break_ties_alphabetically_and_never_fall_back_to_runner_up(
    pairs, rules
):
    assert_rows(
        variants.winners(pairs, rules),
        ("CLEAR", "CUP", 4, 1),
        ("TIED", "CUP", 2, 2),
        ("TIE BROKEN", "MUG", 2, 2),
        ("BARRED", None, 9, 1),
    )


def test_conflicts_ignore_null_codes_and_descriptions(pairs):
    counts = (
        variants.find_conflicting_variants(pairs)
        .groupBy("stock_code", "variant_count")
        .count()
    )
    assert_rows(
        counts, ("CLEAR", 2, 2), ("TIED", 3, 3), ("TIE BROKEN", 2, 2), ("BARRED", 2, 2)
    )


def test_ties_are_listed_with_their_winner(pairs, rules):
    assert_rows(
        rule_review.find_tied_variants(pairs, rules).select(
            "stock_code", "description", "wins"
        ),
        ("TIED", "CUP", True),
        ("TIED", "MUG", False),
        ("TIE BROKEN", "CUP", False),
        ("TIE BROKEN", "MUG", True),
    )


def test_audit_finds_unused_and_superseded_rules(pairs, rules):
    audit = rule_review.audit_rules(pairs, rules).select(
        "rule_id", "matching_lines", "status"
    )
    assert_rows(
        audit,
        (0, 2, "active"),
        (1, 1, "active"),
        (2, 0, "unused"),
        (3, 2, "superseded"),
        (4, 2, "active"),
    )


def test_issues_are_counted_by_category_word_and_month(spark, rules):
    lines = create_ledger_df(
        spark,
        line(quantity=50),
        line(text="wet", quantity=-2, customer=None),
        line(text="cracked", quantity=-1),
        line(code="20", text="wet", quantity=-4),
        line(text="odd odd box", at="2023-02-01"),
        line("C1", text="odd", at=None),
    )
    reconciliation = Reconciliation.of(lines, rules)
    assert_rows(
        issues.count_by_issue_category(reconciliation),
        ("Damaged", 2, 3, 2, -7),
        ("Unclassified", 2, 2, 1, 2),
    )
    assert_rows(
        issues.find_keyword_candidates(reconciliation),
        ("odd", 2, 2, "odd"),
        ("box", 1, 1, "odd odd box"),
    )
    assert_rows(
        issues.count_flags_by_month(clean(lines, reconciliation)),
        (date(2023, 1, 1), 4, 0, 3, 3, 0, 0, 1, 1, 2),
        (date(2023, 2, 1), 1, 0, 1, 0, 0, 0, 0, 0, 1),
        (None, 1, 1, 1, 0, 0, 0, 0, 0, 1),
    )


def test_apply_merges_resolves_chains_and_detects_cycles(spark):
    decisions = [
        ("a", "x"),
        ("a", "b"),
        ("b", "c"),
        ("c", "c"),
        ("c", None),
        ("d", "f"),
        ("f", "e"),
        ("e", "f"),
    ]
    merges = table(
        spark,
        "description_merges",
        [(merge_id, *decision) for merge_id, decision in enumerate(decisions)],
    )
    lines = create_ledger_df(
        spark, *(line(text=text) for text in ("a", " a", "d", "A", None))
    )
    assert_rows(
        apply_merges(lines, merges),
        ("a", "c", False, 2),
        ("d", "e", True, 1),
        ("A", "A", False, 1),
    )
