"""Tests for the repair pipeline, outlier detection and drift detection against hand-computed results."""

from tests.comparison import assert_rows
from tests.tables import create_ledger_df, line, make_feed_message, table
from tillroll.cleaning.outliers import find_outlier_sales
from tillroll.plans.repair import repair, write_repaired
from tillroll.profiling.drift import feed_drift
from tillroll.sources.tables import built_in_rules


def test_imputes_missing_values_and_counts_duplicates_once(spark, tmp_path):
    lines = [
        line("1", quantity=4, price="2"),
        *[line("2", text="CUP", quantity=3, price="3")] * 4,
    ]
    lines += [
        line("3", text=None, price=None),
        line("C4", price="-1"),
        line("5", text="wet", price="-1"),
    ]
    lines += [
        line("6", price="-1", quantity=0),
        line("7", quantity=0, price="5"),
        line("8", "20", price=None),
    ]
    repaired = repair(create_ledger_df(spark, *lines), built_in_rules(spark))
    write_repaired(repaired, str(tmp_path))
    written_df = write_repaired(repaired, str(tmp_path))
    assert_rows(
        written_df.select(
            "invoice",
            "description",
            "price",
            "copies",
            "description_filled",
            "price_filled",
            "outcome",
        ),
        ("1", "MUG", 2, 1, False, False, "ready"),
        ("2", "MUG", 3, 4, False, False, "ready"),
        ("3", "MUG", 2, 1, True, True, "ready"),
        ("C4", "MUG", -1, 1, False, False, "cancelled"),
        ("5", "MUG", -1, 1, False, False, "issue"),
        ("6", "MUG", -1, 1, False, False, "credit"),
        ("7", "MUG", 5, 1, False, False, "no_units"),
        ("8", "MUG", None, 1, False, False, "incomplete"),
    )
    assert spark.read.parquet(str(tmp_path / "Repaired" / "Ready")).count() == 3


def test_exactly_ten_times_the_quartile_is_not_an_outlier(spark):
    typical_lines = [line(quantity=2, price="10")] * 12
    boundary_lines = [
        line("A", quantity=20, price="100"),
        line("B", quantity=21, price="0.999"),
        line("D", price="100.001"),
    ]
    outliers_df = find_outlier_sales(
        create_ledger_df(
            spark,
            *typical_lines,
            *boundary_lines,
            line("E", price="1"),
            line("C", quantity=99)
        )
    )
    assert_rows(
        outliers_df.select("invoice", "problem", "quartile"),
        ("B", "quantity_high", 2),
        ("B", "price_low", 10),
        ("D", "price_high", 10),
    )


def test_drift_is_measured_on_non_null_values(spark):
    baseline_df = create_ledger_df(
        spark,
        *(line(code=code, quantity=units) for code, units in zip("AAAB", (1, 2, 3, 4)))
    )
    messages = [
        make_feed_message(1, code="a", quantity=4, price=None),
        make_feed_message(2, code="N", quantity=9, price=None, customer=None),
    ]
    assert_rows(
        feed_drift(table(spark, "invoice_feed", messages * 2), baseline_df).drop(
            "month_start"
        ),
        ("stock_code", 2, 1, 0, 0, 0.5),
        ("description", 2, 0, 0, 0, 0),
        ("customer_id", 2, 0, 0.5, 0, 0),
        ("country", 2, 0, 0, 0, 0),
        ("quantity", 2, 1, 0, 0, 0.75),
        ("price", 2, 0, 1, 0, None),
    )
