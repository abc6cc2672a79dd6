"""Test that the cleaned table stores complete rows but shuffles only non-derived columns."""

from tests.comparison import assert_tables_equal
from tests.costs import measure_execution, generate_distinct_lines
from tillroll.cleaning.lines import clean
from tillroll.cleaning.reconciliation import Reconciliation
from tillroll.plans.cleaned_table import CleanedTable
from tillroll.sources.clustered import cluster_by_key
from tillroll.sources.tables import built_in_rules


def test_derived_columns_are_stored_but_not_shuffled(spark, tmp_path):
    lines_df = generate_distinct_lines(spark, 100_000)
    rules_df = built_in_rules(spark)
    table = CleanedTable(spark, str(tmp_path), rules_df)
    create_metrics = measure_execution(spark, lambda: table.create(lines_df))

    stored_df = table.log.read("lines").drop("batch")
    expected_df = clean(lines_df, Reconciliation.of(lines_df, rules_df))
    assert_tables_equal(stored_df.select(expected_df.columns), expected_df.toArrow())
    assert (
        create_metrics.shuffled_bytes
        < measure_execution(
            spark, lambda: cluster_by_key(expected_df, "stock_code")
        ).shuffled_bytes
    )
