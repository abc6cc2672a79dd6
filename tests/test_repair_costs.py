"""Tests that the repair pipeline avoids shuffling lines that have no duplicates."""

from tests.costs import measure_execution, generate_distinct_lines
from tillroll.plans.repair import repair
from tillroll.sources.tables import built_in_rules


def test_unique_lines_are_not_shuffled(spark):
    lines_df = generate_distinct_lines(spark, 50_000)
    full_shuffle_bytes = measure_execution(
        spark, lambda: lines_df.repartition(*lines_df.columns)
    ).shuffled_bytes
    assert (
        measure_execution(
            spark, lambda: repair(lines_df, built_in_rules(spark))
        ).shuffled_bytes
        < full_shuffle_bytes / 2
    )
