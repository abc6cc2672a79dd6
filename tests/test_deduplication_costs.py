"""Test that deduplication uses bounded memory per task, regardless of input partition size."""

from collections import Counter

from tests.comparison import to_row_counter
from tests.costs import measure_execution, generate_distinct_lines
from tests.tables import create_ledger_df, line
from tillroll.cleaning.lines import deduplicate


def test_task_memory_is_bounded_for_large_input_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.tillroll.taskRows", "50000")
    small_metrics, large_metrics = (
        measure_execution(
            session, lambda: deduplicate(generate_distinct_lines(session, num_rows))
        )
        for num_rows in (10**5, 10**6)
    )
    assert large_metrics.task_memory < small_metrics.task_memory + 10 * 2**20


def test_heavily_duplicated_line_is_aggregated_before_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.tillroll.taskRows", "2000")
    row_counts = {
        line(invoice=None): 10_000,
        line(text=None): 2,
        line(code=None): 1,
        (None,) * 8: 3,
    }
    lines_df = create_ledger_df(session, *Counter(row_counts).elements())
    assert to_row_counter(deduplicate(lines_df)) == {
        (*row, count): 1 for row, count in row_counts.items()
    }
    assert measure_execution(session, lambda: deduplicate(lines_df)).shuffled_rows < 100
