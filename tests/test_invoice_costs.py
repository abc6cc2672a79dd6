"""Tests that counting products per invoice uses bounded task memory, regardless of input partition size."""

from pyspark.sql import functions as F

from tests.comparison import to_row_counter
from tests.costs import measure_execution, generate_distinct_lines
from tillroll.reports.invoices import invoice_headers


def test_repartitions_by_invoice_before_distinct_aggregation(spark):
    session = spark.newSession()
    session.conf.set("spark.tillroll.taskRows", "5000")
    headers_df = invoice_headers(generate_distinct_lines(session, 50_000))
    plan = headers_df._jdf.queryExecution().executedPlan().toString().splitlines()
    distinct_index = max(
        i
        for i, node in enumerate(plan)
        if "Aggregate" in node and "functions=[]" in node
    )
    assert (
        "Exchange hashpartitioning(invoice" in plan[distinct_index + 1]
        and ", 10)" in plan[distinct_index + 1]
    )


def test_skewed_invoice_is_counted_without_shuffling_all_lines(spark):
    session = spark.newSession()
    session.conf.set("spark.tillroll.taskRows", "5000")
    lines_df = generate_distinct_lines(session, 20_000).withColumn(
        "invoice", F.expr("if(int(invoice) < 2, invoice, ' all ')")
    )
    counts_df = invoice_headers(lines_df).select(
        "invoice", "line_count", "product_count"
    )
    assert to_row_counter(counts_df) == {
        ("0", 20, 20): 1,
        ("1", 20, 20): 1,
        ("all", 19_960, 499): 1,
    }
    assert (
        measure_execution(session, lambda: invoice_headers(lines_df)).shuffled_rows
        < 5_000
    )
