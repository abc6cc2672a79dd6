"""Tests for sampling and approximate profiling against exact statistics for the full ledger."""

from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.comparison import to_row_counter
from tillroll.profiling import approximate, exact, queries
from tillroll.sources.tables import table_path
from tillroll.workspace import create_small_table


@pytest.fixture(scope="module")
def ledger(sample_data):
    return pq.read_table(table_path(sample_data, "invoice_lines"))


def test_statistics_skip_nulls_and_interpolate_quartiles(spark):
    rows = [
        (1, 7, None, ""),
        (2, None, None, " "),
        (3, None, None, "x"),
        (4, None, None, None),
        (None,) * 4,
    ]
    profile = exact.describe(
        create_small_table(spark, rows, "four int, one int, none int, text string")
    )
    assert {row.column_name: row[2:] for row in profile.collect()} == {
        "four": (5, 4, 2.5, pytest.approx(1.290994), 1, 1.75, 2.5, 3.25, 4),
        "one": (5, 1, 7, None, 7, 7, 7, 7, 7),
        "none": (5, 0, *[None] * 7),
        "text": (5, 3, *[None] * 7),
    }


def test_sample_is_deterministic_and_representative(
    spark, shuffling_spark, sample_data, ledger
):
    sample = to_row_counter(queries.profile_sample(spark, sample_data))
    assert sample.total() == 200
    assert sample <= Counter(zip(*ledger.to_pydict().values()))
    assert sample == to_row_counter(
        queries.profile_sample(shuffling_spark, sample_data)
    )

    ledger_pdf = ledger.to_pandas()
    sample_pdf = pd.DataFrame(sample.elements(), columns=ledger.column_names)
    top_customer = ledger_pdf.customer_id.mode()[0]
    median_ts = ledger_pdf.invoice_ts.median()

    def compute_proportions(pdf):
        masks = (
            pdf.customer_id.isna(),
            pdf.customer_id == top_customer,
            pdf.invoice_ts < median_ts,
        )
        return [mask.mean() for mask in masks]

    assert compute_proportions(sample_pdf) == pytest.approx(
        compute_proportions(ledger_pdf), abs=0.1
    )


def test_samples_duplicates_independently_and_small_tables_in_full(spark):
    duplicates_df = spark.range(2_000).selectExpr("id % 2 AS side")
    assert (
        min(to_row_counter(exact.sample(duplicates_df))[side,] for side in (0, 1)) > 70
    )
    assert exact.sample(spark.range(5)).count() == 5
    assert to_row_counter(exact.sample(spark.range(2_000), seed=1)) != to_row_counter(
        exact.sample(spark.range(2_000), seed=2)
    )


def test_approximate_profile_is_close_to_exact(spark, sample_data, ledger):
    profile = queries.profile_approx(spark, sample_data).collect()
    assert [row.column_name for row in profile] == ledger.column_names
    for row in profile:
        values = ledger[row.column_name].drop_null().to_pandas()
        assert row.non_null == len(values)
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.03)
        for name, level in exact.QUARTILES.items():
            if row.column_name in ("quantity", "price", "customer_id"):
                numeric_values = values.astype(float)
                assert (numeric_values == row[name]).any()
                assert (
                    (numeric_values < row[name]).mean() - 0.001
                    <= level
                    <= (numeric_values <= row[name]).mean() + 0.001
                )
            else:
                assert row[name] is None


def test_approximate_profile_counts_empty_strings_and_handles_all_null_column(spark):
    profile = approximate.describe_approx(
        create_small_table(spark, [("", None), (None, None)], "text string, none int")
    )
    assert profile.collect() == [
        ("text", 1, 1, None, None, None),
        ("none", 0, 0, None, None, None),
    ]


def test_finds_all_frequent_values_and_excludes_rare_ones(spark, sample_data, ledger):
    estimates = {
        row[:2]: row.estimated_lines
        for row in queries.frequent_values_approx(spark, sample_data).collect()
    }
    columns = ("stock_code", "description", "customer_id", "country")
    counts = Counter(
        (name, str(value))
        for name in columns
        for value in ledger[name].drop_null().to_pylist()
    )
    assert {
        value for value, count in counts.items() if count >= 0.01 * len(ledger)
    } <= set(estimates)
    for value, estimate in estimates.items():
        assert abs(estimate - counts[value]) <= 0.005 * len(ledger) <= counts[value]
