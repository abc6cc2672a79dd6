"""Tests for the reporting pipeline and its physical query plans."""

import re
from dataclasses import replace

import pytest
from tillroll.customers import rfm
from tillroll.sources.tables import read_ledger


def test_customer_totals_use_filter_pushdown_column_pruning_and_partial_aggregation(
    spark, small_data, capsys
):
    rfm.aggregate_purchases(
        rfm.filter_purchases(read_ledger(spark, small_data))
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    assert not re.search("description|stock_code|country", plan)
    assert "partial_sum" in plan
