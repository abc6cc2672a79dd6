"""Tests that every registered query runs on typical and edge-case data and matches its reference SQL, if any."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_tables_equal, get_expected_result
from tillroll.registry import get_all_queries
from tillroll.sql_checks import has_check_sql

QUERIES = get_all_queries()

# Queries that compute statistics or collect intermediate results, and so could fail on empty input.
MEASURING_QUERIES = (
    "profile_report",
    "profile_approx",
    "note_clusters",
    "apply_description_merges",
    "impute_prices",
    "rfm_histogram",
    "rfm_quartile_scores",
    "spend_concentration",
    "segment_transitions",
    "cohort_retention",
    "customer_reach",
    "product_pair_affinity",
    "country_monthly_trends",
    "customer_kmeans",
    "customer_cluster_selection",
    "customer_factor_analysis",
    "customer_product_factors",
    "customer_lapse_model",
    "product_recommendations",
    "product_demand_forecast",
    "feed_drift_check",
    "repurchase_survival",
    "revenue_bridge",
    "customers_upsert",
    "stream_rfm_segments",
)


def check(name, spark, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    if has_check_sql(name):
        assert_tables_equal(result_df, get_expected_result(name, data_dir))
    else:
        result_df.toArrow()


@pytest.fixture(scope="module")
def checks(request, spark, shuffling_spark, awkward_data, empty_data):
    """Yield a future for each selected test case. Cases run concurrently because each leaves most cores idle."""
    inputs = {
        "awkward": (shuffling_spark, awkward_data),
        "awkward, known to be small": (spark, awkward_data),
        "empty": (spark, empty_data),
    }
    if "TEST_DATA_DIR" in os.environ:
        inputs["small"] = (spark, request.getfixturevalue("small_data"))
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [case for case in selected_params if case["tables"] in inputs]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                check, case["name"], *inputs[case["tables"]]
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name, tables",
    [(name, tables) for tables in ("small", "awkward") for name in QUERIES]
    + [(name, "awkward, known to be small") for name in ("repair_placeholders",)]
    + [(name, "empty") for name in MEASURING_QUERIES],
)
def test_query(request, checks, name, tables):
    if tables == "small":
        request.getfixturevalue("small_data")
    checks[name, tables].result()
