"""Tests that recommendation scores are aggregated within each customer's partition, using synthetic purchases."""

from tests.costs import measure_execution
from tillroll.models.recommendations import recommend
from tillroll.workspace import stage


def test_scores_are_aggregated_without_shuffling_each_contribution(spark):
    synthetic_df = spark.range(60_000).selectExpr(
        "id div 60 AS customer_id", "string(pmod(hash(id), 1500)) AS stock_code"
    )
    purchases_df = stage(synthetic_df.distinct())
    assert (
        measure_execution(spark, lambda: recommend(purchases_df)).shuffled_rows
        < 7 * purchases_df.count()
    )
