"""Tests that co-occurrence counting shuffles far less data than the full set of pairs, using synthetic baskets."""

from tests.costs import measure_execution
from tillroll.operators.cooccurrence import top_partners


def test_basket_is_not_replicated_per_item(spark):
    num_baskets, basket_size = 300, 200
    df = spark.range(num_baskets * basket_size).selectExpr(
        f"id div {basket_size} AS basket", "pmod(hash(id), 2000) AS item"
    )
    metrics = measure_execution(spark, lambda: top_partners(df, pairs_per_shard=50_000))
    assert metrics.shuffled_bytes < num_baskets * basket_size**2 / 4
