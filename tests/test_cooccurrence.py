"""Test top co-occurring items against a brute-force count of all item pairs."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparison import to_row_counter
from tillroll.operators import cooccurrence
from tillroll.operators.cooccurrence import top_partners
from tillroll.workspace import create_small_table


def brute_force_cooccurrences(basket_items, top_k):
    baskets_by_item = defaultdict(set)
    for basket, item in basket_items:
        baskets_by_item[item].add(basket)
    num_baskets = len({basket for basket, _ in basket_items})
    for item, item_baskets in baskets_by_item.items():
        pair_counts = {
            partner: len(item_baskets & partner_baskets)
            for partner, partner_baskets in baskets_by_item.items()
            if partner != item
        }
        ranked_partners = sorted(
            (-count, partner) for partner, count in pair_counts.items() if count
        )
        for rank, (negated_count, partner) in enumerate(
            ranked_partners[:top_k], start=1
        ):
            yield item, rank, partner, -negated_count, len(item_baskets), len(
                baskets_by_item[partner]
            ), num_baskets


@pytest.mark.parametrize(
    "long_basket, pairs_per_shard",
    [
        pytest.param(1_000, 25_000_000, id="plain"),
        pytest.param(100, 25_000_000, id="masked"),
        pytest.param(12, 1_500, id="masked and sliced"),
        pytest.param(4, 1_500, id="masked, cut and sliced"),
    ],
)
def test_top_partners_match_brute_force(spark, long_basket, pairs_per_shard):
    rng = random.Random(5)
    items = [f"{item_id}é" for item_id in range(150)]
    basket_sizes = [rng.randrange(1, 7) for _ in range(300)] + [
        rng.randrange(15, 40) for _ in range(16)
    ]
    basket_items = [
        (f"basket {basket_id}", item)
        for basket_id, size in enumerate(basket_sizes)
        for item in rng.choices(
            items, [1 / (rank + 1) for rank in range(len(items))], k=size
        )
    ]
    basket_items += [
        ("stocktake", item) for item in [*items, "", "only here", "only there"]
    ] + [("alone", "single")]

    baskets_df = create_small_table(spark, basket_items, "basket string, item string")
    assert to_row_counter(
        top_partners(baskets_df, 3, long_basket, pairs_per_shard)
    ) == Counter(brute_force_cooccurrences(basket_items, 3))


@pytest.mark.parametrize("pairs_per_shard", [25_000_000, 300])
def test_skewed_item_is_counted_exactly(spark, pairs_per_shard):
    basket_items = [
        (str(basket), item)
        for basket in range(80)
        for item in [*["postage"] * 4, str(basket % 9)]
    ]
    baskets_df = create_small_table(spark, basket_items, "basket string, item string")
    actual_df = top_partners(baskets_df, 3, pairs_per_shard=pairs_per_shard)
    assert to_row_counter(actual_df) == Counter(
        brute_force_cooccurrences(basket_items, 3)
    )


def test_single_full_catalogue_basket_avoids_pair_explosion(spark):
    catalogue_df = spark.range(50_000).selectExpr(
        "'all' AS basket", "lpad(id, 5, '0') AS item"
    )
    partner_counts = Counter(
        top_partners(catalogue_df, 2).toArrow()["partner"].to_pylist()
    )
    assert partner_counts == {"00000": 49_999, "00001": 49_999, "00002": 2}


@pytest.mark.parametrize("baskets, codes", [(50, 20_000), (150, 2_000)])
def test_many_catalogue_wide_baskets_avoid_pair_explosion(
    spark, monkeypatch, baskets, codes
):
    planned_pair_counts = []
    original_task_count = cooccurrence.task_count
    monkeypatch.setattr(
        cooccurrence,
        "task_count",
        lambda *args: planned_pair_counts.append(args[1]) or original_task_count(*args),
    )
    # Each large basket omits the item matching its own ID; one small basket contains the last two items.
    large_baskets_df = spark.range(baskets * codes).selectExpr(
        f"id div {codes} AS basket", f"id % {codes} AS item"
    )
    baskets_df = large_baskets_df.filter("basket <> item").union(
        spark.range(codes - 2, codes).selectExpr("-1", "id")
    )
    actual = (
        top_partners(baskets_df, 2)
        .toArrow()
        .sort_by([("item", "ascending"), ("rank", "ascending")])
    )

    expected_partners = np.tile([baskets, baskets + 1], (codes, 1))
    expected_counts = np.full((codes, 2), baskets)
    expected_partners[baskets : baskets + 2] = [
        [baskets + 1, baskets + 2],
        [baskets, baskets + 2],
    ]
    expected_partners[-2:] = [[codes - 1, baskets], [codes - 2, baskets]]
    expected_counts[:baskets] -= 1
    expected_counts[-2:, 0] += 1
    np.testing.assert_array_equal(
        [actual["partner"], actual["shared"]],
        [expected_partners.ravel(), expected_counts.ravel()],
    )
    assert sum(planned_pair_counts) < codes**2
