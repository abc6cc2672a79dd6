"""Product recommendations using item-based collaborative filtering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.customers import rfm
from tillroll.functions.lines import is_sale
from tillroll.functions.text import normal_code
from tillroll.operators.cooccurrence import top_partners
from tillroll.operators.joins import Lookup
from tillroll.operators.ordering import running_totals, top_per_group
from tillroll.operators.small_groups import GroupPartitioner
from tillroll.workspace import stage, stage_with

# Added to a product's buyer count to shrink similarities that are based on very few buyers.
SIMILARITY_SHRINKAGE = 5
# Each customer's best-seller candidates are generated in chunks of this size, to spread them across tasks.
RUN_LENGTH = 10_000
# Similarities are fixed-point integers, so sums do not depend on row order and ties break deterministically.
VOTE_SCALE = 10**9


def recommend(
    purchases: DataFrame, top_n: int = 10, num_neighbours: int = 10
) -> DataFrame:
    """Return each customer's top unpurchased products, given distinct ``customer_id`` and ``stock_code`` rows.

    A product's similarity to each of its ``num_neighbours`` nearest neighbours is the fraction of its buyers who also
    bought that neighbour. A candidate's ``score`` is the sum of these similarities over the customer's purchases.
    Remaining slots are backfilled with best sellers, which get negative scores.
    """
    item_pairs = top_partners(
        purchases.selectExpr("customer_id AS basket", "stock_code AS item"),
        num_neighbours,
    )
    personalized = stage(
        _score_candidates(item_pairs, purchases, top_n, num_neighbours)
    )

    complete_customers = (
        personalized.groupBy("customer_id").count().filter(F.col("count") == top_n)
    )
    backfill_customers = (
        purchases.groupBy("customer_id")
        .count()
        .join(complete_customers, "customer_id", "left_anti")
    )
    candidates = personalized.unionByName(
        _best_seller_candidates(backfill_customers, purchases, top_n)
    )
    return _top_unpurchased(
        candidates.groupBy(*purchases.columns).agg(F.max("score").alias("score")),
        purchases,
        top_n,
    )


def _score_candidates(
    item_pairs: DataFrame, purchases: DataFrame, top_n: int, num_neighbours: int
) -> DataFrame:
    """Return each customer's unpurchased products with the highest ``score``.

    Neighbours and their similarities are joined to each purchase as arrays. They are exploded only in the task that
    processes the customer, which sums the similarities and keeps the top candidates. The purchased product itself is
    appended with a null similarity, which marks it for exclusion.
    """
    similarity = (
        F.expr(f"shared / (item_baskets + {SIMILARITY_SHRINKAGE})").cast(
            "decimal(12,9)"
        )
        * VOTE_SCALE
    )
    neighbour = F.struct(
        F.col("partner").alias("stock_code"), similarity.cast("int").alias("vote")
    )
    neighbours = item_pairs.groupBy(F.col("item").alias("stock_code")).agg(
        F.collect_list(neighbour).alias("ballots")
    )
    neighbour_arrays = neighbours.selectExpr(
        "stock_code", "ballots.stock_code AS partners", "ballots.vote AS votes"
    )

    def rank_candidates(df: DataFrame) -> DataFrame:
        codes = F.coalesce(
            F.array_append("partners", F.col("stock_code")), F.array("stock_code")
        )
        candidates = df.select(
            "customer_id", "votes", F.posexplode(codes).alias("place", "stock_code")
        )
        weight = F.get("votes", F.col("place"))
        scored = candidates.groupBy("customer_id", "stock_code").agg(
            (F.sum(weight) / VOTE_SCALE).alias("score"),
            F.bool_or(weight.isNull()).alias("owned"),
        )
        ranked = top_per_group(
            scored.filter("NOT owned"),
            ["customer_id"],
            [F.desc("score"), "stock_code"],
            top_n,
        )
        return ranked.select("customer_id", "stock_code", "score")

    partitioner = GroupPartitioner.of(
        purchases, "customer_id", fan_out=num_neighbours + 1
    )
    return partitioner.summarise(
        Lookup.of(neighbour_arrays, "stock_code").join(purchases), rank_candidates
    )


def _top_unpurchased(
    candidates: DataFrame, purchases: DataFrame, top_n: int
) -> DataFrame:
    eligible = candidates.join(purchases, ["customer_id", "stock_code"], "left_anti")
    ranked = top_per_group(
        eligible, ["customer_id"], [F.desc("score"), "stock_code"], top_n, "offer_rank"
    )
    return ranked.select("customer_id", "offer_rank", "stock_code", "score")


def _best_seller_candidates(
    customers: DataFrame, purchases: DataFrame, top_n: int
) -> DataFrame:
    """Return enough best sellers per customer that ``top_n`` remain after excluding those already purchased."""
    buyer_counts = purchases.groupBy("stock_code").count()
    ranking = running_totals(
        buyer_counts, [F.desc("count"), "stock_code"], place=F.lit(1)
    ).select("stock_code", "place")
    max_rank = F.col("count") + top_n
    chunks = customers.withColumn(
        "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(RUN_LENGTH)))
    )
    ranks = F.explode(
        F.sequence("first", F.least(F.col("first") + RUN_LENGTH - 1, max_rank))
    ).alias("place")
    customer_ranks = chunks.repartition("customer_id", "first").select(
        "customer_id", ranks
    )
    candidates = Lookup.of(ranking, "place").join(customer_ranks, "inner")
    return candidates.select(
        "customer_id", "stock_code", (1 / (F.col("place") + 1) - 1).alias("score")
    )


def backtest_recommendations(
    lines: DataFrame, holdout_days: int = 90, top_n: int = 10
) -> DataFrame:
    """Recommend products with the last ``holdout_days`` of sales held out, and flag those ``bought_later``."""
    day = F.unix_date("invoice_date")
    keys = ["customer_id", "stock_code"]

    def aggregate_date_ranges(df: DataFrame) -> DataFrame:
        return df.groupBy(keys).agg(
            F.min("day").alias("first_day"), F.max("day").alias("last_day")
        )

    dated_sales = rfm.filter_dated_purchases(lines.filter(is_sale()))
    sales = dated_sales.select(
        "customer_id", normal_code().alias("stock_code"), day.alias("day")
    )
    date_ranges, metrics = stage_with(
        GroupPartitioner.of(sales, "customer_id").summarise(
            sales, aggregate_date_ranges
        ),
        cut_off=F.max("last_day") - holdout_days,
    )
    recommended = recommend(
        date_ranges.filter(F.col("first_day") <= metrics["cut_off"]).select(keys), top_n
    )
    holdout = date_ranges.filter(F.col("last_day") > metrics["cut_off"])
    return recommended.join(holdout, keys, "left").selectExpr(
        *recommended.columns, "last_day IS NOT NULL AS bought_later"
    )
