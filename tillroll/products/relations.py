"""Product relationships based on stock code family, shared names and basket co-occurrence."""

from string import ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.cleaning.variants import (
    PAIR_KEY_COLUMNS,
    aggregate_pair_totals,
    filter_variants,
)
from tillroll.functions.general import all_not_null
from tillroll.functions.lines import is_cancelled, line_amount, total, sum_amounts
from tillroll.functions.numbers import share
from tillroll.functions.text import is_upper_case, normal_code, strip
from tillroll.operators.cooccurrence import top_partners
from tillroll.operators.graphs import connected_components
from tillroll.operators.groups import with_group_totals
from tillroll.settings import TEXT_RULES, TextRules
from tillroll.workspace import checkpoint, checkpoint_with_metrics


def code_families(lines: DataFrame) -> DataFrame:
    """Aggregate non-cancelled units and revenue by family: the stock code without its colour and size letters."""
    sum_exprs = [
        total("quantity").alias("quantity"),
        sum_amounts("revenue").alias("revenue"),
    ]
    code_totals = (
        lines.filter(~is_cancelled())
        .withColumn("revenue", line_amount())
        .groupBy(normal_code().alias("stock_code"))
        .agg(*sum_exprs)
    )
    code_list = F.array_join(F.sort_array(F.collect_list("stock_code")), ", ")
    return (
        checkpoint(code_totals)
        .withColumn("family", F.translate("stock_code", ascii_uppercase, ""))
        .filter(F.col("family") != "")
        .groupBy("family")
        .agg(F.count("*").alias("code_count"), code_list.alias("codes"), *sum_exprs)
        .withColumnRenamed("quantity", "net_quantity")
    )


def identity_groups(lines: DataFrame, rules: TextRules = TEXT_RULES) -> DataFrame:
    """Group relisted stock codes into connected components, linked by shared product names on positively priced lines.

    Each code gets an edge to the smallest code (the anchor) for each of its names. This yields the same components as
    linking every pair of codes that share a name.
    """
    priced_pairs = aggregate_pair_totals(
        lines.filter(F.col("price") > 0), rules
    ).select(*PAIR_KEY_COLUMNS)
    pairs, metrics = checkpoint_with_metrics(priced_pairs, count=F.count("*"))
    names = filter_variants(pairs).filter(is_upper_case("description"))
    edges = with_group_totals(
        names, "description", metrics["count"], anchor=F.min("stock_code")
    ).drop("description")

    # Count each name only at its anchor code, so that summing over a group does not double-count it.
    codes = edges.groupBy("stock_code").agg(
        F.count_if(F.col("stock_code") == F.col("anchor")).alias("names")
    )
    membership = codes.join(
        connected_components(edges).toDF("stock_code", "root"), "stock_code", "left"
    ).select(
        "stock_code", F.coalesce("root", "stock_code").alias("group_code"), "names"
    )
    group_aggs = {"group_size": F.count("*"), "name_count": F.sum("names")}
    return with_group_totals(
        membership, "group_code", metrics["count"], **group_aggs
    ).drop("names")


def pair_affinity(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` codes that most often share an invoice with each code, with their confidence and lift."""
    sales = lines.filter(
        (F.col("quantity") > 0)
        & ~is_cancelled()
        & all_not_null("invoice", "stock_code")
    )
    top_pairs = top_partners(
        sales.select(strip("invoice").alias("basket"), normal_code().alias("item")),
        top_n,
    )
    confidence = share("shared", "item_baskets")
    return top_pairs.select(
        F.col("item").alias("stock_code"),
        F.col("rank").alias("partner_rank"),
        F.col("partner").alias("other_code"),
        F.col("shared").alias("shared_baskets"),
        confidence.alias("confidence"),
        (confidence / share("partner_baskets", "all_baskets")).alias("lift"),
    )
