"""Aggregate the description variants of each stock code and rank them by net quantity.

Description cleaning depends only on a line's stock code and description, so the ledger is aggregated once to distinct
pairs and all later steps run on those. Stock codes and descriptions have an unbounded many-to-many relationship.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.general import null_as_false, all_not_null
from tillroll.functions.lines import is_cancelled, total
from tillroll.functions.text import fix_spelling, normal_code, strip
from tillroll.operators.groups import with_group_totals
from tillroll.settings import TEXT_RULES, TextRules
from tillroll.workspace import checkpoint_with_metrics

PAIR_KEY_COLUMNS = ("stock_code", "description")
PAIR_TOTAL_COLUMNS = ("net_quantity", "line_count", "cancelled_lines")


def aggregate_pair_totals(lines: DataFrame, rules: TextRules = TEXT_RULES) -> DataFrame:
    """Aggregate net quantity, line count and cancelled lines by normalised code and description, keeping null keys.

    Raw lines are aggregated before normalisation, so each distinct spelling is processed once instead of once per line.
    """
    raw_totals = lines.groupBy(*PAIR_KEY_COLUMNS).agg(
        total("quantity").alias("net_quantity"),
        F.count("*").alias("line_count"),
        F.count_if(is_cancelled()).alias("cancelled_lines"),
    )
    normalized = raw_totals.withColumns(
        {"stock_code": normal_code(), "description": strip("description")}
    )
    return merge_pair_totals(
        normalized.withColumn("description", fix_spelling("description", rules))
    )


def merge_pair_totals(pairs: DataFrame) -> DataFrame:
    """Sum ``aggregate_pair_totals`` rows that share a key, for example across batches."""
    return pairs.groupBy(*PAIR_KEY_COLUMNS).agg(
        *(F.sum(col_name).alias(col_name) for col_name in PAIR_TOTAL_COLUMNS)
    )


def filter_variants(pairs: DataFrame) -> DataFrame:
    """Keep the pairs eligible for ranking: those with a non-null stock code and description."""
    return pairs.filter(all_not_null(*PAIR_KEY_COLUMNS))


def find_conflicting_variants(pairs: DataFrame) -> DataFrame:
    """Return the variants of stock codes with multiple descriptions, along with each code's ``variant_count``."""
    checkpointed, metrics = checkpoint_with_metrics(
        pairs.select(*PAIR_KEY_COLUMNS, "net_quantity", "line_count"),
        count=F.count("*"),
    )
    variants_with_counts = with_group_totals(
        filter_variants(checkpointed),
        "stock_code",
        metrics["count"],
        variant_count=F.count("*"),
    )
    return variants_with_counts.filter("variant_count > 1")


def flag_excluded_variants(
    candidates: DataFrame, description_rules: DataFrame
) -> DataFrame:
    """Add a ``barred`` flag that is true when an exclusion rule applies to the row's description and stock code."""
    exclusions = description_rules.filter(F.col("rule_kind") == "exclude")
    excluded_globally = F.col("description").isin(
        exclusions.filter("stock_code IS NULL").select("description")
    )
    excluded_for_code = F.struct(*PAIR_KEY_COLUMNS).isin(
        exclusions.select(*PAIR_KEY_COLUMNS)
    )
    return candidates.withColumn(
        "barred", null_as_false(excluded_globally | excluded_for_code)
    )


def get_latest_overrides(description_rules: DataFrame) -> DataFrame:
    """Return the ``forced_description`` from the latest override rule for each stock code that has one."""
    overrides = description_rules.filter(
        (F.col("rule_kind") == "override") & F.col("stock_code").isNotNull()
    )
    return overrides.groupBy("stock_code").agg(
        F.max_by("description", "rule_id").alias("forced_description")
    )


def winners(pairs: DataFrame, description_rules: DataFrame) -> DataFrame:
    """Return the ``winner``, ``top_quantity`` and ``top_variants`` count for each code with multiple descriptions.

    Among the descriptions with the top quantity, the winner is the first non-excluded one in lexicographic order. If
    all of them are excluded, the winner is null; there is no fallback to the runner-up.
    """
    quantity_groups = (
        flag_excluded_variants(filter_variants(pairs), description_rules)
        .groupBy("stock_code", F.col("net_quantity").alias("top_quantity"))
        .agg(
            F.count("*").alias("top_variants"),
            F.min(F.when(~F.col("barred"), F.col("description"))).alias("winner"),
        )
    )
    return (
        quantity_groups.groupBy("stock_code")
        .agg(
            F.max(F.struct("top_quantity", "top_variants", "winner")).alias("top"),
            F.sum("top_variants").alias("all"),
        )
        .filter(F.col("all") > 1)
        .select("stock_code", "top.winner", "top.top_quantity", "top.top_variants")
    )
