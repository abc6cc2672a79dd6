"""Reports for maintaining the description rules: ties that may need a rule, and unused or superseded rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.cleaning.variants import PAIR_KEY_COLUMNS, filter_variants, winners
from tillroll.functions.general import first_match, null_as_false
from tillroll.operators.joins import Lookup
from tillroll.workspace import checkpoint


def find_tied_variants(pairs: DataFrame, description_rules: DataFrame) -> DataFrame:
    """Return the descriptions tied for a code's top quantity, and whether each ``wins`` under the current rules."""
    pairs = checkpoint(pairs)
    tied_codes = (
        winners(pairs, description_rules)
        .filter("top_variants > 1")
        .withColumnRenamed("top_quantity", "net_quantity")
    )
    tied_variants = Lookup.of(tied_codes, "stock_code", "net_quantity").join(
        filter_variants(pairs), "inner"
    )
    return tied_variants.select(
        *PAIR_KEY_COLUMNS,
        "net_quantity",
        "line_count",
        null_as_false(F.col("description") == F.col("winner")).alias("wins"),
    )


def audit_rules(pairs: DataFrame, description_rules: DataFrame) -> DataFrame:
    """Return each rule with its ``matching_lines`` count and ``status``.

    The status is 'superseded' if a newer rule has the same scope, 'unused' if no lines match, and 'active' otherwise.
    """
    stock_code = F.col("stock_code")
    description = F.col("description")
    null_string = F.lit(None).cast("string")
    scoped_rules = description_rules.withColumn(
        "scope",
        _rule_scope(
            F.col("rule_kind"),
            stock_code,
            F.when(F.col("rule_kind") != "override", description),
        ),
    )
    latest_rule_ids = Lookup.of(
        scoped_rules.groupBy("scope").agg(F.max("rule_id").alias("newest_id")), "scope"
    )

    candidate_scopes = F.array(
        _rule_scope("exclude", null_string, description),
        F.when(stock_code.isNotNull(), _rule_scope("exclude", stock_code, description)),
        F.when(
            stock_code.isNotNull(), _rule_scope("override", stock_code, null_string)
        ),
    )
    matched_scopes = latest_rule_ids.join(
        pairs.select(F.explode(candidate_scopes).alias("scope"), "line_count"),
        "left_semi",
    )
    line_counts = matched_scopes.groupBy("scope").agg(
        F.sum("line_count").alias("lines")
    )

    status_cases = [
        (F.col("rule_id") < F.col("newest_id"), "superseded"),
        (F.col("lines").isNull(), "unused"),
    ]
    return latest_rule_ids.join(scoped_rules.join(line_counts, "scope", "left")).select(
        *description_rules.columns,
        F.zeroifnull("lines").alias("matching_lines"),
        first_match(status_cases, "active").alias("status"),
    )


def _rule_scope(
    rule_kind: Column | str, stock_code: Column, description: Column
) -> Column:
    """Build the join key for a rule's scope. Global exclusions have a null code; overrides have a null description."""
    return F.struct(
        F.lit(rule_kind).alias("kind"),
        stock_code.alias("code"),
        description.alias("text"),
    )
