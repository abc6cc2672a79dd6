"""The repair job: deduplicate, clean, impute missing values where possible, and quarantine lines that stay invalid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.cleaning.lines import (
    clean,
    deduplicate,
    build_description_fill_lookup,
    with_latest_sale,
)
from tillroll.cleaning.normalize import flag_incomplete
from tillroll.cleaning.reconciliation import Reconciliation
from tillroll.functions.general import first_match
from tillroll.settings import TEXT_RULES, TextRules
from tillroll.sources.bundles import write_bundle
from tillroll.workspace import stage

READY_STATUS = "ready"
REPAIRED_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "orig_description",
    "customer_id",
    "country",
    "quantity",
    "price",
    "invoice_ts",
    "issue_category",
    "copies",
    "description_filled",
    "price_filled",
    "outcome",
)


def repair(
    lines: DataFrame, description_rules: DataFrame, rules: TextRules = TEXT_RULES
) -> DataFrame:
    """Deduplicate, clean and impute raw lines, adding ``copies`` and ``outcome`` ('ready' or a quarantine reason).

    Duplicates count once in description voting. Only the few lines with missing values go through the imputation joins.
    """
    deduplicated = stage(deduplicate(lines))
    reconciliation = Reconciliation.of(deduplicated, description_rules, rules)
    has_nulls = F.col("description").isNull() | F.col("price").isNull()
    complete, to_impute = (
        clean(deduplicated.filter(cond), reconciliation, "copies")
        for cond in (~has_nulls, has_nulls)
    )
    to_impute = stage(build_description_fill_lookup(reconciliation).join(to_impute))
    enriched = with_latest_sale(to_impute.filter("price IS NULL"), deduplicated)
    for subset in (to_impute.filter("price IS NOT NULL"), complete):
        enriched = enriched.unionByName(subset, allowMissingColumns=True)

    imputed = enriched.withColumns(
        {
            "description_filled": F.col("description").isNull()
            & F.col("filled_description").isNotNull(),
            "price_filled": F.col("sale").isNotNull(),
            "description": F.coalesce("description", "filled_description"),
            "price": F.coalesce("price", "sale.price"),
        }
    )
    quarantine_rules = [
        (F.col("cancelled_order"), "cancelled"),
        (F.col("issue_with_item"), "issue"),
        (F.col("price_is_credit"), "credit"),
        (F.col("quantity_leq_zero"), "no_units"),
        (F.col("incomplete") | F.col("description").isNull(), "incomplete"),
    ]
    return (
        flag_incomplete(imputed)
        .withColumn("outcome", first_match(quarantine_rules, READY_STATUS))
        .select(*REPAIRED_COLUMNS)
    )


def write_repaired(repaired: DataFrame, location: str) -> DataFrame:
    """Write the ``ready`` and ``quarantine`` tables as the ``repaired`` bundle, and return their union as written."""
    is_ready = F.col("outcome") == READY_STATUS
    written = write_bundle(
        {"ready": repaired.filter(is_ready), "quarantine": repaired.filter(~is_ready)},
        location,
        "repaired",
    )
    return written["ready"].union(written["quarantine"])
