"""Cleaning queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.cleaning import issues, lines, normalize, outliers, rule_review, variants
from tillroll.cleaning.reconciliation import Reconciliation
from tillroll.sources.tables import read_ledger, read_rules


def build_ledger_reconciliation(spark: SparkSession, data_dir: str) -> Reconciliation:
    """Build the description reconciliation from the ledger and description rules in ``data_dir``."""
    return Reconciliation.of(read_ledger(spark, data_dir), read_rules(spark, data_dir))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines with normalized stock codes, whitespace and spelling, plus an audit copy of the description."""
    return normalize.normalize_text(read_ledger(spark, data_dir))


def flag_incomplete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines with flags for a missing quantity, date, price or customer."""
    return normalize.flag_incomplete(
        normalize_text(spark, data_dir).drop("orig_description")
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct lines, each with its occurrence count."""
    return lines.deduplicate(read_ledger(spark, data_dir))


def description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net quantity, line count and cancelled line count for each stock code and description."""
    return variants.filter_variants(
        variants.aggregate_pair_totals(read_ledger(spark, data_dir))
    )


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description variants of stock codes that have more than one description."""
    return variants.find_conflicting_variants(
        variants.aggregate_pair_totals(read_ledger(spark, data_dir))
    )


def dominant_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top description by net quantity for each conflicting code, including ties and codes with no winner."""
    return variants.winners(
        variants.aggregate_pair_totals(read_ledger(spark, data_dir)),
        read_rules(spark, data_dir),
    )


def tied_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the descriptions tied for a stock code's top quantity, so analysts can add tie-breaking rules."""
    return rule_review.find_tied_variants(
        variants.aggregate_pair_totals(read_ledger(spark, data_dir)),
        read_rules(spark, data_dir),
    )


def description_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manual description rule with its matching line count and status, to identify obsolete rules."""
    return rule_review.audit_rules(
        variants.aggregate_pair_totals(read_ledger(spark, data_dir)),
        read_rules(spark, data_dir),
    )


def repair_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conflicting codes' variants with placeholders replaced by the winner, and flag remaining conflicts."""
    return build_ledger_reconciliation(spark, data_dir).repaired_variants()


def classify_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff notes entered in place of a product description, each with its issue category."""
    return build_ledger_reconciliation(spark, data_dir).notes


def reconcile_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stock code and entered description to its canonical description and issue category."""
    mapping = build_ledger_reconciliation(spark, data_dir).mapping
    return mapping.select(
        "stock_code", "description", "final_description", "issue_category", "line_count"
    )


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines with their canonical description, issue category, quality flags, date and time."""
    return lines.clean(
        read_ledger(spark, data_dir), build_ledger_reconciliation(spark, data_dir)
    )


def fill_missing_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines with a null description after cleaning, filled where the product has exactly one candidate."""
    return lines.fill_descriptions(
        read_ledger(spark, data_dir), build_ledger_reconciliation(spark, data_dir)
    )


def impute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines with a null price, each imputed from its product's latest sale as of the line's timestamp."""
    return lines.impute_prices(read_ledger(spark, data_dir))


def line_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales whose quantity or price is outside their product's quartiles by more than a factor of ten."""
    return outliers.find_outlier_sales(read_ledger(spark, data_dir))


def issue_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the note, line and product counts and the net quantity per issue category."""
    return issues.count_by_issue_category(build_ledger_reconciliation(spark, data_dir))


def issue_keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words in unclassified notes as candidates for new issue keywords."""
    return issues.find_keyword_candidates(build_ledger_reconciliation(spark, data_dir))


def quality_flag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of the lines flagged or rewritten during cleaning."""
    return issues.count_flags_by_month(clean_lines(spark, data_dir))
