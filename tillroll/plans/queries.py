"""End-to-end jobs over a directory of input tables. Jobs that write use a scratch folder unless given ``output``."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.cleaning.queries import clean_lines, build_ledger_reconciliation
from tillroll.customers.queries import rfm_segments
from tillroll.customers.rfm import filter_purchases
from tillroll.plans import repair, sheets, validation
from tillroll.plans.cleaned_table import CleanedTable
from tillroll.plans.customer_table import CustomerTable
from tillroll.plans.feed import monthly_batches
from tillroll.profiling.exact import file_row_id, sample_and_profile
from tillroll.sources.tables import read_ledger, read_rules, read_table
from tillroll.workspace import run_concurrently, scratch_folder


def modelling_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input for customer models: cleaned, non-cancelled lines that have a customer ID, with their amount."""
    return filter_purchases(clean_lines(spark, data_dir))


def ledger_repair_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate, clean and impute the ledger, write the ready and quarantine tables, and return the written rows."""
    repaired = repair.repair(read_ledger(spark, data_dir), read_rules(spark, data_dir))
    return repair.write_repaired(repaired, output or scratch_folder(spark, "repair"))


def join_cardinality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate join keys in the segments, catalogue and product labels, which would cause join fan-out."""
    reconciliation, customers = run_concurrently(
        spark,
        lambda: build_ledger_reconciliation(spark, data_dir),
        lambda: rfm_segments(spark, data_dir),
    )
    labels = read_table(spark, data_dir, "product_labels")
    return validation.cardinality_report(
        read_ledger(spark, data_dir), reconciliation, customers, labels
    )


def customers_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed into the customer table in monthly batches and return the table with each customer's changes."""
    table = CustomerTable(spark, output or scratch_folder(spark, "customers"))
    table.create(read_ledger(spark, data_dir))
    for batch in monthly_batches(read_table(spark, data_dir, "invoice_feed")):
        table.merge(batch)
    return table.changes_since(0)


def cleaned_lines_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed into the cleaned lines table and return all lines, with restated ones flagged."""
    table = CleanedTable(
        spark, output or scratch_folder(spark, "cleaned"), read_rules(spark, data_dir)
    )
    table.create(read_ledger(spark, data_dir))
    table.merge(read_table(spark, data_dir, "invoice_feed"))
    return table.read()
