"""Report queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.labels import product_categories
from tillroll.reports import bridge, invoices, sales
from tillroll.sources.tables import read_ledger, read_table


def country_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per country, with prior-month and prior-year revenue and a running total."""
    return sales.country_trends(read_ledger(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each country's year-over-year change in monthly revenue into price, volume, new and dropped products."""
    return bridge.revenue_bridge(read_ledger(spark, data_dir))


def category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly product count, units and revenue for each manually labelled product category."""
    labels = product_categories(read_table(spark, data_dir, "product_labels"))
    return sales.category_sales(
        read_ledger(spark, data_dir),
        labels.withColumnRenamed("given_category", "category"),
    )


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild invoice headers from their lines, with totals and a consistency check."""
    return invoices.invoice_headers(read_ledger(spark, data_dir))


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancelled line to the purchase that it most likely reverses."""
    return invoices.match_cancellations(read_ledger(spark, data_dir))
