"""Profiling queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.profiling import approximate, drift, exact
from tillroll.sources.tables import read_ledger, read_table
from tillroll.workspace import scratch_folder


def profile_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return completeness and exact statistics for the raw ledger, and write the Descriptive bundle with a sample."""
    output = output or scratch_folder(spark, "profile")
    return exact.write_profile(
        read_ledger(spark, data_dir), output, exact.file_row_id()
    )


def profile_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 200 raw lines."""
    return exact.sample(read_ledger(spark, data_dir), place=exact.file_row_id())


def profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and quartiles of the raw ledger in a single scan."""
    return approximate.describe_approx(read_ledger(spark, data_dir))


def frequent_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which stock codes, descriptions, customers and countries occur in at least 1% of the raw lines."""
    columns = ["stock_code", "description", "customer_id", "country"]
    return approximate.frequent_values(read_ledger(spark, data_dir), columns)


def feed_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month of the feed with the ledger on null rates, unseen values and distribution, per column."""
    return drift.feed_drift(
        read_table(spark, data_dir, "invoice_feed"), read_ledger(spark, data_dir)
    )
