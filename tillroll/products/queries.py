"""Product queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.cleaning.queries import build_ledger_reconciliation
from tillroll.products import history, relations
from tillroll.sources.tables import read_ledger


def description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's names with their validity periods."""
    return history.build_name_history(read_ledger(spark, data_dir))


def stock_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per numeric stock code, with its colour and size variants rolled up."""
    return relations.code_families(read_ledger(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stock codes of relisted products, matching them on shared product names."""
    return relations.identity_groups(read_ledger(spark, data_dir))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most often bought together with each product."""
    return relations.pair_affinity(read_ledger(spark, data_dir))
