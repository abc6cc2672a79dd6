"""Parquet table I/O. Each input table is stored in the data directory as ``<name>.parquet``, a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import TABLE_SCHEMAS
from tillroll.settings import BUILT_IN_DESCRIPTION_RULES
from tillroll.sources import files
from tillroll.workspace import create_small_table


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines."""
    return read_table(spark, data_dir, "invoice_lines")


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained exclusions and overrides for product descriptions."""
    return read_table(spark, data_dir, "description_rules")


def built_in_rules(spark: SparkSession) -> DataFrame:
    """Return the default description rules with the ``description_rules`` schema."""
    return create_small_table(
        spark, BUILT_IN_DESCRIPTION_RULES, TABLE_SCHEMAS["description_rules"]
    )


def write_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``rows`` to ``path`` as Parquet, replacing any previous output, and return the written table."""
    with files.replacing(rows.sparkSession, path) as write_path:
        rows.write.options(**options).parquet(write_path)
    return read_back(rows, path)


def read_back(rows: DataFrame, path: str) -> DataFrame:
    """Read the Parquet table at ``path`` using the schema of ``rows``."""
    return rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(path))
