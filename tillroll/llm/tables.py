"""Readers for the corpus tables, each stored in the data directory as a ``<name>.parquet`` file or directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.general import null_as_false
from tillroll.sources.tables import table_path

NUM_FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual labels for a subset of documents: ``doc_id`` and the 0/1 flags ``quality`` and ``toxic``."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dense vectors: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training. False for a null ``doc_id``."""
    return null_as_false(F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0)
