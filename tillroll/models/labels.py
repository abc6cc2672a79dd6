"""Manually assigned category labels and their train/test split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.general import first_match
from tillroll.functions.text import normal_code

TEST_SPLIT_MODULUS = 5


def data_split(id_col: str) -> Column:
    """Return 'test' for ids divisible by five, 'unlabelled' for null ids, and 'train' otherwise."""
    row_id = F.col(id_col)
    return first_match(
        [(row_id.isNull(), "unlabelled"), (row_id % TEST_SPLIT_MODULUS == 0, "test")],
        "train",
    )


def get_latest_labels(labels: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return the ``given_category`` and id of the latest label per ``key``, ignoring null keys and categories."""
    return (
        labels.dropna(subset=[key, "category"])
        .groupBy(key)
        .agg(
            F.max_by("category", id_col).alias("given_category"),
            F.max(id_col).alias(id_col),
        )
    )


def product_categories(product_labels: DataFrame) -> DataFrame:
    """Return the latest label for each product, keyed by normalized stock code."""
    return get_latest_labels(
        product_labels.withColumn("stock_code", normal_code()), "stock_code", "label_id"
    )
