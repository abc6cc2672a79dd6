"""Feature engineering and standardization for the numeric models."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.customers import rfm
from tillroll.functions.general import all_not_null
from tillroll.functions.lines import is_cancelled, line_amount, total
from tillroll.functions.numbers import share, signed_log
from tillroll.functions.text import normal_code
from tillroll.workspace import checkpoint, checkpoint_with_metrics

CUSTOMER_FEATURES = (*rfm.MEASURE_COLUMNS, "line_count", "units", "products")
PRODUCT_FEATURES = (
    "units",
    "buyers",
    "mean_price",
    "revenue",
    "line_count",
    "mean_quantity",
)

# Equal means over different row counts can differ by rounding error. A feature with a smaller range counts as constant.
MIN_FEATURE_RANGE = 1e-12


def customer_features(lines: DataFrame) -> DataFrame:
    """Return RFM measures and line, unit and distinct product counts for each customer with a dated purchase."""
    purchases = rfm.filter_purchases(lines)
    totals = rfm.aggregate_purchases(
        purchases, F.count("*").alias("line_count"), total("quantity").alias("units")
    )
    # Two distinct counts in one aggregation would triple the input rows, so products are counted separately.
    product_counts = purchases.groupBy("customer_id").agg(
        F.count_distinct(normal_code()).alias("products")
    )
    customers = totals.filter(all_not_null("last_purchase_date")).join(
        product_counts.hint("merge"), "customer_id"
    )
    return rfm.with_days_since_last_purchase(customers).select(
        "customer_id", *CUSTOMER_FEATURES
    )


def product_features(lines: DataFrame) -> DataFrame:
    """Return ``PRODUCT_FEATURES`` per stock code, from non-cancelled sales with a positive quantity and price."""
    sales = lines.filter(
        all_not_null("stock_code")
        & (F.col("quantity") > 0)
        & (F.col("price") > 0)
        & ~is_cancelled()
    )
    by_code = sales.groupBy(normal_code().alias("stock_code"))
    totals = by_code.agg(
        F.sum("quantity").alias("units"),
        share(F.sum("price"), F.count("*")).alias("mean_price"),
        F.sum(line_amount()).alias("revenue"),
        F.count("*").alias("line_count"),
        share(F.sum("quantity"), F.count("*")).alias("mean_quantity"),
    )
    buyer_counts = by_code.agg(F.count_distinct("customer_id").alias("buyers"))
    return totals.join(buyer_counts.hint("merge"), "stock_code", "full").select(
        "stock_code", *PRODUCT_FEATURES
    )


@dataclass(frozen=True)
class StandardizedFeatures:
    """A checkpointed DataFrame, its row count, and a standardized expression for each non-constant feature."""

    rows: DataFrame
    count: int
    features: dict[str, Column]


def standardize(df: DataFrame, feature_cols: Sequence[str]) -> StandardizedFeatures:
    """Apply a signed log, then scale to mean 0 and population standard deviation 1. Constant features are omitted."""
    log_cols = {name: signed_log(name) for name in feature_cols}
    stats = {
        name: F.struct(F.avg(col), F.stddev_pop(col), F.max(col) - F.min(col))
        for name, col in log_cols.items()
    }
    checkpointed, metrics = checkpoint_with_metrics(df, _rows=F.count("*"), **stats)
    features = {}
    for name, col in log_cols.items():
        mean, stddev, value_range = metrics[name]
        if (value_range or 0) > MIN_FEATURE_RANGE:
            features[name] = (col - mean) / stddev
    return StandardizedFeatures(checkpointed, metrics["_rows"], features)


def repartition_deterministically(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition, sort and checkpoint based only on the data, so that a seeded fit is reproducible on any cluster.

    Partition count and size grow at the same rate, from one partition of 20,000 rows until each holds a million.
    """
    num_partitions = math.ceil(
        max(1, math.sqrt(row_count / 20_000), row_count / 1_000_000)
    )
    return checkpoint(df.repartition(num_partitions, key).sortWithinPartitions(key))
