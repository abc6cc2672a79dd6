"""RFM scoring: map customer metrics to scores from 1 to 4, and scores to a named segment."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.general import as_column, first_match


def ascending_score(
    metric: Column | str, thresholds: Sequence[int | Decimal]
) -> Column:
    """Return 1 plus the number of thresholds the metric exceeds, or null if the metric is null."""
    metric = as_column(metric)
    return sum(
        ((metric > F.lit(threshold)).cast("int") for threshold in thresholds), F.lit(1)
    )


def descending_score(
    metric: Column | str, thresholds: Sequence[int | Decimal]
) -> Column:
    """Score a metric for which lower values are better."""
    return len(thresholds) + 2 - ascending_score(metric, thresholds)


def score_code(recency: Column, frequency: Column, monetary: Column) -> Column:
    """Combine the three scores into a string such as ``412``, or null if any score is null."""
    return (recency * 100 + frequency * 10 + monetary).cast("string")


def segment_name(recency: Column, frequency: Column, monetary: Column) -> Column:
    """Map RFM scores to a segment. Top scores take priority over bottom ones, and spend over frequency and recency."""
    total_score = recency + frequency + monetary
    segments = [
        (total_score.isNull(), None),
        (total_score == 12, "Best Customers"),
        (monetary == 4, "Big Spenders"),
        (frequency == 4, "Frequent Shoppers"),
        (recency == 4, "Recent Customers"),
        (total_score == 3, "Worst Customers"),
        (monetary == 1, "Small Spenders"),
        (frequency == 1, "Infrequent Shoppers"),
        (recency == 1, "Lost Customers"),
        (total_score == 6, "Bad Customers"),
    ]
    return first_match(segments, "Average Customers")
