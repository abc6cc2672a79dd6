"""Customer distributions by RFM measure, score and segment."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.customers.rfm import MEASURE_COLUMNS, SCORE_COLUMNS
from tillroll.functions.lines import sum_amounts
from tillroll.functions.numbers import share
from tillroll.operators.histogram import histograms
from tillroll.operators.ordering import exact_quantiles, running_totals

# Outlier cutoffs. Without them, the long tails push most customers into a single histogram bin.
TAIL_LIMITS = {"number_of_orders": 50, "total_spent": 10_000}


def build_measure_histograms(measures: DataFrame) -> DataFrame:
    """Count customers in ten equal-width bins for each measure."""
    return histograms(measures, MEASURE_COLUMNS).withColumnRenamed(
        "members", "customers"
    )


def build_trimmed_histograms(
    measures: DataFrame, limits: Mapping[str, int] = TAIL_LIMITS
) -> DataFrame:
    """Build histograms of the values at or below each measure's limit, trimming each measure independently."""
    trimmed_cols = [
        F.when(F.col(name) <= limit, F.col(name)).alias(name)
        for name, limit in limits.items()
    ]
    return histograms(measures.select(*trimmed_cols), list(limits)).withColumnRenamed(
        "members", "customers"
    )


def count_customers_by_score(customers: DataFrame) -> DataFrame:
    """Count customers by measure and score, including scores with no customers."""
    counts = [
        F.struct(
            F.lit(name).alias("measure"),
            F.lit(score).alias("score"),
            F.count_if(F.col(name) == score).alias("customers"),
        )
        for name in SCORE_COLUMNS
        for score in range(1, 5)
    ]
    return customers.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def summarize_segments(customers: DataFrame) -> DataFrame:
    """Summarise customer count, spend, shares of the total and averages by segment, including unscored customers."""
    segment_stats = customers.groupBy("segment").agg(
        F.count("*").alias("customers"),
        sum_amounts("total_spent").alias("total_spent"),
        F.avg("days_since_last_purchase").alias("mean_days_idle"),
        F.avg("number_of_orders").alias("mean_orders"),
    )
    medians = exact_quantiles(
        customers, "segment", "total_spent", median_spent=0.5
    ).withColumnRenamed("segment", "of")
    return segment_stats.join(medians, F.equal_null("segment", "of"), "left").select(
        "segment",
        "customers",
        share("customers", customers.agg(F.count("*")).scalar()).alias(
            "customer_share"
        ),
        "total_spent",
        share("total_spent", customers.agg(F.sum("total_spent")).scalar()).alias(
            "spend_share"
        ),
        "median_spent",
        "mean_days_idle",
        "mean_orders",
    )


def spend_concentration(customers: DataFrame) -> DataFrame:
    """Rank customers by descending spend and add cumulative spend and cumulative share of total spend."""
    ranked = running_totals(
        customers.select("customer_id", "segment", "total_spent"),
        [F.desc("total_spent"), "customer_id"],
        spend_rank=F.lit(1),
        cumulative_spent=F.col("total_spent"),
    )
    total_spend = customers.agg(F.sum("total_spent")).scalar()
    return ranked.withColumn("cumulative_share", share("cumulative_spent", total_spend))
