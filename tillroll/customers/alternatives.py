"""Alternative customer scoring methods, each compared with the standard RFM segment."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.customers import rfm
from tillroll.functions.dates import invoice_date
from tillroll.functions.lines import is_cancelled, line_amount, sum_amounts
from tillroll.functions.scores import ascending_score, segment_name
from tillroll.operators.ordering import exact_quantiles
from tillroll.schemas import MONEY_TYPE
from tillroll.settings import SCORE_RULES, ScoreRules


def derive_quartile_rules(
    measures: DataFrame, rules: ScoreRules = SCORE_RULES
) -> ScoreRules:
    """Return score rules with each measure's exact quartiles as thresholds; measures with no values are unchanged."""
    unpivoted = measures.select(
        *(F.col(name).cast(MONEY_TYPE) for name in rfm.MEASURE_COLUMNS)
    ).unpivot([], None, "measure", "value")
    quartiles = exact_quantiles(
        unpivoted,
        "measure",
        "value",
        interpolate=False,
        low=0.25,
        middle=0.5,
        high=0.75,
    )
    thresholds = {
        row.measure: (row.low, row.middle, row.high) for row in quartiles.collect()
    }
    days_scale, orders_scale, spend_scale = (
        replace(scale, limits=thresholds.get(name, scale.limits))
        for name, scale in rules.scales.items()
    )
    return replace(rules, days=days_scale, orders=orders_scale, spend=spend_scale)


def score_by_quartiles(
    measures: DataFrame, rules: ScoreRules = SCORE_RULES
) -> DataFrame:
    """Score and segment customers by quartile, keeping the fixed-threshold segment as ``fixed_segment``."""
    fixed_scores = rfm.score(measures, rules).withColumnRenamed(
        "segment", "fixed_segment"
    )
    quartile_scores = rfm.score(fixed_scores, derive_quartile_rules(measures, rules))
    return quartile_scores.select(
        "customer_id", *rfm.SCORE_COLUMNS, "rfm_score", "segment", "fixed_segment"
    )


def compare_gross_and_net_spend(
    lines: DataFrame, rules: ScoreRules = SCORE_RULES
) -> DataFrame:
    """Compute each customer's spend and segment, both gross and net of cancellations, in a single scan."""
    cancelled = is_cancelled()
    customer_lines = lines.filter(F.col("customer_id").isNotNull()).select(
        "customer_id",
        cancelled.alias("cancelled"),
        F.when(~cancelled, invoice_date()).alias("invoice_date"),
        F.when(~cancelled, line_amount()).alias("amount"),
        F.when(cancelled, line_amount()).alias("refund"),
    )
    totals = rfm.aggregate_purchases(
        customer_lines,
        sum_amounts("refund").alias("cancelled_amount"),
        F.bool_and("cancelled").alias("never_bought"),
    )
    customers = rfm.score(
        rfm.with_days_since_last_purchase(totals.filter("NOT never_bought")), rules
    )
    net_monetary = ascending_score("net_spent", rules.spend.limits)
    return (
        customers.withColumn(
            "net_spent", F.col("total_spent") + F.col("cancelled_amount")
        )
        .withColumn(
            "net_segment",
            segment_name(F.col("recency"), F.col("frequency"), net_monetary),
        )
        .select(
            "customer_id",
            "total_spent",
            "cancelled_amount",
            "net_spent",
            "segment",
            "net_segment",
        )
    )
