"""Survival analysis of time to repurchase, treating customers who have not yet returned as right-censored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.customers import rfm
from tillroll.functions.lines import total
from tillroll.functions.scores import ascending_score
from tillroll.settings import SCORE_RULES, ScoreRules
from tillroll.workspace import checkpoint_with_metrics


def estimate_repurchase_curves(
    lines: DataFrame, rules: ScoreRules = SCORE_RULES
) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve of days until the next purchase for each frequency score.

    Each purchase day starts an interval, grouped by the customer's frequency score on that day. A customer's last
    interval is censored at the ledger's last purchase day. All window partition sizes are bounded by the date range.
    """
    purchase_days = (
        rfm.filter_dated_purchases(lines)
        .select("customer_id", F.unix_date("invoice_date").alias("day"))
        .distinct()
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    gap = F.lead("day").over(customer_window) - F.col("day")
    intervals = purchase_days.select(
        ascending_score(
            F.row_number().over(customer_window), rules.orders.limits
        ).alias("frequency"),
        gap.alias("gap"),
        F.when(gap.isNull(), F.col("day")).alias("open_since"),
    )
    interval_counts, max_values = checkpoint_with_metrics(
        intervals.groupBy(*intervals.columns).count(), day=F.max("open_since")
    )

    duration = F.coalesce(
        "gap", F.lit(max_values["day"]).cast("int") - F.col("open_since")
    )
    event_counts = interval_counts.groupBy(
        "frequency", duration.alias("wait_days")
    ).agg(
        F.sum("count").alias("waits"),
        total(F.when(F.col("gap").isNotNull(), F.col("count"))).alias("returned"),
    )
    frequency_window = Window.partitionBy("frequency")
    return event_counts.withColumn(
        "at_risk", F.sum("waits").over(frequency_window.orderBy(F.desc("wait_days")))
    ).select(
        "frequency",
        "wait_days",
        "at_risk",
        "returned",
        (F.col("waits") - F.col("returned")).alias("still_open"),
        F.product(1 - F.col("returned") / F.col("at_risk"))
        .over(frequency_window.orderBy("wait_days"))
        .alias("survival"),
    )
