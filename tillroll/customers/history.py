"""Customer metrics over time.

Invoice lines are first aggregated to one row per customer and day or month. Window functions run over those rows, so
partition size is bounded by the date range, regardless of how many lines a customer has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.customers import rfm
from tillroll.functions.dates import months_since_epoch, month_start
from tillroll.functions.lines import amount_or_zero, sum_amounts
from tillroll.functions.numbers import share
from tillroll.functions.text import strip
from tillroll.settings import SCORE_RULES, ScoreRules
from tillroll.workspace import checkpoint_with_metrics


def build_monthly_snapshots(
    lines: DataFrame, rules: ScoreRules = SCORE_RULES
) -> DataFrame:
    """Compute each customer's month-end measures and segment, from their first purchase to the ledger's last month."""
    active_months, max_values = checkpoint_with_metrics(
        rfm.filter_dated_purchases(lines)
        .groupBy("customer_id", months_since_epoch("invoice_date").alias("month"))
        .agg(
            F.max("invoice_date").alias("last_purchase_date"),
            F.count_distinct("invoice_date").alias("orders"),
            sum_amounts("amount").alias("spent"),
        ),
        month=F.max("month"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    cumulative_totals = active_months.withColumns(
        {
            "number_of_orders": F.sum("orders").over(customer_window),
            "total_spent": F.sum("spent").over(customer_window),
            "holds_until": F.coalesce(
                F.lead("month").over(customer_window) - 1, F.lit(max_values["month"])
            ),
        }
    )
    snapshots = (
        cumulative_totals.withColumn(
            "month", F.explode(F.sequence("month", "holds_until"))
        )
        .withColumn("as_of_date", F.last_day(month_start("month")))
        .withColumn(
            "days_since_last_purchase", F.datediff("as_of_date", "last_purchase_date")
        )
    )
    return rfm.score(snapshots, rules).select(
        "customer_id", "as_of_date", *rfm.MEASURE_COLUMNS, "rfm_score", "segment"
    )


def segment_transitions(snapshots: DataFrame) -> DataFrame:
    """Count month-over-month segment transitions, with each one's share of the customers in the source segment."""
    previous_segment = F.lag("segment", default="New").over(
        Window.partitionBy("customer_id").orderBy("as_of_date")
    )
    from_segment_window = Window.partitionBy("as_of_date", "from_segment")
    return (
        snapshots.select(
            "as_of_date",
            previous_segment.alias("from_segment"),
            F.col("segment").alias("to_segment"),
        )
        .groupBy("as_of_date", "from_segment", "to_segment")
        .agg(F.count("*").alias("customers"))
        .withColumn(
            "share", share("customers", F.sum("customers").over(from_segment_window))
        )
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each cohort, defined by month of first purchase."""
    cohort_activity, max_values = checkpoint_with_metrics(
        rfm.filter_dated_purchases(lines)
        .groupBy("customer_id", months_since_epoch("invoice_date").alias("month"))
        .agg(F.sum("amount").alias("spent"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active"), F.sum("spent").alias("spent")),
        month=F.max("month"),
    )
    month_spine = cohort_activity.filter("month = cohort").select(
        "cohort",
        F.col("active").alias("cohort_size"),
        F.explode(F.sequence("cohort", F.lit(max_values["month"]).cast("int"))).alias(
            "month"
        ),
    )
    return month_spine.join(cohort_activity, ["cohort", "month"], "left").select(
        month_start("cohort").alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        "cohort_size",
        F.zeroifnull("active").alias("active_customers"),
        share(F.zeroifnull("active"), "cohort_size").alias("retention"),
        amount_or_zero("spent").alias("revenue"),
    )


def count_rolling_active_customers(
    lines: DataFrame, lookback_days: Sequence[int] = SCORE_RULES.days.limits
) -> DataFrame:
    """Count the distinct customers with a purchase in each lookback window, by country and day.

    A customer adds +1 on a first purchase or one after a gap longer than the lookback, and -1 when the lookback expires
    without another purchase. A running sum of these deltas gives exact counts and is cheaper than merging a daily
    sketch into every window that contains it.
    """
    purchase_days = (
        rfm.filter_dated_purchases(lines)
        .select(
            strip("country").alias("country"),
            "customer_id",
            F.unix_date("invoice_date").alias("bought"),
        )
        .distinct()
    )
    customer_window = Window.partitionBy("country", "customer_id").orderBy("bought")
    purchase_day = F.col("bought")
    purchase_days = purchase_days.withColumns(
        {
            "pause_before": purchase_day - F.lag(purchase_day).over(customer_window),
            "pause_after": F.lead(purchase_day).over(customer_window) - purchase_day,
        }
    )
    count_col_names = {lookback: f"customers_{lookback}d" for lookback in lookback_days}

    def build_delta(day: Column, deltas: dict[int, Column]) -> Column:
        return F.struct(
            day.alias("day"),
            *(
                deltas.get(lookback, F.lit(0)).alias(name)
                for lookback, name in count_col_names.items()
            ),
        )

    def gap_exceeds(gap_col: str, lookback: int) -> Column:
        return F.when(F.col(gap_col) <= lookback, 0).otherwise(1)

    entry_delta = build_delta(
        purchase_day,
        {lookback: gap_exceeds("pause_before", lookback) for lookback in lookback_days},
    )
    exit_deltas = [
        build_delta(
            purchase_day + lookback + 1,
            {lookback: -gap_exceeds("pause_after", lookback)},
        )
        for lookback in lookback_days
    ]
    sum_exprs = [F.sum(name).alias(name) for name in count_col_names.values()]
    daily_deltas, day_bounds = checkpoint_with_metrics(
        purchase_days.select(
            "country", "bought", F.inline(F.array(entry_delta, *exit_deltas))
        )
        .groupBy("country", "day")
        .agg(F.max("bought").alias("bought"), *sum_exprs),
        first=F.min("day"),
        last=F.max("bought"),
    )

    first_day, last_day = (
        F.lit(day_bounds[bound]).cast("int") for bound in ("first", "last")
    )
    date_spine = (
        daily_deltas.select("country")
        .distinct()
        .withColumn("day", F.explode(F.sequence(first_day, last_day)))
    )
    dense_deltas = date_spine.unionByName(
        daily_deltas.filter(F.col("day") <= last_day), allowMissingColumns=True
    )
    country_window = Window.partitionBy("country").orderBy("day")
    return (
        dense_deltas.groupBy("country", "day")
        .agg(*sum_exprs)
        .select(
            "country",
            F.date_from_unix_date("day").alias("as_of_date"),
            *(
                F.zeroifnull(F.sum(name).over(country_window)).alias(name)
                for name in count_col_names.values()
            ),
        )
    )
