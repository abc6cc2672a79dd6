"""Compute RFM measures, scores and segments. Raw and cleaned invoice lines give the same result."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import invoice_date
from tillroll.functions.general import first_match, null_as_false
from tillroll.functions.lines import is_cancelled, line_amount, sum_amounts
from tillroll.functions.scores import (
    descending_score,
    ascending_score,
    score_code,
    segment_name,
)
from tillroll.operators.joins import Lookup, require_unique
from tillroll.schemas import MONEY_TYPE
from tillroll.settings import SCORE_RULES, ScoreScale, ScoreRules
from tillroll.workspace import checkpoint_with_metrics

PURCHASE_COLUMNS = ("invoice", "quantity", "invoice_ts", "price", "customer_id")
MEASURE_COLUMNS = ("days_since_last_purchase", "number_of_orders", "total_spent")
SCORE_COLUMNS = ("recency", "frequency", "monetary")
CUSTOMER_COLUMNS = (
    "customer_id",
    "days_since_last_purchase",
    "recency",
    "number_of_orders",
    "frequency",
    "total_spent",
    "monetary",
    "rfm_score",
    "segment",
)


class OutOfRangeError(ValueError):
    """Raised by strict scoring when a measure is missing or outside the valid range of its scale."""


def filter_purchases(lines: DataFrame) -> DataFrame:
    """Keep the lines that count towards customer value and add ``invoice_date`` and ``amount``.

    Cancelled lines and lines without a customer ID are dropped. Credits, notes and non-positive quantities are kept.
    """
    purchases = lines.filter(F.col("customer_id").isNotNull() & ~is_cancelled())
    return purchases.withColumns(
        {"invoice_date": invoice_date(), "amount": line_amount()}
    )


def filter_dated_purchases(lines: DataFrame) -> DataFrame:
    """Return the purchases with a non-null invoice timestamp."""
    return filter_purchases(lines.filter(F.col("invoice_ts").isNotNull()))


def aggregate_purchases(purchases: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``last_purchase_date``, ``number_of_orders`` (distinct days), ``total_spent`` and extras by customer."""
    return purchases.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase_date"),
        F.count_distinct("invoice_date").alias("number_of_orders"),
        sum_amounts("amount").alias("total_spent"),
        *extra_aggs,
    )


def with_days_since_last_purchase(
    totals: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Add ``days_since_last_purchase`` relative to ``as_of``, which defaults to the latest purchase by any customer.

    The latest date is collected as a metric while checkpointing the totals, which avoids a second scan of the lines.
    """
    last_purchase_day = F.unix_date("last_purchase_date")
    checkpointed, max_values = checkpoint_with_metrics(
        totals, day=F.max(last_purchase_day)
    )
    reference_day = (
        F.lit(max_values["day"]).cast("int")
        if as_of is None
        else F.unix_date(F.lit(as_of))
    )
    return checkpointed.withColumn(
        "days_since_last_purchase", reference_day - last_purchase_day
    )


def measure(lines: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute days since last purchase, number of purchase days and total spend for each identified customer.

    If ``as_of`` is given, the measures are computed as of that date and later lines are ignored.
    """
    lines_to_date = (
        lines if as_of is None else lines.filter(~null_as_false(invoice_date() > as_of))
    )
    return with_days_since_last_purchase(
        aggregate_purchases(filter_purchases(lines_to_date)), as_of
    ).select("customer_id", *MEASURE_COLUMNS)


def score(measures: DataFrame, rules: ScoreRules = SCORE_RULES) -> DataFrame:
    """Add the recency, frequency and monetary scores, the combined ``rfm_score`` and the ``segment``."""
    if rules.strict:
        for violation in find_out_of_range_measures(measures, rules).take(1):
            raise OutOfRangeError(
                f"customer {violation.customer_id} has {violation.measure} {violation.measure_value}"
            )
    scored = measures.withColumns(
        {
            "recency": descending_score("days_since_last_purchase", rules.days.limits),
            "frequency": ascending_score("number_of_orders", rules.orders.limits),
            "monetary": ascending_score("total_spent", rules.spend.limits),
        }
    )
    score_cols = [F.col(name) for name in SCORE_COLUMNS]
    return scored.withColumns(
        {"rfm_score": score_code(*score_cols), "segment": segment_name(*score_cols)}
    )


def segment_customers(
    lines: DataFrame, rules: ScoreRules = SCORE_RULES, as_of: date | None = None
) -> DataFrame:
    """Build the customer table: one row per identified customer with a purchase, with measures, scores and segment."""
    return score(measure(lines, as_of), rules).select(*CUSTOMER_COLUMNS)


def build_segment_lookup(customers: DataFrame) -> Lookup:
    """Build a customer-to-segment lookup. Fails on duplicate customer IDs, which would duplicate lines in a join."""
    segments = Lookup.of(customers.select("customer_id", "segment"), "customer_id")
    require_unique(segments.rows, "customer_id", name="the customer table")
    return segments


def find_out_of_range_measures(
    measures: DataFrame, rules: ScoreRules = SCORE_RULES
) -> DataFrame:
    """Return one row per customer and measure whose value is missing or outside the range of its scale."""

    def build_range_check(name: str, scale: ScoreScale) -> Column:
        value = F.col(name)
        violation_cases = [
            (value.isNull(), "missing"),
            (value <= scale.floor, "below"),
            (value > scale.ceiling, "above"),
        ]
        return F.struct(
            F.lit(name).alias("measure"),
            value.cast(MONEY_TYPE).alias("measure_value"),
            first_match(violation_cases).alias("problem"),
        )

    range_checks = F.array(
        *(build_range_check(name, scale) for name, scale in rules.scales.items())
    )
    return measures.select("customer_id", F.inline(range_checks)).filter(
        F.col("problem").isNotNull()
    )
