"""Data quality reports for the analysts who maintain the cleaning rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.cleaning.reconciliation import Reconciliation
from tillroll.functions.text import words

# Maps each quality flag on the cleaned lines to the output column that holds its line count.
FLAG_COUNT_COLUMNS = {
    "cancelled_order": "cancelled_lines",
    "issue_with_item": "issue_lines",
    "quantity_leq_zero": "non_positive_lines",
    "no_description_or_price": "undescribed_lines",
    "price_is_credit": "credit_lines",
}


def count_by_issue_category(reconciliation: Reconciliation) -> DataFrame:
    """Return the distinct note count, line count, distinct product count and net quantity per issue category."""
    return (
        reconciliation.mapping.filter(F.col("issue_category").isNotNull())
        .groupBy("issue_category")
        .agg(
            F.count_distinct("repaired_description").alias("note_count"),
            F.sum("line_count").alias("line_count"),
            F.count_distinct("stock_code").alias("product_count"),
            F.sum("net_quantity").alias("net_quantity"),
        )
    )


def find_keyword_candidates(reconciliation: Reconciliation) -> DataFrame:
    """Return each word in the unclassified notes, with the number of notes and lines it would match as a keyword."""
    return (
        reconciliation.mapping.filter(
            F.col("issue_category") == reconciliation.rules.fallback_category
        )
        .groupBy(F.col("repaired_description").alias("note"))
        .agg(F.sum("line_count").alias("line_count"))
        .withColumn("word", F.explode(F.array_distinct(words("note"))))
        .groupBy("word")
        .agg(
            F.count("*").alias("note_count"),
            F.sum("line_count").alias("line_count"),
            F.min("note").alias("example_note"),
        )
    )


def count_flags_by_month(cleaned_lines: DataFrame) -> DataFrame:
    """Count the lines per calendar month with each quality flag, no flags, no customer or a rewritten description."""
    return cleaned_lines.groupBy(
        F.trunc("invoice_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("line_count"),
        *(
            F.count_if(flag).alias(count_column)
            for flag, count_column in FLAG_COUNT_COLUMNS.items()
        ),
        F.count_if(~F.greatest(*FLAG_COUNT_COLUMNS)).alias("unflagged_lines"),
        F.count_if(F.col("customer_id").isNull()).alias("anonymous_lines"),
        F.count_if(~F.equal_null("description", "orig_description")).alias(
            "rewritten_lines"
        ),
    )
