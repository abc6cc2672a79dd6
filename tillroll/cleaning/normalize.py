"""Stateless row-level cleaning transforms that work on both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import invoice_date, invoice_time
from tillroll.functions.lines import is_cancelled, price_is_credit, quantity_leq_zero
from tillroll.functions.text import fix_spelling, normal_code, strip
from tillroll.settings import TEXT_RULES, TextRules

# Maps each missing-value flag to the column it checks. Models and reports require these columns.
MISSING_VALUE_FLAGS = {
    "no_quantity": "quantity",
    "no_date": "invoice_ts",
    "no_price": "price",
    "no_customer": "customer_id",
}

# Placeholder values (lowercased) that staff enter for an unknown country.
COUNTRY_PLACEHOLDERS = ("", "missing")


def normalize_text(lines: DataFrame, rules: TextRules = TEXT_RULES) -> DataFrame:
    """Trim the text columns, uppercase the stock code and fix known typos in the description.

    ``orig_description`` holds the trimmed description before the spelling fixes.
    """
    insert_index = lines.columns.index("description") + 1
    trimmed_lines = lines.withColumns(
        {
            "invoice": strip("invoice"),
            "stock_code": normal_code(),
            "orig_description": strip("description"),
            "country": strip("country"),
        }
    )
    corrected_lines = trimmed_lines.withColumn(
        "description", fix_spelling("orig_description", rules)
    )
    return corrected_lines.select(
        *lines.columns[:insert_index], "orig_description", *lines.columns[insert_index:]
    )


def add_quality_flags(lines: DataFrame) -> DataFrame:
    """Flag cancellations, non-positive quantities, missing descriptions and credits."""
    return lines.withColumns(
        {
            "cancelled_order": is_cancelled(),
            "quantity_leq_zero": quantity_leq_zero(),
            "no_description_or_price": F.col("description").isNull(),
            "price_is_credit": price_is_credit(),
        }
    )


def split_timestamp(lines: DataFrame) -> DataFrame:
    """Add ``invoice_date`` and ``invoice_time`` columns derived from the invoice timestamp."""
    return lines.withColumns(
        {"invoice_date": invoice_date(), "invoice_time": invoice_time()}
    )


def flag_incomplete(normalized_lines: DataFrame) -> DataFrame:
    """Flag lines with a null quantity, date, price or customer, and replace country placeholders with null."""
    country = F.when(~F.lower("country").isin(*COUNTRY_PLACEHOLDERS), F.col("country"))
    flags = {
        flag: F.col(column).isNull() for flag, column in MISSING_VALUE_FLAGS.items()
    }
    return normalized_lines.withColumns(
        {"country": country, **flags, "incomplete": F.greatest(*flags.values())}
    )
