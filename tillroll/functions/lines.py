"""Column expressions and aggregates for invoice lines. Flags are never null; empty sums are 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.general import null_as_false
from tillroll.schemas import MONEY_TYPE


def is_cancelled() -> Column:
    """Return whether the invoice number contains an uppercase C at any position."""
    return null_as_false(F.col("invoice").contains("C"))


def is_sale() -> Column:
    """Return whether the line has a stock code, a positive quantity and price, and is not cancelled."""
    return (
        F.col("stock_code").isNotNull()
        & (F.col("quantity") > 0)
        & (F.col("price") > 0)
        & ~is_cancelled()
    )


def quantity_leq_zero() -> Column:
    """Return whether the quantity is zero or negative."""
    return null_as_false(F.col("quantity") <= 0)


def price_is_credit() -> Column:
    """Return whether the price is negative, as on a write-off."""
    return null_as_false(F.col("price") < 0)


def line_amount() -> Column:
    """Return price times quantity as an exact decimal, or null if either is null."""
    return F.col("price") * F.col("quantity")


def total(column: Column | str) -> Column:
    """Sum an integer column, treating nulls as 0."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_amounts(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, treating nulls as 0."""
    return amount_or_zero(F.sum(amount))


def amount_or_zero(amount: Column | str) -> Column:
    """Return the amount as ``MONEY_TYPE``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)
