"""General-purpose column expression helpers."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def null_as_false(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this supports predicate pushdown to the scan."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def first_match(
    cases: Sequence[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching ``(condition, value)`` pair."""
    if not cases:
        return F.lit(default)
    return reduce(
        lambda acc, case: acc.when(*case), cases[1:], F.when(*cases[0])
    ).otherwise(default)


def pushdown_barrier(value: Column) -> Column:
    """Wrap the value in a generator so that downstream filters read the result instead of inlining the expression."""
    return F.explode(F.array(value))
