"""Date and time expressions. Timestamps are TIMESTAMP_NTZ, and results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def invoice_date() -> Column:
    """Return the date part of the invoice timestamp."""
    return F.col("invoice_ts").cast("date")


def invoice_time() -> Column:
    """Format the invoice time as ``HH:mm:ss``. ``date_format`` would shift times in the session time zone's DST gap."""
    seconds_sql = "bigint(cast(invoice_ts - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS INTERVAL SECOND))"
    padded_numbers = F.expr(
        "array" + str(tuple(f"{number:02}" for number in range(60)))
    )
    hour, minute, second = (
        F.get(padded_numbers, F.expr(f"int({seconds_sql} {part_sql})"))
        for part_sql in ("div 3600 % 24", "div 60 % 60", "% 60")
    )
    return F.concat(hour, F.lit(":"), minute, F.lit(":"), second)


def months_since_epoch(date: Column | str) -> Column:
    """Return the number of calendar months since January 1970, for use in month arithmetic and sequences."""
    return (F.year(date) - 1970) * 12 + F.month(date) - 1


def month_start(month_index: Column | str) -> Column:
    """Return the first day of the month for a ``months_since_epoch`` value."""
    return F.add_months(F.date_from_unix_date(F.lit(0)), month_index)
