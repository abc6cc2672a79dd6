"""Product name history as a type 2 slowly changing dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.cleaning.normalize import normalize_text
from tillroll.functions.dates import invoice_date
from tillroll.functions.general import pushdown_barrier, all_not_null
from tillroll.functions.text import is_upper_case
from tillroll.operators.ordering import top_per_group
from tillroll.settings import TEXT_RULES, TextRules


def build_name_history(lines: DataFrame, rules: TextRules = TEXT_RULES) -> DataFrame:
    """Return one row per stock code and period of consecutive trading days with the same most frequent product name.

    ``valid_to`` is the first day of the next period, or null for the current one. Each window partition holds one row
    per trading day, so its size is bounded by the date range.
    """
    name_counts = (
        normalize_text(
            lines.filter(all_not_null("stock_code", "description", "invoice_ts")), rules
        )
        .select(
            "stock_code",
            invoice_date().alias("day"),
            pushdown_barrier(F.col("description")).alias("description"),
        )
        .filter(is_upper_case("description"))
        .groupBy("stock_code", "day", "description")
        .count()
    )
    daily_names = top_per_group(
        name_counts, ["stock_code", "day"], [F.desc("count"), "description"], 1
    )

    day_window = Window.partitionBy("stock_code").orderBy("day")
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    period_starts = daily_names.withColumns(
        {
            "renamed": ~F.col("description").eqNullSafe(
                F.lag("description").over(day_window)
            ),
            "days_left": F.count("*").over(full_window)
            - F.row_number().over(day_window)
            + 1,
        }
    ).filter("renamed")
    return period_starts.select(
        "stock_code",
        F.col("day").alias("valid_from"),
        F.lead("day").over(day_window).alias("valid_to"),
        "description",
        (F.col("days_left") - F.lead("days_left", default=0).over(day_window)).alias(
            "trading_days"
        ),
    )
