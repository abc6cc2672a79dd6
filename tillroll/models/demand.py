"""Monthly demand forecasts per product, backtested on the ledger's final months."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import invoice_date, months_since_epoch, month_start
from tillroll.functions.general import all_not_null
from tillroll.functions.lines import is_sale, total
from tillroll.functions.text import normal_code
from tillroll.workspace import stage

# Exponential decay per month, used to weight a product's share of all lines.
MONTHLY_DECAY = 0.87
# Most products sell on few lines of very uneven size. Their monthly median is about this many lines below their mean.
MEDIAN_SHORTFALL = 0.5


def backtest_demand(lines_df: DataFrame, holdout_months: int = 3) -> DataFrame:
    """Return actual, year-ago and forecast units for each of the last ``holdout_months`` and each product sold earlier.

    The forecast uses only sales before the holdout period. It multiplies the product's recent share of all lines by the
    forecast total line count and the product's average units per line. Counting lines keeps one very large order from
    skewing later months. It targets the median, which minimises absolute error, so forecasts sum to slightly below the total.
    """
    monthly_df = stage(
        lines_df.filter(is_sale() & all_not_null("invoice_ts"))
        .groupBy(
            normal_code().alias("stock_code"),
            months_since_epoch(invoice_date()).alias("month"),
        )
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
    )
    lines_by_month = dict(monthly_df.groupBy("month").agg(F.sum("lines")).collect())
    holdout_start = max(lines_by_month, default=0) - holdout_months + 1
    history = {
        month: count for month, count in lines_by_month.items() if month < holdout_start
    }
    last_train_month = max(history, default=0)
    month = F.col("month")
    weighted_lines = (
        sum(
            count * MONTHLY_DECAY ** (last_train_month - train_month)
            for train_month, count in history.items()
        )
        or 1
    )

    def sum_before_holdout(value: Column) -> Column:
        return F.sum(F.when(month < holdout_start, value))

    def build_forecast(target_month: int) -> Column:
        product_share = (
            sum_before_holdout(
                F.col("lines") * F.pow(MONTHLY_DECAY, last_train_month - month)
            )
            / weighted_lines
        )
        forecast_lines = F.greatest(
            product_share * _forecast_total_lines(history, target_month)
            - MEDIAN_SHORTFALL,
            F.lit(0.0),
        )
        return F.struct(
            month_start(F.lit(target_month)).alias("month_start"),
            total(F.when(month == target_month, F.col("units"))).alias("actual_units"),
            total(F.when(month == target_month - 12, F.col("units"))).alias(
                "year_ago_units"
            ),
            (
                forecast_lines
                * sum_before_holdout(F.col("units"))
                / sum_before_holdout(F.col("lines"))
            ).alias("forecast_units"),
        )

    forecasts = F.array(
        *map(build_forecast, range(holdout_start, holdout_start + holdout_months))
    ).alias("outlooks")
    products_df = monthly_df.groupBy("stock_code").agg(
        F.min(month).alias("since"), forecasts
    )
    return products_df.filter(F.col("since") < holdout_start).select(
        "stock_code", F.inline("outlooks")
    )


def _forecast_total_lines(history: Mapping[int, int], target_month: int) -> float:
    """Return the year-ago month's line count times year-over-year growth, or the recent average if that month is missing."""
    recent_months = sorted(history)[-12:]
    if target_month - 12 not in history:
        return sum(history[month] for month in recent_months) / max(
            len(recent_months), 1
        )
    comparable_months = [month for month in recent_months if month - 12 in history]
    current_total, prior_total = (
        sum(history[month - lag] for month in comparable_months) for lag in (0, 12)
    )
    return history[target_month - 12] * (
        current_total / prior_total if comparable_months else 1
    )
