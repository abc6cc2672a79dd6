"""Year-over-year revenue bridge: the effects of price, volume, and new and dropped products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import invoice_date, months_since_epoch, month_start
from tillroll.functions.lines import is_sale, line_amount, sum_amounts
from tillroll.functions.numbers import share
from tillroll.functions.text import normal_code, strip
from tillroll.workspace import stage_with


def revenue_bridge(lines: DataFrame) -> DataFrame:
    """Compare sales revenue year over year for each country and month, starting from the ledger's second year.

    New and dropped products are those sold in only one of the two months. For the others, ``volume_index`` values this
    year's units at last year's prices, and ``price_index`` explains the rest of the change.
    """
    keys = {
        "country": strip("country"),
        "stock_code": normal_code(),
        "month": months_since_epoch(invoice_date()),
    }
    monthly_sales, bounds = stage_with(
        lines.filter(is_sale())
        .groupBy(*(key.alias(name) for name, key in keys.items()))
        .agg(F.sum(line_amount()).alias("revenue"), F.sum("quantity").alias("units")),
        first=F.min("month") + 12,
        last=F.max("month"),
    )
    # Emit each row twice: for its own month, and as the prior-year value twelve months later.
    exploded = monthly_sales.withColumn("age", F.explode(F.lit([0, 12]))).withColumn(
        "month", F.expr("month + age")
    )

    def pivot_measure(lag: int, measure: str) -> Column:
        return F.max(F.when(F.col("age") == lag, F.col(measure))).alias(
            f"old_{measure}" if lag else measure
        )

    products = exploded.filter(
        F.col("month").between(bounds["first"], bounds["last"])
    ).groupBy(*keys)
    products = products.agg(
        *(
            pivot_measure(lag, measure)
            for lag in (0, 12)
            for measure in ("revenue", "units")
        )
    )
    is_new = F.col("old_units").isNull()
    is_dropped = F.col("units").isNull()
    revenue_at_prior_prices = F.sum(F.col("units") * share("old_revenue", "old_units"))
    return products.groupBy("country", month_start("month").alias("month_start")).agg(
        sum_amounts("revenue").alias("revenue"),
        sum_amounts("old_revenue").alias("year_ago_revenue"),
        sum_amounts(F.when(is_new, F.col("revenue"))).alias("new_revenue"),
        sum_amounts(F.when(is_dropped, F.col("old_revenue"))).alias("dropped_revenue"),
        share(
            revenue_at_prior_prices, F.sum(F.when(~is_dropped, F.col("old_revenue")))
        ).alias("volume_index"),
        share(F.sum(F.when(~is_new, F.col("revenue"))), revenue_at_prior_prices).alias(
            "price_index"
        ),
    )
