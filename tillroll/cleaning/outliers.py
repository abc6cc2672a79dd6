"""Per-product outlier detection on sale quantities and prices, to catch likely data entry errors."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import is_sale
from tillroll.functions.text import normal_code, strip
from tillroll.operators.joins import Lookup
from tillroll.operators.ordering import exact_quantiles
from tillroll.schemas import MONEY_TYPE
from tillroll.workspace import run_concurrently

LINE_COLUMNS = (
    "invoice",
    "stock_code",
    "customer_id",
    "invoice_ts",
    "quantity",
    "price",
)


def find_outlier_sales(lines: DataFrame, factor: int = 10) -> DataFrame:
    """Return one row per outlier sale and ``problem``, with the product ``quartile`` it was compared against.

    A quantity or price is an outlier if it exceeds ``factor`` times the upper quartile. A price is also an outlier if
    it is below the lower quartile divided by ``factor``. Quartiles are exact, even when sales are skewed by product.
    """
    sales = lines.filter(is_sale()).withColumns(
        {"invoice": strip("invoice"), "stock_code": normal_code()}
    )

    def compute_quartiles(value_column: str, **probabilities: float) -> DataFrame:
        return exact_quantiles(
            sales, "stock_code", value_column, interpolate=False, **probabilities
        )

    quantity_quartiles, price_quartiles = run_concurrently(
        lines.sparkSession,
        partial(compute_quartiles, "quantity", high_quantity=0.75),
        partial(compute_quartiles, "price", low_price=0.25, high_price=0.75),
    )

    def build_outlier_check(
        problem: str, larger_column: str, smaller_column: str, quartile_column: str
    ) -> Column:
        details = F.struct(
            F.lit(problem).alias("problem"),
            F.col(quartile_column).cast(MONEY_TYPE).alias("quartile"),
        )
        return F.when(
            F.col(larger_column) > F.col(smaller_column).cast("decimal(22,3)") * factor,
            details,
        )

    checks = [
        build_outlier_check(
            "quantity_high", "quantity", "high_quantity", "high_quantity"
        ),
        build_outlier_check("price_high", "price", "high_price", "high_price"),
        build_outlier_check("price_low", "low_price", "price", "low_price"),
    ]
    sales_with_quartiles = Lookup.of(
        quantity_quartiles.join(price_quartiles, "stock_code"), "stock_code"
    ).join(sales.select(*LINE_COLUMNS))
    outliers = sales_with_quartiles.filter(F.coalesce(*checks).isNotNull())
    return outliers.select(*LINE_COLUMNS, F.inline(F.array_compact(F.array(*checks))))
