"""Sales by geography, month, customer segment and product category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import invoice_date, months_since_epoch, month_start
from tillroll.functions.general import all_not_null
from tillroll.functions.lines import is_cancelled, line_amount, total, sum_amounts
from tillroll.functions.text import normal_code, strip
from tillroll.operators.joins import checked_join
from tillroll.operators.ordering import top_per_group
from tillroll.plans.reporting import ReportingRun
from tillroll.workspace import checkpoint_with_metrics, stage

DIMENSIONS = {
    "by_month": "month_start",
    "by_country": "country",
    "by_segment": "segment",
}


def country_trends(lines: DataFrame) -> DataFrame:
    """Return revenue, invoice and customer counts for every country and month, with lagged and cumulative revenue."""
    monthly, bounds = checkpoint_with_metrics(
        lines.filter(F.col("invoice_ts").isNotNull() & ~is_cancelled())
        .groupBy("country", "invoice", "customer_id", invoice_date().alias("day"))
        .agg(F.sum(line_amount()).alias("revenue"))
        .groupBy(
            strip("country").alias("country"), months_since_epoch("day").alias("month")
        )
        .agg(
            F.sum("revenue").alias("revenue"),
            F.count_distinct(strip("invoice")).alias("invoices"),
            F.count_distinct("customer_id").alias("customers"),
        ),
        first=F.min("month"),
        last=F.max("month"),
    )
    months = F.sequence(*(F.lit(bounds[key]).cast("int") for key in ("first", "last")))
    month_spine = (
        monthly.select("country").distinct().withColumn("month", F.explode(months))
    )
    month_window = Window.partitionBy("country").orderBy("month_start")
    return (
        monthly.unionByName(month_spine, allowMissingColumns=True)
        .groupBy("country", month_start("month").alias("month_start"))
        .agg(
            sum_amounts("revenue").alias("revenue"),
            total("invoices").alias("invoices"),
            total("customers").alias("customers"),
        )
        .withColumns(
            {
                "previous_revenue": F.lag("revenue").over(month_window),
                "year_ago_revenue": F.lag("revenue", 12).over(month_window),
                "running_revenue": F.sum("revenue").over(month_window),
            }
        )
    )


def dashboard_totals(run: ReportingRun) -> DataFrame:
    """Aggregate the reporting lines for every combination of month, country and segment, with all subtotals.

    The cube expands each input row eightfold, so each measure is pre-aggregated as far as possible. Additive measures
    are summed per cell and customers are deduplicated per cell. Nearly all invoices fall in a single cell, so their
    counts are additive; only invoices that span several cells need a distinct count.
    """
    dim_cols = list(DIMENSIONS.values())
    orders = stage(_aggregate_orders(run))

    def cube(df: DataFrame, *measures: Column) -> DataFrame:
        grouping_flags = [
            (F.grouping(column) == 0).alias(name) for name, column in DIMENSIONS.items()
        ]
        return df.cube(*dim_cols).agg(*grouping_flags, *measures)

    counts = [total(name).alias(name) for name in ("line_count", "issue_lines")]
    amounts = [
        sum_amounts(name).alias(name) for name in ("revenue", "cancelled_amount")
    ]
    sums = cube(orders.groupBy(*dim_cols).agg(*counts, *amounts), *counts, *amounts)
    customers = cube(
        orders.select(*dim_cols, "customer_id").distinct(),
        F.count_distinct("customer_id").alias("customers"),
    )

    invoice_cells = (
        orders.filter(F.col("invoice").isNotNull())
        .select(*dim_cols, "invoice")
        .distinct()
    )
    multi_cell_invoice = F.when(
        F.count("*").over(Window.partitionBy("invoice")) > 1, F.col("invoice")
    )
    invoices = cube(
        invoice_cells.withColumn("straddler", multi_cell_invoice)
        .groupBy(*dim_cols, "straddler")
        .count(),
        (
            total(F.when(F.col("straddler").isNull(), F.col("count")))
            + F.count_distinct("straddler")
        ).alias("invoices"),
    )
    return (
        sums.unionByName(invoices, allowMissingColumns=True)
        .unionByName(customers, allowMissingColumns=True)
        .groupBy(*DIMENSIONS, *dim_cols)
        .agg(
            *counts,
            total("invoices").alias("invoices"),
            total("customers").alias("customers"),
            *amounts
        )
    )


def _aggregate_orders(run: ReportingRun) -> DataFrame:
    """Aggregate the cleaned lines by month, country, customer and invoice before joining the customer segment.

    Cancellations keep their segment but get a null invoice and customer, which excludes them from both counts.
    """
    not_cancelled = ~F.col("cancelled_order")
    month = F.trunc("invoice_date", "month")
    invoice = F.when(not_cancelled, F.col("invoice"))
    totals = run.cleaned.groupBy(
        month.alias("month_start"),
        "country",
        "customer_id",
        "cancelled_order",
        invoice.alias("invoice"),
    ).agg(
        F.count("*").alias("line_count"),
        F.count_if("issue_with_item").alias("issue_lines"),
        F.sum(line_amount()).alias("amount"),
    )
    orders = run.with_segments(totals).withColumns(
        {
            "customer_id": F.when(not_cancelled, F.col("customer_id")),
            "revenue": F.when(not_cancelled, F.col("amount")),
            "cancelled_amount": F.when(~not_cancelled, F.col("amount")),
        }
    )
    return orders.drop("cancelled_order", "amount")


def top_products(reporting: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by revenue for each country and segment, with their canonical descriptions."""
    product_cols = ["stock_code", "description"]
    sales = (
        reporting.filter(~F.col("cancelled_order") & all_not_null(*product_cols))
        .groupBy("country", "segment", *product_cols)
        .agg(
            sum_amounts(line_amount()).alias("revenue"),
            total("quantity").alias("net_quantity"),
        )
    )
    ranked = top_per_group(
        sales,
        ["country", "segment"],
        [F.desc("revenue"), *product_cols],
        top_n,
        rank="product_rank",
    )
    return ranked.select(
        "country", "segment", "product_rank", *product_cols, "revenue", "net_quantity"
    )


def category_sales(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the product count, units and revenue of non-cancelled lines per product category and month.

    ``categories`` maps each ``stock_code`` to a manually labelled or predicted ``category``. Unmatched codes get a null
    category, so the totals cover all sales. Fails on a duplicate code, which would double-count its sales.
    """
    sum_exprs = [
        total("net_quantity").alias("net_quantity"),
        sum_amounts("revenue").alias("revenue"),
    ]
    code_totals = (
        lines.filter(~is_cancelled())
        .withColumns({"net_quantity": F.col("quantity"), "revenue": line_amount()})
        .groupBy(
            normal_code().alias("stock_code"),
            F.trunc(invoice_date(), "month").alias("month_start"),
        )
        .agg(*sum_exprs)
    )
    categorised = checked_join(
        code_totals,
        categories.select("stock_code", "category"),
        ["stock_code"],
        "many_to_one",
    )
    return categorised.groupBy("category", "month_start").agg(
        F.count("stock_code").alias("products"), *sum_exprs
    )
