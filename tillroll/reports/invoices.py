"""Invoice headers and cancellation matching, derived from the raw lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.cleaning.normalize import normalize_text
from tillroll.functions.dates import invoice_date
from tillroll.functions.general import all_not_null
from tillroll.functions.lines import is_cancelled, line_amount, sum_amounts
from tillroll.functions.text import normal_code, strip
from tillroll.operators.asof import as_of_join
from tillroll.operators.joins import Lookup
from tillroll.operators.small_groups import GroupPartitioner
from tillroll.workspace import stage


def invoice_headers(lines: DataFrame) -> DataFrame:
    """Return one row per invoice, with its totals and whether its lines have a consistent customer, country and date."""

    def is_consistent(column: str) -> Column:
        return F.min(column).eqNullSafe(F.max(column))

    def count_products(df: DataFrame) -> DataFrame:
        return df.groupBy("invoice").agg(
            F.count_distinct("stock_code").alias("product_count")
        )

    invoiced_lines = lines.filter(F.col("invoice").isNotNull())
    totals = (
        invoiced_lines.groupBy(
            "invoice", "customer_id", "country", invoice_date().alias("day")
        )
        .agg(
            F.min("invoice_ts").alias("opened"),
            F.count("*").alias("lines"),
            F.sum(line_amount()).alias("amount"),
        )
        .withColumns({"invoice": strip("invoice"), "country": strip("country")})
        .groupBy("invoice")
        .agg(
            F.min("opened").alias("opened_ts"),
            *(
                F.when(is_consistent(column), F.min(column)).alias(column)
                for column in ("customer_id", "country")
            ),
            F.sum("lines").alias("line_count"),
            sum_amounts("amount").alias("amount"),
            (
                is_consistent("customer_id")
                & is_consistent("country")
                & is_consistent("day")
            ).alias("consistent"),
        )
    )
    # Count distinct products separately, so that the only shuffle at invoice-product grain carries no other columns.
    codes = invoiced_lines.select(
        strip("invoice").alias("invoice"), normal_code().alias("stock_code")
    )
    product_counts = GroupPartitioner.of(codes, "invoice").summarise(
        codes, count_products
    )
    return totals.join(product_counts.hint("merge"), "invoice").select(
        "invoice",
        is_cancelled().alias("cancelled_order"),
        "opened_ts",
        "customer_id",
        "country",
        "line_count",
        "product_count",
        "amount",
        "consistent",
    )


def match_cancellations(lines: DataFrame) -> DataFrame:
    """As-of join each cancelled line to the same customer's latest purchase of that product up to that time, if any."""
    join_keys = ["customer_id", "stock_code"]
    columns = ["invoice", "stock_code", "customer_id", "invoice_ts", "quantity"]
    cancellations = stage(
        normalize_text(lines.filter(F.col("invoice").contains("C"))).select(*columns)
    )

    sales = lines.filter(
        ~is_cancelled()
        & (F.col("quantity") > 0)
        & all_not_null("invoice", *join_keys, "invoice_ts")
    )
    # Few purchases are ever cancelled, so a semi join filters out the rest before the sort.
    candidates = Lookup.of(
        cancellations.select(*join_keys).distinct(), *join_keys
    ).join(normalize_text(sales), "left_semi")
    purchases = candidates.groupBy(*join_keys, "invoice_ts", "invoice").agg(
        F.sum("quantity").alias("quantity")
    )

    return as_of_join(
        cancellations, purchases, join_keys, "invoice_ts", "purchase"
    ).select(
        *columns,
        F.col("purchase.invoice").alias("purchase_invoice"),
        F.col("purchase.invoice_ts").alias("purchase_ts"),
        F.col("purchase.quantity").alias("purchased_quantity"),
        F.datediff(invoice_date(), F.col("purchase.invoice_ts").cast("date")).alias(
            "days_between"
        ),
    )
