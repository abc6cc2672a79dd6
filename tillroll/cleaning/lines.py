"""The line cleaning pipeline, plus optional deduplication and imputation steps that it does not apply itself."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.cleaning.normalize import (
    add_quality_flags,
    normalize_text,
    split_timestamp,
)
from tillroll.cleaning.reconciliation import Reconciliation
from tillroll.functions.general import all_not_null
from tillroll.functions.lines import is_cancelled
from tillroll.operators.asof import as_of_join, prefilter_events
from tillroll.operators.joins import Lookup, find_duplicate_keys
from tillroll.operators.small_groups import GroupPartitioner
from tillroll.operators.sparse_joins import build_bloom_filter, split_by_bloom_filter
from tillroll.schemas import CLEANED_LINE_TYPES
from tillroll.workspace import checkpoint, stage

LINE_KEY_COLUMNS = ("invoice", "stock_code", "invoice_ts", "quantity")


def clean(
    lines: DataFrame, reconciliation: Reconciliation, *passthrough_columns: str
) -> DataFrame:
    """Return one cleaned line per raw line, keeping any ``passthrough_columns``. Nothing is dropped or imputed."""
    reconciled_lines = reconciliation.apply(normalize_text(lines, reconciliation.rules))
    return split_timestamp(add_quality_flags(reconciled_lines)).select(
        *CLEANED_LINE_TYPES, *passthrough_columns
    )


def deduplicate(lines: DataFrame) -> DataFrame:
    """Deduplicate raw lines and count each one's ``copies``. Lines must match exactly, except for stock code case.

    A line with a unique hash has no duplicates and skips the shuffle. Only candidate duplicates are shuffled and
    compared on all columns.
    """

    def count_copies(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))

    hashed_lines = lines.withColumn("stock_code", F.upper("stock_code")).withColumn(
        "_hash", F.xxhash64(*lines.columns)
    )
    partitioner = GroupPartitioner.of(hashed_lines, "_hash")
    duplicate_hashes = partitioner.summarise(
        hashed_lines.select("_hash"),
        lambda hashes: find_duplicate_keys(hashes, "_hash"),
    )
    candidates, unique_lines = split_by_bloom_filter(
        hashed_lines, checkpoint(build_bloom_filter(duplicate_hashes, "_hash")), "_hash"
    )
    unique_with_counts = unique_lines.withColumn("copies", F.lit(1).cast("bigint"))
    return unique_with_counts.union(
        partitioner.summarise(candidates, count_copies)
    ).drop("_hash")


def build_description_fill_lookup(reconciliation: Reconciliation) -> Lookup:
    """Build a lookup of fill values for the stock codes that have lines with a null description.

    ``candidates`` counts the code's distinct non-empty descriptions. ``filled_description`` is set only if there is
    exactly one.
    """
    candidate = F.when(
        F.col("stock_code").isNotNull() & (F.col("final_description") != ""),
        F.col("final_description"),
    )
    candidates_by_code = (
        reconciliation.voted.select("stock_code", "final_description")
        .distinct()
        .groupBy("stock_code")
        .agg(
            F.when(F.count(candidate) == 1, F.min(candidate)).alias(
                "filled_description"
            ),
            F.count(candidate).alias("candidates"),
            F.bool_or(F.col("final_description").isNull()).alias("has_gaps"),
        )
    )
    return Lookup.of(
        candidates_by_code.filter("has_gaps").drop("has_gaps"),
        "stock_code",
        null_safe=True,
    )


def fill_descriptions(lines: DataFrame, reconciliation: Reconciliation) -> DataFrame:
    """Return the lines with a null description after cleaning, filled where the product has exactly one candidate."""
    null_description_lines = normalize_text(
        lines.filter(F.col("description").isNull())
    ).select(*LINE_KEY_COLUMNS)
    return build_description_fill_lookup(reconciliation).join(
        null_description_lines, "inner"
    )


def with_latest_sale(unpriced_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """As-of join normalized ``unpriced_lines`` to their product's latest sale in the raw ``lines``.

    Adds a ``sale`` struct with the timestamp and price of that sale.
    """
    raw_sales = lines.filter(
        (F.col("price") > 0)
        & ~is_cancelled()
        & all_not_null("stock_code", "invoice_ts")
    )
    sales = normalize_text(raw_sales).select("stock_code", "invoice_ts", "price")
    candidate_sales = prefilter_events(
        unpriced_lines, sales, ["stock_code"], "invoice_ts"
    )
    return as_of_join(
        unpriced_lines, candidate_sales, ["stock_code"], "invoice_ts", "sale"
    )


def impute_prices(lines: DataFrame) -> DataFrame:
    """Return the lines with a null price, each imputed from its product's latest sale as of the line's timestamp.

    If several sales share the latest timestamp, the lowest price is used.
    """
    unpriced_lines = stage(
        normalize_text(lines.filter(F.col("price").isNull())).select(*LINE_KEY_COLUMNS)
    )
    return with_latest_sale(unpriced_lines, lines).select(
        *LINE_KEY_COLUMNS,
        F.col("sale.price").alias("imputed_price"),
        F.col("sale.invoice_ts").alias("donor_ts")
    )
