"""Per-column data drift between each month of the feed and the ledger, measured before the feed is merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.cleaning.normalize import normalize_text
from tillroll.functions.lines import total
from tillroll.functions.numbers import share
from tillroll.operators.ordering import running_totals
from tillroll.schemas import MONEY_TYPE
from tillroll.workspace import stage

CATEGORICAL_COLUMNS = ("stock_code", "description", "customer_id", "country")
NUMERIC_COLUMNS = ("quantity", "price")
GROUP_KEYS = ("month_start", "column_name")


def feed_drift(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return drift metrics for each ``sent_at`` month and column, using the ledger as the baseline.

    The metrics are the message count, the count of messages with a value absent from the ledger, both null rates and
    the ``distance`` between the distributions: the Kolmogorov-Smirnov statistic for quantity and price, and the total
    variation distance for the other columns. Both inputs are first aggregated to a count per value.
    """
    messages = feed.distinct().withColumn(
        "month_start", F.trunc(F.col("sent_at").cast("date"), "month")
    )
    combined = messages.select("month_start", *ledger.columns).unionByName(
        ledger, allowMissingColumns=True
    )
    unpivoted = normalize_text(combined).select(
        "month_start", F.inline(_column_value_structs())
    )
    counts = stage(
        unpivoted.groupBy(*GROUP_KEYS, "name", "number").agg(
            F.count("*").alias("lines")
        )
    )

    lines = F.col("lines")
    not_null = F.col("name").isNotNull() | F.col("number").isNotNull()
    sizes = counts.groupBy(*GROUP_KEYS).agg(
        F.sum(lines).alias("all"), total(F.when(not_null, lines)).alias("filled")
    )
    ledger_sizes = (
        sizes.filter("month_start IS NULL")
        .drop("month_start")
        .toDF("column_name", "old_all", "old_filled")
    )
    sizes = stage(
        sizes.filter("month_start IS NOT NULL").join(
            ledger_sizes, "column_name", "left"
        )
    )

    # Safe to broadcast: sizes has only one row per calendar month and column.
    distances = _categorical_distances(counts, F.broadcast(sizes)).union(
        _numeric_distances(counts, F.broadcast(sizes))
    )
    return sizes.join(distances, list(GROUP_KEYS), "left").select(
        *GROUP_KEYS,
        F.col("all").alias("feed_lines"),
        F.zeroifnull("unseen").alias("unseen_lines"),
        share(F.col("all") - F.col("filled"), "all").alias("feed_null_share"),
        share(F.col("old_all") - F.col("old_filled"), "old_all").alias(
            "ledger_null_share"
        ),
        "distance",
    )


def _column_value_structs() -> Column:
    def to_struct(column: str, string_value: Column, numeric_value: Column) -> Column:
        fields = (
            string_value.cast("string").alias("name"),
            numeric_value.cast(MONEY_TYPE).alias("number"),
        )
        return F.struct(F.lit(column).alias("column_name"), *fields)

    categorical_structs = (
        to_struct(column, F.col(column), F.lit(None)) for column in CATEGORICAL_COLUMNS
    )
    return F.array(
        *categorical_structs,
        *(to_struct(column, F.lit(None), F.col(column)) for column in NUMERIC_COLUMNS),
    )


def _unseen_count() -> Column:
    return F.sum(F.when(F.zeroifnull("old_lines") == 0, F.col("lines"))).alias("unseen")


def _categorical_distances(counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Compute the total variation distance per month and categorical column.

    Half the sum of absolute differences equals the sum of positive differences, so only the feed's values are needed.
    """
    categorical = counts.filter("name IS NOT NULL")
    baseline = categorical.filter("month_start IS NULL").selectExpr(
        "column_name", "name", "lines AS old_lines"
    )
    joined = categorical.join(sizes, list(GROUP_KEYS)).join(
        baseline, ["column_name", "name"], "left"
    )
    diff = share("lines", "filled") - share(F.zeroifnull("old_lines"), "old_filled")
    return joined.groupBy(*GROUP_KEYS).agg(
        _unseen_count(), F.sum((diff + F.abs(diff)) / 2).alias("distance")
    )


def _numeric_distances(counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic per month and numeric column.

    The empirical CDFs differ most at or just below one of the feed's values, so only those points are compared.
    """
    numeric = counts.filter("number IS NOT NULL")
    baseline_lines = total(F.when(F.col("month_start").isNull(), F.col("lines"))).alias(
        "lines"
    )
    baseline = _with_cumulative_lines(
        numeric.groupBy("column_name", "number").agg(baseline_lines), "column_name"
    )
    feed_counts = _with_cumulative_lines(
        numeric.filter("month_start IS NOT NULL"), *GROUP_KEYS
    )
    baseline = baseline.withColumnsRenamed({"lines": "old_lines", "below": "old_below"})
    joined = feed_counts.join(sizes, list(GROUP_KEYS)).join(
        baseline, ["column_name", "number"]
    )
    diff_below = share("below", "filled") - share("old_below", "old_filled")
    diff_at = share(F.expr("below + lines"), "filled") - share(
        F.expr("old_below + old_lines"), "old_filled"
    )
    return joined.groupBy(*GROUP_KEYS).agg(
        _unseen_count(),
        F.max(F.greatest(F.abs(diff_below), F.abs(diff_at))).alias("distance"),
    )


def _with_cumulative_lines(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Add ``below``, the count of lines in the same group with a smaller ``number``."""
    cumulative = running_totals(counts, [*group_cols, "number"], end=F.col("lines"))
    cumulative = stage(cumulative.withColumn("below", F.col("end") - F.col("lines")))
    offsets = cumulative.groupBy(*group_cols).agg(F.min("below").alias("start"))
    return cumulative.join(F.broadcast(offsets), list(group_cols)).selectExpr(
        *counts.columns, "below - start AS below"
    )
