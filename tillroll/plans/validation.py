"""Control total and join cardinality checks that detect dropped or duplicated rows in a run."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.cleaning.reconciliation import Reconciliation
from tillroll.functions.lines import line_amount, total, sum_amounts
from tillroll.functions.text import normal_code
from tillroll.operators.joins import find_duplicate_keys
from tillroll.plans.reporting import ReportingRun
from tillroll.products.catalog import catalog
from tillroll.workspace import checkpoint

CONTROL_METRICS = ("row_count", "total_quantity", "amount")

# Each invariant is (source stage, target stages that must sum to it, metrics to compare).
INVARIANTS = (
    ("raw", ("cleaned",), CONTROL_METRICS),
    ("cleaned", ("reporting",), CONTROL_METRICS),
    ("cleaned", ("cancelled", "anonymous", "modelled"), CONTROL_METRICS),
    ("modelled", ("customers",), ("amount",)),
)


class ValidationError(ValueError):
    """Raised when the stage totals of a run do not reconcile."""


def validate(run: ReportingRun) -> DataFrame:
    """Return the control totals for every stage of a run. Fails if an invariant is violated."""
    totals = checkpoint(
        stage_totals(run.lines, run.cleaned, run.customers, run.reporting)
    )
    check_invariants(totals)
    return totals


def stage_totals(
    raw: DataFrame, cleaned: DataFrame, customers: DataFrame, reporting: DataFrame
) -> DataFrame:
    """Return the row count, total quantity and amount of each stage, computed from that stage's own rows."""

    def aggregate_stages(lines: DataFrame, **stage_filters: Column) -> DataFrame:
        metrics = [
            F.struct(
                F.lit(stage).alias("stage"),
                F.count_if(condition).alias("row_count"),
                total(F.when(condition, F.col("quantity"))).alias("total_quantity"),
                sum_amounts(F.when(condition, line_amount())).alias("amount"),
            )
            for stage, condition in stage_filters.items()
        ]
        return lines.agg(F.array(*metrics).alias("stages")).select(F.inline("stages"))

    all_rows = F.lit(True)
    cancelled = F.col("cancelled_order")
    anonymous = F.col("customer_id").isNull()
    subsets = {
        "cancelled": cancelled,
        "anonymous": ~cancelled & anonymous,
        "modelled": ~cancelled & ~anonymous,
    }
    spend = customers.agg(
        F.lit("customers"),
        F.count("*"),
        F.lit(None).cast("bigint"),
        sum_amounts("total_spent"),
    )
    totals = [
        aggregate_stages(raw, raw=all_rows),
        aggregate_stages(cleaned, cleaned=all_rows, **subsets),
        spend,
    ]
    return reduce(
        DataFrame.union, [*totals, aggregate_stages(reporting, reporting=all_rows)]
    )


def check_invariants(totals_df: DataFrame) -> None:
    """Raise ``ValidationError`` listing every violated invariant if the seven stage totals do not reconcile."""
    totals = {row.stage: row for row in totals_df.collect()}
    violations = [
        f"{metric} of {source} differs from that of {' + '.join(targets)} by {diff}"
        for source, targets, metrics in INVARIANTS
        for metric in metrics
        if (
            diff := float(
                Fraction(totals[source][metric])
                - sum(Fraction(totals[stage][metric]) for stage in targets)
            )
        )
    ]
    if violations:
        raise ValidationError("; ".join(violations))


def find_lookup_duplicates(
    join_name: str, lookup: DataFrame, key: str, line_counts: DataFrame
) -> DataFrame:
    """Return a lookup's duplicate join keys and the number of lines each would fan out, summed from ``line_count``."""
    lines_per_key = line_counts.groupBy(key).agg(
        F.sum("line_count").alias("matching_lines")
    )
    return (
        find_duplicate_keys(lookup, key)
        .join(lines_per_key, key, "left")
        .select(
            F.lit(join_name).alias("join_name"),
            F.col(key).cast("string").alias("key_value"),
            "lookup_rows",
            F.zeroifnull("matching_lines").alias("matching_lines"),
        )
    )


def cardinality_report(
    lines: DataFrame,
    reconciliation: Reconciliation,
    customers: DataFrame,
    product_labels: DataFrame,
) -> DataFrame:
    """Report duplicate join keys in the three lookups for the cleaned lines. A lookup not listed is safe to join."""
    customer_lines = lines.select("customer_id", F.lit(1).alias("line_count"))
    labelled_codes = product_labels.select(normal_code().alias("stock_code"))
    return (
        find_lookup_duplicates("segments", customers, "customer_id", customer_lines)
        .union(
            find_lookup_duplicates(
                "catalog", catalog(reconciliation), "stock_code", reconciliation.pairs
            )
        )
        .union(
            find_lookup_duplicates(
                "labels", labelled_codes, "stock_code", reconciliation.pairs
            )
        )
    )
