"""Export the profile, customer and product tables as CSV sheets with business headers, for analysts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import require_unique
from tillroll.schemas import BUSINESS_HEADERS, MONEY_TYPE
from tillroll.sources.bundles import label, write_bundle

DESCRIBED_COLUMNS = ("quantity", "price", "customer_id")
# Maps each profile statistic to its label in the Description sheet.
STATISTIC_NAMES = {
    "non_null": "count",
    "mean": "mean",
    "std": "std",
    "min_value": "min",
    "p25": "25%",
    "p50": "50%",
    "p75": "75%",
    "max_value": "max",
}


def write_descriptive_sheets(
    sample: DataFrame, profile: DataFrame, location: str
) -> dict[str, DataFrame]:
    """Write the Descriptive bundle: a Sample sheet of raw lines and a Description sheet with one row per statistic."""
    statistics = F.create_map(
        *(
            expr
            for key, name in STATISTIC_NAMES.items()
            for expr in (F.lit(name), F.col(key))
        )
    )
    long_df = profile.select(
        "column_name", F.posexplode(statistics).alias("place", "Statistic", "value")
    )
    columns = (
        F.max(F.when(F.col("column_name") == name, F.col("value"))).alias(name)
        for name in DESCRIBED_COLUMNS
    )
    description = (
        long_df.coalesce(1)
        .groupBy("place", "Statistic")
        .agg(*columns)
        .orderBy("place")
        .drop("place")
    )
    return _write_sheets(
        {"sample": sample, "description": description}, location, "descriptive"
    )


def write_support_sheets(
    customers: DataFrame, products: DataFrame, location: str
) -> dict[str, DataFrame]:
    """Write the Support bundle with its Customers and Products sheets. Fails on a duplicate ``customer_id``."""
    require_unique(customers, "customer_id", name="the customer table")
    return _write_sheets(
        {"customers": customers, "products": products}, location, "support"
    )


def _write_sheets(
    tables: Mapping[str, DataFrame], location: str, bundle: str
) -> dict[str, DataFrame]:
    renamed_tables = {
        name: df.withColumnsRenamed(BUSINESS_HEADERS) for name, df in tables.items()
    }
    return write_bundle(renamed_tables, location, bundle, as_csv=True)


def control_totals(**bundles: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, non-null count and sum of values (or string lengths) for each column of each sheet.

    Recipients can reconcile the sheets against these totals. Only the row count is reported for a sample sheet.
    """

    def build_column_totals(name: str, sheet: DataFrame) -> Column:
        columns = []
        for position, (header, dtype) in enumerate(sheet.dtypes, 1):
            value = F.lit(None) if name == "sample" else sheet[header]
            amount = (F.length(value) if dtype == "string" else value).cast(
                dtype if dtype == "double" else MONEY_TYPE
            )
            include_totals = F.lit(name != "sample")
            columns.append(
                F.struct(
                    F.lit(header).alias("header"),
                    F.lit(position).alias("column_no"),
                    F.count("*").alias("row_count"),
                    F.when(include_totals, F.count(value)).alias("filled"),
                    F.when(
                        include_totals, F.zeroifnull(F.sum(amount).cast("double"))
                    ).alias("control_total"),
                )
            )
        return F.array(*columns).alias("columns")

    manifests = (
        sheet.agg(build_column_totals(name, sheet)).select(
            F.lit(label(bundle)).alias("bundle"),
            F.lit(label(name)).alias("label"),
            F.inline("columns"),
        )
        for bundle, sheets in bundles.items()
        for name, sheet in sheets.items()
    )
    return reduce(DataFrame.unionByName, manifests)
