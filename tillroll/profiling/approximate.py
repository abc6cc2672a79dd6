"""Approximate profiling with sketches: a single scan, bounded memory per task, and no shuffle of the values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.profiling.exact import QUARTILES, numeric_columns

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14
# A KLL sketch of this size has a rank error below 0.02% with 99% confidence.
QUANTILE_SKETCH_SIZE = 2**14


def describe_approx(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count, approximate distinct count and, if numeric, approximate quartiles."""
    numeric_cols = numeric_columns(df)

    def summarise_column(name: str) -> Column:
        # Hash first so that the sketch accepts any type and counts empty strings, which it would otherwise skip.
        hll_sketch = F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), DISTINCT_PRECISION
        )
        quartiles = F.lit(None).cast("array<double>")
        if name in numeric_cols:
            kll_sketch = F.kll_sketch_agg_double(
                F.col(name).cast("double"), QUANTILE_SKETCH_SIZE
            )
            probabilities = F.lit(list(QUARTILES.values()))
            quartiles = F.when(
                F.count(name) > 0,
                F.kll_sketch_get_quantile_double(kll_sketch, probabilities),
            )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("non_null"),
            F.hll_sketch_estimate(hll_sketch).alias("distinct_estimate"),
            *(
                F.get(quartiles, index).alias(quartile_name)
                for index, quartile_name in enumerate(QUARTILES)
            ),
        )

    return df.agg(F.array(*map(summarise_column, df.columns)).alias("columns")).select(
        F.inline("columns")
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the non-null values that occur in at least ``min_share`` of all rows, with their estimated row counts.

    The sketch is sized for an error below ``0.25 * min_share`` and the reporting threshold is ``0.75 * min_share``, so
    no value that reaches ``min_share`` is missed and no value below half of it is reported.
    """
    k = math.ceil(2 / min_share) + 1

    def estimate_top_k(name: str) -> Column:
        values = F.call_function(
            "approx_top_k", F.col(name).cast("string"), F.lit(k), F.lit(10 * k)
        )
        return F.struct(F.lit(name).alias("column_name"), values.alias("values"))

    return (
        df.agg(
            F.count("*").alias("rows"),
            F.array(*map(estimate_top_k, columns)).alias("columns"),
        )
        .select("rows", F.inline("columns"))
        .select("rows", "column_name", F.inline("values"))
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= 0.75 * min_share * F.col("rows"))
        )
        .select(
            "column_name",
            F.col("item").alias("value_text"),
            F.col("count").alias("estimated_lines"),
        )
    )
