"""Equal-width histograms that assign values to bins using exact bin edges."""

import math
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

from tillroll.workspace import create_small_table

HISTOGRAM_SCHEMA = (
    "measure string, bin_no int, lower_edge double, upper_edge double, members bigint"
)


def histograms(df: DataFrame, measures: Sequence[str], bins: int = 10) -> DataFrame:
    """Count the non-null values of each measure in equal-width bins between its minimum and maximum.

    Each bin includes its lower edge; the last also includes its upper edge. Empty bins are included. A constant measure
    spans its value plus and minus 0.5, and a measure without values yields no rows. Runs two global aggregations: one
    for the ranges, and one to count the values at or above each lower edge.
    """
    ranges = df.agg(
        *(F.array(F.min(name), F.max(name)).alias(name) for name in measures)
    ).first()
    bin_structs = []
    for name in measures:
        if ranges[name][0] is None:
            continue
        edges = _bin_edges(*map(Fraction, ranges[name]), bins)
        data_type = df.schema[name].dataType
        counts_at_or_above = [
            F.count_if(F.col(name) >= _ceil_to_type(edge, data_type))
            for edge in edges[:-1]
        ] + [F.lit(0)]
        bin_structs += [
            F.struct(
                F.lit(name).alias("measure"),
                F.lit(index + 1).alias("bin_no"),
                F.lit(float(edges[index])).alias("lower_edge"),
                F.lit(float(edges[index + 1])).alias("upper_edge"),
                (counts_at_or_above[index] - counts_at_or_above[index + 1]).alias(
                    "members"
                ),
            )
            for index in range(bins)
        ]
    if not bin_structs:
        return create_small_table(df.sparkSession, [], HISTOGRAM_SCHEMA)
    return df.agg(F.array(*bin_structs).alias("bars")).select(F.inline("bars"))


def _bin_edges(low: Fraction, high: Fraction, bins: int) -> list[Fraction]:
    if low == high:
        low, high = low - Fraction(1, 2), high + Fraction(1, 2)
    return [low + (high - low) * index / bins for index in range(bins + 1)]


def _ceil_to_type(edge: Fraction, data_type: DataType) -> Column:
    """Round ``edge`` up to the nearest value representable in ``data_type``, so that comparisons stay exact."""
    if isinstance(data_type, IntegralType):
        return F.lit(math.ceil(edge))
    if isinstance(data_type, DecimalType):
        return F.lit(
            Decimal(f"{math.ceil(edge * 10**data_type.scale)}e-{data_type.scale}")
        )
    nearest = float(edge)
    return F.lit(nearest if nearest >= edge else math.nextafter(nearest, math.inf))
