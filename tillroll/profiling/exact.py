"""Exact completeness metrics, summary statistics and random sampling for any table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tillroll.operators.ordering import exact_quantiles
from tillroll.sources.bundles import write_bundle
from tillroll.workspace import checkpoint, run_concurrently

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATISTICS = ("mean", "std", "min_value", *QUARTILES, "max_value")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def file_row_id() -> Column:
    """Return a row ID for a table read directly from Parquet, independent of how its files are split into tasks."""
    return F.xxhash64(
        "_metadata.file_name", "_metadata.file_size", "_metadata.row_index"
    )


def sample(
    df: DataFrame, size: int = 200, seed: int = 0, place: Column | None = None
) -> DataFrame:
    """Return a uniform random sample of ``size`` rows without replacement, or all rows if there are fewer.

    Every row, including each duplicate, gets its own pseudo-random sample key, and each task keeps only its smallest
    keys. If ``place`` provides a unique row ID, no shuffle is needed. Otherwise the keys are derived from row content,
    which requires a count per row hash and makes the sample independent of partitioning and row order.
    """
    if place is not None:
        return (
            df.withColumn("_lot", F.xxhash64(F.lit(seed), place))
            .orderBy("_lot")
            .limit(size)
            .drop("_lot")
        )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(
        F.lit(seed), "*", *(df[name].isNull() for name in df.columns)
    ).alias("content")
    hashed = df.select(row_hash, F.struct("*").alias("row"))
    keys = (
        hashed.groupBy("content")
        .count()
        .select("content", F.explode(_smallest_sample_keys(size)).alias("lot"))
    )
    sampled_hashes = F.broadcast(
        keys.orderBy("lot", "content").limit(size).groupBy("content").count()
    )
    sampled_rows = (
        hashed.join(sampled_hashes, "content")
        .groupBy("content", "count")
        .agg(F.any_value("row").alias("row"))
    )
    return sampled_rows.select(
        F.inline(F.array_repeat("row", F.col("count").cast("int")))
    )


def _smallest_sample_keys(size: int) -> Column:
    """Return the ``size`` smallest exponential sample keys of a row's ``count`` copies, without generating them all.

    Successive order statistics differ by an exponential variate divided by the number of copies left (Renyi, 1953).
    """

    def spacing(i: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64("content", i), 11) + 1) / 2.0**53
        return -F.log(uniform) / (F.col("count") - i)

    indices = F.sequence(F.lit(1), F.least(F.col("count"), F.lit(size)).cast("int") - 1)
    first_key = F.array(spacing(F.lit(0)))
    keys = F.aggregate(
        indices,
        first_key,
        lambda acc, i: F.array_append(acc, F.element_at(acc, -1) + spacing(i)),
    )
    return F.when(F.least(F.col("count"), F.lit(size)) > 1, keys).otherwise(first_key)


def describe(df: DataFrame) -> DataFrame:
    """Return each column's type and non-null count and, if numeric, its mean, stddev, min, max and quartiles."""
    numeric_cols = numeric_columns(df)
    summary = df.agg(F.array(*map(_column_summary, df.schema)).alias("columns")).select(
        F.inline("columns")
    )
    if numeric_cols:
        numeric_df = df.select(*(F.col(name).cast("double") for name in numeric_cols))
        values = numeric_df.unpivot([], None, "column_name", "value")
        moments, quartiles = run_concurrently(
            df.sparkSession,
            lambda: checkpoint(summary),
            lambda: checkpoint(
                exact_quantiles(values, "column_name", "value", **QUARTILES)
            ),
        )
        profile = moments.join(F.broadcast(quartiles), "column_name", "left")
    else:
        profile = summary.withColumns(
            dict.fromkeys(QUARTILES, F.lit(None).cast("double"))
        )
    return profile.select(
        "column_name", "data_type", "row_count", "non_null", *STATISTICS
    )


def _column_summary(field: StructField) -> Column:
    value = F.col(field.name)
    statistics = dict.fromkeys(("mean", "std", "min_value", "max_value"), F.lit(None))
    if isinstance(field.dataType, NumericType):
        statistics = {
            "mean": F.avg(value.cast("double")),
            "std": F.stddev_samp(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(field.dataType.simpleString()).alias("data_type"),
        F.count("*").alias("row_count"),
        F.count(value).alias("non_null"),
        *(
            statistic.cast("double").alias(name)
            for name, statistic in statistics.items()
        ),
    )


def sample_and_profile(df: DataFrame, place: Column | None = None) -> list[DataFrame]:
    """Run ``sample`` and ``describe`` on a table concurrently and return both results."""
    return run_concurrently(
        df.sparkSession,
        lambda: checkpoint(sample(df, place=place)),
        lambda: describe(df),
    )


def write_profile(
    df: DataFrame, location: str, place: Column | None = None
) -> DataFrame:
    """Write the Descriptive bundle (a Sample and a Description of the numeric columns) and return the full profile."""
    sample_df, profile = sample_and_profile(df, place)
    numeric_profile = profile.filter(F.col("column_name").isin(numeric_columns(df)))
    write_bundle(
        {"sample": sample_df, "description": numeric_profile}, location, "descriptive"
    )
    return profile
