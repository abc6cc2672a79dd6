"""Ranks, running totals and exact quantiles without sorting a whole table, or a whole group, in one task."""

from collections.abc import Sequence
from decimal import MAX_PREC, Context, localcontext
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.workspace import checkpoint, create_small_table


def top_per_group(
    rows: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in column ``rank``.

    Spark also applies the per-group limit before the shuffle, so a hot group does not skew it.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= limit)


def _range_partition(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Split rows into even range partitions. The boundaries are sampled, so checkpoint to keep them stable."""
    return checkpoint(
        rows.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )


def running_totals(
    rows: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add a global cumulative sum of each amount, including the current row. ``order_by`` must have no ties.

    Each range partition is summed independently and then offset by the total of the preceding partitions. Only those
    totals, one row per shuffle partition, are collected to the driver.
    """
    partitioned = _range_partition(rows.withColumns(amounts), order_by)
    partition_sums = partitioned.groupBy("_slice").agg(
        *(F.zeroifnull(F.sum(name)).alias(f"_before_{name}") for name in amounts)
    )
    offset_rows, prefix_sums = [], [0] * len(amounts)
    with localcontext(Context(prec=MAX_PREC)):
        for partition_id, *subtotals in sorted(partition_sums.collect()):
            offset_rows.append((partition_id, *prefix_sums))
            prefix_sums = [
                prefix_sum + subtotal
                for prefix_sum, subtotal in zip(prefix_sums, subtotals)
            ]
    offsets = create_small_table(rows.sparkSession, offset_rows, partition_sums.schema)

    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = [
        (F.zeroifnull(f"_before_{name}") + F.sum(name).over(running_window)).alias(name)
        for name in amounts
    ]
    return partitioned.join(F.broadcast(offsets), "_slice").select(
        *rows.columns, *totals
    )


def exact_quantiles(
    rows: DataFrame,
    group_col: str,
    value_col: str,
    interpolate: bool = True,
    **levels: float,
) -> DataFrame:
    """Compute exact quantiles of each group's non-null values, with one row per group and one column per named level.

    With ``interpolate``, level p is the double interpolated at position ``p * (n - 1)`` of the sorted values. Without
    it, it is the smallest value with at least a fraction p of the values at or below it.

    Value counts are range-partitioned. The partition totals identify the few partitions that contain a target position,
    and only those are sorted.
    """
    value_counts = (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(group_col, value_col)
        .agg(F.count("*").alias("_count"))
    )
    partitioned = _range_partition(value_counts, [group_col, value_col])

    group_size = F.col("_values")
    positions = {
        name: (
            (group_size - 1) * level
            if interpolate
            else F.greatest(F.ceil(group_size * level) - 1, F.lit(0))
        )
        for name, level in levels.items()
    }

    def contains(position: Column) -> Column:
        return (F.col("_end") - F.col("_count") <= position) & (
            position < F.col("_end")
        )

    group_window = Window.partitionBy("_group")
    target_partitions = (
        partitioned.groupBy(
            F.col(group_col).alias("_group"), F.col("_slice").alias("_wanted")
        )
        .agg(F.sum("_count").alias("_count"))
        .withColumns(
            {
                "_end": F.sum("_count").over(group_window.orderBy("_wanted")),
                "_values": F.sum("_count").over(group_window),
            }
        )
        .filter(
            reduce(
                or_,
                (
                    contains(F.floor(position)) | contains(F.ceil(position))
                    for position in positions.values()
                ),
            )
        )
        .select(
            "_group",
            "_wanted",
            "_values",
            (F.col("_end") - F.col("_count")).alias("_start"),
        )
    )
    running_count = F.sum("_count").over(
        Window.partitionBy(group_col, "_slice").orderBy(value_col)
    )
    ranked = partitioned.join(
        target_partitions,
        F.col(group_col).eqNullSafe(F.col("_group"))
        & (F.col("_slice") == F.col("_wanted")),
    )
    ranked = ranked.withColumn("_end", F.col("_start") + running_count)

    def quantile(position: Column) -> Column:
        if not interpolate:
            return F.max(F.when(contains(position), F.col(value_col)))
        lower, upper = (
            F.max(F.when(contains(round_fn(position)), F.col(value_col))).cast("double")
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked.groupBy(group_col).agg(
        *(quantile(position).alias(name) for name, position in positions.items())
    )
