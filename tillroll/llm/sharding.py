"""Deterministic shuffle into equal-sized shards, using only native Spark expressions.

Rows are numbered in sort key order, and a Feistel network permutes the row numbers. Both the mapping from row number to
shard and slot and its inverse are computed arithmetically, without storing the permutation. See Black and
Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.general import as_column
from tillroll.llm.columns import let, unique_column_name, with_struct_fields
from tillroll.sources import files
from tillroll.workspace import stage

PERMUTATION_ROUNDS = 8
ROWS_PER_FILE = 100_000
# ``monotonically_increasing_id`` stores a row's offset within its partition in this many low bits.
PARTITION_OFFSET_BITS = 33


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of the integers from 0 to ``size - 1``."""

    size: int
    seed: int = 0

    @property
    def _side(self) -> int:
        """The radix that splits a value into two Feistel halves: the smallest whose square is at least ``size``."""
        return math.isqrt(max(self.size, 1) - 1) + 1

    def forward(self, index: Column) -> Column:
        """Return the permuted position of an index."""

        def feistel_round(state: Column, round_key: Column) -> Column:
            left = _integer_divide(state, self._side)
            right = state % self._side
            return right * self._side + F.pmod(
                left + self._noise(right, round_key), self._side
            )

        return self._walk(index, range(PERMUTATION_ROUNDS), feistel_round)

    def backward(self, position: Column) -> Column:
        """Return the original index of a permuted position."""

        def inverse_round(state: Column, round_key: Column) -> Column:
            left = _integer_divide(state, self._side)
            right = state % self._side
            return (
                F.pmod(right - self._noise(left, round_key), self._side) * self._side
                + left
            )

        return self._walk(position, range(PERMUTATION_ROUNDS)[::-1], inverse_round)

    def _noise(self, half: Column, round_key: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("bigint"), round_key, half), self._side
        )

    def _walk(
        self,
        start: Column,
        round_keys: range,
        round_fn: Callable[[Column, Column], Column],
    ) -> Column:
        """Cycle-walk: apply the network until the value is in range. No out-of-range value is visited twice."""

        def apply_network(state: Column) -> Column:
            return F.aggregate(F.lit(list(round_keys)), state, round_fn)

        def walk_step(state: Column, _: Column) -> Column:
            return F.when(state < self.size, state).otherwise(apply_network(state))

        def walk_until_in_range(initial: Column) -> Column:
            steps = F.array_repeat(initial, self._side**2 - self.size)
            return F.when(initial < self.size, initial).otherwise(
                F.aggregate(steps, initial, walk_step)
            )

        return let(apply_network(start.cast("bigint")), walk_until_in_range)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    order_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Add ``row_number`` (in ``order_by`` order), ``shard`` and ``slot`` columns, all zero-based and contiguous.

    Shard sizes differ by at most one row. The result depends only on the rows and the seed, not on file layout or
    partitioning. The default order is ``doc_id``, nulls first, then a hash of the whole row. Duplicate rows each get
    their own slot, and rows with null or empty text are treated like any other. Empty input gives empty output.
    Existing columns with the output names are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_df, row_count = _add_row_numbers(
        df, ["doc_id", _row_hash(df)] if order_by is None else order_by
    )

    def to_shard_and_slot(position: Column) -> Column:
        return F.struct(
            (position % num_shards).cast("int").alias("shard"),
            _integer_divide(position, num_shards).alias("slot"),
        )

    return with_struct_fields(
        numbered_df,
        let(
            Permutation(row_count, seed).forward(F.col("row_number")), to_shard_and_slot
        ),
    )


def _row_hash(df: DataFrame) -> Column:
    """Return a hash of all columns whose types Spark can hash."""
    hashable_cols = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return F.xxhash64(*(f"`{name.replace('`', '``')}`" for name in hashable_cols))


def _add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Number the rows within range partitions, then offset each partition by the row count of those before it.

    Range boundaries come from sampling, so the partitions are materialized to keep them stable. Ties are broken by
    source partition ID, which spreads even heavily duplicated rows across partitions.
    """
    sort_key_col = unique_column_name(df, "sort_key")
    row_id_col = unique_column_name(df, "place")
    keyed_df = df.withColumn(
        sort_key_col, F.struct(*map(as_column, order_by), F.spark_partition_id())
    )
    sorted_df = keyed_df.repartitionByRange(sort_key_col).sortWithinPartitions(
        sort_key_col
    )
    staged_df = stage(
        sorted_df.withColumn(row_id_col, F.monotonically_increasing_id()).drop(
            sort_key_col
        )
    )

    partition_id = F.shiftright(row_id_col, PARTITION_OFFSET_BITS).cast("int")
    counts = dict(staged_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(counts.get(i, 0) for i in range(max(counts, default=0) + 1)),
    ]
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[partition_id]
    return (
        staged_df.withColumn(
            "row_number", offset + F.col(row_id_col) % 2**PARTITION_OFFSET_BITS
        ).drop(row_id_col),
        offsets[-1],
    )


def row_number_at(
    shard: Column, slot: Column, num_rows: int, num_shards: int, seed: int = 0
) -> Column:
    """Return the ``row_number`` that ``assign_shards`` maps to a shard and slot, for a table of ``num_rows`` rows."""
    return Permutation(num_rows, seed).backward(
        slot.cast("bigint") * num_shards + shard
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write rows as Parquet partitioned by shard. Reading a shard's files in name order gives its rows in slot order.

    Each shard is written by multiple tasks, even when there are few shards. Existing output at the path is moved aside.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    with files.replacing(sharded_df.sparkSession, path) as staging_path:
        sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
            "shard"
        ).parquet(staging_path)
