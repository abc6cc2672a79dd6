"""High-cardinality aggregations, which output nearly as many rows as they read, with bounded task sizes.

Spark partially aggregates each input partition before the shuffle. When few rows merge, that holds the whole partition
in memory and saves nothing. This module repartitions first, choosing the number of tasks from the row count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import HOT_KEY_LOAD_FACTOR, estimate_key_counts
from tillroll.workspace import task_count

TASK_ROWS_SETTING = "spark.tillroll.taskRows"
DEFAULT_TASK_ROWS = 1_000_000


def required_task_count(df: DataFrame, row_count: float) -> int:
    """How many tasks it takes to sort or aggregate so many rows in memory, by ``spark.tillroll.taskRows``."""
    return task_count(
        df.sparkSession, row_count, _rows_per_task(df) / 50, _rows_per_task(df)
    )


def _rows_per_task(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


@dataclass(frozen=True)
class GroupPartitioner:
    """Partitions a table by ``key`` into ``tasks`` partitions. ``hot`` holds the hashes of keys too skewed for that."""

    key: str
    tasks: int
    hot: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, key: str, fan_out: int = 1) -> GroupPartitioner:
        """Build a partitioner sized for ``df``, where each row expands to ``fan_out`` rows in its task."""
        row_count = df.count() * fan_out
        hot_threshold = _rows_per_task(df) * HOT_KEY_LOAD_FACTOR
        key_counts = (
            estimate_key_counts(df, key)
            .groupBy(F.xxhash64(key))
            .agg(F.sum("line_count").alias("rows"))
        )
        hot_keys = (
            key_counts.filter(F.col("rows") * fan_out > hot_threshold).collect()
            if row_count > hot_threshold
            else []
        )
        return cls(
            key,
            required_task_count(df, row_count),
            tuple(key_hash for key_hash, _ in hot_keys),
        )

    def summarise(
        self, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Compute ``aggregate(df)`` after repartitioning. ``aggregate`` must never combine rows with different keys.

        Rows with the same key stay adjacent, so they compress well. Hot keys are left to Spark's default plan, which
        partially aggregates them before the shuffle.
        """
        if not self.hot:
            return aggregate(df.repartition(self.tasks, self.key))
        is_hot = F.xxhash64(self.key).isin(*self.hot)
        return aggregate(df.filter(~is_hot).repartition(self.tasks, self.key)).union(
            aggregate(df.filter(is_hot))
        )
