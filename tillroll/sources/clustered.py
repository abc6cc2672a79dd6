"""Parquet tables clustered by key, for key lookups without a full scan.

Rows are sorted by a hash bucket of their key and written in small row groups. Readers push down a filter on the buckets
of the requested keys, and Parquet uses its min/max statistics to skip the remaining data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import shard
from tillroll.operators.joins import Lookup, estimate_row_bytes
from tillroll.workspace import checkpoint_with_metrics, stage

BUCKET_COLUMN = "key_bucket"
NUM_BUCKETS = 65_536
# Adjacent buckets are written to the same file to keep each row group's min/max range narrow.
BUCKETS_PER_RUN = 16
WRITE_OPTIONS = {
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}


def _bucket(key: str) -> Column:
    return shard(key, NUM_BUCKETS)


def cluster_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition and sort rows by key bucket for writing with ``WRITE_OPTIONS``. AQE splits a hot key across files."""
    bucketed_df = rows.withColumn(BUCKET_COLUMN, _bucket(key)).withColumn(
        "_run", F.floor(F.col(BUCKET_COLUMN) / BUCKETS_PER_RUN)
    )
    return (
        bucketed_df.hint("rebalance", "_run")
        .drop("_run")
        .sortWithinPartitions(BUCKET_COLUMN)
    )


def fetch(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of a table clustered by ``key`` whose key appears in ``batch``, using a null-safe semi join."""
    keys_df = batch.select(key).distinct()
    keys_df, metrics = checkpoint_with_metrics(
        keys_df,
        size=F.sum(estimate_row_bytes(keys_df)),
        buckets=F.collect_set(_bucket(key)),
    )
    # Filter only below this threshold: with more buckets, no row groups would be skipped.
    if len(metrics["buckets"]) < NUM_BUCKETS / 8:
        stored = stored.filter(
            f"{BUCKET_COLUMN} IN ({', '.join(map(str, metrics['buckets'] or [-1]))})"
        )
    return Lookup(keys_df, (key,), metrics["size"] or 0, null_safe=True).join(
        stored.drop(BUCKET_COLUMN), "left_semi"
    )


class BatchLookup:
    """A lookup table reused across micro-batches. If it is too large to broadcast, each batch fetches only its keys."""

    def __init__(self, whole: Lookup):
        self.whole = whole
        self.stored = (
            None
            if whole.is_broadcast
            else stage(cluster_by_key(whole.rows, whole.keys[0]), **WRITE_OPTIONS)
        )

    def for_batch(self, batch: DataFrame) -> Lookup:
        """Return a lookup containing every row that can match the batch."""
        if self.stored is None:
            return self.whole
        join_keys = self.whole.keys
        return Lookup.of(
            fetch(self.stored, batch, join_keys[0]),
            *join_keys,
            null_safe=self.whole.null_safe,
        )
