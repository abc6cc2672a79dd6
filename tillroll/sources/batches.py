"""Incremental Parquet tables with exactly-once batch commits.

A batch writes ``<root>/<table>/batch=<n>/kind=changes`` for each of its tables, then a commit marker under
``<root>/_commits``. Readers see only committed batches, so an interrupted batch is invisible and can be retried.
A ``snapshot`` rewrites the tables in full, and readers start from the latest one. Nothing is ever deleted; directories
older than a snapshot can be left to the storage retention policy. Concurrent writers are not supported.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.ordering import top_per_group
from tillroll.sources import clustered, files
from tillroll.sources.tables import write_table
from tillroll.workspace import run_concurrently

logger = logging.getLogger(__name__)

CHANGES, SNAPSHOT = "changes", "snapshot"
# Commit markers are grouped into numbered directories so that finding the latest stays cheap for long-running streams.
MARKERS_PER_FOLDER = 250


class BatchLog:
    """Commit log for the tables under one root directory, whose batches are committed atomically.

    ``keys`` maps each clustered table to its clustering key. ``completions`` maps a table to a transform that produces
    its stored form. The transform runs after clustering, so derived columns are not shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        batches_per_snapshot: int = 16,
        keys: Mapping[str, str] | None = None,
        completions: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.batches_per_snapshot = batches_per_snapshot
        self.keys = keys or {}
        self.completions = completions or {}
        self._schemas: dict[str, StructType] = {}

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, or None if there are no commits."""
        return next((batch_id for batch_id, _ in self._newest_first()), None)

    def has(self, batch_id: int) -> bool:
        """Return whether this batch, or a later one, has already been committed."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and batch_id <= last_batch_id

    def commit(self, batch_id: int, **tables: DataFrame) -> None:
        """Atomically append a batch of rows to each table. Batch IDs must be increasing."""
        if self.has(batch_id):
            raise ValueError(f"batch {batch_id} of {self.root} is committed already")
        self._write(batch_id, CHANGES, tables)

    def batch_count(self) -> int:
        """Return the number of commits that a reader has to combine."""
        return len(self._live())

    def snapshot_due(self) -> bool:
        """Return whether enough batches have accumulated to compact them into a snapshot."""
        return self.batch_count() > self.batches_per_snapshot

    def snapshot(self, **tables: DataFrame) -> None:
        """Write a full snapshot of every table as of the latest batch, unless one already exists."""
        batch_id, kind = self._live()[-1]
        if kind != SNAPSHOT:
            self._write(batch_id, SNAPSHOT, tables)

    def read(self, table: str, up_to: int | None = None) -> DataFrame:
        """Read a table, optionally as of batch ``up_to``. The ``batch`` column identifies the batch that wrote each row."""
        return self._stored(table, up_to).drop(clustered.BUCKET_COLUMN)

    def fetch(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Like ``read``, but return only the rows of a clustered table whose key appears in ``keys_df``."""
        return clustered.fetch(self._stored(table), keys_df, self.keys[table])

    def _stored(self, table: str, up_to: int | None = None) -> DataFrame:
        paths = [
            files.escape_glob(self._path(table, batch_id, kind))
            for batch_id, kind in self._live(up_to)
        ]
        if not paths:
            raise FileNotFoundError(f"nothing has been committed to {self.root}")
        reader = self.spark.read.option("basePath", f"{self.root}/{table}")
        if table in self._schemas:
            reader = reader.schema(self._schemas[table])
        return reader.parquet(*paths).drop("kind")

    def _path(self, table: str, batch_id: int, kind: str) -> str:
        return f"{self.root}/{table}/batch={batch_id}/kind={kind}"

    def _newest_first(self) -> Iterator[tuple[int, str]]:
        """Yield the batch ID and kind of every commit, newest first."""
        for marker_dir in sorted(
            files.list_names(self.spark, f"{self.root}/_commits"), key=int, reverse=True
        ):
            markers = (
                name.split(".")
                for name in files.list_names(
                    self.spark, f"{self.root}/_commits/{marker_dir}"
                )
            )
            yield from sorted(
                ((int(batch_id), kind) for batch_id, kind in markers), reverse=True
            )

    def _live(self, up_to: int | None = None) -> list[tuple[int, str]]:
        """Return the active commits, oldest first: the latest snapshot, if any, and all later changes."""
        active_commits = []
        for batch_id, kind in self._newest_first():
            if up_to is None or batch_id <= up_to:
                active_commits.append((batch_id, kind))
                if kind == SNAPSHOT:
                    break
        return active_commits[::-1]

    def _write(self, batch_id: int, kind: str, tables: dict[str, DataFrame]) -> None:
        def write_partition(table: str, df: DataFrame) -> None:
            key = self.keys.get(table)
            path = self._path(table, batch_id, kind)
            df, options = (
                (clustered.cluster_by_key(df, key), clustered.WRITE_OPTIONS)
                if key
                else (df, {})
            )
            if table in self.completions:
                df = self.completions[table](df)
            self._schemas[table] = write_table(df, path, **options).schema

        run_concurrently(
            self.spark,
            *(partial(write_partition, table, df) for table, df in tables.items()),
        )
        files.create_marker(
            self.spark,
            f"{self.root}/_commits/{batch_id // MARKERS_PER_FOLDER}/{batch_id}.{kind}",
        )
        logger.info("committed the %s of batch %d to %s", kind, batch_id, self.root)


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Resolve a log's rows as upserts, keeping the row from the latest batch for each key."""
    return top_per_group(df, keys, [F.desc("batch")], 1, rank="_age").drop(
        "_age", "batch"
    )
