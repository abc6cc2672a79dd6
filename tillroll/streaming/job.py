"""Base classes for streaming jobs with exactly-once batches and one root directory for tables and checkpoints."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillroll.sources.batches import BatchLog
from tillroll.workspace import create_small_table

# State outgrows the heap, so it is kept in RocksDB. With changelog checkpointing, each batch uploads only its changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Batch ID for a table's initial contents. Micro-batch IDs start at 0.
INITIAL_BATCH_ID = -1

_START_LOCK = Lock()


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a file stream reader that accepts files of any age. By default Spark skips files over a week old."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


class StreamJob(ABC):
    """A streaming query that writes to a table. When restarted with the same root, it resumes from its checkpoint."""

    # Columns to select from the source.
    columns: tuple[str, ...] = ("*",)

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def transform(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may keep state across micro-batches."""
        return source_df

    @abstractmethod
    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return the writer for the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last committed batch."""

    def start(
        self,
        source_df: DataFrame,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as "1 minute"; without one, process available data and stop.

        ``state_partitions`` defaults to one per core and cannot be changed after the first start.
        """
        writer = self.sink(self.transform(source_df.select(*self.columns)))
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        spark = source_df.sparkSession
        num_partitions = state_partitions or spark.sparkContext.defaultParallelism
        with _START_LOCK:
            state_conf = {
                name: spark.conf.get(name, None) or value
                for name, value in STATE_SETTINGS.items()
            }
            with _session_settings(
                spark,
                {**state_conf, "spark.sql.shuffle.partitions": str(num_partitions)},
            ):
                return writer.start(checkpointLocation=f"{self.root}/_checkpoint")

    def run(
        self,
        source_df: DataFrame,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> DataFrame:
        """Start the job, await termination and return the output table, which is empty if no data has ever arrived."""
        self.start(source_df, trigger_interval, state_partitions).awaitTermination()
        return self.read()


class AppendingJob(StreamJob):
    """An append-only job that writes the Parquet table ``<root>/lines`` using Spark's exactly-once file sink."""

    _schema: StructType | None = None

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        self._schema = stream_df.schema
        return stream_df.writeStream.format("parquet").option(
            "path", f"{self.root}/lines"
        )

    def read(self) -> DataFrame:
        return self.spark.read.load(
            f"{self.root}/lines", format="parquet", schema=self._schema
        )


class CommittingJob(StreamJob):
    """A job that commits its batches to a ``BatchLog``, for upserts or atomic writes to multiple tables."""

    # Clustering key of each table that batches look up rows in.
    keys: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.log = BatchLog(spark, root, keys=self.keys)

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch of new or updated rows."""

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.outputMode("update").foreachBatch(self._store_once)

    def run(
        self,
        source_df: DataFrame,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> DataFrame:
        self.start(source_df, trigger_interval, state_partitions).awaitTermination()
        if self.log.last_batch() is None:
            self.store(
                self.transform(create_small_table(self.spark, [], source_df.schema)),
                INITIAL_BATCH_ID,
            )
        return self.read()

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.log.has(batch_id):
            # The job stopped between its own commit and Spark's. Evaluate the batch only to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch_id)


@contextmanager
def _session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query copies them on start, so they can be restored right after."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
