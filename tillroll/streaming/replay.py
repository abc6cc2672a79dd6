"""Replay stored data as a stream of micro-batches, to backfill or test a streaming job."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillroll.sources.csv_import import read_text
from tillroll.sources.tables import read_table, table_path
from tillroll.streaming.job import StreamJob, file_stream_reader
from tillroll.workspace import scratch_folder, task_count

DEFAULT_BATCHES = 3
# Target minimum and maximum number of input rows per state store partition.
ROWS_PER_STATE_PARTITION = (25_000, 100_000_000)


class Replay(NamedTuple):
    """A stream of stored data and, if its size is known, the recommended number of state partitions."""

    stream: DataFrame
    state_partitions: int | None = None

    def into(self, job: StreamJob) -> DataFrame:
        """Run a job over the whole stream and return its final output table."""
        return job.run(self.stream, state_partitions=self.state_partitions)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *columns: str,
    num_batches: int = DEFAULT_BATCHES,
) -> Replay:
    """Replay an input table or selected columns. It is read in place, or first split into a copy if it has too few files."""
    df = read_table(spark, data_dir, name).select(*columns or "*")
    source_path = table_path(data_dir, name)
    row_count = df.count()
    if len(df.inputFiles()) < max(num_batches, 2):
        source_path = f"{scratch_folder(spark, 'replay')}/{name}"
        df.write.option(
            "maxRecordsPerFile", math.ceil(row_count / num_batches)
        ).parquet(source_path)
        df = spark.read.schema(df.schema).parquet(source_path)
    stream_df = (
        _rate_limited_reader(df, num_batches).schema(df.schema).parquet(source_path)
    )
    return Replay(stream_df, task_count(spark, row_count, *ROWS_PER_STATE_PARTITION))


def replay_csv(
    spark: SparkSession, csv_dir: str, num_batches: int = DEFAULT_BATCHES
) -> Replay:
    """Replay the CSV files under a directory as a stream of text lines."""
    return Replay(
        read_text(
            _rate_limited_reader(read_text(spark.read, csv_dir), num_batches), csv_dir
        )
    )


def _rate_limited_reader(static_df: DataFrame, num_batches: int) -> DataStreamReader:
    return file_stream_reader(
        static_df.sparkSession,
        max(1, math.ceil(len(static_df.inputFiles()) / num_batches)),
    )
