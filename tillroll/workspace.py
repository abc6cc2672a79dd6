"""Helpers for materialising intermediate results in shared storage, so that they survive executor loss."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.sources import files

MAX_CONCURRENT_JOBS = 8
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
# The JVM never JIT-compiles a method whose bytecode exceeds this size, however often it runs.
COMPILED_METHOD_BYTES = 8_000


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty temporary directory under the checkpoint directory. It is deleted when the application exits."""
    path = f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, path)
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` and truncate the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute global aggregates in the same pass."""
    return store_with_metrics(rows, checkpoint, **aggregates)


def stage(rows: DataFrame, **options: str) -> DataFrame:
    """Materialise ``rows`` as a temporary Parquet table.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the optimiser accurate size statistics.
    Use it for invoice-line-level data and in loops, where inherited size estimates would multiply with every iteration.
    """
    path = f"{scratch_folder(rows.sparkSession, 'stage')}/rows"
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_with(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and compute global aggregates in the same pass."""
    return store_with_metrics(rows, stage, **aggregates)


def store_with_metrics(
    rows: DataFrame, store_fn: Callable[[DataFrame], DataFrame], /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise ``rows`` with ``store_fn`` and compute global aggregates in the same pass."""
    observation = Observation()
    stored_df = store_fn(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return stored_df, observation.get


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids starting a Python worker and gives the optimiser its size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit whole-stage codegen to methods the JVM can JIT-compile, unless a limit is already configured."""
    configured_limit = spark.conf.get(METHOD_LIMIT_SETTING, None)
    if configured_limit is None:
        spark.conf.set(METHOD_LIMIT_SETTING, COMPILED_METHOD_BYTES)
    try:
        yield
    finally:
        if configured_limit is None:
            spark.conf.unset(METHOD_LIMIT_SETTING)


def task_count(
    spark: SparkSession, work: float, least_per_task: float, most_per_task: float
) -> int:
    """Return the number of tasks for CPU-bound work, which AQE would under-parallelise because of its small input size.

    Uses every core as long as each task gets at least ``least_per_task``, and caps each task at ``most_per_task``.
    """
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(work / least_per_task)
    )
    return max(1, useful_parallelism, math.ceil(work / most_per_task))
