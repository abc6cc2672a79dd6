"""Helpers for measuring execution cost from Spark task metrics."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class ExecutionMetrics(NamedTuple):
    shuffled_rows: int
    shuffled_bytes: int
    written_rows: int
    written_bytes: int
    task_memory: int


def measure_execution(
    spark: SparkSession, workload: Callable[[], object]
) -> ExecutionMetrics:
    """Measure ``workload``, evaluating any DataFrame it returns. ``task_memory`` is the highest peak of any task."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        if isinstance(result := workload(), DataFrame):
            result.write.format("noop").mode("append").save()
    finally:
        sc.removeJobTag(job_tag)

    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    stages = [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
    task_lists = [
        jvm_sc.statusStore().taskList(
            stage.stageId(), stage.attemptId(), stage.numTasks()
        )
        for stage in stages
    ]
    task_metrics = [
        tasks.apply(i).taskMetrics()
        for tasks in task_lists
        for i in range(tasks.size())
    ]
    return ExecutionMetrics(
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
        sum(stage.outputRecords() for stage in stages),
        sum(stage.outputBytes() for stage in stages),
        max(
            metrics.get().peakExecutionMemory()
            for metrics in task_metrics
            if metrics.isDefined()
        ),
    )


def generate_distinct_lines(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate synthetic invoice lines in a single partition, with 20 lines per invoice and no duplicates."""
    return spark.range(0, num_rows, 1, 1).selectExpr(
        "string(id div 20) AS invoice",
        "string(id * 7 % 499) AS stock_code",
        "upper(md5(stock_code)) AS description",
        "pmod(xxhash64(id), 50) + 1 AS quantity",
        "TIMESTAMP_NTZ '2023-01-01 00:00:00' + (id div 20) * INTERVAL 1777 SECONDS AS invoice_ts",
        "cast(id * 7 % 499 + 1 AS decimal(18,3)) AS price",
        "id div 20 % 97 AS customer_id",
        "'Aldermark' AS country",
    )
