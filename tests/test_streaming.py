"""Tests that streaming jobs produce exactly-once results when interrupted just before or after a commit."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_tables_equal, get_expected_result
from tillroll.schemas import TABLE_SCHEMAS
from tillroll.sources import files
from tillroll.sources.tables import read_ledger, read_rules, table_path
from tillroll.streaming.feed_jobs import (
    DailyCountryRevenue,
    DescriptionWinners,
    LineIngest,
    LiveReportingLines,
)
from tillroll.streaming.ledger_jobs import LiveSegments


def land_table_batches(data_dir: str, table_name: str, landing_dir: Path):
    """Write a table to ``landing_dir`` as two shuffled Parquet batches, yielding after each."""
    rows = pq.read_table(table_path(data_dir, table_name))
    shuffled_indices = random.Random(8).sample(range(len(rows)), len(rows))
    for batch_id in range(2):
        pq.write_table(
            rows.take(shuffled_indices[batch_id::2]),
            landing_dir / f"{batch_id}.parquet",
        )
        yield


def land_csv_batches(data_dir: str, landing_dir: Path):
    """Write the CSV exports to ``landing_dir`` in two batches, yielding after each."""
    csv_lines = (
        pq.read_table(table_path(data_dir, "invoice_csv"))
        .sort_by("line_no")
        .to_pandas()
    )
    exports = list(csv_lines.groupby("file_name")["raw_text"])
    for batch_id in range(2):
        for file_name, lines in exports[batch_id::2]:
            (landing_dir / file_name).write_text("\n".join(lines), encoding="utf-8")
        yield


def run_with_restarts(monkeypatch, job, source, batches):
    """Run a job, failing the first batch just after its commit and the second just before, and restart each time."""
    original_commit = files.create_marker
    failure_points = ["after", "before"]

    def commit_with_failure(spark, path):
        failure_point = failure_points.pop(0) if failure_points else None
        if failure_point != "before":
            original_commit(spark, path)
        if failure_point:
            raise InterruptedError(f"stopped {failure_point} the commit")

    monkeypatch.setattr(files, "create_marker", commit_with_failure)
    for _ in batches:
        with pytest.raises(StreamingQueryException, match="stopped"):
            job.run(source, state_partitions=2)
    job.log.batches_per_snapshot = 1
    return job.run(source, state_partitions=2)


def seeded_winners(spark, root, data_dir):
    job = DescriptionWinners(spark, root, read_rules(spark, data_dir))
    job.seed(read_ledger(spark, data_dir))
    job.seed(read_ledger(spark, data_dir))
    return job


def live_reporting(spark, root, data_dir):
    return LiveReportingLines(
        spark, root, read_ledger(spark, data_dir), read_rules(spark, data_dir)
    )


@pytest.mark.parametrize(
    "result, table, build",
    [
        (
            "stream_daily_country_revenue",
            "invoice_feed",
            lambda spark, root, _: DailyCountryRevenue(spark, root),
        ),
        (
            "stream_rfm_segments",
            "invoice_lines",
            lambda spark, root, _: LiveSegments(spark, root),
        ),
        ("stream_description_winners", "invoice_feed", seeded_winners),
        ("stream_reporting_lines", "invoice_feed", live_reporting),
    ],
)
def test_restarted_job_counts_rows_exactly_once(
    spark, awkward_data, tmp_path_factory, monkeypatch, result, table, build
):
    landing_dir = tmp_path_factory.mktemp("in")
    root = tmp_path_factory.mktemp("table")
    source = spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(str(landing_dir))
    job = build(spark, str(root), awkward_data)
    actual = run_with_restarts(
        monkeypatch, job, source, land_table_batches(awkward_data, table, landing_dir)
    )
    assert_tables_equal(actual, get_expected_result(result, awkward_data))


def test_restarted_job_appends_messages_exactly_once(
    spark, awkward_data, tmp_path_factory
):
    landing_dir = tmp_path_factory.mktemp("in")
    root = tmp_path_factory.mktemp("table")
    source = spark.readStream.schema(TABLE_SCHEMAS["invoice_feed"]).parquet(
        str(landing_dir)
    )
    job = LineIngest(spark, str(root))
    # Deleting these log entries simulates a crash just after the sink commit in batch 0, and just before it in batch 1.
    log_dirs_by_batch = [
        ["_checkpoint/commits"],
        ["_checkpoint/commits", "lines/_spark_metadata"],
    ]
    for batch_id, _ in enumerate(
        land_table_batches(awkward_data, "invoice_feed", landing_dir)
    ):
        job.run(source, state_partitions=2)
        for log_dir in log_dirs_by_batch[batch_id]:
            (root / log_dir / str(batch_id)).unlink()
            (root / log_dir / f".{batch_id}.crc").unlink(missing_ok=True)
    assert_tables_equal(
        job.run(source, state_partitions=2),
        get_expected_result("stream_ingest_lines", awkward_data),
    )


@pytest.mark.parametrize(
    "job, table", [(LineIngest, "invoice_feed"), (LiveSegments, "invoice_lines")]
)
def test_job_with_no_input_returns_empty_table(spark, tmp_path_factory, job, table):
    source = spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(
        str(tmp_path_factory.mktemp("in"))
    )
    assert job(spark, str(tmp_path_factory.mktemp("table"))).run(source).isEmpty()
