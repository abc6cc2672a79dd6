"""Queries that replay a directory of input tables through a fresh streaming job and return its final output."""

from pyspark.sql import DataFrame, SparkSession
from tillroll.sources.tables import read_ledger, read_rules
from tillroll.streaming.feed_jobs import (
    DailyCountryRevenue,
    DescriptionWinners,
    LineIngest,
    LiveReportingLines,
)
from tillroll.streaming.ledger_jobs import CsvIngest, LiveSegments
from tillroll.streaming.replay import replay_csv, replay_table
from tillroll.workspace import run_concurrently, scratch_folder


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into a table of deduplicated, normalised lines with quality flags."""
    job = LineIngest(spark, scratch_folder(spark, "line-ingest"))
    return replay_table(spark, data_dir, "invoice_feed").into(job)


def stream_reporting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the feed with the description, issue category and segment derived from the ledger."""
    root = scratch_folder(spark, "live-reporting")
    job, feed_replay = run_concurrently(
        spark,
        lambda: LiveReportingLines(
            spark, root, read_ledger(spark, data_dir), read_rules(spark, data_dir)
        ),
        lambda: replay_table(
            spark, data_dir, "invoice_feed", *LiveReportingLines.columns
        ),
    )
    return feed_replay.into(job)


def stream_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer RFM table incrementally by streaming the ledger."""
    job = LiveSegments(spark, scratch_folder(spark, "live-segments"))
    return replay_table(spark, data_dir, "invoice_lines", *job.columns).into(job)


def stream_description_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winning description of each conflicting stock code, seeded from the ledger and updated by the feed."""
    job = DescriptionWinners(
        spark, scratch_folder(spark, "live-winners"), read_rules(spark, data_dir)
    )
    feed_replay, _ = run_concurrently(
        spark,
        lambda: replay_table(spark, data_dir, "invoice_feed", *job.columns),
        lambda: job.seed(read_ledger(spark, data_dir)),
    )
    return feed_replay.into(job)


def stream_daily_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed's revenue by day and country, attributing late lines to their invoice date."""
    job = DailyCountryRevenue(spark, scratch_folder(spark, "live-revenue"))
    return replay_table(spark, data_dir, "invoice_feed", *job.columns).into(job)
