"""Helpers for consuming the feed of new lines, which has at-least-once delivery."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import months_since_epoch, month_start
from tillroll.sources.batches import BatchLog
from tillroll.workspace import stage_with


def empty_messages(log: BatchLog) -> DataFrame:
    """Return an empty ``messages`` table, for a batch that did not come from the feed."""
    return log.spark.range(0).toDF("message_id")


def message_ids(messages: DataFrame) -> DataFrame:
    """Return a batch's ``messages`` table, sorted so that later batches can skip IDs outside their own range."""
    return messages.select("message_id").sortWithinPartitions("message_id")


def filter_new_messages(feed: DataFrame, log: BatchLog) -> DataFrame | None:
    """Return the deduplicated messages not yet in the log's ``messages`` table, or None if there are none."""
    in_range = F.col("message_id").between(
        *feed.agg(F.min("message_id"), F.max("message_id")).first()
    )
    unprocessed = feed.distinct().join(
        log.read("messages").filter(in_range), "message_id", "left_anti"
    )
    messages, metrics = stage_with(unprocessed, count=F.count("*"))
    return messages if metrics["count"] else None


def monthly_batches(feed: DataFrame) -> Iterator[DataFrame]:
    """Split the feed into one batch per calendar month of ``sent_at``, oldest first."""
    for (month,) in sorted(
        feed.select(months_since_epoch("sent_at")).distinct().collect()
    ):
        start, end = (
            month_start(F.lit(month + offset)).cast("timestamp_ntz")
            for offset in (0, 1)
        )
        yield feed.filter((F.col("sent_at") >= start) & (F.col("sent_at") < end))
