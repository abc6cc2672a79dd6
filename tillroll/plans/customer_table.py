"""An incrementally maintained customer table that merges new lines without rereading historical ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.customers import rfm
from tillroll.functions.general import first_match
from tillroll.functions.lines import amount_or_zero, sum_amounts
from tillroll.plans.feed import message_ids, empty_messages, filter_new_messages
from tillroll.settings import SCORE_RULES, ScoreRules
from tillroll.sources.batches import BatchLog, latest_per_key
from tillroll.workspace import checkpoint, run_concurrently


def purchase_histories(purchases: DataFrame) -> DataFrame:
    """Aggregate the per-customer state needed for scoring: ``purchase_dates`` and ``total_spent``.

    Dates are distinct, so state size is bounded by the number of days, not lines. Also supports streaming DataFrames.
    """
    dates = F.collect_set("invoice_date").alias("purchase_dates")
    return purchases.groupBy("customer_id").agg(
        dates, sum_amounts("amount").alias("total_spent")
    )


def _aggregate_by_day(purchases: DataFrame) -> DataFrame:
    """Pre-aggregate by customer and day, which is much cheaper than running ``collect_set`` over every line."""
    return purchases.groupBy("customer_id", "invoice_date").agg(
        F.sum("amount").alias("amount")
    )


class CustomerTable:
    """Customer purchase histories, upserted by customer ID.

    A batch reads and writes only the affected customers. Recency, and therefore the scores, depend on the latest
    purchase across all customers, so they are computed at read time and stay current without rewriting any rows.
    """

    def __init__(self, spark: SparkSession, root: str, rules: ScoreRules = SCORE_RULES):
        self.log = BatchLog(spark, root, keys={"customers": "customer_id"})
        self.rules = rules

    def create(self, lines: DataFrame) -> None:
        """Store the ledger's customers as batch 0, unless the table already exists."""
        if not self.log.has(0):
            self.upsert(
                purchase_histories(_aggregate_by_day(rfm.filter_purchases(lines))), 0
            )

    def merge(self, feed: DataFrame) -> None:
        """Merge purchases from the feed, skipping messages that have already been processed."""
        purchases = rfm.filter_purchases(feed).select(
            "message_id", "customer_id", "invoice_date", "amount"
        )
        messages = filter_new_messages(purchases, self.log)
        if messages is None:
            return
        updates = checkpoint(purchase_histories(_aggregate_by_day(messages)))
        existing = latest_per_key(self.log.fetch("customers", updates), ["customer_id"])
        previous = existing.selectExpr(
            "customer_id",
            "purchase_dates AS earlier_dates",
            "total_spent AS earlier_spend",
        )
        merged = updates.join(previous, "customer_id", "left").select(
            "customer_id",
            F.coalesce(
                F.array_union("earlier_dates", "purchase_dates"), "purchase_dates"
            ).alias("purchase_dates"),
            (amount_or_zero("earlier_spend") + F.col("total_spent")).alias(
                "total_spent"
            ),
        )
        self.upsert(merged, self.log.last_batch() + 1, messages)

    def upsert(
        self, histories: DataFrame, batch_id: int, messages: DataFrame | None = None
    ) -> None:
        """Commit the full updated histories of the given customers, along with the IDs of the processed messages."""
        processed_ids = (
            empty_messages(self.log) if messages is None else message_ids(messages)
        )
        self.log.commit(
            batch_id,
            customers=histories.withColumn("changed_in", F.lit(batch_id)),
            messages=processed_ids,
        )
        if self.log.snapshot_due():
            self.compact()

    def compact(self) -> None:
        """Rewrite the table, keeping only the latest row for each customer."""
        self.log.snapshot(
            customers=self._histories(), messages=message_ids(self.log.read("messages"))
        )

    def read(self, up_to: int | None = None) -> DataFrame:
        """Return each customer's RFM metrics, scores and segment, optionally as of batch ``up_to``."""
        return self._scored(up_to).select(*rfm.CUSTOMER_COLUMNS)

    def changes_since(self, batch_id: int) -> DataFrame:
        """Return the current table with each customer's segment as of ``batch_id`` and the change type since then."""
        current, baseline = run_concurrently(
            self.log.spark, self._scored, lambda: self._scored(batch_id)
        )
        previous = baseline.select(
            "customer_id",
            F.col("segment").alias("previous_segment"),
            F.lit(True).alias("known"),
        )
        change_kind = first_match(
            [
                (F.col("known").isNull(), "inserted"),
                (F.col("changed_in") > batch_id, "updated"),
            ],
            "carried",
        )
        joined = current.join(previous, "customer_id", "left")
        return joined.select(
            *rfm.CUSTOMER_COLUMNS, "previous_segment", change_kind.alias("change_kind")
        )

    def _histories(self, up_to: int | None = None) -> DataFrame:
        return latest_per_key(self.log.read("customers", up_to), ["customer_id"])

    def _scored(self, up_to: int | None = None) -> DataFrame:
        totals = self._histories(up_to).select(
            "customer_id",
            F.array_max("purchase_dates").alias("last_purchase_date"),
            F.size("purchase_dates").cast("bigint").alias("number_of_orders"),
            "total_spent",
            "changed_in",
        )
        return rfm.score(rfm.with_days_since_last_purchase(totals), self.rules)
