"""Streaming jobs for the live feed of invoice lines.

Redelivered messages and late events can arrive with unbounded delay and must still be handled, so there are no
watermarks. All message IDs stay in the state store, at a few bytes each, evenly distributed across its partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.cleaning.normalize import add_quality_flags, normalize_text
from tillroll.cleaning.reconciliation import Reconciliation
from tillroll.cleaning.variants import (
    PAIR_KEY_COLUMNS,
    merge_pair_totals,
    aggregate_pair_totals,
    filter_variants,
    winners,
)
from tillroll.customers.rfm import segment_customers, build_segment_lookup
from tillroll.functions.dates import invoice_date
from tillroll.functions.lines import is_cancelled, line_amount, sum_amounts
from tillroll.functions.text import strip
from tillroll.operators.joins import Lookup
from tillroll.settings import SCORE_RULES, TEXT_RULES, ScoreRules, TextRules
from tillroll.sources.batches import latest_per_key
from tillroll.sources.clustered import BatchLookup
from tillroll.streaming.job import INITIAL_BATCH_ID, AppendingJob, CommittingJob
from tillroll.workspace import checkpoint, run_concurrently


def deduplicate_messages(feed_df: DataFrame) -> DataFrame:
    """Deduplicate messages by ``message_id`` across all micro-batches."""
    return feed_df.dropDuplicates(["message_id"])


class LineIngest(AppendingJob):
    """Ingests deduplicated, normalised messages with quality flags. Descriptions are not reconciled."""

    def __init__(self, spark: SparkSession, root: str, rules: TextRules = TEXT_RULES):
        super().__init__(spark, root)
        self.rules = rules

    def transform(self, source_df: DataFrame) -> DataFrame:
        normalized_df = normalize_text(
            deduplicate_messages(source_df), self.rules
        ).withColumn("invoice_date", invoice_date())
        return add_quality_flags(normalized_df).drop("no_description_or_price")


class LiveReportingLines(CommittingJob):
    """Enriches messages with the ledger's description, issue category and segment, and flags pairs not in the ledger."""

    columns = ("message_id", "invoice", *PAIR_KEY_COLUMNS, "customer_id", "country")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        ledger_df: DataFrame,
        description_rules: DataFrame,
        text_rules: TextRules = TEXT_RULES,
        score_rules: ScoreRules = SCORE_RULES,
    ):
        super().__init__(spark, root)
        self.rules = text_rules

        def build_pair_lookup() -> BatchLookup:
            mapping_df = Reconciliation.of(
                ledger_df, description_rules, text_rules
            ).mapping
            changed_description = F.nullif("final_description", "description").alias(
                "final_description"
            )
            lookup_df = mapping_df.select(
                *PAIR_KEY_COLUMNS, changed_description, "issue_category", "line_count"
            )
            return BatchLookup(Lookup.of(lookup_df, *PAIR_KEY_COLUMNS, null_safe=True))

        self.pairs, self.segments = run_concurrently(
            spark,
            build_pair_lookup,
            lambda: BatchLookup(
                build_segment_lookup(segment_customers(ledger_df, score_rules))
            ),
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        return normalize_text(deduplicate_messages(source_df), self.rules)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.commit(batch_id, lines=self._enriched(checkpoint(batch_df)))

    def read(self) -> DataFrame:
        return self.log.read("lines").drop("batch")

    def _enriched(self, batch_df: DataFrame) -> DataFrame:
        with_descriptions_df = self.pairs.for_batch(batch_df).join(batch_df)
        with_segments_df = self.segments.for_batch(batch_df).join(with_descriptions_df)
        return with_segments_df.select(
            "message_id",
            "invoice",
            "stock_code",
            F.coalesce("final_description", "description").alias("description"),
            "orig_description",
            "issue_category",
            F.col("line_count").isNull().alias("new_pair"),
            "customer_id",
            "segment",
        )


class DescriptionWinners(CommittingJob):
    """Maintains the winning description of each conflicting stock code. A batch recomputes only the affected codes."""

    columns = ("message_id", "invoice", *PAIR_KEY_COLUMNS, "quantity")
    keys = {"pairs": "stock_code"}

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        description_rules: DataFrame,
        rules: TextRules = TEXT_RULES,
    ):
        super().__init__(spark, root)
        self.description_rules = description_rules
        self.rules = rules

    def seed(self, ledger_df: DataFrame) -> None:
        """Initialise the tables from a ledger before the first batch. No-op if a batch has already been committed."""
        if self.log.last_batch() is None:
            pair_totals_df = checkpoint(aggregate_pair_totals(ledger_df, self.rules))
            self.log.commit(
                INITIAL_BATCH_ID,
                pairs=pair_totals_df,
                winners=winners(pair_totals_df, self.description_rules),
            )

    def transform(self, source_df: DataFrame) -> DataFrame:
        return deduplicate_messages(source_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        merged_df = delta_df = checkpoint(aggregate_pair_totals(batch_df, self.rules))
        if self.log.last_batch() is not None:
            merged_df = merge_pair_totals(
                self.log.fetch("pairs", filter_variants(delta_df))
                .drop("batch")
                .unionByName(delta_df)
            )
        self.log.commit(
            batch_id, pairs=delta_df, winners=winners(merged_df, self.description_rules)
        )
        if self.log.snapshot_due():
            self.log.snapshot(
                pairs=merge_pair_totals(self.log.read("pairs")), winners=self.read()
            )

    def read(self) -> DataFrame:
        return latest_per_key(self.log.read("winners"), ["stock_code"])


class DailyCountryRevenue(CommittingJob):
    """Maintains line count, revenue and cancelled amount per day and country. Late lines update their day's totals."""

    columns = ("message_id", "invoice", "quantity", "invoice_ts", "price", "country")

    def transform(self, source_df: DataFrame) -> DataFrame:
        lines_df = source_df.filter(F.col("invoice_ts").isNotNull()).select(
            "message_id",
            invoice_date().alias("invoice_date"),
            strip("country").alias("country"),
            is_cancelled().alias("cancelled"),
            line_amount().alias("amount"),
        )
        return (
            deduplicate_messages(lines_df)
            .groupBy("invoice_date", "country")
            .agg(
                F.count("*").alias("line_count"),
                sum_amounts(F.when(~F.col("cancelled"), F.col("amount"))).alias(
                    "revenue"
                ),
                sum_amounts(F.when(F.col("cancelled"), F.col("amount"))).alias(
                    "cancelled_amount"
                ),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.commit(batch_id, totals=batch_df)
        if self.log.snapshot_due():
            self.log.snapshot(totals=self.read())

    def read(self) -> DataFrame:
        return latest_per_key(self.log.read("totals"), ["invoice_date", "country"])
