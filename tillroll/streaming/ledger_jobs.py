"""Streaming jobs for file sources: CSV exports and ledger lines. Rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.customers.rfm import PURCHASE_COLUMNS, filter_purchases
from tillroll.plans.customer_table import CustomerTable, purchase_histories
from tillroll.settings import SCORE_RULES, ScoreRules
from tillroll.sources.csv_import import Loaded, load_log, parse
from tillroll.streaming.job import CommittingJob


class CsvIngest(CommittingJob):
    """Loads each CSV file in a ``read_text`` stream once, using that file's header. Outputs the per-file load log."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.commit(batch_id, **parse(batch_df)._asdict())

    def loaded(self) -> Loaded:
        """Return the parsed lines and quarantined records committed so far."""
        return Loaded(
            self.log.read("lines").drop("batch"),
            self.log.read("quarantine").drop("batch"),
        )

    def read(self) -> DataFrame:
        return load_log(self.loaded())


class LiveSegments(CommittingJob):
    """Maintains each customer's RFM metrics, scores and segment. Inactive customers lose recency but are never evicted."""

    columns = PURCHASE_COLUMNS

    def __init__(self, spark: SparkSession, root: str, rules: ScoreRules = SCORE_RULES):
        super().__init__(spark, root)
        self.customers = CustomerTable(spark, root, rules)

    def transform(self, source_df: DataFrame) -> DataFrame:
        return purchase_histories(filter_purchases(source_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.customers.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.customers.read()
