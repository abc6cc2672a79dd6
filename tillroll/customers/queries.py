"""Customer queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.customers import alternatives, distribution, history, rfm, survival
from tillroll.sources.tables import read_ledger


def rfm_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's days since last purchase, number of purchase days and total spend."""
    return rfm.measure(read_ledger(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary scores and the resulting segment."""
    return rfm.segment_customers(read_ledger(spark, data_dir))


def rfm_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or out-of-range measures; an empty result means strict scoring will pass."""
    return rfm.find_out_of_range_measures(rfm_measures(spark, data_dir))


def rfm_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers in ten equal-width bins of recency, frequency and spend."""
    return distribution.build_measure_histograms(rfm_measures(spark, data_dir))


def rfm_histogram_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers in ten equal-width bins of frequency and spend, excluding the long tails."""
    return distribution.build_trimmed_histograms(rfm_measures(spark, data_dir))


def rfm_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by score, to check whether the fixed thresholds still fit the data."""
    return distribution.count_customers_by_score(rfm_segments(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customer count, spend and average purchase behaviour by segment."""
    return distribution.summarize_segments(rfm_segments(spark, data_dir))


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spend, with their cumulative share of total spend."""
    return distribution.spend_concentration(rfm_segments(spark, data_dir))


def rfm_quartile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment customers by quartile, alongside the fixed-threshold segment."""
    return alternatives.score_by_quartiles(rfm_measures(spark, data_dir))


def rfm_net_of_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's spend and segment, gross and net of cancellations."""
    return alternatives.compare_gross_and_net_spend(read_ledger(spark, data_dir))


def rfm_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's measures and segment as of every month end."""
    return history.build_monthly_snapshots(read_ledger(spark, data_dir))


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month customer transitions between segments."""
    return history.segment_transitions(rfm_monthly_snapshots(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each cohort of new customers."""
    return history.cohort_retention(read_ledger(spark, data_dir))


def customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling 30-, 90- and 360-day active customers by country and day."""
    return history.count_rolling_active_customers(read_ledger(spark, data_dir))


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of customers who have not repurchased, by frequency score and days elapsed."""
    return survival.estimate_repurchase_curves(read_ledger(spark, data_dir))
