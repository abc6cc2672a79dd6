"""Text matching queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.cleaning.queries import classify_issues
from tillroll.matching import fuzzy, merges
from tillroll.sources.tables import read_ledger, read_table
from tillroll.workspace import checkpoint


def fuzzy_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar staff notes for each staff note."""
    return fuzzy.top_matches(classify_issues(spark, data_dir))


def fuzzy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate staff notes, one pair per row, ready to be recorded as merge decisions."""
    return fuzzy.suggested_pairs(classify_issues(spark, data_dir))


def fuzzy_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate staff notes for analyst review, best matches first."""
    return fuzzy.build_review_list(fuzzy_pairs(spark, data_dir))


def note_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster staff notes by connected components of the suggested pairs, so that each cluster is reviewed once."""
    notes_df = checkpoint(classify_issues(spark, data_dir))
    return fuzzy.cluster_notes(notes_df, fuzzy.suggested_pairs(notes_df))


def apply_description_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw description to its final text after applying the analysts' merge decisions."""
    return merges.apply_merges(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "description_merges")
    )
