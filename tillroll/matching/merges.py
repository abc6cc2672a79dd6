"""Resolve and apply analysts' merge decisions, each of which replaces one text with another."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.general import null_as_false
from tillroll.functions.text import strip
from tillroll.operators.graphs import resolve_chains


def resolve_merges(merges_df: DataFrame) -> DataFrame:
    """Map each replaced text to its final text, using the latest decision without nulls for each text.

    Merges are resolved transitively. A chain that reaches a cycle resolves to the cycle's smallest text.
    """
    latest_merges_df = (
        merges_df.dropna().groupBy("old_text").agg(F.max_by("new_text", "merge_id"))
    )
    return resolve_chains(latest_merges_df).toDF(
        "orig_description", "merged_description", "ends_in_cycle"
    )


def apply_merges(lines_df: DataFrame, merges_df: DataFrame) -> DataFrame:
    """Return each distinct trimmed description in the raw lines, with its merged description and line count."""
    description_counts_df = (
        lines_df.groupBy("description")
        .count()
        .dropna()
        .groupBy(strip("description").alias("orig_description"))
        .agg(F.sum("count").alias("line_count"))
    )
    return description_counts_df.join(
        resolve_merges(merges_df), "orig_description", "left"
    ).select(
        "orig_description",
        F.coalesce("merged_description", "orig_description").alias(
            "merged_description"
        ),
        null_as_false(F.col("ends_in_cycle")).alias("ends_in_cycle"),
        "line_count",
    )
