"""Near-duplicate text detection, with similarity scores from 0 to 100 that ignore case, punctuation and word order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import match_key
from tillroll.operators.best_matches import find_best_matches
from tillroll.operators.close_pairs import find_similar_pairs
from tillroll.operators.graphs import connected_components
from tillroll.operators.joins import Lookup


def _with_match_key(descriptions_df: DataFrame) -> DataFrame:
    return (
        descriptions_df.select(F.col("description").alias("text"))
        .dropna()
        .distinct()
        .withColumn("key", match_key("text"))
    )


def top_matches(
    descriptions_df: DataFrame, top_k: int = 5, min_score: int = 0
) -> DataFrame:
    """Return the ``top_k`` best matches for each distinct ``description``, including self-matches."""
    matches_df = find_best_matches(_with_match_key(descriptions_df), top_k, min_score)
    return matches_df.toDF("description", "match_rank", "potential_match", "score_sort")


def suggested_pairs(
    descriptions_df: DataFrame, top_k: int = 5, min_score: int = 70
) -> DataFrame:
    """Return the top matches that reach ``min_score``, only where ``description`` sorts last, to avoid duplicate pairs."""
    matches_df = top_matches(descriptions_df, top_k, min_score).filter(
        "description > potential_match"
    )
    return matches_df.select("description", "potential_match", "score_sort")


def build_review_list(pairs_df: DataFrame) -> DataFrame:
    """Concatenate the suggested matches into one row per description and score, highest score first."""
    return (
        pairs_df.groupBy("description", "score_sort")
        .agg(
            F.array_join(F.sort_array(F.collect_list("potential_match")), ", ").alias(
                "potential_match"
            )
        )
        .orderBy(F.desc("score_sort"), "description")
    )


def cluster_notes(notes_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Cluster notes by connected components of the suggested pairs, adding each cluster's smallest text and size."""
    components_df = connected_components(
        pairs_df.select("description", "potential_match")
    ).toDF("description", "cluster_text")
    cluster_sizes_df = components_df.groupBy("cluster_text").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered_df = notes_df.join(components_df, "description", "left").withColumn(
        "cluster_text", F.coalesce("cluster_text", "description")
    )
    return (
        Lookup.of(cluster_sizes_df, "cluster_text")
        .join(clustered_df)
        .fillna({"cluster_size": 1})
    )


def near_duplicates(descriptions_df: DataFrame, min_score: int = 90) -> DataFrame:
    """Return pairs of distinct descriptions that reach ``min_score``, with no false positives and rare false negatives."""
    return find_similar_pairs(_with_match_key(descriptions_df), min_score).toDF(
        "description", "potential_match", "score_sort"
    )
