"""Unsupervised clustering of products by the words in their descriptions."""

import numpy as np
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import shard
from tillroll.functions.text import words
from tillroll.models.clustering import CONVERGENCE_TOLERANCE, fit_best_kmeans
from tillroll.models.features import repartition_deterministically
from tillroll.operators.ordering import top_per_group
from tillroll.workspace import checkpoint, checkpoint_with_metrics, create_small_table

# Each word maps to a feature slot, so the model size is independent of the vocabulary size. The most frequent words get
# dedicated slots. The rest, and abbreviations such as "cm", are hashed to shared slots, which are down-weighted because
# unrelated words collide there.
OWN_SLOTS, SHARED_SLOTS = 256, 1_024
SLOTS = OWN_SLOTS + SHARED_SLOTS
SHARED_WEIGHT = 0.5
# Added to each slot's variance before scaling, so rare words weigh less than common ones but still contribute.
DAMPING = 0.004
# Sentinel term added to every description, so that products without any words are still assigned a cluster.
ANY_TEXT = ""


def cluster_products_by_text(
    catalog: DataFrame, groups: int = 16, num_label_words: int = 3
) -> DataFrame:
    """Return each stock code with its lexicographically first description and its cluster's id, top words and size.

    Descriptions are first projected onto the top principal components of their words. These capture words that
    co-occur, such as a material and the items made from it. Colours and patterns occur with all kinds of products and
    so drop out; without this step they would dominate the clustering.
    """
    descriptions = catalog.groupBy("stock_code").agg(
        F.min("description").alias("description")
    )
    terms = F.array_append(F.array_distinct(words("description")), ANY_TEXT)
    products, metrics = checkpoint_with_metrics(
        descriptions.withColumn("terms", terms), count=F.count("*")
    )
    clustered = checkpoint(_assign_groups(products, metrics["count"], groups))

    # Safe to broadcast: one row per cluster, and the number of clusters is fixed.
    summaries = F.broadcast(_summarize_groups(clustered, num_label_words))
    return clustered.join(summaries, "group_id").select(
        *descriptions.columns, "group_id", "group_name", "group_size"
    )


def _assign_groups(products: DataFrame, num_products: int, groups: int) -> DataFrame:
    if num_products < 2:
        return products.withColumn("group_id", F.lit(0))
    product_slots = _with_slots(products).withColumn("slot", F.explode("slots"))
    loadings, component_means = _principal_components(
        product_slots, num_products, groups
    )

    loadings_df = create_small_table(
        products.sparkSession,
        enumerate(loadings.tolist()),
        "slot int, loadings array<double>",
    )
    centred = F.array(
        *(
            F.sum(F.col("loadings")[axis]) - mean
            for axis, mean in enumerate(component_means.tolist())
        )
    )
    by_product = product_slots.join(F.broadcast(loadings_df), "slot").groupBy(
        *products.columns
    )
    projected = by_product.agg(array_to_vector(centred).alias("at"))
    normalized = (
        Normalizer(inputCol="at", outputCol="features").transform(projected).drop("at")
    )
    features_df = repartition_deterministically(normalized, "stock_code", num_products)
    model = fit_best_kmeans(features_df, [groups], tol=CONVERGENCE_TOLERANCE)[groups]
    return model.transform(features_df).select(
        *products.columns, F.col("cluster_id").alias("group_id")
    )


def _with_slots(products: DataFrame) -> DataFrame:
    term_counts = (
        products.select(F.explode("terms").alias("term"))
        .filter("length(term) > 2")
        .groupBy("term")
        .count()
    )
    top_terms = [
        row.term for row in term_counts.orderBy(F.desc("count"), "term").take(OWN_SLOTS)
    ]

    def term_to_slot(term: Column) -> Column:
        vocab_index = (
            F.array_position(F.lit(top_terms).cast("array<string>"), term).cast("int")
            - 1
        )
        return F.when(vocab_index >= 0, vocab_index).otherwise(
            OWN_SLOTS + shard(term, SHARED_SLOTS)
        )

    return products.withColumn(
        "slots", F.array_distinct(F.transform("terms", term_to_slot))
    )


def _principal_components(
    product_slots: DataFrame, num_products: int, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot loadings and means of the top principal components, computed from slot co-occurrence counts."""
    pair_counts = (
        product_slots.select("slot", F.explode("slots").alias("other"))
        .groupBy("slot", "other")
        .count()
        .toArrow()
    )
    slot, other_slot, count = (column.to_numpy() for column in pair_counts.columns)
    cooccurrence = np.zeros((SLOTS, SLOTS))
    cooccurrence[slot, other_slot] = count / num_products
    means = cooccurrence.diagonal()
    covariance = cooccurrence - np.outer(means, means)
    scale = np.repeat([1, SHARED_WEIGHT], [OWN_SLOTS, SHARED_SLOTS]) / np.sqrt(
        covariance.diagonal() + DAMPING
    )
    _, eigenvectors = np.linalg.eigh(covariance * np.outer(scale, scale))
    loadings = eigenvectors[:, -num_components:] * scale[:, None]
    return loadings, means @ loadings


def _summarize_groups(clustered: DataFrame, num_label_words: int) -> DataFrame:
    """Return each cluster's size and a name built from words that are frequent within it and rare elsewhere."""
    term_counts = (
        clustered.select("group_id", F.explode("terms").alias("term"))
        .groupBy("group_id", "term")
        .count()
    )
    weighted = term_counts.withColumn(
        "weight", F.col("count") ** 2 / F.sum("count").over(Window.partitionBy("term"))
    )
    is_word = F.col("term") != ANY_TEXT
    top_terms = top_per_group(
        weighted, ["group_id", is_word], [F.desc("weight"), "term"], num_label_words
    )
    sorted_words = F.sort_array(
        F.collect_list(F.when(is_word, F.struct("rank", "term")))
    )["term"]
    return top_terms.groupBy("group_id").agg(
        F.array_join(sorted_words, ", ").alias("group_name"),
        F.max("count").alias("group_size"),
    )
