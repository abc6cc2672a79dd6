"""Model queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.cleaning.queries import classify_issues
from tillroll.customers.queries import rfm_segments
from tillroll.customers.rfm import MEASURE_COLUMNS
from tillroll.functions.general import all_not_null
from tillroll.models import (
    clustering,
    demand,
    factors,
    features,
    lapse,
    tastes,
    text_classes,
    text_groups,
)
from tillroll.models.recommendations import backtest_recommendations
from tillroll.sources.tables import read_ledger, read_table


def _customers_with_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        rfm_segments(spark, data_dir)
        .filter(all_not_null(*MEASURE_COLUMNS))
        .select("customer_id", "segment", *MEASURE_COLUMNS)
    )


def customer_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to four k-means clusters by recency, frequency and spend, keeping their rule-based segment."""
    return clustering.assign_clusters(
        _customers_with_rfm(spark, data_dir), "customer_id", MEASURE_COLUMNS
    ).drop(*MEASURE_COLUMNS)


def customer_cluster_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate customer clusterings with two to eight clusters, to help choose k."""
    comparison = clustering.compare_cluster_counts(
        _customers_with_rfm(spark, data_dir), "customer_id", MEASURE_COLUMNS
    )
    return comparison.withColumnRenamed("members", "customers")


def product_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to four k-means clusters by units sold, number of buyers and mean price."""
    feature_cols = ["units", "buyers", "mean_price"]
    products = features.product_features(read_ledger(spark, data_dir)).select(
        "stock_code", *feature_cols
    )
    return clustering.assign_clusters(products, "stock_code", feature_cols).drop(
        "distance"
    )


def customer_factor_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings of six customer behaviour features on their top two factors."""
    customers = features.customer_features(read_ledger(spark, data_dir))
    return factors.factor_loadings(customers, sorted(features.CUSTOMER_FEATURES))


def product_factor_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's scores on the top two factors of six performance features."""
    products = features.product_features(read_ledger(spark, data_dir))
    return factors.factor_scores(products, "stock_code", features.PRODUCT_FEATURES)


def customer_product_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight latent factors per customer and product, whose dot product estimates customer-product affinity."""
    return tastes.fit_latent_factors(read_ledger(spark, data_dir))


def customer_lapse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted probability of making no purchase for 90 days, with the actual outcome."""
    return lapse.predict_lapse(lapse.lapse_examples(read_ledger(spark, data_dir)))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer with the last 90 days held out, and flag those bought later."""
    return backtest_recommendations(read_ledger(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's forecast units for the last three months, with actual and prior-year sales."""
    return demand.backtest_demand(read_ledger(spark, data_dir))


def issue_note_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staff note's keyword category and the issue category predicted from manually labelled notes."""
    return text_classes.classify_notes(
        classify_issues(spark, data_dir), read_table(spark, data_dir, "note_labels")
    )
