"""K-means clustering on standardised features."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.models.features import repartition_deterministically, standardize
from tillroll.workspace import run_concurrently

RESTARTS = 2
# A fit has converged when no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.02


def fit_best_kmeans(
    features_df: DataFrame,
    k_values: Sequence[int],
    restarts: int = RESTARTS,
    **kmeans_params,
) -> dict[int, KMeansModel]:
    """Run several seeded fits on ``features`` concurrently, and return the lowest-cost model for each k."""
    vectors_df = features_df.select("features")

    def fit(k: int, seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than clusters.
        estimator = KMeans(
            k=k, seed=seed, solver="row", predictionCol="cluster_id", **kmeans_params
        )
        model = estimator.fit(vectors_df)
        # With very few distinct points, the default two initialisation steps can yield fewer than k centroids.
        return (
            model
            if len(model.clusterCenters()) == k
            else estimator.setInitSteps(2 * k).fit(vectors_df)
        )

    models = run_concurrently(
        features_df.sparkSession,
        *(partial(fit, k, seed) for k in k_values for seed in range(restarts)),
    )
    # Round the cost so that floating-point noise does not break ties between fits with the same clustering.
    ranked_models = sorted(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    return {
        k: next(model for model in ranked_models if model.getK() == k) for k in k_values
    }


def _build_feature_vectors(
    df: DataFrame, key_col: str, feature_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the rows with a standardised ``features`` vector, and the row count. Constant features are set to 0."""
    scaled = standardize(df, feature_cols)
    vector = array_to_vector(
        F.array(*(scaled.features.get(name, F.lit(0.0)) for name in feature_cols))
    )
    return (
        repartition_deterministically(
            scaled.rows.withColumn("features", vector), key_col, scaled.count
        ),
        scaled.count,
    )


def _squared_distance(point: Column, centroid: Column) -> Column:
    return F.aggregate(
        F.zip_with(point, centroid, lambda x, y: (x - y) ** 2),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def assign_clusters(
    df: DataFrame, key_col: str, feature_cols: Sequence[str], k: int = 4
) -> DataFrame:
    """Add each row's ``cluster_id`` among ``k`` clusters, and its ``distance`` to that cluster's centroid."""
    features_df, row_count = _build_feature_vectors(df, key_col, feature_cols)
    if row_count == 0:
        return df.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})
    model = fit_best_kmeans(features_df, [k], tol=CONVERGENCE_TOLERANCE)[k]
    centroid = F.lit([centroid.tolist() for centroid in model.clusterCenters()])[
        F.col("cluster_id")
    ]
    distance = F.sqrt(_squared_distance(vector_to_array(F.col("features")), centroid))
    return (
        model.transform(features_df).withColumn("distance", distance).drop("features")
    )


def compare_cluster_counts(
    df: DataFrame,
    key_col: str,
    feature_cols: Sequence[str],
    k_values: Sequence[int] = range(2, 9),
) -> DataFrame:
    """Return the unexplained variance ratio and min and max cluster sizes for each k up to the distinct point count."""
    features_df, _ = _build_feature_vectors(df, key_col, feature_cols)
    num_distinct_points = (
        features_df.select("features").distinct().limit(max(k_values)).count()
    )
    models = fit_best_kmeans(
        features_df,
        [k for k in k_values if k <= num_distinct_points],
        tol=CONVERGENCE_TOLERANCE,
    )

    assigned_df = features_df
    for k, model in models.items():
        assigned_df = model.transform(assigned_df).withColumnRenamed(
            "cluster_id", f"among_{k}"
        )
    cluster_id_by_k = F.create_map(
        *(col for k in models for col in (F.lit(k), F.col(f"among_{k}")))
    ).cast("map<int, int>")
    coordinates = [F.col("point")[i] for i in range(len(feature_cols))]
    cluster_stats_df = (
        assigned_df.withColumn("point", vector_to_array(F.col("features")))
        .select("point", F.explode(cluster_id_by_k).alias("k", "cluster_id"))
        .groupBy("k", "cluster_id")
        .agg(
            F.count("*").alias("members"),
            (F.count("*") * sum(F.var_pop(coord) for coord in coordinates)).alias(
                "about_own_mean"
            ),
            F.sum(sum(coord**2 for coord in coordinates)).alias("about_overall_mean"),
        )
    )
    return cluster_stats_df.groupBy("k").agg(
        F.sum("members").alias("members"),
        (F.sum("about_own_mean") / F.sum("about_overall_mean")).alias("unexplained"),
        F.min("members").alias("smallest_cluster"),
        F.max("members").alias("largest_cluster"),
    )
