"""Tests for the models, using NumPy references on the same features or accuracy on held-out rows."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tests.comparison import (
    assert_rows,
    assert_tables_equal,
    get_expected_result,
    to_row_counter,
)
from tests.tables import create_ledger_df, line, table
from tillroll.customers.rfm import MEASURE_COLUMNS
from tillroll.models import (
    clustering,
    factors,
    features,
    lapse,
    queries,
    tastes,
    text_classes,
    text_groups,
)
from tillroll.models.demand import backtest_demand
from tillroll.models.recommendations import backtest_recommendations
from tillroll.workspace import create_small_table


def standardise_measures(measures: pd.DataFrame) -> np.ndarray:
    log_values = np.sign(values := measures.to_numpy(float)) * np.log1p(np.abs(values))
    return (log_values - log_values.mean(axis=0)) / log_values.std(axis=0)


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = pd.DataFrame(points).groupby(labels).mean().to_numpy()
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_clustering_cost(points: np.ndarray, k: int) -> float:
    costs = []
    for seed in range(12):
        initial_centroids = np.random.default_rng(seed).choice(points, k, replace=False)
        distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(20):
            distances = squared_distances(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def assert_four_good_clusters(points: np.ndarray, labels: np.ndarray) -> None:
    assert set(labels) == {0, 1, 2, 3}
    distances = squared_distances(points, labels)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[
        np.arange(len(points)), labels
    ].sum() <= 1.2 * best_clustering_cost(points, 4)


def reference_pca(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, singular_values, vectors = np.linalg.svd(points, full_matrices=False)
    components = [
        vector * np.sign(vector[np.abs(vector).argmax()]) for vector in vectors[:2]
    ]
    return singular_values[:2] ** 2 / len(points), np.array(components)


@pytest.fixture(scope="module")
def sales(sample_data):
    lines = (
        get_expected_result("normalize_text", sample_data)
        .to_pandas()
        .astype({"price": float})
    )
    return lines[~lines.invoice.str.contains("C", na=False)].assign(
        amount=lambda pdf: pdf.price * pdf.quantity
    )


@pytest.fixture(scope="module")
def customers(sample_data, sales):
    extra_measures = sales.groupby("customer_id").agg(
        line_count=("amount", "size"),
        units=("quantity", "sum"),
        products=("stock_code", "nunique"),
    )
    return (
        get_expected_result("rfm_measures", sample_data)
        .to_pandas()
        .dropna()
        .set_index("customer_id")
        .join(extra_measures)
        .sort_index()
    )


@pytest.fixture(scope="module")
def products(sales):
    return (
        sales[(sales.quantity > 0) & (sales.price > 0)]
        .groupby("stock_code")
        .agg(
            units=("quantity", "sum"),
            buyers=("customer_id", "nunique"),
            mean_price=("price", "mean"),
            revenue=("amount", "sum"),
            line_count=("amount", "size"),
            mean_quantity=("quantity", "mean"),
        )
    )


def test_customer_clusters_are_compact_and_deterministic(
    spark, shuffling_spark, sample_data, customers
):
    actual, rerun = (
        queries.customer_kmeans(session, sample_data)
        .toPandas()
        .sort_values("customer_id")
        for session in (spark, shuffling_spark)
    )
    points = standardise_measures(customers[list(MEASURE_COLUMNS)])
    labels = actual.cluster_id.to_numpy()
    assert list(actual.customer_id) == list(customers.index)
    assert list(rerun.cluster_id) == list(labels)
    assert_four_good_clusters(points, labels)
    centroid_distances = (
        squared_distances(points, labels)[np.arange(len(points)), labels] ** 0.5
    )
    np.testing.assert_allclose(actual.distance, centroid_distances, atol=0.05)


def test_clustering_large_input_is_independent_of_parallelism(spark, monkeypatch):
    assignments = []
    for cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        df = spark.range(0, 100_000, 1, cores).selectExpr(
            "id", "pmod(hash(id), 99) AS x", "pmod(hash(-id), 99) AS y"
        )
        assignments.append(
            clustering.assign_clusters(df, "id", ["x", "y"])
            .toArrow()
            .sort_by("id")["cluster_id"]
        )
    assert assignments[0].equals(assignments[1])


def test_cluster_selection_costs_are_close_to_reference(spark, sample_data, customers):
    points = standardise_measures(customers[list(MEASURE_COLUMNS)])
    rows = sorted(queries.customer_cluster_selection(spark, sample_data).collect())
    assert [(row.k, row.customers) for row in rows] == [
        (k, len(points)) for k in range(2, 9)
    ]
    for row in rows:
        assert row.unexplained == pytest.approx(
            best_clustering_cost(points, row.k) / points.size, rel=0.2
        )
        assert 0 < row.smallest_cluster <= len(points) / row.k <= row.largest_cluster


def test_product_clusters_are_compact(spark, sample_data, products):
    actual = (
        queries.product_kmeans(spark, sample_data)
        .toPandas()
        .set_index("stock_code")
        .sort_index()
    )
    measures = products[["units", "buyers", "mean_price"]]
    pd.testing.assert_frame_equal(actual[measures.columns], measures, check_dtype=False)
    assert_four_good_clusters(
        standardise_measures(measures), actual.cluster_id.to_numpy()
    )


@pytest.mark.parametrize(
    "sizes",
    [[3], [3, 3, 3], [1, 1, 50, 50, 900], [0] * 60 + [1_000] * 60 + [1_001, 1_002]],
)
def test_few_distinct_points_each_get_a_cluster(spark, sizes):
    df = create_small_table(
        spark,
        [(key, size, 7) for key, size in enumerate(sizes)],
        "key int, size int, constant int",
    )
    actual = clustering.assign_clusters(df, "key", ["size", "constant"]).collect()
    assert len({row.cluster_id for row in actual}) == len(set(sizes))
    assert [row.distance for row in actual] == pytest.approx([0] * len(sizes), abs=1e-9)


def test_cluster_selection_caps_k_at_distinct_point_count(spark):
    df = create_small_table(spark, enumerate([1, 1, 50, 50, 900]), "key int, size int")
    k2_row, k3_row = sorted(
        clustering.compare_cluster_counts(df, "key", ["size"]).collect()
    )
    assert (k2_row.k, k3_row.k, k3_row.unexplained, k3_row.smallest_cluster) == (
        2,
        3,
        pytest.approx(0),
        1,
    )


def test_customer_loadings_match_reference_pca(spark, sample_data, customers):
    actual = queries.customer_factor_analysis(spark, sample_data).toPandas()
    eigenvalues, components = reference_pca(standardise_measures(customers))
    loadings = actual.pivot(index="factor", columns="feature", values="loading")[
        customers.columns
    ]
    np.testing.assert_allclose(
        loadings, components * eigenvalues[:, None] ** 0.5, atol=1e-9
    )
    np.testing.assert_allclose(actual.eigenvalue, eigenvalues[actual.factor - 1])
    np.testing.assert_allclose(actual.variance_share, actual.eigenvalue / 6)


def test_product_scores_are_projections_on_the_principal_components(
    spark, sample_data, products
):
    actual = (
        queries.product_factor_analysis(spark, sample_data)
        .toPandas()
        .set_index("stock_code")
        .sort_index()
    )
    points = standardise_measures(products)
    np.testing.assert_allclose(actual, points @ reference_pca(points)[1].T, atol=1e-9)


def test_single_non_constant_feature_yields_no_factors(spark):
    df = create_small_table(
        spark, [(1, 1, 7), (2, 5, 7)], "key int, size int, constant int"
    )
    assert factors.factor_loadings(df, ["size", "constant"]).isEmpty()
    assert set(
        to_row_counter(factors.factor_scores(df, "key", ["size", "constant"]))
    ) == {(1, None, None), (2, None, None)}


def test_standardize_drops_constant_feature_despite_floating_point_error(spark):
    lines = [
        line(code=str(size), price="0.1") for size in (1, 3, 7) for _ in range(size)
    ]
    features_df = features.product_features(table(spark, "invoice_lines", lines))
    assert list(
        features.standardize(features_df, ["units", "mean_price"]).features
    ) == ["units"]


def test_lapse_model_auc_and_calibration_on_held_out_customers(spark, sample_data):
    predictions_df = queries.customer_lapse_model(spark, sample_data)
    assert_tables_equal(
        predictions_df.drop("lapse_probability"),
        get_expected_result("lapse_examples", sample_data),
    )
    held_out = predictions_df.where("data_split = 'test'").toPandas()
    lapsed_scores, retained_scores = (
        held_out.lapse_probability[held_out.lapsed == lapsed].to_numpy()
        for lapsed in (True, False)
    )
    assert (lapsed_scores[:, None] > retained_scores).mean() >= 0.8
    assert held_out.lapse_probability.mean() == pytest.approx(
        held_out.lapsed.mean(), abs=0.08
    )


@pytest.mark.parametrize("customer, probability", [(5, None), (6, 0.0)])
def test_lapse_prediction_handles_empty_or_single_class_training_set(
    spark, customer, probability
):
    lines_df = table(
        spark,
        "invoice_lines",
        [line(customer=customer, at=day) for day in ("2023-01-01", "2024-01-01")],
    )
    assert (
        lapse.predict_lapse(lapse.lapse_examples(lines_df)).first().lapse_probability
        == probability
    )


@pytest.mark.parametrize(
    "query, examples, accuracy",
    [(queries.issue_note_classifier, "labelled_notes", 0.88)],
)
def test_classifier_meets_accuracy_threshold_on_held_out_labels(
    spark, sample_data, query, examples, accuracy
):
    predictions_df = query(spark, sample_data)
    assert_tables_equal(
        predictions_df.drop("predicted_category"),
        get_expected_result(examples, sample_data),
    )
    pdf = predictions_df.toPandas()
    held_out = pdf[pdf.data_split == "test"]
    assert (held_out.predicted_category == held_out.given_category).mean() >= accuracy
    assert set(pdf.predicted_category) <= set(
        pdf.given_category[pdf.data_split == "train"]
    )


@pytest.mark.parametrize(
    "labels, tag",
    [([(5, "1", "toys")], None), ([(5, "1", "toys"), (6, " 2", "garden")], "garden")],
)
def test_predicted_categories_come_from_training_labels_only(spark, labels, tag):
    catalog_df = create_small_table(
        spark,
        [("1", "KITE"), ("2", "17"), ("3", "")],
        "stock_code string, description string",
    )
    predictions_df = text_classes.classify_products(
        catalog_df, table(spark, "product_labels", labels)
    )
    assert [row.predicted_category for row in predictions_df.collect()] == [tag] * 3


def test_classifier_handles_many_categories_and_large_vocabulary(spark):
    """Each of 101 categories has 1,000 terms that occur twice in training, and is tested on a term that occurs once."""
    df = spark.range(303).selectExpr(
        "id",
        "string(id % 101) AS given_category",
        "if(id < 202, 'train', 'test') AS data_split",
        "sequence(id % 101 * 2000 + int(id div 101 = 1), id % 101 * 2000 + if(id < 202, 1000, 0)) AS terms",
    )
    predictions_df = text_classes.predict_categories(
        df, "id", F.col("terms").cast("array<string>")
    )
    assert predictions_df.where("predicted_category = given_category").count() == 303


@pytest.mark.parametrize("partners_per_part", [200_000, 12])
def test_latent_factors_predict_held_out_purchases(spark, partners_per_part):
    rng = random.Random(9)
    purchases = [
        (customer, code)
        for customer in range(60)
        for code in range(45)
        if customer % 3 == code % 3
    ]
    held_out = set(rng.sample(purchases, len(purchases) // 4))
    lines = [
        line(customer=2**40 + customer, code=f"{code}a")
        for customer, code in sorted(set(purchases) - held_out)
    ]
    lines += [line(customer=None), line(code=None), line("C1", code="returned")]

    rows = tastes.fit_latent_factors(
        table(spark, "invoice_lines", lines), 3, partners_per_part=partners_per_part
    ).collect()
    vectors = {row.entity_key: np.array(row[3:]) for row in rows}
    assert len(rows) == len(vectors) == 105

    def score(customer, code):
        return vectors[str(2**40 + customer)] @ vectors[f"{code}A"]

    assert (
        np.mean(
            [
                score(customer, code) > score(customer, (code + 1) % 45)
                for customer, code in held_out
            ]
        )
        > 0.95
    )


def test_high_volume_customer_is_sharded_without_losing_purchases(spark, monkeypatch):
    shard_sizes, original_fit = [], tastes.ALS.fit

    def spy_fit(als, ratings_df):
        shard_sizes.extend(
            size for _, size in ratings_df.groupBy("customer").count().collect()
        )
        return original_fit(als, ratings_df)

    monkeypatch.setattr(tastes.ALS, "fit", spy_fit)
    lines_df = create_ledger_df(spark, *(line(code=str(code)) for code in range(300)))
    factors_df = tastes.fit_latent_factors(
        lines_df, 2, iterations=1, partners_per_part=30
    ).where("entity = 'customer'")
    assert sum(shard_sizes) == 300 and max(shard_sizes) < 60
    assert_rows(factors_df.select("entity_key", "partners"), ("1", 300))


def test_recommendations_use_co_purchases_then_fall_back_to_best_sellers(spark):
    purchases = {1: "A", 2: "AB", 3: "D", 4: "D"}
    lines = [
        line(customer=customer, code=code)
        for customer, codes in purchases.items()
        for code in codes
    ]
    holdout_lines = [
        line(customer=customer, code=code, at="2023-06-01")
        for customer, code in ((1, "b"), (3, "D"), (5, "E"))
    ]
    assert_rows(
        backtest_recommendations(create_ledger_df(spark, *lines, *holdout_lines)).drop(
            "score"
        ),
        *[(1, 1, "B", True), (1, 2, "D", False), (2, 1, "D", False)],
        *[
            (customer, rank, code, False)
            for customer in (3, 4)
            for rank, code in enumerate("AB", 1)
        ],
    )


def test_recommendations_beat_best_seller_baseline(spark, large_data):
    purchases = (
        get_expected_result("sales", large_data)
        .select(["customer_id", "stock_code", "invoice_ts"])
        .to_pandas()
        .dropna()
    )
    days = purchases.invoice_ts.dt.normalize()
    is_train = days <= days.max() - pd.Timedelta(days=90)
    train, holdout = (
        purchases[mask].groupby("customer_id").stock_code.agg(set)
        for mask in (is_train, ~is_train)
    )
    best_sellers = train.explode().value_counts().index.tolist()
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                [
                    code
                    for code in best_sellers[: len(purchased) + 10]
                    if code not in purchased
                ][:10]
            )
        )
        for customer, purchased in train[train.index.isin(holdout.index)].items()
    )
    recommendations = queries.product_recommendations(spark, large_data).toPandas()
    assert (
        len(recommendations) == 10 * len(train)
        and recommendations.bought_later.sum() > baseline_hits
    )


def test_forecasts_beat_seasonal_naive_baseline(spark, large_data):
    forecasts_df = queries.product_demand_forecast(spark, large_data)
    assert_tables_equal(
        forecasts_df.drop("forecast_units"),
        get_expected_result("demand_actuals", large_data),
    )
    actual, year_ago, forecast = forecasts_df.toPandas().iloc[:, 2:].to_numpy().T
    assert np.abs(forecast - actual).sum() <= 0.8 * np.abs(year_ago - actual).sum()
    assert (
        forecast.sum() == pytest.approx(actual.sum(), rel=0.2) and forecast.min() >= 0
    )


def test_forecast_has_no_leakage_from_holdout_months(spark):
    train_lines = [
        line(quantity=4, at=f"2023-0{month}-01")
        for month in (1, 2, 3)
        for _ in range(3)
    ]
    holdout_lines = [
        line(quantity=900, at="2023-06-01"),
        line(code="N", at="2023-05-01"),
    ]
    forecasts_df = backtest_demand(
        create_ledger_df(spark, *train_lines, *holdout_lines)
    )
    assert [row[2:] for row in sorted(forecasts_df.collect())] == [
        (units, 0, pytest.approx(10)) for units in (0, 0, 900)
    ]


def test_text_clustering_returns_requested_cluster_count_for_varied_catalog(spark):
    rng = random.Random(10)
    descriptions = [
        " ".join("".join(rng.choices("ABCDEFGHIJ", k=size)) for size in (2, 6, 7))
        for _ in range(300)
    ]
    rows = [(str(code), descriptions[code % 300]) for code in range(3_000)]
    clusters = text_groups.cluster_products_by_text(
        create_small_table(spark, rows, "stock_code string, description string")
    ).toPandas()
    assert clusters.group_id.nunique() == 16 and clusters.group_size.max() < 1_500
    assert clusters.groupby("description").group_id.nunique().max() == 1


def test_text_clustering_recovers_and_names_product_types(spark):
    product_types = ["TEA POT SET", "GARDEN HOSE REEL", "WOODEN TOY TRAIN"]
    names = [
        f"{colour} {product_type}"
        for product_type in product_types
        for colour in ("RED", "BLUE", "GREEN", "PINK")
    ]
    rows = [(str(code), name) for code, name in enumerate([*names, "", "17"])]
    catalog_df = create_small_table(
        spark, rows, "stock_code string, description string"
    )
    clusters = (
        text_groups.cluster_products_by_text(catalog_df, groups=3)
        .toPandas()
        .set_index("description")
    )

    assert len(clusters) == len(rows)
    assert (
        clusters.group_size == clusters.groupby("group_id").group_id.transform("size")
    ).all()
    for name in names:
        assert set(clusters.group_name[name].split(", ")) == set(
            name.lower().split()[1:]
        )
