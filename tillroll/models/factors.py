"""Factor analysis by PCA. One aggregation computes the small correlation matrix, which is decomposed on the driver."""

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.models.features import StandardizedFeatures, standardize
from tillroll.workspace import create_small_table

LOADINGS_SCHEMA = "factor int, feature string, loading double, eigenvalue double, variance_share double"
# Weights within this tolerance are treated as tied when choosing a factor's sign.
TIE = 1e-9


class PrincipalComponent(NamedTuple):
    """An unrotated principal component: its eigenvalue (variance) and its unit eigenvector, keyed by feature."""

    eigenvalue: float
    weights: dict[str, float]


def fit_principal_components(
    scaled: StandardizedFeatures, num_components: int
) -> list[PrincipalComponent]:
    """Return the top components, or none if too few features vary. Each one's first largest-magnitude weight is positive."""
    feature_names = list(scaled.features)
    if len(feature_names) < max(num_components, 2):
        return []
    index_pairs = list(combinations(range(len(feature_names)), 2))
    features_df = scaled.rows.select(
        *(feature.alias(name) for name, feature in scaled.features.items())
    )
    mean_products = features_df.agg(
        *(
            F.avg(F.col(feature_names[i]) * F.col(feature_names[j]))
            for i, j in index_pairs
        )
    ).first()
    correlations = np.eye(len(feature_names))
    correlations[tuple(zip(*index_pairs))] = mean_products

    eigenvalues, eigenvectors = np.linalg.eigh(correlations, UPLO="U")
    components = []
    for eigenvalue, vector in zip(
        eigenvalues[::-1][:num_components], eigenvectors.T[::-1]
    ):
        dominant_weight = vector[np.abs(vector) >= np.abs(vector).max() - TIE][0]
        components.append(
            PrincipalComponent(
                max(float(eigenvalue), 0.0),
                dict(zip(feature_names, (vector * np.sign(dominant_weight)).tolist())),
            )
        )
    return components


def factor_loadings(
    df: DataFrame, feature_cols: Sequence[str], num_factors: int = 2
) -> DataFrame:
    """Return one row per factor and non-constant feature, with their correlation and the factor's explained variance."""
    loadings = [
        (
            factor_number,
            name,
            weight * eigenvalue**0.5,
            eigenvalue,
            eigenvalue / len(weights),
        )
        for factor_number, (eigenvalue, weights) in enumerate(
            fit_principal_components(standardize(df, feature_cols), num_factors),
            start=1,
        )
        for name, weight in weights.items()
    ]
    return create_small_table(df.sparkSession, loadings, LOADINGS_SCHEMA)


def factor_scores(
    df: DataFrame, key_col: str, feature_cols: Sequence[str], num_factors: int = 2
) -> DataFrame:
    """Return each row's factor scores as ``factor_1``, ``factor_2`` and so on; null if too few features vary."""
    scaled = standardize(df, feature_cols)
    scores = [
        sum(
            scaled.features[name] * weight for name, weight in component.weights.items()
        )
        for component in fit_principal_components(scaled, num_factors)
    ]
    scores = scores or [F.lit(None).cast("double")] * num_factors
    return scaled.rows.select(
        key_col,
        *(
            score.alias(f"factor_{factor_number}")
            for factor_number, score in enumerate(scores, start=1)
        ),
    )
