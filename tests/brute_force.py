"""Single-machine reference implementations of computations that cannot be expressed in SQL."""

from statistics import NormalDist

import numpy as np
import pandas as pd

from stayrisk.plans.features_sql import STANDARD_FEATURES
from stayrisk.plans.inputs_sql import COHORT, DIAGNOSIS_GROUPS, select_list
from stayrisk.schema import DIAGNOSES, MEASURES
from tests.helpers import run_sql

REDUCED_FEATURES = [
    "discharge_disposition_id",
    "number_inpatient",
    "age",
    "time_in_hospital",
    "diag_1_group",
]


def load_clean_cohort(data_dir: str, stays_sql: str = COHORT) -> pd.DataFrame:
    """Load the cleaned cohort (or other labeled stays), indexed by stay, with diagnosis codes mapped to groups."""
    columns = select_list(STANDARD_FEATURES | DIAGNOSIS_GROUPS)
    cohort = run_sql(
        data_dir, f"SELECT encounter_id, {columns}, label FROM {stays_sql} ORDER BY 1"
    ).to_pandas()
    return cohort.drop(columns=list(DIAGNOSES)).set_index("encounter_id")


def skewness(values: pd.Series) -> float:
    centered = values.dropna() - values.mean()
    return (
        (centered**3).mean() / (centered**2).mean() ** 1.5
        if values.nunique() > 1
        else np.nan
    )


def boxcox(values: pd.Series, exponent: float) -> pd.Series:
    log_values = np.log1p(values.where(values >= 0))
    return np.expm1(exponent * log_values) / exponent if exponent else log_values


def find_best_boxcox_exponent(values: pd.Series) -> tuple[float, float]:
    """Maximize the probability-plot correlation by ternary search over all rows. Return (exponent, correlation)."""
    sorted_values = values[values >= 0].sort_values()
    n = len(sorted_values)
    medians = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
    medians[-1], medians[0] = 0.5 ** (1 / n), 1 - 0.5 ** (1 / n)
    normal_quantiles = np.array([NormalDist().inv_cdf(median) for median in medians])

    def correlation(exponent: float) -> float:
        return np.corrcoef(boxcox(sorted_values, exponent), normal_quantiles)[0, 1]

    low, high = (-15.0, 15.0) if sorted_values.nunique() > 2 else (1.0, 1.0)
    while high - low > 1e-7:
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        low, high = (
            (left, high) if correlation(left) < correlation(right) else (low, right)
        )
    return low, correlation(low)


def deskew_measures(cohort: pd.DataFrame) -> pd.DataFrame:
    measures = cohort[list(MEASURES)].astype(float)
    return measures.apply(
        lambda x: (
            boxcox(x, find_best_boxcox_exponent(x)[0]) if abs(skewness(x)) > 0.75 else x
        )
    )


def build_design_matrix(cohort: pd.DataFrame) -> pd.DataFrame:
    """Combine de-skewed measures (nulls preserved) with dummy variables, dropping each column's most frequent level."""
    categoricals = cohort.drop(columns=[*MEASURES, "label"]).dropna(axis=1, how="all")
    reference_columns = [
        f"{name}_{min(column.mode())}" for name, column in categoricals.items()
    ]
    return deskew_measures(cohort).join(
        pd.get_dummies(categoricals, dtype=float).drop(columns=reference_columns)
    )


def build_one_hot_matrix(cohort: pd.DataFrame) -> pd.DataFrame:
    features = cohort[REDUCED_FEATURES].astype(
        {"number_inpatient": "Int64", "time_in_hospital": "Int64"}
    )
    return pd.get_dummies(features, columns=REDUCED_FEATURES, dtype=float)


def balanced_weights(labels) -> np.ndarray:
    labels = np.asarray(labels)
    return len(labels) / (2 * np.bincount(labels)[labels])


def fit_logistic_newton(matrix, labels, weights, c_value: float) -> np.ndarray:
    """Fit L2-regularized logistic regression with Newton's method and return the intercept and coefficients."""
    design = np.column_stack([np.ones(len(matrix)), matrix])
    penalty = np.diag(np.r_[0.0, np.ones(design.shape[1] - 1)])
    beta = np.zeros(design.shape[1])
    for _ in range(25):
        prob = predict_logistic_proba(matrix, beta)
        gradient = (
            c_value * design.T @ (weights * (prob - np.asarray(labels)))
            + penalty @ beta
        )
        beta -= np.linalg.solve(
            c_value * (design.T * (weights * prob * (1 - prob))) @ design + penalty,
            gradient,
        )
    return beta


def predict_logistic_proba(matrix, beta: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-beta[0] - np.asarray(matrix) @ beta[1:]))


def auc(labels, scores) -> float:
    """Compute the area under the ROC curve using the rank-sum formula."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_positive = is_positive.sum()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~is_positive).sum()
    )


def assert_beats_inpatient_baseline(scores: pd.DataFrame, data_dir: str) -> None:
    """Assert that every cohort stay has a valid probability and that test AUC beats the best single measure."""
    cohort = load_clean_cohort(data_dir)
    assert (
        sorted(scores.encounter_id) == cohort.index.tolist()
        and scores.prob.between(0, 1).all()
    )
    test_set = scores[scores.set_name == "test"]
    assert auc(test_set.label, test_set.prob) > auc(
        test_set.label, cohort.number_inpatient.fillna(0)[test_set.encounter_id]
    )


def assign_stratified_folds(labels: pd.Series, n_folds: int) -> pd.Series:
    """Assign stratified fold indices. ``labels`` must be sorted by stay."""
    return (
        labels.groupby(labels).cumcount()
        * n_folds
        // labels.groupby(labels).transform("size")
    )


def pairwise_distances(matrix) -> np.ndarray:
    """Return the pairwise Euclidean distance matrix, with infinity on the diagonal."""
    points = np.asarray(matrix)
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances


def to_dense_matrix(sparse_rows, n_features: int) -> np.ndarray:
    """Convert sparse feature rows to a dense matrix."""
    matrix = np.zeros((len(sparse_rows), n_features))
    for dense_row, sparse_row in zip(matrix, sparse_rows):
        dense_row[np.asarray(sparse_row["indices"], int)] = sparse_row["values"]
    return matrix
