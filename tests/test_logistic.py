"""Test logistic models against Newton's method on the same features, and on held-out stays."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stayrisk.models import logistic
from stayrisk.models.training_set import TrainingSet
from stayrisk.operators.bounded import local_table
from stayrisk.sources.job_folder import JobFolder
from tests import brute_force
from tests.helpers import SPARSE_VECTOR_TYPE


@pytest.fixture(scope="module")
def out(spark, tmp_path_factory):
    return JobFolder(spark, str(tmp_path_factory.mktemp("logistic")))


@pytest.fixture(scope="module")
def cohort(odd_dir):
    return brute_force.load_clean_cohort(odd_dir)


@pytest.fixture(scope="module")
def matrix(cohort):
    return brute_force.build_design_matrix(cohort).fillna(0)


def fit_balanced_reference(
    matrix: pd.DataFrame, labels: pd.Series, c_value: float
) -> np.ndarray:
    return brute_force.fit_logistic_newton(
        matrix, labels, brute_force.balanced_weights(labels), c_value
    )


@pytest.fixture(scope="module")
def problem(spark, cohort):
    """Return the cohort's one-hot features as both a matrix and a training set."""
    matrix = brute_force.build_one_hot_matrix(cohort)
    records = [
        {
            "encounter_id": key,
            "label": label,
            "features": {"indices": np.flatnonzero(row), "values": row[row != 0]},
        }
        for key, label, row in zip(cohort.index, cohort.label, matrix.to_numpy(float))
    ]
    df = local_table(
        spark, records, f"encounter_id bigint, label int, features {SPARSE_VECTOR_TYPE}"
    )
    return matrix, logistic.sparse_training_set(df, matrix.shape[1])


def test_preconditioning_does_not_change_optimum(problem):
    preconditioned, baseline = (
        logistic.fit_logistic(problem[1], 0.5, precondition=flag)
        for flag in (True, False)
    )
    np.testing.assert_allclose(
        preconditioned.coefficients, baseline.coefficients, atol=1e-4
    )


@pytest.mark.parametrize(
    "setting, value", [("_MAX_ITERATIONS", 2), ("_TOLERANCE", 0.2)]
)
def test_fit_raises_when_not_converged(problem, monkeypatch, setting, value):
    monkeypatch.setattr(logistic, setting, value)
    with pytest.raises(ArithmeticError, match="did not converge"):
        logistic.fit_logistic(problem[1], 10)


def test_regularization_path_refits_inaccurate_estimates(problem, cohort, monkeypatch):
    monkeypatch.setattr(logistic, "_PATH_NODES", 2)
    (matrix, training_set), c_values = problem, [1.0, 0.2, 0.02, 0.001]
    for c_value, model in zip(
        c_values, logistic.fit_regularization_path(training_set, c_values)
    ):
        expected = brute_force.fit_logistic_newton(matrix, cohort.label, 1.0, c_value)
        np.testing.assert_allclose(
            [model.intercept, *model.coefficients], expected, atol=1e-5
        )


def test_training_set_rejects_single_class(spark):
    with pytest.raises(ValueError, match="both"):
        TrainingSet.of(spark.range(5).withColumn("label", F.lit(0)), F.lit(0), key="id")


def test_merging_duplicates_per_fold_preserves_training_set(spark):
    features_expr = (
        "named_struct('indices', array(int(id % 3)), 'values', array(1D)) AS features"
    )
    df = spark.range(100).selectExpr(
        "id % 5 AS fold_no", "int(id % 7 = 0) AS label", features_expr
    )
    merged = logistic.pattern_training_set(
        logistic.merge_duplicate_rows(df, ["fold_no"]), 3, True, "n_copies"
    )
    assert (
        merged.rows.collect()
        == logistic.pattern_training_set(df, 3, True).rows.collect()
    )
