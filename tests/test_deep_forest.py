"""Test deep forests on large inputs: the best split must not depend on how training is distributed."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stayrisk import limits
from stayrisk.models import trees
from stayrisk.models.trees import (
    ForestSettings,
    TreeModel,
    dense_training_set,
    fit_forest,
)
from stayrisk.operators.sampling import balanced_weight, class_counts
from tests.helpers import as_pandas
from tests.test_trees import make_noisy_df

DEEP_FOREST_SETTINGS = ForestSettings(
    n_trees=3, max_depth=13, max_features="sqrt", trees_per_fit=2
)


@pytest.fixture(autouse=True)
def small_branches(monkeypatch):
    monkeypatch.setattr(limits, "DEEP_FOREST_ROWS", 100)
    monkeypatch.setattr(limits, "BRANCH_ROWS", 150)


@pytest.fixture(scope="module")
def rows(spark):
    """Build a DataFrame in which more than ``BRANCH_ROWS`` stays share the same feature vector."""
    constant_features = F.array(*map(F.lit, (9, 1, 0.5, 1))).cast("array<float>")
    features = F.when(F.col("encounter_id") % 3 == 0, constant_features).otherwise(
        F.col("features")
    )
    return make_noisy_df(spark, 700, seed=1).withColumn("features", features)


def make_balanced_training_set(rows):
    return dense_training_set(rows, balanced_weight(class_counts(rows)))


@pytest.fixture(scope="module")
def training(rows):
    return make_balanced_training_set(rows)


def collect_nodes(model: TreeModel) -> pd.DataFrame:
    return as_pandas(model.nodes).set_index(["tree_no", "node_no"]).sort_index()


def test_trees_are_independent_of_branch_size_batch_size_and_row_order(
    rows, training, monkeypatch
):
    expected = collect_nodes(fit_forest(training, DEEP_FOREST_SETTINGS))
    monkeypatch.setattr(limits, "BRANCH_ROWS", 10_000)
    reordered_training = make_balanced_training_set(
        rows.orderBy("features").repartition(7)
    )
    actual = collect_nodes(
        fit_forest(reordered_training, replace(DEEP_FOREST_SETTINGS, trees_per_fit=3))
    )
    pd.testing.assert_frame_equal(actual, expected, check_exact=True)
