"""Tests for tree models: node table scoring parity with MLlib, pruning versus retraining, and early stopping."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array

from stayrisk import limits
from stayrisk.models.logistic import LogisticModel
from stayrisk.models.stacking import LeafEncoder, LeafStack
from stayrisk.models.trees import (
    BoostingSettings,
    ForestSettings,
    TreeModel,
    dense_training_set,
    fit_boosting,
    fit_forest,
    prune_forest,
)
from stayrisk.operators.bounded import local_table
from stayrisk.operators.ensembles import Ensembles
from stayrisk.plans.experiment import Experiment, union_model_scores
from stayrisk.plans.tree_models import stack_and_tree_scores
from tests.helpers import as_pandas


def make_noisy_df(spark, n_rows: int, seed: int):
    """Generate labelled rows with two informative features, one noise feature and one constant feature."""
    rng = np.random.default_rng(seed)
    features = np.column_stack(
        [
            rng.normal(size=n_rows),
            rng.integers(0, 4, n_rows),
            rng.random(n_rows),
            np.ones(n_rows),
        ]
    )
    labels = features[:, 0] + (features[:, 1] == 2) + rng.normal(size=n_rows) > 1
    records = [
        {"encounter_id": i, "label": int(labels[i]), "features": features[i].tolist()}
        for i in range(n_rows)
    ]
    return local_table(
        spark, records, "encounter_id bigint, label int, features array<float>"
    )


@pytest.fixture(scope="module")
def rows(spark):
    return make_noisy_df(spark, 500, seed=1)


@pytest.fixture(scope="module")
def validation(spark):
    return make_noisy_df(spark, 80, seed=2)


@pytest.fixture(scope="module")
def training(rows):
    return dense_training_set(rows)


@pytest.fixture(scope="module")
def forest(training):
    return fit_forest(training, ForestSettings(n_trees=5, max_depth=12, max_features=4))


def predict_proba(model, df) -> np.ndarray:
    return as_pandas(model.score(df), "encounter_id").prob.to_numpy()


def test_truncated_ensemble_matches_mllib_model_of_same_size(training, rows):
    nodes_df = fit_boosting(
        training, BoostingSettings(n_trees=7, learning_rate=0.2)
    ).nodes
    actual = as_pandas(Ensembles(nodes_df).probabilities(rows, sizes=[4]))
    mllib_df = (
        GBTClassifier(maxIter=4, stepSize=0.2, maxDepth=3)
        .fit(training.rows)
        .transform(training.rows)
    )
    expected = as_pandas(
        mllib_df.select(vector_to_array("probability")[1].alias("prob"))
    )
    np.testing.assert_allclose(np.sort(actual.prob), np.sort(expected.prob))


def test_pruned_forest_matches_forest_trained_at_lower_depth(training, rows, forest):
    settings = ForestSettings(n_trees=5, max_depth=3, max_features=4)
    pruned = TreeModel(prune_forest(forest.nodes, settings))
    np.testing.assert_allclose(
        predict_proba(pruned, rows), predict_proba(fit_forest(training, settings), rows)
    )


def test_pruning_respects_min_split(forest):
    nodes_pdf = as_pandas(
        prune_forest(
            forest.nodes, ForestSettings(n_trees=3, max_depth=99, min_split=40)
        )
    )
    splits_pdf = nodes_pdf.dropna(subset="feature_no")
    assert splits_pdf.n_rows.min() >= 40 > nodes_pdf.n_rows.min()
    assert len(nodes_pdf) == 3 + 2 * len(splits_pdf)


def test_forest_is_independent_of_row_order(rows, training):
    settings = ForestSettings(n_trees=6, max_depth=4, max_features=2)
    shuffled = dense_training_set(rows.orderBy("features").repartition(7))
    assert (
        predict_proba(fit_forest(training, settings), rows)
        == predict_proba(fit_forest(shuffled, settings), rows)
    ).all()


def test_feature_importances_sum_to_one_and_rank_signal_first(forest):
    importances = forest.importances(["signal", "level", "noise", "constant"])
    assert importances[0]["feature"] == "signal"
    assert importances[-1] == {
        "feature": "constant",
        "importance": 0,
        "importance_rank": 4,
    }
    assert sum(entry["importance"] for entry in importances) == pytest.approx(1)


def test_leaf_encoder_indexes_only_leaves_seen_during_fit(forest, rows):
    encoder = LeafEncoder.fit(forest, rows.where("encounter_id < 20"))
    leaf_indices = [
        row["indices"]
        for row in as_pandas(encoder.encode(rows), "encounter_id").features
    ]
    assert {len(indices) for indices in leaf_indices[:20]} == {5} and min(
        map(len, leaf_indices)
    ) < 5
    assert set(np.concatenate(leaf_indices)) == set(range(encoder.width))


def test_score_with_trees_matches_separate_scoring(forest, rows):
    encoder = LeafEncoder.fit(forest, rows.where("encounter_id < 20"))
    logistic = LogisticModel(
        0.3, np.random.default_rng(3).normal(size=encoder.width).tolist()
    )
    scores_pdf = as_pandas(
        LeafStack(encoder, logistic).score_with_trees(rows), "encounter_id"
    )
    np.testing.assert_allclose(
        scores_pdf.prob, predict_proba(logistic, encoder.encode(rows))
    )
    assert (scores_pdf.tree_prob == predict_proba(forest, rows)).all()


def test_forest_above_broadcast_limit_gives_same_leaf_indices_and_scores(
    forest, rows, monkeypatch
):
    def compute_leaf_indices():
        encoder = LeafEncoder.fit(forest, rows.where("encounter_id < 20"))
        return [
            row["indices"].tolist()
            for row in as_pandas(encoder.encode(rows), "encounter_id").features
        ]

    expected_indices = compute_leaf_indices()
    expected_scores = predict_proba(forest, rows)
    monkeypatch.setattr(limits, "BROADCAST_NODES", forest.nodes.count() // 2 - 1)
    assert compute_leaf_indices() == expected_indices
    np.testing.assert_allclose(predict_proba(forest, rows), expected_scores)
    monkeypatch.setattr(limits, "BROADCAST_NODES", 2)
    with pytest.raises(ValueError, match="tree number 0"):
        forest.score(rows)


def assert_stack_is_fitted_in_few_passes(tree_model, df, monkeypatch):
    encoder = LeafEncoder.fit(tree_model, df)
    expected = predict_proba(LeafStack.fit(encoder, df, 0.05), df)
    monkeypatch.setattr(limits, "JOINT_FIT_ROWS", 10)
    monkeypatch.setattr(
        "stayrisk.models.logistic._solve",
        lambda *_: pytest.fail("the plain solver was used"),
    )
    np.testing.assert_allclose(
        predict_proba(LeafStack.fit(encoder, df, 0.05), df), expected, atol=1e-4
    )


def test_boosting_stack_on_large_input_reaches_same_optimum_with_joint_solver(
    training, rows, monkeypatch
):
    assert_stack_is_fitted_in_few_passes(
        fit_boosting(training, BoostingSettings(2, max_depth=1)), rows, monkeypatch
    )


def test_stack_and_tree_scores_use_single_pass_and_keep_passthrough_columns(
    forest, rows, capsys
):
    encoder = LeafEncoder.fit(forest, rows)
    experiment = Experiment(None, rows.selectExpr("*", "'feed' AS origin"))
    stack = LeafStack(
        encoder, LogisticModel(0.3, np.linspace(-1, 1, encoder.width).tolist())
    )
    combined_df = stack_and_tree_scores(experiment, stack, "random_forest")
    scores_by_model = {
        "random_forest": experiment.scores(forest),
        "forest_logistic_stack": experiment.scores(stack),
    }
    combined_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted(combined_df.collect()) == sorted(
        union_model_scores(scores_by_model).collect()
    )


def test_forest_stack_uses_joint_solver_only_with_enough_rows_per_leaf(
    training, forest, rows, monkeypatch
):
    with monkeypatch.context() as patch:
        assert_stack_is_fitted_in_few_passes(
            fit_forest(training, ForestSettings(2, 1, 2)), rows, patch
        )
    monkeypatch.setattr(limits, "JOINT_FIT_ROWS", 10)
    monkeypatch.setattr(
        "stayrisk.models.logistic.fit_jointly",
        lambda *_: pytest.fail("too many leaves per row"),
    )
    LeafStack.fit(LeafEncoder.fit(forest, rows), rows, 0.05)
