"""Training jobs for random forests, gradient-boosted trees and the logistic models stacked on them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk import recipes
from stayrisk.concurrency import run_concurrently
from stayrisk.functions.numeric import predicted_class
from stayrisk.functions.vectors import FEATURES
from stayrisk.models.early_stopping import (
    StoppedBoosting,
    StoppingSettings,
    boost_until_stalled,
    boosting_training_set,
)
from stayrisk.models.stacking import LeafEncoder, LeafStack
from stayrisk.models.trees import (
    BoostingSettings,
    ForestSettings,
    TreeModel,
    dense_training_set,
    fit_boosting,
    fit_forest,
)
from stayrisk.operators.bounded import local_table
from stayrisk.operators.sampling import LINEAR, TRAIN, TREES, VALIDATION
from stayrisk.plans.experiment import Experiment, stacking_experiment, tuning_experiment
from stayrisk.plans.inputs import materialize_cohort_for_recipe
from stayrisk.plans.reports import MODEL_NAME
from stayrisk.sources.job_folder import JobFolder

FOREST = "random_forest"
BOOSTING = "gradient_boosting"

# Stacked model name and inverse regularization strength (C) of its logistic layer, keyed by base tree model.
STACK_NAMES = {FOREST: "forest_logistic_stack", BOOSTING: "boosting_logistic_stack"}
STACK_C = {FOREST: 0.00298, BOOSTING: 0.00595}

TOP_FEATURES = 8

_STACK_REPORTS = ("auc", "classification_report", "lift_table", "top_decile_confusion")


def fit_trees(experiment: Experiment, name: str) -> TreeModel:
    """Fit the named tree model on the 'trees' split with default hyperparameters."""
    training_set = dense_training_set(experiment.subset(TREES))
    return (
        fit_forest(training_set, ForestSettings())
        if name == FOREST
        else fit_boosting(training_set, BoostingSettings())
    )


def fit_stack(experiment: Experiment, trees: TreeModel, c_value: float) -> LeafStack:
    """Fit a leaf encoder on the 'trees' split, then a logistic model on the encoded 'linear' split."""
    return LeafStack.fit(
        LeafEncoder.fit(trees, experiment.subset(TREES)),
        experiment.subset(LINEAR),
        c_value,
    )


def _train_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    experiment = stacking_experiment(
        materialize_cohort_for_recipe(spark, data_dir, recipes.STACKING)
    )
    return experiment.publish(
        JobFolder.open(spark, name, output_dir),
        name,
        fit_trees(experiment, name),
        "auc",
    )


def random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a random forest on undersampled stays, and score the cohort."""
    return _train_trees(spark, data_dir, output_dir, FOREST)


def gradient_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train gradient-boosted trees on undersampled stays, and score the cohort."""
    return _train_trees(spark, data_dir, output_dir, BOOSTING)


def stack_and_tree_scores(
    experiment: Experiment, stack: LeafStack, name: str
) -> DataFrame:
    """Score stays with the stacked model and its base tree model in one pass, in ``union_model_scores`` format."""
    unpivot_expr = F.stack(
        F.lit(2), F.lit(STACK_NAMES[name]), "prob", F.lit(name), "tree_prob"
    ).alias(MODEL_NAME, "prob")
    passthrough_cols = experiment.rows.drop(FEATURES).columns
    return (
        stack.score_with_trees(experiment.rows)
        .select(*passthrough_cols, unpivot_expr)
        .select(
            MODEL_NAME,
            *passthrough_cols,
            "prob",
            predicted_class(F.col("prob")).alias("prediction")
        )
    )


def _train_stack(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    job_folder = JobFolder.open(spark, STACK_NAMES[name], output_dir)
    experiment = stacking_experiment(
        materialize_cohort_for_recipe(spark, data_dir, recipes.STACKING)
    )
    stack = fit_stack(experiment, fit_trees(experiment, name), STACK_C[name])
    scores = stack_and_tree_scores(experiment, stack, name)
    return experiment.publish(
        job_folder, STACK_NAMES[name], stack, *_STACK_REPORTS, scores=scores
    )


def forest_logistic_stack(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stack a logistic model on a forest's leaves, each trained on its own half of the undersampled stays."""
    return _train_stack(spark, data_dir, output_dir, FOREST)


def boosting_logistic_stack(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stack a logistic model on the leaves of boosted trees, each trained on its own half of the undersampled stays."""
    return _train_stack(spark, data_dir, output_dir, BOOSTING)


def importance_table(
    experiment: Experiment, models: Mapping[str, TreeModel]
) -> DataFrame:
    """Return the importance and rank of every feature in each model."""
    features = experiment.preparation.recipe.features
    rows = [
        {"model_name": name, **row}
        for name, model in models.items()
        for row in model.importances(features)
    ]
    schema = "model_name string, feature string, importance double, importance_rank int"
    return local_table(experiment.rows.sparkSession, rows, schema)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their share of the impurity reduction in the forest and in the boosted trees."""
    experiment = stacking_experiment(
        materialize_cohort_for_recipe(spark, data_dir, recipes.STACKING)
    )
    forest, gbt = run_concurrently(
        spark,
        lambda: fit_trees(experiment, FOREST),
        lambda: fit_trees(experiment, BOOSTING),
    )
    importances = importance_table(experiment, {FOREST: forest, BOOSTING: gbt})
    return importances.withColumn(
        "in_top_eight", F.col("importance_rank") <= TOP_FEATURES
    )


def fit_boosting_with_early_stopping(
    experiment: Experiment, settings: StoppingSettings
) -> StoppedBoosting:
    """Fit boosted trees on the 'train' split until AUC on the 'validation' split stops improving."""
    return boost_until_stalled(
        boosting_training_set(experiment.subset(TRAIN)),
        experiment.subset(VALIDATION),
        settings,
    )


def boosting_early_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train class-weighted boosted trees until the validation AUC stops improving, and score the cohort."""
    job_folder = JobFolder.open(spark, "boosting_early_stop", output_dir)
    experiment = tuning_experiment(
        materialize_cohort_for_recipe(spark, data_dir, recipes.TREE)
    ).with_validation()
    fit_result = fit_boosting_with_early_stopping(experiment, StoppingSettings())
    aucs = fit_result.validation_aucs
    history = [
        {"round_no": round_no, "validation_auc": auc}
        for round_no, auc in enumerate(aucs, start=1)
    ]
    job_folder.write(
        "validation_aucs",
        local_table(spark, history, "round_no int, validation_auc double"),
    )
    summary = {
        "best_round": fit_result.best_round,
        "rounds_run": len(aucs),
        "validation_auc": max(aucs),
    }
    scores = experiment.publish(job_folder, "boosting_early_stop", fit_result.model)
    return scores.drop("prediction").withColumns(
        {name: F.lit(value) for name, value in summary.items()}
    )
