"""Jobs that train, cross-validate and interpret the logistic regression models."""

from itertools import chain
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk import recipes
from stayrisk.concurrency import map_concurrently
from stayrisk.functions.vectors import FEATURES
from stayrisk.models.logistic import (
    LogisticModel,
    Penalty,
    fit_logistic,
    pattern_training_set,
    sparse_training_set,
)
from stayrisk.models.training_set import TrainingSet
from stayrisk.models.validation import FOLD, Folds
from stayrisk.operators import sampling
from stayrisk.operators.bounded import local_table
from stayrisk.operators.confusion import confusion_counts
from stayrisk.operators.preparation import Recipe
from stayrisk.operators.sampling import LINEAR, TRAIN, TREES
from stayrisk.operators.smote import synthetic_positives, with_synthetic_rows
from stayrisk.plans.experiment import (
    Experiment,
    linear_experiment,
    reduced_experiment,
    whole_cohort_experiment,
)
from stayrisk.plans.inputs import materialize_cohort_for_recipe
from stayrisk.plans.stored_models import score_feed
from stayrisk.schema import KEY, LABEL
from stayrisk.sources.job_folder import JobFolder
from stayrisk.sources.scratch import materialize

OVERSAMPLE, SMOTE = RESAMPLINGS = ("oversample", "smote")

# Inverse regularisation strength (C) for the default, five-feature and weakly regularised models.
DEFAULT_C = 1.0
REDUCED_C = 0.1
WEAK_PENALTY_C = 10.0

FOLDS_PER_PENALTY = {"l2": 5, "l1": 9}
N_EXTREME_COEFFICIENTS = 5
N_DECODED_COEFFICIENTS = 20

# Limit concurrency per penalty, since each running fold holds its own query plans, broadcasts and cached training sets.
_MAX_CONCURRENT_FOLDS = 2

_TEST_REPORTS = ("auc", "classification_report", "lift_table")
_COEFFICIENT_SCHEMA = "coef_rank int, feature string, coefficient double"
_FOLD_SCHEMA = (
    "resampling string, penalty string, fold_no int, n_held_out bigint, positives bigint, tp bigint, tn bigint, "
    "accuracy double, mean_accuracy double"
)


def _load_whole_cohort_experiment(
    spark: SparkSession, data_dir: str, recipe: Recipe
) -> Experiment:
    return whole_cohort_experiment(
        recipe, materialize_cohort_for_recipe(spark, data_dir, recipe)
    )


def _class_weight(experiment: Experiment) -> Column:
    return sampling.balanced_weight(sampling.class_counts(experiment.rows))


def _fit_class_balanced(
    experiment: Experiment, c_value: float, penalty: Penalty
) -> LogisticModel:
    training_set = sparse_training_set(
        experiment.rows, experiment.preparation.width, _class_weight(experiment)
    )
    return fit_logistic(training_set, c_value, penalty)


def logistic_l2_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    c_value: float = DEFAULT_C,
) -> DataFrame:
    """Fit and save a class-weighted L2 logistic model on the whole cohort, and return each stay's risk score."""
    experiment = _load_whole_cohort_experiment(spark, data_dir, recipes.LINEAR)
    model = _fit_class_balanced(experiment, c_value, "l2")
    JobFolder.open(spark, "logistic_l2_fit", output_dir).save(
        "model", experiment.model(model)
    )
    return experiment.scores(model).select(KEY, LABEL, "prob")


def logistic_l1_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    c_value: float = WEAK_PENALTY_C,
) -> DataFrame:
    """Fit and save a class-weighted L1 logistic model on the whole cohort, and return its coefficients."""
    experiment = _load_whole_cohort_experiment(spark, data_dir, recipes.LINEAR)
    model = _fit_class_balanced(experiment, c_value, "l1")
    JobFolder.open(spark, "logistic_l1_fit", output_dir).save(
        "model", experiment.model(model)
    )
    coef_df = model.name_coefficients(experiment.preparation.feature_names())
    intercept = {
        "column_name": "intercept",
        "feature": "intercept",
        "coefficient": model.intercept,
    }
    objective = model.objective(
        experiment.rows, _class_weight(experiment), c_value, "l1"
    )
    return coef_df.union(local_table(spark, [intercept], coef_df.schema)).withColumn(
        "objective", F.lit(objective)
    )


def _top_coefficients(
    experiment: Experiment, model: LogisticModel, top_n: int, sign: int
) -> list[dict]:
    coef_df = model.name_coefficients(experiment.preparation.feature_names())
    top_rows = coef_df.orderBy(-sign * F.col("coefficient"), "feature").take(top_n)
    return [
        {"coef_rank": rank, **row.asDict()}
        for rank, row in enumerate(top_rows, start=1)
    ]


def extreme_coefficients(experiment: Experiment, model: LogisticModel) -> DataFrame:
    """Return the features with the largest and smallest signed coefficients."""
    records = [
        {"side": side, **record}
        for side, sign in (("largest", 1), ("smallest", -1))
        for record in _top_coefficients(experiment, model, N_EXTREME_COEFFICIENTS, sign)
    ]
    return local_table(
        experiment.rows.sparkSession, records, f"side string, {_COEFFICIENT_SCHEMA}"
    )


def top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features with the five largest and five smallest coefficients in the ``logistic_l2_fit`` model."""
    experiment = _load_whole_cohort_experiment(spark, data_dir, recipes.LINEAR)
    return extreme_coefficients(
        experiment, _fit_class_balanced(experiment, DEFAULT_C, "l2")
    )


def fit_reduced(experiment: Experiment, c_value: float = REDUCED_C) -> LogisticModel:
    """Fit the class-weighted five-feature model on all of the experiment's training splits."""
    train_df = experiment.subset(TRAIN, TREES, LINEAR)
    return fit_logistic(
        pattern_training_set(train_df, experiment.preparation.width, balanced=True),
        c_value,
    )


def decode_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the five-feature model on the whole cohort and return the top twenty feature levels by coefficient."""
    experiment = _load_whole_cohort_experiment(spark, data_dir, recipes.REDUCED)
    records = _top_coefficients(
        experiment, fit_reduced(experiment), N_DECODED_COEFFICIENTS, sign=1
    )
    return local_table(spark, records, _COEFFICIENT_SCHEMA)


def score_new_stays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the five-feature model on the whole cohort and write a risk score for each stay in the feed."""
    out = JobFolder.open(spark, "score_new_stays", output_dir)
    experiment = _load_whole_cohort_experiment(spark, data_dir, recipes.REDUCED)
    return score_feed(
        spark,
        data_dir,
        out.save("model", experiment.model(fit_reduced(experiment))),
        out.path,
    )


def reduced_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a small, interpretable logistic model on five one-hot encoded features, and score the cohort."""
    out = JobFolder.open(spark, "reduced_logistic", output_dir)
    experiment = reduced_experiment(
        materialize_cohort_for_recipe(spark, data_dir, recipes.REDUCED)
    )
    return experiment.publish(
        out, "reduced_logistic", fit_reduced(experiment), *_TEST_REPORTS
    )


def _balance_classes(
    rows: DataFrame, width: int, resampling: str
) -> tuple[DataFrame, TrainingSet]:
    """Return resampled rows with equal ``n_copies`` totals per class, and a training set weighted by ``n_copies``."""
    if resampling == SMOTE:
        balanced_df = with_synthetic_rows(rows, synthetic_positives(rows)).withColumn(
            "n_copies", F.lit(1)
        )
        key_col = "row_key"
    else:
        balanced_df = sampling.with_oversampled_copies(
            rows.select(KEY, LABEL, FEATURES)
        )
        key_col = KEY
    balanced_df = materialize(balanced_df)
    return balanced_df, sparse_training_set(
        balanced_df, width, F.col("n_copies"), key_col
    )


def fit_resampled(
    experiment: Experiment, resampling: str, out: JobFolder
) -> LogisticModel:
    """Fit the L2 model on the resampled training split, and report its class counts and training accuracy."""
    balanced_df, training_set = _balance_classes(
        experiment.subset(TRAIN), experiment.preparation.width, resampling
    )
    model = fit_logistic(training_set, DEFAULT_C)
    confusion = confusion_counts(
        sampling.expand_copies(model.score(balanced_df)), []
    ).first()
    out.report(
        "class_counts",
        {
            "after": {
                "negatives": confusion.tn + confusion.fp,
                "positives": confusion.tp + confusion.fn,
            }
        },
    )
    out.report("balanced_confusion", confusion.asDict())
    return model


def logistic_oversampled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a logistic model on randomly oversampled training stays, and score the cohort."""
    out = JobFolder.open(spark, "logistic_oversampled", output_dir)
    experiment = linear_experiment(
        materialize_cohort_for_recipe(spark, data_dir, recipes.LINEAR)
    )
    return experiment.publish(
        out, "logistic_oversampled", fit_resampled(experiment, OVERSAMPLE, out)
    )


def logistic_smote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a logistic model on training stays balanced with SMOTE, and score the cohort."""
    out = JobFolder.open(spark, "logistic_smote", output_dir)
    experiment = linear_experiment(
        materialize_cohort_for_recipe(spark, data_dir, recipes.LINEAR)
    )
    model = fit_resampled(experiment, SMOTE, out)
    out.write("top_coefficients", extreme_coefficients(experiment, model))
    return experiment.publish(out, "logistic_smote", model, *_TEST_REPORTS)


def cross_validated_accuracy(
    cohort: DataFrame, checkpoint_folder: JobFolder
) -> DataFrame:
    """Compute the ``cross_validate_logistic`` results for a materialized cohort, checkpointing each completed fold."""
    spark = cohort.sparkSession

    def cross_validate_penalty(penalty: Penalty) -> list[dict]:
        folds = Folds.cut(cohort, FOLDS_PER_PENALTY[penalty])
        fold_results = folds.map(
            lambda fold: checkpoint_folder.report_once(
                f"{penalty}_fold_{fold}", lambda: _validate_fold(folds, fold, penalty)
            ),
            at_once=_MAX_CONCURRENT_FOLDS,
        )
        return [
            {
                **record,
                "mean_accuracy": fmean(
                    result["accuracy"] for result in resampling_results
                ),
            }
            for resampling_results in zip(*fold_results)
            for record in resampling_results
        ]

    return local_table(
        spark,
        chain.from_iterable(
            map_concurrently(spark, cross_validate_penalty, FOLDS_PER_PENALTY)
        ),
        _FOLD_SCHEMA,
    )


def _validate_fold(folds: Folds, fold: int, penalty: Penalty) -> list[dict]:
    """Return metrics per resampling method. Fit features and resample on the training folds only, to avoid leakage."""
    preparation = recipes.LINEAR.fit(folds.training(fold))
    encoded_folds = Folds(
        materialize(preparation.sparse_features(folds.rows, [KEY, LABEL, FOLD])),
        folds.count,
    )

    def evaluate_resampling(resampling: str) -> dict:
        _, training_set = _balance_classes(
            encoded_folds.training(fold), preparation.width, resampling
        )
        scored_df = fit_logistic(training_set, WEAK_PENALTY_C, penalty).score(
            encoded_folds.held_out(fold)
        )
        confusion = confusion_counts(scored_df, []).first()
        counts = {
            "n_held_out": confusion.tn + confusion.fp + confusion.fn + confusion.tp,
            "positives": confusion.tp + confusion.fn,
        }
        return {
            "resampling": resampling,
            "penalty": penalty,
            FOLD: fold,
            **counts,
            **confusion.asDict(),
        }

    return map_concurrently(folds.rows.sparkSession, evaluate_resampling, RESAMPLINGS)


def cross_validate_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate L2 and L1 logistic models with random oversampling and SMOTE, resampling within each fold."""
    cohort = materialize_cohort_for_recipe(spark, data_dir, recipes.LINEAR)
    out = JobFolder.open(spark, "cross_validate_logistic", output_dir).bound_to(cohort)
    return out.write("folds", cross_validated_accuracy(cohort, out.child("progress")))
