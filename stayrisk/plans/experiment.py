"""Experiment setup for the training jobs: split the cohort and fit preprocessing without test set leakage."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk import recipes
from stayrisk.concurrency import run_concurrently
from stayrisk.models.risk_model import Classifier, RiskModel, predict
from stayrisk.operators import sampling
from stayrisk.operators.preparation import Preparation, Recipe
from stayrisk.operators.sampling import (
    LINEAR,
    SET_NAME,
    TEST,
    TRAIN,
    TREES,
    VALIDATION,
    VALIDATION_FRACTION,
)
from stayrisk.plans.reports import MODEL_NAME, write_test_reports
from stayrisk.schema import KEY, LABEL
from stayrisk.sources.job_folder import JobFolder
from stayrisk.sources.scratch import materialize


@dataclass(frozen=True)
class Experiment:
    """A fitted ``Preparation`` and a materialized table of each stay's key, ``set_name``, ``label`` and ``features``."""

    preparation: Preparation
    rows: DataFrame

    @classmethod
    def prepare(
        cls,
        recipe: Recipe,
        split_cohort: DataFrame,
        fit_on: tuple[str, ...] = (),
        carried: tuple[str, ...] = (),
    ) -> "Experiment":
        """Fit the recipe on the ``fit_on`` splits (by default, all except 'test') and apply it to every stay.

        The ``carried`` columns are passed through to the rows and their scores but are not used as features.
        """
        fit_filter = (
            F.col(SET_NAME).isin(*fit_on) if fit_on else F.col(SET_NAME) != TEST
        )
        preparation = recipe.fit(split_cohort.filter(fit_filter))
        return cls(
            preparation,
            materialize(
                preparation.features(split_cohort, [KEY, *carried, SET_NAME, LABEL])
            ),
        )

    def subset(self, *set_names: str) -> DataFrame:
        """Return the rows in the given splits."""
        return self.rows.filter(F.col(SET_NAME).isin(*set_names))

    def undersampled(self) -> "Experiment":
        """Return a copy with the 'train' split balanced by undersampling negatives."""
        return Experiment(self.preparation, sampling.undersample_training(self.rows))

    def with_validation(self) -> "Experiment":
        """Return a copy with 5% of the 'train' split reassigned to 'validation'."""
        return Experiment(
            self.preparation,
            sampling.reassign_fraction(
                self.rows, TRAIN, VALIDATION, VALIDATION_FRACTION
            ),
        )

    def model(self, classifier: Classifier) -> RiskModel:
        """Bundle a classifier trained on these rows with the fitted preprocessing, so it can score raw stays."""
        return RiskModel(self.preparation, classifier)

    def scores(self, classifier: Classifier) -> DataFrame:
        """Return ``prob`` and ``prediction`` for every stay."""
        return predict(classifier, self.rows)

    def publish(
        self,
        out: JobFolder,
        name: str,
        classifier: Classifier,
        *reports: str,
        scores: DataFrame | None = None
    ) -> DataFrame:
        """Save a classifier as the job's ``model``, write its scores and the named test reports, and return its scores.

        Pass ``scores`` to use precomputed output of ``union_model_scores``, which may include other models to compare.
        """

        def write_scores() -> DataFrame:
            return out.write(
                "scores",
                (
                    union_model_scores({name: self.scores(classifier)})
                    if scores is None
                    else scores
                ),
            )

        saved_scores, _ = run_concurrently(
            out.spark, write_scores, lambda: out.save("model", self.model(classifier))
        )
        write_test_reports(out, saved_scores, *reports)
        return saved_scores.filter(F.col(MODEL_NAME) == name).drop(MODEL_NAME)


def whole_cohort_experiment(recipe: Recipe, cohort: DataFrame) -> Experiment:
    """Prepare the entire cohort as training data, for models that are interpreted rather than evaluated."""
    return Experiment.prepare(recipe, cohort.withColumn(SET_NAME, F.lit(TRAIN)))


def linear_experiment(cohort: DataFrame) -> Experiment:
    """Prepare features for the linear models with a train/test split."""
    return Experiment.prepare(recipes.LINEAR, sampling.train_test_split(cohort))


def tuning_experiment(cohort: DataFrame) -> Experiment:
    """Prepare features for the tuned tree models with a train/test split, undersampling the training set."""
    return Experiment.prepare(
        recipes.TREE, sampling.train_test_split(cohort)
    ).undersampled()


def stacking_experiment(cohort: DataFrame, carried: tuple[str, ...] = ()) -> Experiment:
    """Prepare features for the stacked models, with separate training splits for the trees and the logistic layer."""
    return Experiment.prepare(
        recipes.STACKING, sampling.split_for_stacking(cohort), carried=carried
    )


def reduced_experiment(cohort: DataFrame, carried: tuple[str, ...] = ()) -> Experiment:
    """Prepare the five one-hot features, fitting their levels on both training splits of ``stacking_experiment``."""
    return Experiment.prepare(
        recipes.REDUCED,
        sampling.split_for_stacking(cohort),
        fit_on=(TREES, LINEAR),
        carried=carried,
    )


def union_model_scores(scores: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-model scores into one DataFrame with ``model_name`` as the first column."""
    model_dfs = (
        df.select(F.lit(name).alias(MODEL_NAME), "*") for name, df in scores.items()
    )
    return reduce(DataFrame.unionByName, model_dfs)
