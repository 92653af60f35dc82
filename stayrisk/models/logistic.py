"""Regularised logistic regression on sparse features."""

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from numpy.polynomial import chebyshev
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk import limits
from stayrisk.concurrency import map_concurrently
from stayrisk.functions.constants import typed_literal
from stayrisk.functions.numeric import log_loss, sigmoid
from stayrisk.functions.vectors import FEATURES, dot, to_mllib_vector
from stayrisk.kernels.arrays import matrix_to_list_array, sparse_entries, sparse_product
from stayrisk.models.joint_fit import LOSS_CURVATURE, fit_jointly
from stayrisk.models.training_set import WEIGHT, TrainingSet
from stayrisk.operators.sampling import balanced_weight, class_counts
from stayrisk.schema import KEY, LABEL
from stayrisk.sources import files
from stayrisk.sources.scratch import materialize

log = logging.getLogger(__name__)

Penalty = Literal["l1", "l2"]

_MAX_ITERATIONS = 2000
_TOLERANCE = 1e-9

# Value of every feature in the synthetic row used for preconditioning.
_SCALING_ROW_MAGNITUDE = 1e12

# Gradient thresholds for the mean objective: a fit fails above the first and is treated as exact below the second.
_MAX_OPTIMALITY_GAP = 1e-3
_NEGLIGIBLE_GAP = 1e-7

# Number of fits used to interpolate a regularisation path, and the bound on how much that amplifies their errors.
_PATH_NODES = 13
_INTERPOLATION_GAP_FACTOR = 3


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model with coefficients for unscaled sparse features."""

    intercept: float
    coefficients: list[float]

    def log_odds(self) -> Column:
        """Return a column expression that computes the log odds from ``features``."""
        return dot(F.col(FEATURES), self.coefficients) + self.intercept

    def score(self, rows: DataFrame) -> DataFrame:
        """Replace ``features`` with ``prob``, the predicted probability of label 1."""
        return rows.withColumn("prob", sigmoid(self.log_odds())).drop(FEATURES)

    def objective(
        self, rows: DataFrame, weight: Column, c_value: float, penalty: Penalty
    ) -> float:
        """Compute the regularised objective that ``fit_logistic`` minimises."""
        reg_term = (
            np.abs(self.coefficients).sum()
            if penalty == "l1"
            else np.square(self.coefficients).sum() / 2
        )
        loss = F.sum(weight * log_loss(F.col("log_odds"), F.col(LABEL)))
        return (
            float(reg_term)
            + c_value
            * rows.withColumn("log_odds", self.log_odds()).agg(loss).first()[0]
        )

    def name_coefficients(self, feature_names: DataFrame) -> DataFrame:
        """Replace ``feature_no`` in a table of feature names with the corresponding ``coefficient``."""
        coefficient = typed_literal(self.coefficients, "array<double>")[
            F.col("feature_no")
        ]
        return feature_names.withColumn("coefficient", coefficient).drop("feature_no")

    def save(self, path: str) -> None:
        """Save the intercept and coefficients as JSON."""
        files.write_json(
            SparkSession.active(), f"{path}/coefficients.json", asdict(self)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        """Load a model written by ``save``."""
        return cls(**files.read_json(spark, f"{path}/coefficients.json"))


def sparse_training_set(
    rows: DataFrame, width: int, weight: Column | None = None, key: str = KEY
) -> TrainingSet:
    """Build a training set for ``fit_logistic`` from rows with sparse ``features`` of the given width."""
    if width > limits.MAX_MODEL_FEATURES:
        raise ValueError(
            f"{width} features are more than a linear model may have ({limits.MAX_MODEL_FEATURES})"
        )
    return TrainingSet.of(rows, to_mllib_vector(F.col(FEATURES), width), weight, key)


def merge_duplicate_rows(
    rows: DataFrame, by: Sequence[str] = (), copies: str | None = None
) -> DataFrame:
    """Deduplicate to one row per ``pattern`` of ``by`` columns, label and features, with its count in ``n_copies``.

    With few features, the number of patterns is bounded by the product of their cardinalities, regardless of the
    number of stays. ``copies`` optionally names a column of row counts for input that is already aggregated.
    """
    patterns = rows.groupBy(*by, LABEL, FEATURES).agg(
        (F.sum(copies) if copies else F.count("*")).alias("n_copies")
    )
    return patterns.withColumn("pattern", F.struct(*by, LABEL, FEATURES))


def pattern_training_set(
    rows: DataFrame, width: int, balanced: bool, copies: str | None = None
) -> TrainingSet:
    """Build a deduplicated training set weighted by row count, with equal total weight per class if ``balanced``."""
    patterns = materialize(merge_duplicate_rows(rows, copies=copies))
    weight = (
        F.col("n_copies") * balanced_weight(class_counts(patterns, "n_copies"))
        if balanced
        else F.col("n_copies")
    )
    return sparse_training_set(patterns, width, weight, key="pattern")


def fit_logistic(
    training: TrainingSet,
    c_value: float,
    penalty: Penalty = "l2",
    precondition: bool = True,
    overlapping: bool = False,
) -> LogisticModel:
    """Minimise the penalty plus ``c_value`` times the weighted sum of log losses; the intercept is not penalised.

    The penalty is half the sum of the squared coefficients ('l2') or the sum of their absolute values ('l1').
    ``precondition`` speeds up an L2 fit by adding a synthetic row of negligible weight; see ``_scaling_row``.
    Convergence is checked on the real rows only, and ``ArithmeticError`` is raised if the check fails.

    Set ``overlapping`` for features such as tree ensemble leaves, so that L2 fits on many rows use ``fit_jointly``.
    """
    has_enough_rows = (
        training.n_rows >= limits.JOINT_FIT_ROWS_PER_FEATURE * training.width
    )
    params = (
        _try_joint_fit(training, [c_value])
        if overlapping and has_enough_rows and penalty == "l2"
        else None
    )
    if params is None:
        model = _solve(training, c_value, penalty, precondition)
    else:
        model = LogisticModel(float(params[0, 0]), params[0, 1:].tolist())
    _check_convergence(optimality_gaps(training, [model], [c_value], penalty))
    return model


def _try_joint_fit(
    training: TrainingSet, c_values: Sequence[float]
) -> np.ndarray | None:
    """Return the result of ``fit_jointly``, or None if the row or feature count is outside its limits."""
    if (
        training.n_rows >= limits.JOINT_FIT_ROWS
        and 0 < training.width <= limits.JOINT_FIT_MAX_FEATURES
    ):
        return fit_jointly(
            training, c_values, lambda models: _loss_gradients(training, models)[0]
        )
    return None


def _solve(
    training: TrainingSet,
    c_value: float,
    penalty: Penalty = "l2",
    precondition: bool = True,
) -> LogisticModel:
    fitted = LogisticRegression(
        regParam=1 / (c_value * training.total_weight),
        elasticNetParam=float(penalty == "l1"),
        standardization=False,
        family="binomial",
        weightCol=WEIGHT,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    ).fit(
        training.rows.union(_scaling_row(training, c_value))
        if penalty == "l2" and precondition
        else training.rows
    )
    return LogisticModel(fitted.intercept, fitted.coefficients.toArray().tolist())


def _check_convergence(gaps: np.ndarray) -> None:
    log.debug("Largest slope after %s logistic fits: %.1e", len(gaps), gaps.max())
    if not gaps.max() <= _MAX_OPTIMALITY_GAP:
        raise ArithmeticError(
            f"A logistic fit did not converge: its mean objective still has a slope of {gaps.max()}"
        )


def optimality_gaps(
    training: TrainingSet,
    models: Sequence[LogisticModel],
    c_values: Sequence[float],
    penalty: Penalty = "l2",
) -> np.ndarray:
    """Compute the largest absolute gradient component of each model's weighted mean objective in a single pass.

    The gap is zero at the optimum. A feature's gradient is divided by its mean absolute value if that exceeds 1.
    """
    params = np.array([[model.intercept, *model.coefficients] for model in models])
    grads, feature_scales = _loss_gradients(training, params)
    coefs = params[:, 1:]
    reg_param = 1 / (np.array(c_values)[:, None] * training.total_weight)
    if penalty == "l2":
        grads[:, 1:] += reg_param * coefs
    else:
        grads[:, 1:] += np.where(
            coefs == 0,
            -grads[:, 1:].clip(-reg_param, reg_param),
            reg_param * np.sign(coefs),
        )
    return np.abs(grads / feature_scales.clip(min=1)).max(axis=1)


def _loss_gradients(
    training: TrainingSet, models: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each model's mean log loss gradient and each feature's weighted mean absolute value.

    Each row of ``models`` holds an intercept followed by the coefficients.
    """
    intercepts = models[:, 0]
    coefs = models[:, 1:]
    width = training.width

    def sum_partition_gradients(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield weighted sums: one gradient row per model (intercept first), then a row of absolute feature values."""
        totals = np.zeros((len(coefs) + 1, width + 1))
        for batch in batches:
            rows, indices, values = sparse_entries(batch[FEATURES])
            probs = (
                1 + np.tanh((sparse_product(batch[FEATURES], coefs) + intercepts) / 2)
            ) / 2
            row_weights = batch[WEIGHT].to_numpy()
            for grad, residuals in zip(
                totals, row_weights * (probs.T - batch[LABEL].to_numpy())
            ):
                grad += np.append(
                    residuals.sum(),
                    np.bincount(indices, values * residuals[rows], width),
                )
            totals[-1, 1:] += np.bincount(
                indices, np.abs(values) * row_weights[rows], width
            )
        yield pa.record_batch(
            {"line": np.arange(len(totals)), "totals": matrix_to_list_array(totals)}
        )

    partial_sums = training.sparse_rows.mapInArrow(
        sum_partition_gradients, "line bigint, totals array<double>"
    )
    sums = dict(
        partial_sums.groupBy("line")
        .agg(Summarizer.sum(array_to_vector(F.col("totals"))))
        .collect()
    )
    *grads, feature_scales = (
        sums[i].toArray() / training.total_weight for i in range(len(sums))
    )
    return np.array(grads), feature_scales


def _scaling_row(training: TrainingSet, c_value: float) -> DataFrame:
    """Build a synthetic row that inflates every feature's variance, with a weight too small to shift the optimum.

    MLlib optimises over features scaled by their standard deviation. For a rare indicator, the penalty's curvature
    then far exceeds that of the loss, which costs hundreds of passes. The added variance matches the penalty's
    curvature and balances the two.
    """
    spark = training.rows.sparkSession
    outlier_features = array_to_vector(
        F.array_repeat(F.lit(_SCALING_ROW_MAGNITUDE), training.width)
    )
    weight = 1 / (LOSS_CURVATURE * c_value * _SCALING_ROW_MAGNITUDE**2)
    return spark.range(1, numPartitions=1).select(
        outlier_features, F.lit(0), F.lit(weight)
    )


def fit_regularization_path(
    training: TrainingSet, c_values: Sequence[float]
) -> list[LogisticModel]:
    """Return an L2 model for each of ``c_values``, fitted or interpolated, and verified on the training rows.

    The optimum is an analytic function of log C, so Chebyshev interpolation through a few fits gives a close estimate
    for every value. A single pass computes the gradients of all estimates. An estimate is accepted if its optimality
    gap is comparable to the solver's; the remaining values are fitted individually. On large training sets, the
    interpolation nodes are fitted jointly to share passes over the data.
    """

    def fit_all(values: Sequence[float]) -> tuple[list[LogisticModel], float]:
        models = map_concurrently(
            training.rows.sparkSession,
            lambda c_value: _solve(training, c_value),
            values,
        )
        _check_convergence(gaps := optimality_gaps(training, models, values))
        return models, gaps.max()

    log_c = np.log(c_values)
    midpoint = (log_c.max() + log_c.min()) / 2
    radius = np.ptp(log_c) / 2
    nodes = np.cos(np.linspace(0, np.pi, min(_PATH_NODES, len(set(c_values)))))
    node_c_values = np.exp(midpoint + radius * nodes).tolist()
    node_params = _try_joint_fit(training, node_c_values)
    solver_gap = 0.0
    if node_params is None:
        fitted, solver_gap = fit_all(node_c_values)
        node_params = [[model.intercept, *model.coefficients] for model in fitted]
    series = chebyshev.chebfit(nodes, node_params, len(nodes) - 1)
    estimates = chebyshev.chebval((log_c - midpoint) / (radius or 1), series).T.tolist()
    path = [
        LogisticModel(intercept, coefficients) for intercept, *coefficients in estimates
    ]

    max_gap = np.clip(
        _INTERPOLATION_GAP_FACTOR * solver_gap, _NEGLIGIBLE_GAP, _MAX_OPTIMALITY_GAP
    )
    to_refit = np.flatnonzero(
        ~(optimality_gaps(training, path, c_values) <= max_gap)
    ).tolist()
    log.info(
        "Penalty path: %s of %s guesses have a slope above %.1e and are fitted",
        len(to_refit),
        len(path),
        max_gap,
    )
    refitted = (
        dict(zip(to_refit, fit_all([c_values[i] for i in to_refit])[0]))
        if to_refit
        else {}
    )
    return [refitted.get(i, estimate) for i, estimate in enumerate(path)]


def score_candidates(rows: DataFrame, models: Sequence[LogisticModel]) -> DataFrame:
    """Score all models in a single pass.

    Returns one row per input row and model, with ``candidate_no`` and ``prob`` in place of ``features``.
    """
    exploded_probs = F.posexplode_outer("probs").alias("candidate_no", "prob")
    return candidate_probs(rows, models).select(
        *rows.drop(FEATURES).columns, exploded_probs
    )


def candidate_probs(rows: DataFrame, models: Sequence[LogisticModel]) -> DataFrame:
    """Replace ``features`` with ``probs``, an array of each model's predicted probability of label 1."""
    coefs = np.array([model.coefficients for model in models])
    intercepts = np.array([model.intercept for model in models])

    @F.arrow_udf("array<double>")
    def log_odds(features: pa.Array) -> pa.Array:
        return matrix_to_list_array(sparse_product(features, coefs) + intercepts)

    scored = rows.withColumn("probs", log_odds(FEATURES)).drop(FEATURES)
    return scored.withColumn("probs", F.transform("probs", sigmoid))
