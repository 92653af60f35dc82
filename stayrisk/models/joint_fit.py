"""Fit L2 logistic regression for several regularization strengths at once, sharing each pass over the data.

With correlated indicator features, such as the leaves of many trees, the standard solver needs more iterations as the
row count grows. Newton steps with a fixed upper bound on the Hessian (Böhning and Lindsay, 1988) converge in about
the same small number of iterations at any size.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.functions.vectors import FEATURES
from stayrisk.kernels.arrays import dense_matrix, matrix_to_list_array, sparse_entries
from stayrisk.models.training_set import WEIGHT, TrainingSet

# Upper bound on the second derivative of the log loss, reached at p = 0.5.
LOSS_CURVATURE = 0.25

_MAX_PASSES = 60
_GRADIENT_TOLERANCE = 1e-9
_MAX_STEP_SIZE = 10
_ROWS_PER_PRODUCT_TASK = 100_000


def fit_jointly(
    training: TrainingSet,
    c_values: Sequence[float],
    gradient_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray | None:
    """Return one row of ``[intercept, *coefficients]`` per C value, or None if the solver does not converge.

    ``gradient_fn`` takes such a parameter matrix and computes the gradients of the mean log loss in a single pass.
    """
    axes = _principal_axes(training).toArrow()
    means, variances, is_present = (
        axes[name].to_numpy() for name in ("mean", "variance", "is_present")
    )
    basis = (
        axes["basis"].combine_chunks().flatten().to_numpy().reshape(training.width, -1)
    )
    reg_params = 1 / (np.array(c_values)[:, None] * training.total_weight)

    def newton_step(gradients: np.ndarray) -> np.ndarray:
        projected = (gradients[:, 1:] - gradients[:, :1] * means).astype(
            basis.dtype
        ) @ basis
        steps = (
            (projected / (LOSS_CURVATURE * variances + reg_params)).astype(basis.dtype)
            @ basis.T
            * is_present
        )
        return np.column_stack(
            [gradients[:, 0] / LOSS_CURVATURE - steps @ means, steps]
        )

    params, update, prev_gradients = np.zeros((3, len(c_values), training.width + 1))
    for _ in range(_MAX_PASSES):
        gradients = gradient_fn(params)
        gradients[:, 1:] += reg_params * params[:, 1:]
        is_active = ~(np.abs(gradients).max(axis=1) <= _GRADIENT_TOLERANCE)
        if not is_active.any():
            return params
        # Scale the step by how far the last update's curvature fell below the bound (Barzilai and Borwein, 1988).
        gradient_diff = gradients - prev_gradients
        observed, bound = (
            (gradient_diff * step).sum(axis=1)
            for step in (update, newton_step(gradient_diff))
        )
        step_size = np.divide(
            observed, bound, out=np.ones(len(params)), where=bound > 0
        ).clip(1, _MAX_STEP_SIZE)
        update = -(step_size * is_active)[:, None] * newton_step(gradients)
        params = params + update
        prev_gradients = gradients
    return None


def _principal_axes(training: TrainingSet) -> DataFrame:
    """Compute the eigendecomposition of the weighted feature covariance matrix.

    Row i holds feature i's ``mean``, row i of the eigenvector matrix (``basis``) and eigenvalue i (``variance``).
    """
    width = training.width
    total_weight = training.total_weight

    def accumulate_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield the upper triangle of the weighted Gram matrix, followed by a row of weighted feature sums."""
        totals = np.zeros((width + 1, width))
        for batch in batches:
            rows, indices, values = sparse_entries(batch[FEATURES])
            weighted = values * batch[WEIGHT].to_numpy()[rows]
            row_ends = np.bincount(rows).cumsum()[rows]
            totals[-1] += np.bincount(indices, weighted, width)
            left, offset = np.arange(len(rows)), 0
            while len(left := left[left + offset < row_ends[left]]):
                right, offset = left + offset, offset + 1
                np.add.at(
                    totals.ravel(),
                    indices[left] * width + indices[right],
                    weighted[left] * values[right],
                )
        yield pa.record_batch(
            {"line": np.arange(len(totals)), "totals": matrix_to_list_array(totals)}
        )

    def decompose_covariance(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((width + 1, width))
        for batch in batches:
            moments[batch["line"].to_numpy()] = (
                dense_matrix(batch["totals"]) / total_weight
            )
        products, means = moments[:-1], moments[-1]
        is_present = products.diagonal() > 0
        products -= np.outer(means, means)
        variances, basis = np.linalg.eigh(products, UPLO="U")
        stats = {
            "mean": means,
            "is_present": is_present,
            "variance": variances.clip(min=0),
        }
        yield pa.record_batch(
            {**stats, "basis": matrix_to_list_array(basis.astype(np.float32))}
        )

    return (
        training.sparse_rows.coalesce(
            math.ceil(training.n_rows / _ROWS_PER_PRODUCT_TASK)
        )
        .mapInArrow(accumulate_moments, "line bigint, totals array<double>")
        .groupBy("line")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(F.col("totals")))).alias(
                "totals"
            )
        )
        .repartition(1)
        .mapInArrow(
            decompose_covariance,
            "mean double, is_present boolean, variance double, basis array<float>",
        )
    )
