"""Logistic regression for the text classifiers: sampling and training in Spark, inference on Arrow batches."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.functions.draws import DEFAULT_SEED, random_int64
from stayrisk.functions.vectors import to_mllib_vector
from stayrisk.kernels.arrays import to_list_array
from stayrisk.llm.corpus import store, text_or_empty

SPARSE_ROW_TYPE = "struct<indices: array<int>, values: array<double>>"

_ENTRIES_PER_TASK = 2_000_000


@dataclass(frozen=True)
class LinearModel:
    """A model whose log odds are an intercept plus a weighted sum of features."""

    weights: np.ndarray
    intercept: float


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return ``text`` and ``label`` for a deterministic sample of up to ``max_rows`` labels (``doc_id``, ``label``).

    Drops labels other than 0 and 1, null ids and ids with conflicting labels. Texts are deduplicated so that heavily
    duplicated ones do not dominate, and are dropped if their labels conflict. The corpus is not shuffled.
    """

    def deduplicate_labels(df: DataFrame, key: str) -> DataFrame:
        consensus_label = F.when(F.min("label") == F.max("label"), F.min("label"))
        return df.groupBy(key).agg(consensus_label.alias("label")).dropna()

    valid = labels.select("doc_id", F.col("label").cast("double")).filter(
        F.col("label").isin(0, 1)
    )
    sample = (
        deduplicate_labels(valid, "doc_id")
        .orderBy(random_int64("doc_id", "labelled sample", DEFAULT_SEED))
        .limit(max_rows)
    )
    labelled_texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    return deduplicate_labels(labelled_texts, "text")


def sparse_rows(
    row_indices: np.ndarray, col_indices: np.ndarray, values: np.ndarray, n_rows: int
) -> pa.StructArray:
    """Convert coordinate (COO) entries to ``SPARSE_ROW_TYPE`` rows, summing values with duplicate coordinates."""
    coords, inverse = np.unique(
        row_indices.astype(np.int64) << 32 | col_indices, return_inverse=True
    )
    lengths = np.bincount(coords >> 32, minlength=n_rows)
    columns = coords.astype(np.int32), np.bincount(inverse, values, len(coords)).astype(
        np.float64
    )
    return pa.StructArray.from_arrays(
        [to_list_array(column, lengths) for column in columns], ["indices", "values"]
    )


def fit_logistic(
    df: DataFrame,
    n_features: int,
    ridge: float,
    noise_floor: float = 0,
    max_steps: int = 40,
) -> LinearModel:
    """Fit a logistic regression of a ``target`` probability on sparse ``features`` in up to ``max_steps`` iterations.

    Regularisation applies to standardised weights. The L1 penalty keeps a weight at zero until its feature explains
    more of the residual than ``noise_floor`` standard errors, which matters when features far outnumber rows.
    If all targets are equal, returns an intercept-only model that predicts their smoothed mean.
    """
    df = store(
        df.select(
            "target", to_mllib_vector(F.col("features"), n_features).alias("features")
        )
    )
    n_entries = F.sum(F.size(F.unwrap_udt(F.col("features"))["indices"]) + 1)
    n_rows, target_sum, target_range, n_entries = df.agg(
        F.count("*"),
        F.zeroifnull(F.sum("target")),
        F.max("target") - F.min("target"),
        n_entries,
    ).first()
    if not target_range:
        return LinearModel(
            np.zeros(n_features), math.log((target_sum + 1) / (n_rows - target_sum + 1))
        )

    weighted_labels = F.expr("stack(2, 1D, target, 0D, 1 - target)").alias(
        "label", "weight"
    )
    weighted_df = df.select("features", weighted_labels).filter(F.col("weight") > 0)
    lasso = noise_floor * math.sqrt(target_sum * (n_rows - target_sum) / n_rows**3)
    penalties = {
        "regParam": ridge + lasso,
        "elasticNetParam": lasso and lasso / (ridge + lasso),
    }
    estimator = LogisticRegression(
        weightCol="weight", maxIter=max_steps, tol=1e-5, **penalties
    )
    model = estimator.fit(
        weighted_df.coalesce(math.ceil(n_entries / _ENTRIES_PER_TASK))
    )
    return LinearModel(model.coefficients.toArray(), model.intercept)
