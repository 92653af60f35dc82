"""Training data with deterministic partitioning and ordering, for reproducible fits."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrisk.functions.draws import DEFAULT_SEED
from stayrisk.functions.vectors import FEATURES
from stayrisk.kernels.arrays import dense_matrix
from stayrisk.schema import KEY, LABEL
from stayrisk.sources.scratch import checkpoint

WEIGHT = "weight"

# The partition count scales linearly with the row count. Small datasets use square-root scaling instead, which
# gives more partitions while keeping each large enough to justify the task overhead.
_SINGLE_PARTITION_ROWS = 7000
_MAX_ROWS_PER_PARTITION = 50_000

# As in MLlib, candidate thresholds come from a sample of about this many rows. Splits are then evaluated on all rows.
_THRESHOLD_SAMPLE_ROWS = 10_000


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed training data with ``features``, ``label`` and ``weight`` columns.

    MLlib draws bootstrap samples and split candidates per partition, in row order. Partitioning by key,
    with a partition count that depends only on the row count, makes that sampling reproducible on any cluster.
    """

    rows: DataFrame
    n_rows: int
    total_weight: float
    width: int

    @property
    def sparse_rows(self) -> DataFrame:
        """The rows with each sparse vector unwrapped into a struct of ``indices`` and ``values``."""
        return self.rows.withColumn(
            FEATURES, F.unwrap_udt(F.col(FEATURES)).dropFields("type", "size")
        )

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        features: Column,
        weight: Column | None = None,
        key: str = KEY,
    ) -> "TrainingSet":
        """Partition and sort by a unique ``key``, then checkpoint. Raise ``ValueError`` unless both classes occur."""
        weight = F.lit(1.0) if weight is None else weight.cast("double")
        n_rows, total_weight, has_both_classes = rows.agg(
            F.count("*"), F.sum(weight), F.min(LABEL) < F.max(LABEL)
        ).first()
        if not has_both_classes:
            raise ValueError("Training needs both readmitted and other stays")
        n_partitions = math.ceil(
            max(
                math.sqrt(n_rows / _SINGLE_PARTITION_ROWS),
                n_rows / _MAX_ROWS_PER_PARTITION,
            )
        )
        sorted_rows = rows.repartition(n_partitions, key).sortWithinPartitions(key)
        checkpointed = checkpoint(
            sorted_rows.select(features.alias(FEATURES), LABEL, weight.alias(WEIGHT))
        )
        return cls(
            checkpointed,
            n_rows,
            total_weight,
            width=len(checkpointed.first()[FEATURES]),
        )


def split_candidates(
    rows: DataFrame, n_rows: int, max_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices and thresholds of all candidate splits. The first entry is a no-split sentinel."""
    sample = rows.sample(
        min(_THRESHOLD_SAMPLE_ROWS / n_rows, 1.0), seed=DEFAULT_SEED
    ).toArrow()
    weights = sample[WEIGHT].to_numpy()
    n_bins = min(max_bins, n_rows)
    candidates = [(0, np.nan)]
    for feature, column in enumerate(dense_matrix(sample[FEATURES].combine_chunks()).T):
        values, value_indices = np.unique(column, return_inverse=True)
        cum_weights = np.bincount(value_indices, weights).cumsum().tolist()
        target = stride = cum_weights[-1] / n_bins
        for threshold, cum_weight, next_cum_weight in zip(
            (values[:-1] + values[1:]) / 2, cum_weights, cum_weights[1:]
        ):
            if len(values) <= n_bins or abs(cum_weight - target) < abs(
                next_cum_weight - target
            ):
                candidates.append((feature, threshold))
                target += stride
    return tuple(map(np.array, zip(*candidates)))
