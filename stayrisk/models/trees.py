"""Random forests and gradient-boosted trees, trained with MLlib and stored as a table of nodes.

A smaller model can be derived by filtering the nodes of a larger one, so a hyperparameter search only needs to
train the largest candidate per fold. Deep forests on large datasets are trained by ``deep_forest``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.util import JavaMLWritable
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk import limits
from stayrisk.concurrency import map_concurrently
from stayrisk.functions.draws import DEFAULT_SEED
from stayrisk.functions.vectors import FEATURES
from stayrisk.kernels.tree_walk import number_nodes
from stayrisk.models.deep_forest import DeepForest
from stayrisk.models.training_set import WEIGHT, TrainingSet
from stayrisk.operators.ensembles import BOOSTED, FOREST, Ensembles
from stayrisk.sources.scratch import materialize, scratch_path

# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30

MAX_BINS = 32

_MAX_CONCURRENT_BATCHES = 8

# Beyond this depth, cache each row's node ID instead of serializing the trees with every level's tasks.
_MAX_SERIALIZED_DEPTH = 10
_LEVELS_PER_CHECKPOINT = 5

# Up to this depth, a tree has few enough nodes for MLlib regardless of the training set size.
_MAX_COLLECTED_DEPTH = 12

_SAVED_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurityStats: array<double>, rawCount: bigint, "
    "gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Each split considers ``max_features`` features (a count, or 'sqrt') and requires at least ``min_split`` rows.
    Features are discretized into at most ``max_bins`` quantile bins. Trees are trained in batches of ``trees_per_fit``
    that share passes over the data. With MLlib, a batch also shares a seed and is held in memory at once.
    """

    n_trees: int = 42
    max_depth: int = 6
    max_features: int | str = 6
    min_split: int = 2
    max_bins: int = MAX_BINS
    trees_per_fit: int = 100

    @property
    def batches(self) -> list[range]:
        """The range of tree indices in each training batch."""
        starts = range(0, self.n_trees, self.trees_per_fit)
        return [
            range(start, min(start + self.trees_per_fit, self.n_trees))
            for start in starts
        ]


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting with log loss.

    A split must leave at least ``min_leaf`` rows in each child and reduce the target variance by at least
    ``min_variance``. Features are discretized into at most ``max_bins`` quantile bins.
    """

    n_trees: int = 40
    learning_rate: float = 0.07
    max_depth: int = 3
    min_leaf: int = 1
    min_variance: float = 0.0
    max_bins: int = MAX_BINS


@dataclass(frozen=True)
class TreeModel:
    """A single ensemble in the ``Ensembles`` node schema. ``gain`` is the impurity reduction of a node's split."""

    nodes: DataFrame

    @cached_property
    def ensemble(self) -> Ensembles:
        """The operator that traverses these trees for each row."""
        return Ensembles(self.nodes)

    def score(self, rows: DataFrame) -> DataFrame:
        """Replace ``features`` with ``prob``, the predicted probability of label 1."""
        return self.ensemble.probabilities(rows).drop("model_kind", "n_trees")

    def importances(self, feature_names: Sequence[str]) -> list[dict]:
        """Return each feature's fraction of the total impurity reduction, in descending order of importance."""
        gains = dict(
            self.nodes.dropna(subset="feature_no")
            .groupBy("feature_no")
            .agg(F.sum("gain"))
            .collect()
        )
        total_gain = sum(gains.values()) or 1.0
        ranked = sorted(
            (-gains.get(i, 0.0) / total_gain, name)
            for i, name in enumerate(feature_names)
        )
        return [
            {
                "feature": name,
                "importance": abs(neg_importance),
                "importance_rank": rank,
            }
            for rank, (neg_importance, name) in enumerate(ranked, start=1)
        ]

    def save(self, path: str) -> None:
        """Save the node table as Parquet."""
        self.nodes.write.parquet(f"{path}/nodes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        """Load a model written by ``save``."""
        return cls(spark.read.parquet(f"{path}/nodes"))


class _SavableModel(JavaModel, JavaMLWritable):
    """A minimal wrapper used only to save a fitted ensemble.

    PySpark's own model classes wrap every tree in a Python object, which takes about as long as training it.
    """


class _ForestEstimator(RandomForestRegressor):
    def _create_model(self, java_model) -> _SavableModel:
        return _SavableModel(java_model)


class _BoostingEstimator(GBTClassifier):
    def _create_model(self, java_model) -> _SavableModel:
        return _SavableModel(java_model)


def dense_training_set(rows: DataFrame, weight: Column | None = None) -> TrainingSet:
    """Build a training set from rows with dense ``features``, which the trees treat as continuous."""
    return TrainingSet.of(rows, array_to_vector(F.col(FEATURES)), weight)


def fit_forest(
    training: TrainingSet, settings: ForestSettings, seed: int = DEFAULT_SEED
) -> TreeModel:
    """Fit a random forest on bootstrap samples. Each leaf predicts its fraction of positive labels."""
    deep_trainer = deep_forest(training, settings, seed)
    nodes = map_concurrently(
        training.rows.sparkSession,
        lambda batch: (
            deep_trainer.nodes(batch)
            if deep_trainer
            else grow_forest_trees(training, batch, settings, seed)
        ),
        settings.batches,
        at_once=_MAX_CONCURRENT_BATCHES,
    )
    return TreeModel(
        materialize(prune_forest(reduce(DataFrame.union, nodes), settings))
    )


def deep_forest(
    training: TrainingSet, settings: ForestSettings, seed: int = DEFAULT_SEED
) -> DeepForest | None:
    """Return a ``DeepForest`` trainer if the trees would have too many nodes for MLlib, otherwise None."""
    if (
        settings.max_depth <= _MAX_COLLECTED_DEPTH
        or training.n_rows < limits.DEEP_FOREST_ROWS
    ):
        return None
    subset_size = (
        math.ceil(math.sqrt(training.width))
        if settings.max_features == "sqrt"
        else int(settings.max_features)
    )
    return DeepForest(
        training,
        min(subset_size, training.width),
        min(settings.max_depth, MAX_DEPTH),
        settings.max_bins,
        seed,
    )


def grow_forest_trees(
    training: TrainingSet,
    tree_indices: range,
    settings: ForestSettings,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train one batch of a forest's trees and return their nodes.

    On 0/1 labels, variance ranks splits the same way as Gini impurity. The regressor is used because the
    classifier merges sibling leaves with the same majority class, losing their distinct probabilities.
    """
    forest = _ForestEstimator(
        numTrees=len(tree_indices),
        maxDepth=min(settings.max_depth, MAX_DEPTH),
        maxBins=settings.max_bins,
        featureSubsetStrategy=str(settings.max_features),
        weightCol=WEIGHT,
        cacheNodeIds=settings.max_depth > _MAX_SERIALIZED_DEPTH,
        checkpointInterval=_LEVELS_PER_CHECKPOINT,
        # MLlib adds the partition index to its seed, so hash the seeds to avoid overlap between batches.
        seed=hash((seed, tree_indices.start)),
    ).fit(training.rows)
    nodes = _node_table(training.rows.sparkSession, forest, FOREST)
    return nodes.withColumn("tree_no", F.col("tree_no") + tree_indices.start)


def prune_forest(nodes: DataFrame, settings: ForestSettings) -> DataFrame:
    """Prune a forest to the one that stricter settings would have produced with the same random sampling."""
    last_level_start = 2 ** min(settings.max_depth, MAX_DEPTH)
    is_retained = (
        (F.col("tree_no") < settings.n_trees)
        & (F.col("node_no") < 2 * last_level_start)
        & ((F.col("node_no") == 1) | (F.col("parent_rows") >= settings.min_split))
    )
    can_split = (F.col("node_no") < last_level_start) & (
        F.col("n_rows") >= settings.min_split
    )
    return nodes.filter(is_retained).withColumn(
        "feature_no", F.when(can_split, F.col("feature_no"))
    )


def grow_boosted_trees(training: TrainingSet, settings: BoostingSettings) -> DataFrame:
    """Train boosted trees and return their nodes, with leaf values in log odds.

    The first n trees form the model after n boosting iterations.
    """
    boosted = _BoostingEstimator(
        maxIter=settings.n_trees,
        stepSize=settings.learning_rate,
        maxDepth=min(settings.max_depth, MAX_DEPTH),
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf,
        minInfoGain=settings.min_variance,
        weightCol=WEIGHT,
        seed=DEFAULT_SEED,
    ).fit(training.rows)
    # MLlib's margin is half the log odds. Its first tree fits twice the residuals and has full weight;
    # the others fit four times the residuals. Rescale the gains to match the unscaled residuals.
    is_first_tree = F.col("tree_no") == 0
    return _node_table(training.rows.sparkSession, boosted, BOOSTED).withColumns(
        {
            "leaf_value": 2
            * F.when(is_first_tree, 1.0).otherwise(settings.learning_rate)
            * F.col("leaf_value"),
            "gain": F.col("gain") / F.when(is_first_tree, 2**2).otherwise(4**2),
        }
    )


def fit_boosting(training: TrainingSet, settings: BoostingSettings) -> TreeModel:
    """Fit gradient-boosted trees without row or feature subsampling."""
    return TreeModel(materialize(grow_boosted_trees(training, settings)))


def _node_table(spark: SparkSession, model: _SavableModel, kind: str) -> DataFrame:
    """Save an MLlib ensemble and read it back as a node table. Internal nodes keep their values to allow pruning."""
    path = scratch_path(spark)
    model.save(path)
    is_internal = F.col("leftChild") >= 0
    saved_nodes = (
        spark.read.schema(_SAVED_NODE_SCHEMA)
        .parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
    )
    nodes = saved_nodes.select(
        F.lit(kind).alias("model_kind"),
        F.col("treeID").cast("bigint").alias("tree_no"),
        F.when(is_internal, F.col("split.featureIndex")).alias("feature_no"),
        F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        F.col("prediction").alias("leaf_value"),
        F.when(is_internal, F.col("gain") * F.col("impurityStats")[0]).alias("gain"),
        F.col("rawCount").alias("n_rows"),
        "id",
        "leftChild",
        "rightChild",
    )
    node_id_cols = ["id", "leftChild", "rightChild"]

    def renumber_nodes(tree: pa.Table) -> pa.Table:
        tree = tree.sort_by("id")
        node_no, parent_indices = number_nodes(
            tree["leftChild"].to_numpy(), tree["rightChild"].to_numpy()
        )
        numbered = tree.drop_columns(node_id_cols).append_column(
            "node_no", pa.array(node_no)
        )
        return numbered.append_column(
            "parent_rows", tree["n_rows"].take(parent_indices)
        )

    schema = (
        nodes.drop(*node_id_cols)
        .schema.add("node_no", "long")
        .add("parent_rows", "long")
    )
    return nodes.groupBy("tree_no").applyInArrow(renumber_nodes, schema)
