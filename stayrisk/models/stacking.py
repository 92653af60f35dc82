"""Logistic regression on the one-hot encoded leaves of a tree ensemble (He et al., 2014)."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.functions.numeric import sigmoid
from stayrisk.functions.vectors import FEATURES, assemble_sparse_row
from stayrisk.models.logistic import LogisticModel, fit_logistic, sparse_training_set
from stayrisk.models.trees import TreeModel
from stayrisk.operators.ensembles import Ensembles


@dataclass(frozen=True)
class LeafEncoder:
    """A one-hot encoder with an indicator feature for each leaf seen during fitting."""

    trees: TreeModel
    leaves: DataFrame

    @classmethod
    def fit(cls, trees: TreeModel, rows: DataFrame) -> "LeafEncoder":
        """Assign a feature index to each leaf reached by at least one row."""
        return cls(trees, trees.ensemble.reached_leaves(rows))

    @cached_property
    def width(self) -> int:
        """The number of indicator features."""
        return self.leaves.count()

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace dense ``features`` with sparse leaf indicators."""
        indexed = self.trees.ensemble.leaf_slots(rows, self.leaves)
        return indexed.withColumn(
            FEATURES, assemble_sparse_row([], F.col("slots"))
        ).select(*rows.columns)


@dataclass(frozen=True)
class LeafStack:
    """A stacked model that uses trees as a feature transform for logistic regression."""

    encoder: LeafEncoder
    logistic: LogisticModel

    @classmethod
    def fit(cls, encoder: LeafEncoder, rows: DataFrame, c_value: float) -> "LeafStack":
        """Fit the logistic layer. ``rows`` should be held out from the trees' training data."""
        training = sparse_training_set(encoder.encode(rows), encoder.width)
        return cls(encoder, fit_logistic(training, c_value, overlapping=True))

    def score(self, rows: DataFrame) -> DataFrame:
        """Replace ``features`` with ``prob``, the predicted probability of label 1."""
        return self.score_with_trees(rows).drop("tree_prob")

    def score_with_trees(self, rows: DataFrame) -> DataFrame:
        """Return the output of ``score`` plus the tree ensemble's own probability as ``tree_prob``.

        Coefficients are joined to the leaves, so one traversal gives both probabilities without building indicators.
        """
        trees = self.encoder.trees.ensemble
        leaf_coefs = self.logistic.name_coefficients(
            self.encoder.leaves.withColumnRenamed("slot_no", "feature_no")
        )
        nodes = trees.nodes.join(leaf_coefs, [*trees.by, "tree_no", "node_no"], "left")
        return (
            Ensembles(nodes)
            .probabilities(rows, totals=["coefficient"])
            .select(
                *rows.drop(FEATURES).columns,
                sigmoid(F.col("coefficient") + self.logistic.intercept).alias("prob"),
                F.col("prob").alias("tree_prob"),
            )
        )

    def save(self, path: str) -> None:
        """Save the trees, leaf feature indices and coefficients."""
        self.encoder.trees.save(path)
        self.encoder.leaves.coalesce(1).write.parquet(f"{path}/leaf_slots")
        self.logistic.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LeafStack":
        """Load a stacked model written by ``save``."""
        encoder = LeafEncoder(
            TreeModel.load(spark, path), spark.read.parquet(f"{path}/leaf_slots")
        )
        return cls(encoder, LogisticModel.load(spark, path))
