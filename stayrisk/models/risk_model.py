"""A classifier bundled with its fitted preprocessing, saved and loaded as a single model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.functions.numeric import predicted_class
from stayrisk.models.logistic import LogisticModel
from stayrisk.models.stacking import LeafStack
from stayrisk.models.trees import TreeModel
from stayrisk.operators.preparation import Preparation
from stayrisk.schema import KEY
from stayrisk.sources import files

Classifier = LogisticModel | TreeModel | LeafStack

_CLASSIFIER_TYPES = {"logistic": LogisticModel, "trees": TreeModel, "stack": LeafStack}


def predict(classifier: Classifier, rows: DataFrame) -> DataFrame:
    """Replace preprocessed ``features`` with ``prob`` and ``prediction``."""
    return classifier.score(rows).withColumn(
        "prediction", predicted_class(F.col("prob"))
    )


@dataclass(frozen=True)
class RiskModel:
    """The preprocessing and classifier needed to score raw stays."""

    preparation: Preparation
    classifier: Classifier

    def score(
        self, stays: DataFrame, passthrough_cols: Sequence[str] = (KEY,)
    ) -> DataFrame:
        """Return ``passthrough_cols`` with each stay's readmission probability (``prob``) and ``prediction``."""
        return predict(
            self.classifier, self.preparation.features(stays, passthrough_cols)
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        kind = next(
            name
            for name, model_type in _CLASSIFIER_TYPES.items()
            if isinstance(self.classifier, model_type)
        )
        self.preparation.save(path)
        self.classifier.save(path)
        files.write_json(SparkSession.active(), f"{path}/model.json", {"kind": kind})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        """Load a model written by ``save``."""
        model_type = _CLASSIFIER_TYPES[
            files.read_json(spark, f"{path}/model.json")["kind"]
        ]
        return cls(Preparation.load(spark, path), model_type.load(spark, path))
