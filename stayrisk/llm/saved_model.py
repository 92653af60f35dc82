"""Persistence for fitted text classifiers, so that later crawls can be scored with the same model."""

from dataclasses import asdict, fields, is_dataclass
from typing import Any, Self

import numpy as np
from pyspark.sql import SparkSession

from stayrisk.sources import files


class JsonModelMixin:
    """Adds JSON serialization to a dataclass of plain values, NumPy arrays and nested dataclasses."""

    def save(self, path: str) -> None:
        """Save the model to a new directory on any Hadoop file system."""
        files.write_json(
            SparkSession.active(),
            f"{path}/model.json",
            asdict(self, dict_factory=_to_json_dict),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``. It produces exactly the same scores as the original."""
        return _from_json_value(cls, files.read_json(spark, f"{path}/model.json"))


def _to_json_dict(entries: list[tuple[str, Any]]) -> dict:
    return {
        name: value.tolist() if isinstance(value, np.ndarray) else value
        for name, value in entries
    }


def _from_json_value(target_type: type, value: Any) -> Any:
    if is_dataclass(target_type):
        return target_type(
            **{
                field.name: _from_json_value(field.type, value[field.name])
                for field in fields(target_type)
            }
        )
    return np.array(value) if target_type is np.ndarray else value
