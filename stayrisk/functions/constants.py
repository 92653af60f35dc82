"""Convert nested Python values to Spark literals."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def typed_literal(value: Any, data_type: str | DataType) -> Column:
    """Convert a list or dict to a single literal of the given type.

    The value is sent to the JVM as one JSON string and constant-folded by the optimizer; ``F.lit``
    would make one JVM call per element.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)
