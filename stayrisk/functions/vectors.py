"""Sparse feature rows, held as ``struct<indices: array<int>, values: array<double>>`` with ascending indices.

Unlike MLlib vectors, these can be built, compared and combined by SQL expressions, and any Parquet
reader understands them.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F

from stayrisk.functions.constants import typed_literal
from stayrisk.kernels.arrays import interpolate_sparse_rows

FEATURES = "features"

_SPARSE_VECTOR_TAG = 0


def sparse_row(indices: Column, values: Column) -> Column:
    """Build a sparse row from parallel arrays of indices and values."""
    return F.struct(indices.alias("indices"), values.alias("values"))


def assemble_sparse_row(numerics: Sequence[Column], indices: Column) -> Column:
    """Build a sparse row of numeric features (nulls as 0) followed by one-hot features.

    ``indices`` lists the active positions within the one-hot block, in ascending order.
    """
    numeric_values = F.array(
        *(F.coalesce(column, F.lit(0.0)) for column in numerics)
    ).cast("array<double>")
    return sparse_row(
        F.concat(
            typed_literal(list(range(len(numerics))), "array<int>"),
            F.transform(indices, lambda i: i + len(numerics)),
        ),
        F.concat(numeric_values, F.array_repeat(F.lit(1.0), F.size(indices))),
    )


def dot(row: Column, weights: Sequence[float]) -> Column:
    """Compute the dot product of a sparse row and a constant weight vector."""
    weights_lit = typed_literal(list(weights), "array<double>")
    return array_sum(
        F.zip_with(
            row["indices"],
            row["values"],
            lambda index, value: value * F.get(weights_lit, index),
        )
    )


def array_sum(values: Column) -> Column:
    """Sum a numeric array from left to right."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def interpolate(start: Column, end: Column, fraction: Column) -> Column:
    """Linearly interpolate between two sparse rows: ``start + fraction * (end - start)``."""

    @F.arrow_udf("struct<indices: array<int>, values: array<double>>")
    def interpolate_udf(
        starts: pa.Array, ends: pa.Array, fractions: pa.Array
    ) -> pa.Array:
        return interpolate_sparse_rows(starts, ends, fractions.to_numpy())

    return interpolate_udf(start, end, fraction.cast("double"))


def to_mllib_vector(row: Column, num_features: int) -> Column:
    """Convert a sparse row to an MLlib vector. SQL cannot build one, so an Arrow UDF prepends its type and size fields."""

    def to_vectors(rows: pa.Array) -> pa.Array:
        type_tags = np.full(len(rows), _SPARSE_VECTOR_TAG, np.int8)
        sizes = np.full(len(rows), num_features, np.int32)
        return pa.StructArray.from_arrays(
            [type_tags, sizes, *rows.flatten()], VectorUDT.sqlType().names
        )

    return F.arrow_udf(to_vectors, VectorUDT())(row)
