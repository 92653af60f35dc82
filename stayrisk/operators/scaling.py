"""Moments of numeric columns, used for standardization and z-score outlier detection."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrisk.functions.conditions import as_flag
from stayrisk.operators.profiling import stack_columns

# A measure is skewed when its absolute skewness exceeds this threshold.
SKEW_THRESHOLD = 0.75


class Moments(NamedTuple):
    """Population moments of a column's non-null values. A constant column has deviation 0 and undefined skewness."""

    n_values: int = 0
    mean: float | None = None
    deviation: float | None = None
    skew: float | None = None

    @property
    def is_skewed(self) -> bool:
        """Whether the column needs de-skewing."""
        return self.skew is not None and abs(self.skew) > SKEW_THRESHOLD

    def standardize(self, value: Column) -> Column:
        """Return the z-score ``(value - mean) / deviation``, treating a zero standard deviation as 1."""
        return (value - F.lit(self.mean).cast("double")) / (self.deviation or 1.0)


def fit_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each column in one pass."""
    if not columns:
        return {}
    has_variance = F.min("value") < F.max("value")
    stats_df = (
        stack_columns(df, columns, "value", "double")
        .groupBy("column_name")
        .agg(
            F.count("*"),
            F.when(has_variance, F.avg("value")).otherwise(F.min("value")),
            F.when(has_variance, F.stddev_pop("value")).otherwise(0.0),
            F.when(has_variance, F.skewness("value")),
        )
    )
    moments_by_column = {
        name: Moments(*moments) for name, *moments in stats_df.collect()
    }
    return {name: moments_by_column.get(name, Moments()) for name in columns}


def skewed_columns(moments: Mapping[str, Moments]) -> list[str]:
    """Return the names of the columns that need de-skewing."""
    return [name for name, stats in moments.items() if stats.is_skewed]


def find_outliers(
    df: DataFrame,
    moments: Mapping[str, Moments],
    keep_cols: Sequence[str],
    z_threshold: float = 4.0,
    min_extreme_cols: int = 3,
) -> DataFrame:
    """Return the rows in which at least ``min_extreme_cols`` columns have an absolute z-score above ``z_threshold``."""
    abs_z_scores = {
        name: F.abs(stats.standardize(F.col(name))) for name, stats in moments.items()
    }
    extreme_flags = {name: z > z_threshold for name, z in abs_z_scores.items()}
    return df.select(
        *keep_cols,
        sum(map(as_flag, extreme_flags.values())).alias("n_extreme"),
        F.concat_ws(
            ",",
            *(F.when(is_extreme, name) for name, is_extreme in extreme_flags.items()),
        ).alias("extreme_columns"),
        F.array_max(F.array(*abs_z_scores.values())).alias("max_abs_z"),
    ).filter(F.col("n_extreme") >= min_extreme_cols)
