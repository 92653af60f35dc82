"""Fit Box-Cox exponents by maximizing the normal probability-plot correlation (Filliben, 1975).

The transform is monotonic, so each distinct value's sum of normal scores is computed only once.
Evaluating a candidate exponent then takes just an aggregation over the distinct values.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stayrisk.functions.numeric import normal_quantile
from stayrisk.operators.bounded import local_table, materialize_summary
from stayrisk.operators.distributions import cumulative_frequencies

_RANKS_PER_RUN = 20_000

# The initial search grid is in units of 1 / (range of the log values). It is dense near 0 and wide enough that
# the transform collapses to two values at either end. Later grids refine the search around the best point.
_GRID_POINTS = 201
_INITIAL_GRID = np.sinh(np.linspace(-10, 10, _GRID_POINTS))
_FINAL_STEP = 0.01
_EXPONENT_DECIMALS = 6


class BoxCoxFit(NamedTuple):
    """A column's optimal exponent, the resulting correlation and the number of values it was fitted on."""

    exponent: float = 1.0
    correlation: float | None = None
    n_values: int = 0


def fit_boxcox(frequencies: DataFrame, columns: Sequence[str]) -> dict[str, BoxCoxFit]:
    """Fit the ``boxcox1p`` exponent for each column from ``value_frequencies``. Negative values are excluded.

    With fewer than three distinct values, all exponents fit equally well, so the exponent defaults to 1.
    """
    fits = dict.fromkeys(columns, BoxCoxFit())
    if not columns:
        return fits
    scores = _normal_scores(
        frequencies.filter(F.col("column_name").isin(*columns) & (F.col("value") >= 0))
    )
    column_stats = {
        stats.column_name: stats for stats in _column_stats(scores).collect()
    }
    grids = {
        name: (
            _INITIAL_GRID / (stats.high - stats.low)
            if stats.n_distinct > 2
            else np.ones(1)
        )
        for name, stats in column_stats.items()
    }
    while grids:
        for name, curve in _correlations(scores, column_stats, grids).items():
            grid = grids.pop(name)
            best_index = int(np.argmax(curve))
            bracket = slice(max(best_index - 1, 0), best_index + 2)
            if np.ptp(grid[bracket]) > 2 * _FINAL_STEP:
                grids[name] = np.linspace(
                    grid[bracket][0], grid[bracket][-1], _GRID_POINTS
                )
            else:
                fits[name] = BoxCoxFit(
                    *_interpolate_peak(grid[bracket], curve[bracket]),
                    column_stats[name].n_values,
                )
    return fits


def _normal_scores(frequencies: DataFrame) -> DataFrame:
    """Compute each distinct value's ``log1p`` and the sum and sum of squares of the normal scores over its ranks.

    To avoid skew, a frequent value's rank range is split into chunks and repartitioned before it is exploded.
    """
    n_total, rank = F.col("n_total"), F.col("rank")
    last_rank = F.col("n_before") + F.col("n")
    top_median = F.pow(0.5, 1 / n_total)
    median = F.when(rank == n_total, top_median).when(rank == 1, 1 - top_median)
    median = median.otherwise((rank - 0.3175) / (n_total + 0.365))
    return materialize_summary(
        cumulative_frequencies(frequencies)
        .withColumn(
            "run",
            F.explode(
                F.sequence(F.col("n_before") + 1, last_rank, F.lit(_RANKS_PER_RUN))
            ),
        )
        .repartition(
            frequencies.sparkSession.sparkContext.defaultParallelism,
            "column_name",
            "run",
        )
        .withColumn(
            "rank",
            F.explode(
                F.sequence("run", F.least(F.col("run") + _RANKS_PER_RUN - 1, last_rank))
            ),
        )
        .withColumn("median", median)
        .withColumn("score", normal_quantile(F.col("median")))
        .groupBy("column_name", "value", "n")
        .agg(
            F.sum("score").alias("score_sum"),
            F.sum(F.col("score") * F.col("score")).alias("score_squares"),
        )
        .withColumn("logged", F.log1p("value"))
    )


def _column_stats(scores: DataFrame) -> DataFrame:
    return scores.groupBy("column_name").agg(
        F.count("*").alias("n_distinct"),
        F.sum("n").alias("n_values"),
        F.min("logged").alias("low"),
        F.max("logged").alias("high"),
    )


def _correlations(
    scores: DataFrame, column_stats: Mapping[str, Row], grids: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Compute the probability-plot correlation for every column and grid point in a single aggregation."""
    # Correlation is shift- and scale-invariant, so avoid overflow by choosing the origin that keeps powers at most 1.
    trials = [
        {
            "column_name": name,
            "exponent": exponent,
            "origin": column_stats[name]["high" if exponent > 0 else "low"],
        }
        for name, grid in grids.items()
        for exponent in grid.tolist()
    ]
    trial_table = local_table(
        scores.sparkSession,
        trials,
        "column_name string, exponent double, origin double",
    )
    n = F.col("n")
    exponent = F.col("exponent")
    offset = F.col("logged") - F.col("origin")
    y = F.col("y")
    centered_sum_sq = F.sum(n * y * y) - F.sum(n * y) ** 2 / F.sum(n)
    correlation = F.try_divide(
        F.sum(y * F.col("score_sum")), F.sqrt(centered_sum_sq * F.sum("score_squares"))
    )
    results = (
        scores.join(F.broadcast(trial_table), "column_name")
        .withColumn(
            "y",
            F.when(exponent == 0, offset).otherwise(
                F.expm1(exponent * offset) / exponent
            ),
        )
        .groupBy("column_name", "exponent")
        .agg(correlation)
        .collect()
    )
    corr_by_trial = {
        (name, trial): -np.inf if value is None else value
        for name, trial, value in results
    }
    return {
        name: np.array([corr_by_trial[name, trial] for trial in grid.tolist()])
        for name, grid in grids.items()
    }


def _interpolate_peak(
    exponents: np.ndarray, correlations: np.ndarray
) -> tuple[float, float | None]:
    """Refine the best grid point by parabolic interpolation with its two neighbors, falling back to that point."""
    best_index = int(np.argmax(correlations))
    exponent = exponents[best_index]
    correlation = correlations[best_index]
    if len(exponents) == 3:
        curvature, slope, _ = np.polyfit(
            exponents - exponent, correlations - correlation, 2
        )
        if curvature < 0:
            exponent = exponent - slope / (2 * curvature)
            correlation = correlation - slope**2 / (4 * curvature)
    return round(float(exponent), _EXPONENT_DECIMALS), (
        float(correlation) if np.isfinite(correlation) else None
    )
