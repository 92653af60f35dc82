"""Score deciles and lift tables for DataFrames with a binary ``label``, a valid ``prob`` and grouping columns.

``copies`` optionally names a frequency weight column: the number of observations each row represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayrisk.operators.bounded import join_lookup, materialize_summary
from stayrisk.operators.confusion import PROB, confusion_cells
from stayrisk.operators.ordering import order_statistics, quantile_position
from stayrisk.operators.profiling import QUANTILE_ACCURACY
from stayrisk.schema import LABEL

DECILES = 10
LOWEST_HIGH_RISK_DECILE = 9


def with_deciles(
    scored: DataFrame,
    by: Sequence[str],
    buckets: int = DECILES,
    copies: str | None = None,
) -> DataFrame:
    """Add each row's exact ``decile`` within its group, starting at 1 for the lowest scores.

    Buckets are right-closed and tied scores share a bucket, so many ties can leave some buckets empty.
    """
    cut_indices = range(1, buckets)
    edges = order_statistics(
        scored,
        by,
        PROB,
        lambda n: [quantile_position(n, k, buckets) for k in cut_indices],
        copies,
    )
    return _assign_buckets(
        scored, edges.select(*by, F.col("picked").alias("edges")), by, buckets
    )


def _assign_buckets(
    scored: DataFrame, edges: DataFrame, by: Sequence[str], buckets: int
) -> DataFrame:
    n_edges_below = sum(
        (F.col("edges")[i] < F.col(PROB)).cast("int") for i in range(buckets - 1)
    )
    return join_lookup(scored, edges, by).select(
        *scored.columns, (n_edges_below + 1).alias("decile")
    )


def is_high_risk() -> Column:
    """Return whether a row's ``decile`` is one of the top two."""
    return F.col("decile") >= LOWEST_HIGH_RISK_DECILE


def _bucket_count_aggs(copies: str | None = None) -> list[Column]:
    weight = F.col(copies) if copies else F.lit(1)
    return [
        F.sum(weight).alias("amount"),
        F.sum(weight * F.col(LABEL)).alias("readmitted"),
    ]


def _with_lift(buckets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the readmission rate and lift: the rate divided by its unweighted mean over the group's non-empty buckets."""
    rates = buckets.withColumn("pct_readmitted", F.try_divide("readmitted", "amount"))
    mean_rate = F.avg("pct_readmitted").over(Window.partitionBy(*by))
    return rates.withColumn("lift", F.try_divide("pct_readmitted", mean_rate))


def exact_lift(
    scored: DataFrame,
    by: Sequence[str],
    buckets: int = DECILES,
    copies: str | None = None,
) -> DataFrame:
    """Compute row count, positives, score range, readmission rate and lift per group and non-empty decile."""
    score_range = [F.min(PROB).alias("min_prob"), F.max(PROB).alias("max_prob")]
    deciles = with_deciles(scored, by, buckets, copies).groupBy(*by, "decile")
    return _with_lift(deciles.agg(*_bucket_count_aggs(copies), *score_range), by)


def approximate_lift(
    scored: DataFrame, by: Sequence[str], buckets: int = DECILES
) -> DataFrame:
    """Compute lift for every decile using approximate quantile edges. Each row is exact given its ``upper_edge``."""
    inner_edges = F.percentile_approx(
        PROB, [k / buckets for k in range(1, buckets)], QUANTILE_ACCURACY
    )
    # Quantile sketches depend on merge order, so materialize the edges once for both uses.
    edges = materialize_summary(
        scored.groupBy(*by).agg(F.array_append(inner_edges, F.max(PROB)).alias("edges"))
    )
    counts = (
        _assign_buckets(scored, edges, by, buckets)
        .groupBy(*by, "decile")
        .agg(*_bucket_count_aggs())
    )
    all_buckets = edges.select(
        *by, F.posexplode("edges").alias("place", "upper_edge")
    ).select(*by, (F.col("place") + 1).alias("decile"), "upper_edge")
    return _with_lift(
        all_buckets.join(counts, [*by, "decile"], "left").fillna(
            0, ["amount", "readmitted"]
        ),
        by,
    )


def high_risk_confusion(
    scored: DataFrame, by: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Compute the confusion matrix per group, treating the top two deciles as predicted positives."""
    counts = (
        with_deciles(scored, by, copies=copies)
        .groupBy(*by)
        .agg(*confusion_cells(is_high_risk(), copies))
    )
    return counts.select(*by, "tp", "fp", "fn", "tn")
