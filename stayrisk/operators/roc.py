"""ROC curves and AUC for DataFrames with a 0/1 ``label``, a non-null ``prob`` and grouping columns.

Rows are aggregated to counts per distinct score before sorting, so ties add no cost, and the sort
itself is distributed across score slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayrisk.operators.bounded import join_lookup, materialize_summary
from stayrisk.operators.confusion import PROB
from stayrisk.operators.ordering import (
    SLICE,
    across_slices_window,
    with_position_from_slices,
    running_totals,
    sum_preceding,
    with_slices,
    within_slice_window,
)
from stayrisk.schema import KEY, LABEL
from stayrisk.sources.scratch import materialize

AUC_TOLERANCE = 0.002

# Binning for approximate AUC: bins per unit of log odds, and the magnitude at which log odds are clamped.
_BINS_PER_LOG_ODDS = 256
_MAX_ABS_LOG_ODDS = 20.0

_CLASSES = ("positives", "negatives")


def _descending_score_key() -> Column:
    return -F.col(PROB)


def _class_counts(weight: Column) -> list[Column]:
    return [
        F.sum(weight * F.col(LABEL)).alias("positives"),
        F.sum(weight * (1 - F.col(LABEL))).alias("negatives"),
    ]


def _class_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in _CLASSES]


def _score_counts(
    scored: DataFrame, by: Sequence[str], copies: str | None = None
) -> DataFrame:
    sliced_df = with_slices(scored, _descending_score_key())
    return sliced_df.groupBy(*by, SLICE, PROB).agg(
        *_class_counts(F.col(copies) if copies else F.lit(1))
    )


def _pair_fraction(pair_count: Column) -> Column:
    return F.try_divide(
        F.sum(pair_count), F.sum("positives").cast("double") * F.sum("negatives")
    )


def exact_auc(
    scored: DataFrame, by: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Compute AUC per group as the fraction of concordant positive-negative pairs, counting ties as half.

    ``auc`` is null if either class is absent. ``copies`` names an optional frequency weight column.
    """
    positives = F.col("positives")
    negatives = F.col("negatives").cast("double")
    slice_stats_df = (
        _score_counts(scored, by, copies)
        .withColumn(
            "above",
            sum_preceding(
                "positives", within_slice_window(by, _descending_score_key())
            ),
        )
        .groupBy(*by, SLICE)
        .agg(
            F.sum(negatives * (F.col("above") + positives / 2)).alias("pairs_within"),
            *_class_totals(),
        )
    )
    return auc_from_slices(slice_stats_df, by)


def auc_from_slices(slice_stats_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``exact_auc`` from each score slice's class counts and concordant pair count (``pairs_within``).

    Slices must be numbered in descending score order.
    """
    negatives = F.col("negatives").cast("double")
    return (
        slice_stats_df.withColumn(
            "above", sum_preceding("positives", across_slices_window(by))
        )
        .groupBy(*by)
        .agg(
            *_class_totals(),
            _pair_fraction(F.col("pairs_within") + negatives * F.col("above")).alias(
                "auc"
            ),
        )
    )


def approximate_auc(
    scored: DataFrame, by: Sequence[str], tolerance: float = AUC_TOLERANCE
) -> DataFrame:
    """Estimate AUC (``approx_auc``) to within ``tolerance`` of ``exact_auc`` in one pass over fixed score bins.

    Only pairs within a bin that holds multiple distinct scores can be miscounted, which bounds the error. Groups
    whose scores are so concentrated that the bound exceeds the tolerance fall back to the exact computation.
    """
    prob = F.col(PROB)
    positives = F.col("positives")
    negatives = F.col("negatives").cast("double")
    log_odds = F.coalesce(
        F.log(F.try_divide(prob, 1 - prob)), F.signum(prob - 0.5) * _MAX_ABS_LOG_ODDS
    )
    clamped_log_odds = F.greatest(
        F.least(log_odds, F.lit(_MAX_ABS_LOG_ODDS)), F.lit(-_MAX_ABS_LOG_ODDS)
    )
    max_pair_error = F.when(F.col("is_mixed"), positives * negatives / 2).otherwise(0.0)
    estimates_df = materialize_summary(
        scored.groupBy(*by, F.floor(clamped_log_odds * _BINS_PER_LOG_ODDS).alias("bin"))
        .agg(*_class_counts(F.lit(1)), (F.min(prob) < F.max(prob)).alias("is_mixed"))
        .withColumn(
            "above",
            sum_preceding("positives", Window.partitionBy(*by).orderBy(F.desc("bin"))),
        )
        .groupBy(*by)
        .agg(
            *_class_totals(),
            _pair_fraction(negatives * (F.col("above") + positives / 2)).alias(
                "approx_auc"
            ),
            F.coalesce(_pair_fraction(max_pair_error) >= tolerance, F.lit(False)).alias(
                "is_doubtful"
            ),
        )
    )
    within_tolerance_df = estimates_df.filter(~F.col("is_doubtful")).drop("is_doubtful")
    fallback_df = estimates_df.filter("is_doubtful")
    if fallback_df.isEmpty():
        return within_tolerance_df
    return within_tolerance_df.union(
        exact_auc(join_lookup(scored, fallback_df.select(*by), by), by)
    )


def roc_points(
    scored: DataFrame, by: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Compute each group's ROC curve, from the origin (``point_no`` 0) through its thresholds in descending order.

    An intermediate threshold is dropped when its step equals the next one, since the point is then collinear.
    ``copies`` is as in ``exact_auc``.
    """
    slice_keys = [*by, SLICE]
    sort_key = _descending_score_key()
    step = F.struct(*_CLASSES)
    counts_df = _score_counts(scored, by, copies)
    next_slice_steps_df = (
        counts_df.groupBy(*slice_keys)
        .agg(F.max_by(step, PROB).alias("first_step"))
        .select(
            *slice_keys,
            F.lead("first_step")
            .over(across_slices_window(by))
            .alias("step_after_slice"),
        )
    )
    next_step = F.coalesce(
        F.lead(step).over(within_slice_window(by, sort_key)), "step_after_slice"
    )
    is_first = F.col("positives_before") + F.col("negatives_before") == 0
    vertices_df = materialize(
        running_totals(counts_df, by, sort_key, _CLASSES)
        .join(next_slice_steps_df, slice_keys)
        .withColumn("bends", ~step.eqNullSafe(next_step))
        .filter(is_first | F.col("bends"))
        .select(
            *slice_keys,
            PROB,
            _cumulative_rate("negatives").alias("fpr"),
            _cumulative_rate("positives").alias("tpr"),
        )
    )

    def make_point(*values: Column) -> Column:
        return F.struct(
            *(
                value.alias(name)
                for value, name in zip(values, ("point_no", "threshold", "fpr", "tpr"))
            )
        )

    position = F.col("place")
    fpr = F.col("fpr")
    tpr = F.col("tpr")
    current_point = make_point(position + 1, F.col(PROB), fpr, tpr)
    origin = make_point(position, F.lit(None).cast("double"), fpr * 0, tpr * 0)
    points = F.when(position == 0, F.array(origin, current_point)).otherwise(
        F.array(current_point)
    )
    return with_position_from_slices(vertices_df, by, sort_key, "place").select(
        *by, F.inline(points)
    )


def _cumulative_count(count_col: str) -> Column:
    return F.col(f"{count_col}_before") + F.col(count_col)


def _cumulative_rate(count_col: str) -> Column:
    return F.try_divide(_cumulative_count(count_col), f"{count_col}_total")


def curves_on_common_rows(
    scored: DataFrame, model_col: str, key_col: str = KEY
) -> DataFrame:
    """Compare ROC curves on the rows scored by every model. Each model must score a row at most once.

    For each model and integer ``fpr_percent``, ``tpr`` is the highest recall of any threshold whose
    false positive rate does not exceed that percentage.
    """
    models_df = materialize_summary(scored.select(model_col).distinct())
    models_per_key = F.count("*").over(Window.partitionBy(key_col))
    common_df = materialize(
        scored.withColumn("scorers", models_per_key)
        .filter(F.col("scorers") == models_df.count())
        .select(model_col, LABEL, PROB)
    )

    negatives_total = F.nullifzero("negatives_total")
    fpr_percent_ceil = F.call_function(
        "div",
        100 * _cumulative_count("negatives") + negatives_total - 1,
        negatives_total,
    )
    concordant_pairs = F.col("negatives") * (
        F.col("positives_before") + F.col("positives") / 2
    )
    steps_df = (
        running_totals(
            _score_counts(common_df, [model_col]),
            [model_col],
            _descending_score_key(),
            _CLASSES,
        )
        .groupBy(
            model_col,
            F.coalesce(fpr_percent_ceil, F.lit(0)).cast("int").alias("fpr_percent"),
        )
        .agg(F.sum(concordant_pairs).alias("pairs"), *_class_totals())
    )

    model_window = Window.partitionBy(model_col)
    positives, negatives = (F.sum(name).over(model_window) for name in _CLASSES)
    true_positives = F.sum("positives").over(model_window.orderBy("fpr_percent"))
    return (
        models_df.withColumn("fpr_percent", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .join(steps_df, [model_col, "fpr_percent"], "left")
        .fillna(0, list(_CLASSES))
        .select(
            model_col,
            "fpr_percent",
            F.when(negatives > 0, F.try_divide(true_positives, positives)).alias("tpr"),
            F.try_divide(
                F.sum("pairs").over(model_window), positives.cast("double") * negatives
            ).alias("auc"),
            (positives + negatives).alias("n_stays"),
        )
    )
