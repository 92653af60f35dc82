"""Confusion matrices and derived metrics for DataFrames with a binary ``label`` and a ``prob`` column.

``copies`` optionally names a frequency weight column: the number of observations each row represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayrisk.functions.numeric import DECISION_THRESHOLD, ratio_or_zero
from stayrisk.schema import LABEL

PROB = "prob"


def is_valid_probability() -> Column:
    """Return whether ``prob`` is non-null, not NaN and between 0 and 1."""
    return F.col(PROB).isNotNull() & F.col(PROB).between(0, 1)


def confusion_cells(
    predicted_positive: Column, copies: str | None = None
) -> list[Column]:
    """Build the ``tn``, ``fp``, ``fn`` and ``tp`` aggregates. Rows with a null prediction are not counted."""
    is_positive = F.col(LABEL) == 1

    def count_where(condition: Column) -> Column:
        return (
            F.sum(F.when(condition, F.col(copies)).otherwise(0))
            if copies
            else F.count_if(condition)
        )

    return [
        count_where(~is_positive & ~predicted_positive).alias("tn"),
        count_where(~is_positive & predicted_positive).alias("fp"),
        count_where(is_positive & ~predicted_positive).alias("fn"),
        count_where(is_positive & predicted_positive).alias("tp"),
    ]


def with_accuracy(counts: DataFrame) -> DataFrame:
    """Add an ``accuracy`` column, which is null when all counts are zero."""
    return counts.withColumn(
        "accuracy", F.expr("try_divide(tp + tn, tp + tn + fp + fn)")
    )


def confusion_counts(
    scored: DataFrame, by: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Compute the confusion matrix and accuracy per group, predicting 1 when ``prob`` exceeds 0.5."""
    return with_accuracy(
        scored.groupBy(*by).agg(
            *confusion_cells(F.col(PROB) > DECISION_THRESHOLD, copies)
        )
    )


def class_report(
    scored: DataFrame, by: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support for each group, with macro and weighted averages."""
    tn, fp, fn, tp = map(F.col, ("tn", "fp", "fn", "tp"))
    negatives, positives = tn + fp, tp + fn
    n_rows = negatives + positives

    def compute_metrics(
        true_positives: Column, false_positives: Column, false_negatives: Column
    ) -> list[Column]:
        return [
            ratio_or_zero(true_positives, true_positives + false_positives),
            ratio_or_zero(true_positives, true_positives + false_negatives),
            ratio_or_zero(
                2 * true_positives,
                2 * true_positives + false_positives + false_negatives,
            ),
        ]

    def build_row(class_name: str, metrics: list[Column], support: Column) -> Column:
        aliased = map(
            lambda metric, name: metric.alias(f"{name}_score"),
            metrics,
            ("precision", "recall", "f1"),
        )
        return F.struct(
            F.lit(class_name).alias("class_name"), *aliased, support.alias("n_support")
        )

    neg_metrics = compute_metrics(tn, fn, fp)
    pos_metrics = compute_metrics(tp, fp, fn)
    report_rows = F.array(
        build_row("0", neg_metrics, negatives),
        build_row("1", pos_metrics, positives),
        build_row(
            "macro", [(a + b) / 2 for a, b in zip(neg_metrics, pos_metrics)], n_rows
        ),
        build_row(
            "weighted",
            [
                (a * negatives + b * positives) / n_rows
                for a, b in zip(neg_metrics, pos_metrics)
            ],
            n_rows,
        ),
    )
    return confusion_counts(scored, by, copies).select(*by, F.inline(report_rows))


def class_balance_by_split(
    scored: DataFrame, model_col: str, split_col: str
) -> DataFrame:
    """Compute class counts and proportions per model and split, alongside each model's totals across splits."""
    model_window = Window.partitionBy(model_col)
    n_rows = F.col("n_rows")
    positives = F.col("positives")
    model_rows = F.sum(n_rows).over(model_window)
    counts = scored.groupBy(model_col, split_col).agg(
        F.count("*").alias("n_rows"), F.sum(LABEL).alias("positives")
    )
    return counts.withColumns(
        {
            "negatives": n_rows - positives,
            "positive_share": positives / n_rows,
            "model_rows": model_rows,
            "model_positive_share": F.sum(positives).over(model_window) / model_rows,
            "split_share": n_rows / model_rows,
        }
    )
