"""Jobs that evaluate the input risk scores per model and split. Invalid probabilities are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.functions import recodes
from stayrisk.functions.numeric import predicted_class, ratio_or_zero
from stayrisk.operators import confusion, lift, roc
from stayrisk.operators.confusion import PROB
from stayrisk.plans.inputs import read_scores, read_stays, read_valid_scores
from stayrisk.schema import KEY, LABEL
from stayrisk.sources.scratch import materialize

MODEL, SPLIT = GROUP = ("model_name", "split_name")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare readmission rates across each model's splits, including rows with invalid scores."""
    return confusion.class_balance_by_split(read_scores(spark, data_dir), MODEL, SPLIT)


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scored stay to a risk decile and flag the top two deciles for follow-up."""
    bucketed = lift.with_deciles(read_valid_scores(spark, data_dir), GROUP)
    return bucketed.select(
        MODEL, KEY, SPLIT, PROB, "decile", lift.is_high_risk().alias("is_high_risk")
    )


def lift_table(
    spark: SparkSession, data_dir: str, *, buckets: int = lift.DECILES
) -> DataFrame:
    """Compute the row count, readmissions, score range, readmission rate and lift for each score decile."""
    return lift.exact_lift(read_valid_scores(spark, data_dir), GROUP, buckets)


def lift_table_approx(
    spark: SparkSession, data_dir: str, *, buckets: int = lift.DECILES
) -> DataFrame:
    """Compute a lift table from approximate decile boundaries, in two passes that shuffle only aggregates."""
    return lift.approximate_lift(read_valid_scores(spark, data_dir), GROUP, buckets)


def top_decile_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, treating the top two deciles as predicted positives."""
    return lift.high_risk_confusion(read_valid_scores(spark, data_dir), GROUP)


def confusion_and_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and accuracy, treating probabilities above 0.5 as predicted positives."""
    return confusion.confusion_counts(read_valid_scores(spark, data_dir), GROUP)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per class, with macro and weighted averages."""
    return confusion.class_report(read_valid_scores(spark, data_dir), GROUP)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curves, dropping redundant points."""
    return roc.roc_points(read_valid_scores(spark, data_dir), GROUP)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each ROC curve."""
    return roc.exact_auc(read_valid_scores(spark, data_dir), GROUP)


def roc_auc_approx(
    spark: SparkSession, data_dir: str, *, tolerance: float = roc.AUC_TOLERANCE
) -> DataFrame:
    """Approximate the area under each ROC curve to within ``tolerance``, usually in a single pass."""
    return roc.approximate_auc(read_valid_scores(spark, data_dir), GROUP, tolerance)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ROC curves and AUCs on the test stays scored by every model."""
    return roc.curves_on_common_rows(
        read_valid_scores(spark, data_dir).filter(F.col(SPLIT) == "test"), MODEL
    )


def subgroup_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's AUC and recall within age, race and primary diagnosis groups."""
    subgroups = {
        "age_group": recodes.age_group(),
        "race_group": recodes.race_group(),
        "diag_1_group": recodes.diagnosis_group(F.col("diag_1")),
    }
    stays = (
        read_stays(spark, data_dir)
        .withColumns(subgroups)
        .select(KEY, *subgroups)
        .distinct()
    )
    scored = materialize(
        read_valid_scores(spark, data_dir)
        .join(stays, KEY)
        .select(*GROUP, LABEL, PROB, *subgroups)
    )
    unpivoted = scored.unpivot([*GROUP, LABEL, PROB], None, "column_name", "level_text")
    group_cols = [*GROUP, "column_name", "level_text"]
    true_positives = F.sum(F.col(LABEL) * predicted_class(F.col(PROB)))
    metrics = unpivoted.groupBy(*group_cols).agg(
        F.count("*").alias("n_stays"),
        F.sum(LABEL).alias("positives"),
        F.avg(PROB).alias("mean_prob"),
        ratio_or_zero(true_positives, F.sum(LABEL)).alias("recall_score"),
    )
    return metrics.join(
        roc.exact_auc(unpivoted, group_cols).select(*group_cols, "auc"), group_cols
    )
