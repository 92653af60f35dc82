"""Report writers shared by sampling jobs, training jobs and studies."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.functions.numeric import DECISION_THRESHOLD
from stayrisk.operators.confusion import PROB, class_report, confusion_counts
from stayrisk.operators.lift import exact_lift, high_risk_confusion
from stayrisk.operators.roc import exact_auc, roc_points
from stayrisk.operators.sampling import SET_NAME, TEST, class_counts
from stayrisk.schema import LABEL
from stayrisk.sources.job_folder import JobFolder
from stayrisk.sources.scratch import materialize

MODEL_NAME = "model_name"

_COPIES = "n_copies"

TEST_REPORTS = {
    "auc": exact_auc,
    "roc_curve": roc_points,
    "classification_report": class_report,
    "lift_table": exact_lift,
    "top_decile_confusion": high_risk_confusion,
}


def report_splits(
    out: JobFolder, splits_df: DataFrame, report_name: str = "sets"
) -> None:
    """Report the row count and class distribution of each split, with the overall totals under 'cohort'."""
    split_stats = splits_df.rollup(SET_NAME).agg(F.count("*"), F.sum(LABEL)).collect()
    out.report(
        report_name,
        {
            set_name
            or "cohort": {
                "n_stays": n_stays,
                "positives": n_positives,
                "negatives": n_stays - n_positives,
                "positive_share": n_positives / n_stays,
                "negative_share": 1 - n_positives / n_stays,
            }
            for set_name, n_stays, n_positives in split_stats
        },
    )


def report_class_counts(out: JobFolder, **stages: DataFrame) -> None:
    """Report the class counts at each resampling stage."""
    out.report(
        "class_counts",
        {stage: class_counts(df)._asdict() for stage, df in stages.items()},
    )


def write_test_reports(
    out: JobFolder, scores_df: DataFrame, *report_names: str
) -> None:
    """Write each model's confusion counts and accuracy per split, and the named ``TEST_REPORTS`` for the test split.

    Scores are scanned once and pre-aggregated into row counts shared by all reports. Probabilities are retained only
    for rows that a report needs to rank; all other rows are reduced to their predicted class.
    """
    is_test = F.col(SET_NAME) == TEST
    prediction = (F.col(PROB) > DECISION_THRESHOLD).cast("double")
    prob = (
        F.when(is_test, F.col(PROB)).otherwise(prediction)
        if report_names
        else prediction
    )
    counts_df = scores_df.groupBy(MODEL_NAME, SET_NAME, LABEL, prob.alias(PROB)).agg(
        F.count("*").alias(_COPIES)
    )
    counts_df = materialize(counts_df) if report_names else counts_df
    out.write_all(
        confusion=partial(confusion_counts, counts_df, [MODEL_NAME, SET_NAME], _COPIES),
        **{
            name: partial(
                TEST_REPORTS[name],
                counts_df.filter(is_test),
                [MODEL_NAME],
                copies=_COPIES,
            )
            for name in report_names
        },
    )
