"""Test the cross-validation concurrency limit."""

import time

from stayrisk.plans import linear_models
from stayrisk.sources.job_folder import JobFolder


def test_runs_all_folds_with_bounded_concurrency(spark, tmp_path, monkeypatch):
    active_folds, active_counts = set(), []

    def fake_validate_fold(_, fold, penalty):
        active_folds.add((penalty, fold))
        time.sleep(0.2)
        active_counts.append(len(active_folds))
        active_folds.remove((penalty, fold))
        fold_result = {"penalty": penalty, "fold_no": fold, "accuracy": 0.5}
        return [
            {"resampling": name, **fold_result} for name in linear_models.RESAMPLINGS
        ]

    monkeypatch.setattr(linear_models, "_validate_fold", fake_validate_fold)
    cohort_df = spark.range(40).selectExpr("id AS encounter_id", "int(id % 2) AS label")
    accuracy_df = linear_models.cross_validated_accuracy(
        cohort_df, JobFolder(spark, str(tmp_path))
    )
    assert accuracy_df.distinct().count() == 28 and max(active_counts) <= 4
