"""Test evaluation metrics on worked examples and check the error bounds of the approximate jobs."""

import numpy as np
import pandas as pd
import pytest

from stayrisk.operators import confusion, lift, roc
from stayrisk.operators.bounded import local_table
from stayrisk.plans import evaluation
from stayrisk.plans.evaluation_sql import ROC_AUC_SQL
from tests.helpers import as_pandas, run_sql


def make_scores_df(spark, pairs):
    records = [
        {"model": "m", "prob": prob, "label": int(label)} for prob, label in pairs
    ]
    return local_table(spark, records, "model string, prob double, label int")


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(values: pd.Series, actual: float, quantile: float):
    tolerance = 0.001 * len(values) + 1
    target_rank = quantile * len(values)
    assert actual in values.to_numpy()
    assert (values < actual).sum() + 1 <= target_rank + tolerance and (
        values <= actual
    ).sum() >= target_rank - tolerance


def test_deciles_match_pandas_and_lift_is_relative_to_mean_rate(spark):
    probs = np.arange(1, 24) / 100
    scores_df = make_scores_df(
        spark, zip(probs, np.isin(np.arange(1, 24), [1, 12, 20, 21, 22, 23]))
    )
    lift_df = as_pandas(lift.exact_lift(scores_df, ["model"]), "decile")
    assert (
        lift_df.amount.tolist()
        == pd.qcut(probs, 10).value_counts().tolist()
        == [3, 2, 2, 2, 3, 2, 2, 2, 2, 3]
    )
    assert lift_df.lift.tolist() == pytest.approx(
        [20 / 13, 0, 0, 0, 20 / 13, 0, 0, 0, 30 / 13, 60 / 13]
    )
    assert lift.high_risk_confusion(scores_df, ["model"]).first() == ("m", 4, 1, 2, 16)
    assert as_pandas(
        lift.exact_lift(scores_df, ["model"], buckets=4)
    ).lift.mean() == pytest.approx(1)


def test_roc_and_classification_report_handle_tied_scores(spark):
    scores_df = make_scores_df(
        spark, [(0.9, 1), (0.8, 1), (0.8, 0), (0.6, 0), (0.4, 1), (0.2, 0)]
    )
    roc_df = as_pandas(roc.roc_points(scores_df, ["model"]), "point_no")
    np.testing.assert_allclose(
        roc_df[["fpr", "tpr"]] * 3, [(0, 0), (0, 1), (1, 2), (2, 2), (2, 3), (3, 3)]
    )
    assert roc.exact_auc(scores_df, ["model"]).first().auc == pytest.approx(13 / 18)
    positive_class_metrics = (
        confusion.class_report(scores_df, ["model"]).where("class_name = '1'").first()
    )
    assert positive_class_metrics[2:] == pytest.approx((1 / 2, 2 / 3, 4 / 7, 3))


def test_approximate_auc_is_within_tolerance_even_for_tightly_clustered_scores(
    spark, data_dir
):
    actual = as_pandas(evaluation.roc_auc_approx(spark, data_dir), *evaluation.GROUP)
    expected = run_sql(data_dir, f"{ROC_AUC_SQL} ORDER BY 1, 2").to_pandas()
    pd.testing.assert_frame_equal(
        actual, expected.rename(columns={"auc": "approx_auc"}), rtol=0, atol=0.002
    )


def test_approximate_lift_is_exact_given_its_bucket_edges(spark, data_dir):
    lift_by_group = as_pandas(
        evaluation.lift_table_approx(spark, data_dir), "decile"
    ).groupby(list(evaluation.GROUP))
    valid_scores_df = run_sql(
        data_dir, "SELECT * FROM risk_scores WHERE prob BETWEEN 0 AND 1"
    ).to_pandas()
    for group_key, group_df in valid_scores_df.groupby(list(evaluation.GROUP)):
        lift_df = lift_by_group.get_group(group_key)
        for decile, edge in zip(range(1, 11), lift_df.upper_edge, strict=True):
            assert_near_quantile(group_df.prob, edge, decile / 10)
        bucket_ids = np.searchsorted(lift_df.upper_edge, group_df.prob)
        assert lift_df.amount.tolist() == np.bincount(bucket_ids, minlength=10).tolist()
        assert (
            lift_df.readmitted.tolist()
            == np.bincount(bucket_ids, group_df.readmitted == "<30", 10).tolist()
        )
        readmission_rate = lift_df.readmitted / lift_df.amount
        np.testing.assert_allclose(
            lift_df.lift, readmission_rate / readmission_rate.mean()
        )
