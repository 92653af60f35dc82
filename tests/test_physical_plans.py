"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from stayrisk import recipes
from stayrisk.cli import discover_jobs
from stayrisk.operators.changes import refreshed_cohort
from stayrisk.plans.inputs import read_cohort, read_stays, materialize_cohort
from stayrisk.schema import DISCHARGE, IDS, OUTCOME
from stayrisk.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_stays_are_deduplicated_per_patient_map_side_and_shuffled_once(
    spark, small_dir, plan_of
):
    plan = plan_of(discover_jobs()["readmission_by_diagnosis_group"](spark, small_dir))
    assert re.search(r"row_number\(\), 1, Partial\s+\(\d+\) Exchange", plan)
    read_schema = re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    assert re.findall(r"(\w+):", read_schema) == [*IDS, DISCHARGE, "diag_1", OUTCOME]
    assert count_shuffles(plan) == 2


def test_score_filter_is_pushed_down(spark, small_dir, plan_of):
    assert "GreaterThanOrEqual(prob,0.0), LessThanOrEqual(prob,1.0)" in plan_of(
        discover_jobs()["roc_auc"](spark, small_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "roc_auc",
        "roc_curve",
        "stratified_folds",
        "subgroup_evaluation",
        "compare_models",
    ],
)
def test_ranking_avoids_single_partition_cross_joins_and_python_udfs(
    spark, small_dir, plan_of, name
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python",
        plan_of(discover_jobs()[name](spark, small_dir)),
    )


@pytest.mark.parametrize(
    "name", ["score_deciles", "stacking_partition", "zscore_outliers"]
)
def test_row_labelling_does_not_shuffle(spark, small_dir, plan_of, name):
    assert count_shuffles(plan_of(discover_jobs()[name](spark, small_dir))) == 0


def test_fitted_preparation_runs_in_scan_stage(spark, small_dir, plan_of):
    preparation = recipes.TREE.fit(materialize_cohort(spark, small_dir))
    plan = plan_of(preparation.transform(read_stays(spark, small_dir)))
    assert count_shuffles(plan) == 0 and not re.search("Python|from_json", plan)


def test_wide_cohort_read_does_not_shuffle(spark, small_dir, plan_of):
    assert count_shuffles(plan_of(read_cohort(spark, small_dir, wide=True))) == 0


def test_prepare_new_stays_does_not_shuffle(spark, small_dir, plan_of):
    assert (
        count_shuffles(plan_of(discover_jobs()["prepare_new_stays"](spark, small_dir)))
        == 0
    )


def test_full_cohort_refresh_does_not_shuffle_wide_rows(spark, small_dir, plan_of):
    stays_df = read_stays(spark, small_dir)
    feed_df = read_table(spark, small_dir, "encounter_feed")
    assert (
        count_shuffles(
            plan_of(
                refreshed_cohort(
                    read_cohort(spark, small_dir),
                    stays_df,
                    feed_df,
                    None,
                    in_place=True,
                )
            )
        )
        == 0
    )
