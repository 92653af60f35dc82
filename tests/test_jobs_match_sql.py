"""Test every SQL-expressible job against its reference SQL on typical data, on edge cases and under low size limits."""

from functools import partial

import pytest

from stayrisk.cli import discover_jobs
from stayrisk.plans import (
    cohort_sql,
    evaluation_sql,
    features_sql,
    ingestion_sql,
    measures_sql,
    profiles_sql,
    resampling_sql,
    stored_models_sql,
)
from tests.helpers import assert_same_rows, run_sql, running

SQL_MODULES = (
    cohort_sql,
    evaluation_sql,
    features_sql,
    ingestion_sql,
    measures_sql,
    profiles_sql,
    resampling_sql,
    stored_models_sql,
)
SQL_STATEMENTS = {
    name.removesuffix("_SQL").lower(): sql
    for module in SQL_MODULES
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
}

# Jobs that switch to a different query plan when a table exceeds the size limits.
SIZE_AWARE_JOBS = (
    "merge_feed_into_encounters",
    "refresh_cohort",
    "measure_histograms",
    "prepare_new_stays",
    "dummy_columns",
    "one_hot_new_stays",
    "stratified_folds",
    "score_with_linear_models",
    "score_with_tree_models",
    "leaf_features",
    "lift_table",
    "roc_curve",
    "roc_auc",
    "compare_models",
)


def _start_jobs(spark, data_dir, job_names):
    def run_job(name):
        return discover_jobs()[name](spark, data_dir).toArrow()

    return running(**{name: partial(run_job, name) for name in job_names})


def test_large_table_plans_match_reference_sql(spark, odd_dir, tight_limits):
    with _start_jobs(spark, odd_dir, SIZE_AWARE_JOBS) as futures:
        for name, future in futures.items():
            assert_same_rows(future.result(), run_sql(odd_dir, SQL_STATEMENTS[name]))


@pytest.fixture(scope="module", params=["odd_dir", "small_dir"])
def data_and_results(request, spark):
    data_dir = request.getfixturevalue(request.param)
    with _start_jobs(spark, data_dir, SQL_STATEMENTS) as futures:
        yield data_dir, futures


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(data_and_results, name):
    data_dir, futures = data_and_results
    expected = run_sql(data_dir, SQL_STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_rows(futures[name].result(), expected)
