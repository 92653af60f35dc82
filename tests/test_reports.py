"""Test that stored evaluation reports, built from aggregated score counts, match those built from row-level scores."""

from functools import partial

import numpy as np

from stayrisk.operators.bounded import local_table
from stayrisk.operators.confusion import confusion_counts
from stayrisk.plans.reports import TEST_REPORTS, write_test_reports
from stayrisk.sources.job_folder import JobFolder
from tests.helpers import assert_same_rows, running


def test_reports_from_aggregated_scores_match_row_level_reports(spark, tmp_path):
    rng = np.random.default_rng(5)
    records = [
        {
            "model_name": model_name,
            "set_name": set_name,
            "label": int(rng.random() < prob),
            "prob": prob,
        }
        for model_name, decimals in (("coarse", 1), ("fine", 3))
        for set_name in ("train", "test")
        for prob in rng.random(200).round(decimals).tolist()
    ]
    scores_df = local_table(
        spark, records, "model_name string, set_name string, label int, prob double"
    )
    test_df = scores_df.filter("set_name = 'test'")
    job_folder = JobFolder(spark, str(tmp_path))
    report_builders = {
        name: partial(builder, test_df, ["model_name"])
        for name, builder in TEST_REPORTS.items()
    }
    report_builders["confusion"] = partial(
        confusion_counts, scores_df, ["model_name", "set_name"]
    )

    def collect_report(name):
        return report_builders[name]().toArrow()

    with running(
        **{name: partial(collect_report, name) for name in report_builders}
    ) as expected_futures:
        write_test_reports(job_folder, scores_df, *TEST_REPORTS)
        for name, future in expected_futures.items():
            assert_same_rows(job_folder.read(name).toArrow(), future.result())
