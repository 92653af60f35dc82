"""Test Box-Cox fitting and the feature preparation that uses it against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from stayrisk import recipes
from stayrisk.operators.bounded import local_table
from stayrisk.operators.boxcox import BoxCoxFit, fit_boxcox
from stayrisk.operators.distributions import value_frequencies
from stayrisk.operators.encoding import Vocabulary
from stayrisk.operators.preparation import Preparation
from stayrisk.plans import features, measures
from stayrisk.plans.inputs import materialize_cohort
from stayrisk.schema import MEASURES
from stayrisk.sources.job_folder import JobFolder
from tests import brute_force
from tests.helpers import as_pandas


@pytest.fixture(scope="module")
def cohort(odd_dir):
    return brute_force.load_clean_cohort(odd_dir)


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
def test_boxcox_exponents_maximise_probability_plot_correlation(spark, request, data):
    data_dir = request.getfixturevalue(data)
    cohort = brute_force.load_clean_cohort(data_dir)
    fits = {
        row.column_name: row
        for row in measures.boxcox_lambdas(spark, data_dir).collect()
    }
    assert set(fits) == {
        name for name in MEASURES if abs(brute_force.skewness(cohort[name])) > 0.75
    }
    for name, row in fits.items():
        exponent, correlation = brute_force.find_best_boxcox_exponent(cohort[name])
        assert row.boxcox_lambda == pytest.approx(exponent, abs=2e-5)
        assert (row.correlation, row.skew) == pytest.approx(
            (correlation, brute_force.skewness(cohort[name])), rel=1e-7
        )
        assert row.n_values == (cohort[name] >= 0).sum()


def test_boxcox_exponents_for_continuous_shifted_and_all_negative_columns(
    spark, tight_limits
):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {
            "smooth": rng.lognormal(2, 1, 400),
            "far": 1000 - rng.geometric(0.3, 400),
            "negative": -1,
        }
    )
    fits = fit_boxcox(
        value_frequencies(spark.createDataFrame(pdf), list(pdf)), list(pdf)
    )
    assert fits["smooth"].exponent == pytest.approx(
        brute_force.find_best_boxcox_exponent(pdf.smooth)[0], abs=2e-5
    )
    # Raise to the 100th power first so that the optimum falls within the brute-force search range.
    transformed = ((pdf.far + 1) / (pdf.far.min() + 1)) ** 100 - 1
    assert fits["far"].exponent == pytest.approx(
        100 * brute_force.find_best_boxcox_exponent(transformed)[0], abs=1e-3
    )
    assert fits["negative"] == BoxCoxFit(1.0, None, 0)


def test_skewness_after_each_transform(spark, odd_dir, cohort, tmp_path):
    deskewed = brute_force.deskew_measures(cohort)
    for name, raw_skew, log_skew, boxcox_skew in measures.deskew_comparison(
        spark, odd_dir, str(tmp_path)
    ).collect():
        assert raw_skew == pytest.approx(brute_force.skewness(cohort[name]))
        assert log_skew == pytest.approx(
            brute_force.skewness(brute_force.boxcox(cohort[name], 0))
        )
        assert boxcox_skew == pytest.approx(
            brute_force.skewness(deskewed[name]), abs=1e-4
        )
    bins_pdf = as_pandas(JobFolder(spark, str(tmp_path)).read("histograms"))
    areas = (
        (bins_pdf.density * (bins_pdf.upper_edge - bins_pdf.lower_edge))
        .groupby(bins_pdf.column_name)
        .sum()
    )
    assert areas.to_dict() == pytest.approx(
        dict.fromkeys(measures.PLOTTED_BOXCOX_MEASURES, 1.0)
    )


def test_linear_features_match_reference_in_long_format_and_after_reload(
    spark, odd_dir, cohort, tmp_path
):
    expected = brute_force.build_design_matrix(cohort)
    long_pdf = as_pandas(
        features.prepare_linear_features(spark, odd_dir, str(tmp_path))
    )
    wide_pdf = long_pdf.set_index(["encounter_id", "feature"]).feature_value.unstack(
        fill_value=0.0
    )
    pd.testing.assert_frame_equal(
        wide_pdf, expected, check_like=True, check_names=False, rtol=1e-4
    )

    loaded = Preparation.load(
        spark, JobFolder(spark, str(tmp_path)).locate("preparation")
    )
    assert loaded.recipe == recipes.LINEAR
    actual = as_pandas(
        loaded.transform(materialize_cohort(spark, odd_dir), ["encounter_id"]),
        "encounter_id",
    )
    names = as_pandas(loaded.feature_names(), "feature_no").feature
    np.testing.assert_allclose(
        brute_force.to_dense_matrix(actual.features, loaded.width),
        expected[names].fillna(0),
        rtol=1e-4,
    )


def test_stacking_features(spark, odd_dir, cohort):
    actual = as_pandas(
        features.prepare_stacking_features(spark, odd_dir), "encounter_id"
    ).set_index("encounter_id")
    encoded_pdf = cohort.drop(columns=list(MEASURES)).rank(method="dense") - 1
    expected = encoded_pdf.join(brute_force.deskew_measures(cohort))[cohort.columns]
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False, rtol=1e-4)


def test_encoders_handle_seen_unseen_and_null_levels(spark):
    def make_levels_df(*levels):
        return local_table(
            spark,
            [{"id": i, "c": level} for i, level in enumerate(levels)],
            "id int, c string",
        )

    def collect_values(df):
        return [value for _, value in sorted(df.collect())]

    vocabulary = Vocabulary.fit(make_levels_df("1", "10", "10", "2", "2", None), ["c"])
    new_df = make_levels_df("1", "10", "2", "zz", None)
    assert collect_values(vocabulary.label_encode(new_df)) == [0, 1, 2, 3, None]
    assert collect_values(vocabulary.one_hot().encode(new_df)) == [
        [0],
        [1],
        [2],
        [],
        [],
    ]
    assert collect_values(vocabulary.dummies().encode(new_df)) == [[0], [], [1], [], []]
