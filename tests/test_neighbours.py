"""Test the pruned nearest-neighbour search and SMOTE against brute-force pairwise distances."""

import numpy as np
import pandas as pd
import pytest
from stayrisk.operators.bounded import local_table
from stayrisk.plans import resampling
from stayrisk.schema import MEASURES
from stayrisk.sources.job_folder import JobFolder
from tests import brute_force
from tests.helpers import SPARSE_VECTOR_TYPE, as_pandas, running


def make_points_df(spark, matrix, labels=None):
    records = [
        {
            "encounter_id": i,
            "label": 1 if labels is None else labels[i],
            "features": {
                "indices": np.flatnonzero(point).tolist(),
                "values": point[point != 0].tolist(),
            },
        }
        for i, point in enumerate(np.asarray(matrix, float))
    ]
    return local_table(
        spark, records, f"encounter_id bigint, label int, features {SPARSE_VECTOR_TYPE}"
    )


def validate_and_compute_recall(
    actual: pd.DataFrame, points: pd.DataFrame, tolerance: float
) -> float:
    """Assert that each point has distinct neighbours with correct distances, and return recall@k."""
    distances = brute_force.pairwise_distances(points)
    k = min(5, len(points) - 1)
    actual = actual.sort_values(["encounter_id", "neighbour_rank"])
    assert actual.neighbour_rank.tolist() == list(range(1, k + 1)) * len(points)
    assert not actual.duplicated(["encounter_id", "neighbour_id"]).any()
    expected = distances[
        points.index.get_indexer(actual.encounter_id),
        points.index.get_indexer(actual.neighbour_id),
    ]
    np.testing.assert_allclose(actual.distance, expected, rtol=tolerance)
    assert (np.diff(actual.distance.to_numpy().reshape(-1, k)) >= 0).all()
    return (
        expected.reshape(-1, k) <= np.sort(distances)[:, k - 1 : k] * (1 + tolerance)
    ).mean()


def assert_exact_neighbours(
    actual: pd.DataFrame, points: pd.DataFrame, tolerance: float = 1e-9
):
    assert validate_and_compute_recall(actual, points, tolerance) == 1
    nearest_distances = np.sort(brute_force.pairwise_distances(points))[
        :, : actual.neighbour_rank.max()
    ]
    actual_sorted = actual.sort_values(["encounter_id", "neighbour_rank"])
    np.testing.assert_allclose(
        actual_sorted.distance, nearest_distances.ravel(), rtol=tolerance
    )


@pytest.fixture(scope="module")
def out(spark, tmp_path_factory):
    return JobFolder(spark, str(tmp_path_factory.mktemp("smote")))


@pytest.fixture(scope="module")
def results(spark, medium_dir, out):
    with running(
        exact=lambda: as_pandas(resampling.minority_neighbours(spark, medium_dir)),
        approximate=lambda: as_pandas(
            resampling.minority_neighbours_approx(spark, medium_dir)
        ),
        synthetic=lambda: as_pandas(
            resampling.smote_rows(spark, medium_dir, out.path), "synthetic_no"
        ),
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def positives(medium_dir):
    cohort = brute_force.load_clean_cohort(medium_dir)
    return brute_force.build_design_matrix(cohort).fillna(0)[cohort.label == 1]


def test_exact_neighbours_match_brute_force(results, positives):
    assert_exact_neighbours(results["exact"].result(), positives, tolerance=1e-4)


def test_approximate_neighbours_meet_recall_threshold(results, positives):
    assert (
        validate_and_compute_recall(results["approximate"].result(), positives, 1e-4)
        >= 0.9
    )


def test_smote_interpolates_between_neighbouring_positives(results, positives, out):
    smote_pdf = results["synthetic"].result()
    counts = out.read_report("class_counts")["after"]
    assert counts["negatives"] == counts["positives"] == len(smote_pdf) + len(positives)

    base, neighbour = (
        positives.loc[smote_pdf[name]].reset_index(drop=True)
        for name in ("base_id", "neighbour_id")
    )
    expected = base + (neighbour - base).mul(smote_pdf.gap, axis=0)
    np.testing.assert_allclose(
        smote_pdf[list(MEASURES)], expected[list(MEASURES)], rtol=1e-4
    )
    np.testing.assert_allclose(
        smote_pdf.dummy_sum, expected.drop(columns=list(MEASURES)).sum(axis=1)
    )

    kth_distance = np.sort(brute_force.pairwise_distances(positives))[
        positives.index.get_indexer(smote_pdf.base_id), 4
    ]
    assert (
        np.linalg.norm(neighbour - base, axis=1) <= kth_distance * 1.001
    ).mean() >= 0.9
    np.testing.assert_allclose(
        smote_pdf.gap.quantile([0.1, 0.5, 0.9]), [0.1, 0.5, 0.9], atol=0.03
    )
    samples_per_base = smote_pdf.base_id.value_counts().reindex(
        positives.index, fill_value=0
    )
    assert 0.7 < samples_per_base.var() / samples_per_base.mean() < 1.3


def test_smote_rows_are_stored_once_with_lineage(results, out):
    smote_pdf = results["synthetic"].result()
    stored_df = out.read("balanced").where("synthetic_no IS NOT NULL")
    lineage_df = stored_df.selectExpr(
        "synthetic_no", "encounter_id AS base_id", "neighbour_id", "gap"
    )
    assert as_pandas(lineage_df, "synthetic_no").equals(smote_pdf[lineage_df.columns])
