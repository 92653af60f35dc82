"""Test splitting and resampling for exact sizes, unbiased samples and independence from row order."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayrisk.operators import sampling
from stayrisk.plans import resampling
from stayrisk.sources.job_folder import JobFolder
from tests.helpers import as_pandas, assert_same_rows


def make_labelled_df(spark, n_negatives: int, n_positives: int):
    ids_df = spark.range(n_negatives + n_positives, numPartitions=2)
    return ids_df.select(
        F.col("id").alias("encounter_id"),
        (F.col("id") < n_positives).cast("int").alias("label"),
    )


def assert_unbiased_sample(is_sampled, group_mask):
    """Assert that a group's sampling rate is within five standard errors of the overall rate."""
    rate = is_sampled.mean()
    assert abs(is_sampled[group_mask].mean() - rate) <= 5 * math.sqrt(
        rate * (1 - rate) / group_mask.sum()
    )


@pytest.mark.parametrize(
    "n, share, expected",
    [(23, 0.2, 5), (100, 0.07, 7), (1, 0.2, 1), (0, 0.2, 0), (300_001, 0.5, 150_001)],
)
def test_split_sizes_are_exact(spark, n, share, expected):
    assert (
        sampling.train_test_split(make_labelled_df(spark, n, 0), share)
        .where("set_name = 'test'")
        .count()
        == expected
    )


def test_split_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="not unique"):
        sampling.train_test_split(
            make_labelled_df(spark, 10, 0).withColumn("encounter_id", F.lit(1))
        )


def test_split_depends_on_seed_not_row_order(spark):
    df = make_labelled_df(spark, 200, 40)
    baseline_df = sampling.split_for_stacking(df)
    assert_same_rows(
        sampling.split_for_stacking(df.orderBy(F.desc("encounter_id")).repartition(5)),
        baseline_df,
    )
    assert sampling.split_for_stacking(df, seed=1).exceptAll(baseline_df).count() > 50


def test_train_test_split(spark, medium_dir, tmp_path):
    pdf = as_pandas(resampling.train_test_split(spark, medium_dir, str(tmp_path)))
    is_test = pdf.set_name == "test"
    assert is_test.sum() == math.ceil(len(pdf) / 5)
    assert_unbiased_sample(is_test, pdf.label == 1)
    assert_unbiased_sample(is_test, pdf.encounter_id < pdf.encounter_id.median())
    job_folder = JobFolder(spark, str(tmp_path))
    stored_test_df = spark.read.parquet(f"{job_folder.locate('stays')}/set_name=test")
    assert (
        stored_test_df.count()
        == job_folder.read_report("sets")["test"]["n_stays"]
        == is_test.sum()
    )
    assert job_folder.read_report("sets")["cohort"]["positive_share"] == pytest.approx(
        pdf.label.mean()
    )


def test_stacking_partition(spark, medium_dir):
    pdf = as_pandas(resampling.stacking_partition(spark, medium_dir))
    sizes = pdf.set_name.value_counts()
    n_positives = pdf[pdf.set_name != "test"].label.sum()
    assert (sizes["test"], sizes["trees"], sizes["linear"]) == (
        math.ceil(len(pdf) / 5),
        n_positives,
        n_positives,
    )
    assert pdf[pdf.set_name == "unused"].label.sum() == 0
    balanced_pdf = pdf[pdf.set_name.isin(["trees", "linear"])]
    assert_unbiased_sample(balanced_pdf.set_name == "trees", balanced_pdf.label == 1)


def test_undersampling(spark, medium_dir, tmp_path):
    pdf = as_pandas(
        resampling.undersample_majority(spark, medium_dir, str(tmp_path), ratio=1.5)
    )
    n_positives = int(pdf.label.sum())
    negatives_pdf = pdf[pdf.label == 0]
    resampled_counts = JobFolder(spark, str(tmp_path)).read_report("class_counts")[
        "after"
    ]
    assert resampled_counts == {
        "negatives": n_positives * 3 // 2,
        "positives": n_positives,
    }
    assert negatives_pdf.is_kept.sum() == resampled_counts["negatives"]
    assert_unbiased_sample(
        negatives_pdf.is_kept,
        negatives_pdf.encounter_id < negatives_pdf.encounter_id.median(),
    )


def test_undersampling_raises_with_too_few_negatives(spark):
    with pytest.raises(ValueError, match="Cannot draw 6 rows"):
        sampling.undersampling_condition(make_labelled_df(spark, 5, 6))


def test_oversampling(spark, medium_dir, tmp_path):
    pdf = as_pandas(
        resampling.oversample_minority(spark, medium_dir, str(tmp_path)), "encounter_id"
    )
    negatives_pdf = pdf[pdf.label == 0]
    copy_counts = pdf[pdf.label == 1].n_copies
    assert (negatives_pdf.n_copies == 1).all() and copy_counts.sum() == len(
        negatives_pdf
    )
    assert 0.7 < copy_counts.var() / copy_counts.mean() < 1.3
    assert abs(
        np.corrcoef(copy_counts, np.arange(len(copy_counts)))[0, 1]
    ) < 5 / math.sqrt(len(copy_counts))
    stored_pdf = as_pandas(
        JobFolder(spark, str(tmp_path))
        .read("balanced")
        .select("row_key", "encounter_id")
    )
    assert stored_pdf.row_key.is_unique
    stored_copy_counts = stored_pdf.encounter_id.value_counts().reindex(
        pdf.encounter_id, fill_value=0
    )
    assert stored_copy_counts.tolist() == pdf.n_copies.tolist()


@pytest.mark.parametrize(
    "positives, expected", [(0, (20, 0)), (1, (20, 20)), (30, (20, 20))]
)
def test_oversampling_handles_class_size_edge_cases(spark, positives, expected):
    copy_counts_df = sampling.with_oversampled_copies(
        make_labelled_df(spark, 20, positives)
    )
    expanded_df = sampling.expand_copies(
        copy_counts_df, copies_per_run=3
    ).dropDuplicates(["row_key"])
    assert sampling.class_counts(expanded_df) == expected
