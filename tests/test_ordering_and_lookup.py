"""Tests for the range-partitioned ranking and size-aware joins that other operators depend on."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stayrisk import limits
from stayrisk.operators.bounded import collect_small, join_lookup, materialize_summary
from stayrisk.operators.ordering import (
    SLICE,
    exact_quartiles,
    running_totals,
    with_position,
    with_slices,
)
from tests.helpers import as_pandas

pytestmark = pytest.mark.usefixtures("tight_limits")


@pytest.fixture(scope="module")
def frame():
    """Return skewed data with a hot key, a single-row group and a third of the values tied."""
    rng = np.random.default_rng(3)
    values = np.where(rng.random(600) < 1 / 3, 7.0, rng.lognormal(0, 4, 600))
    groups = ["single", *rng.choice(["hot", "cold"], 599, p=[0.9, 0.1]).tolist()]
    return pd.DataFrame(
        {
            "id": np.arange(600),
            "group": groups,
            "value": values,
            "amount": rng.integers(0, 9, 600),
        }
    )


@pytest.fixture
def rows(spark, frame):
    return spark.createDataFrame(frame).repartition(3)


def test_slices_are_ordered_and_balanced(rows):
    sliced_pdf = as_pandas(with_slices(rows, F.struct("value", "id")), "value", "id")
    assert sliced_pdf[SLICE].is_monotonic_increasing
    assert sliced_pdf[SLICE].value_counts().max() <= 3 * limits.ROWS_PER_SLICE


def test_positions_and_running_totals_continue_across_slices(rows):
    sort_key = F.struct("value", "id")
    ranked_pdf = as_pandas(with_position(rows, ["group"], sort_key), "value", "id")
    assert (ranked_pdf.position == ranked_pdf.groupby("group").cumcount()).all()
    totals_pdf = as_pandas(
        running_totals(with_slices(rows, sort_key), ["group"], sort_key, ["amount"]),
        "value",
        "id",
    )
    amounts = totals_pdf.groupby("group").amount
    assert (totals_pdf.amount_before == amounts.cumsum() - totals_pdf.amount).all()
    assert (totals_pdf.amount_total == amounts.transform("sum")).all()


def test_quartiles_are_exact(rows, frame):
    actual = as_pandas(exact_quartiles(rows, ["group"], "value"), "group").set_index(
        "group"
    )
    np.testing.assert_allclose(
        actual, frame.groupby("group").value.quantile([0.25, 0.5, 0.75]).unstack()
    )


def test_only_small_summaries_are_collected_to_driver(spark, monkeypatch):
    assert materialize_summary(spark.range(limits.SMALL_TABLE_ROWS)).isLocal()
    large_df = materialize_summary(spark.range(limits.SMALL_TABLE_ROWS + 1))
    assert not large_df.isLocal() and large_df.count() == limits.SMALL_TABLE_ROWS + 1
    with pytest.raises(ValueError, match="numbers"):
        collect_small(large_df, "numbers")
    monkeypatch.setattr(limits, "SMALL_TABLE_BYTES", 1000)
    assert not materialize_summary(
        spark.range(2).select(F.lit("long " * 500).alias("text"))
    ).isLocal()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts_df = spark.range(300).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 4).when(F.col("id") > 9, F.col("id"))
    )
    lookup_df = spark.range(0, 200, 2).select(
        F.col("id").alias("key"), (F.col("id") * 10).alias("found")
    )
    assert sorted(
        join_lookup(facts_df, lookup_df, ["key"], how).select("id", "found").collect()
    ) == sorted(facts_df.join(lookup_df, "key", how).select("id", "found").collect())
