"""Test the corpus jobs on the sample tables against reference SQL and held-out labels."""

from functools import partial

import duckdb
import pyarrow.parquet as pq
import pytest

from stayrisk.llm import queries
from stayrisk.llm.queries_sql import SITE_BOILERPLATE_SQL
from tests.helpers import assert_same_rows, running

JOBS = (
    "site_boilerplate",
    "toxicity_scores",
    "quality_verdicts",
    "benchmark_contamination",
    "license_matches",
)


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    def run_job(name):
        return getattr(queries, name)(spark, medium_dir).toArrow()

    with running(**{name: partial(run_job, name) for name in JOBS}) as futures:
        yield futures


def join_with_inputs(future, data_dir: str):
    docs_df, labels_df = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()
        for name in ("documents", "labels")
    )
    result_df = future.result().to_pandas()
    assert sorted(result_df.doc_id) == sorted(docs_df.doc_id)
    return result_df.merge(docs_df).merge(labels_df, how="left")


def test_boilerplate_matches_reference_sql(results, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(SITE_BOILERPLATE_SQL).to_arrow_table()
    assert any(expected["n_removed_lines"].to_pylist())
    assert_same_rows(results["site_boilerplate"].result(), expected)


def test_held_out_toxicity_recall_and_false_positive_rate(results, medium_dir):
    df = (
        join_with_inputs(results["toxicity_scores"], medium_dir)
        .dropna(subset="toxic")
        .query("held_out")
    )
    assert (
        df.predicted[df.toxic == 1].mean() > 0.6
        and df.predicted[df.toxic == 0].mean() < 0.02
    )


def test_drops_low_quality_and_keeps_high_quality_documents(results, medium_dir):
    df = join_with_inputs(results["quality_verdicts"], medium_dir)
    assert df.kept[df.quality == 0].mean() < 0.1
    assert df.kept[(df.quality == 1) & ~df.base_failed].mean() > 0.97


def test_flags_only_documents_containing_a_benchmark_item(results, medium_dir):
    df = join_with_inputs(results["benchmark_contamination"], medium_dir)
    items = [
        text.lower()
        for text in pq.read_table(f"{medium_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    assert df.contaminated.any()
    assert df.contaminated.tolist() == [
        any(item in text.lower() for item in items) for text in df.text
    ]


def test_assigns_license_only_to_documents_with_a_notice(results, medium_dir):
    df = join_with_inputs(results["license_matches"], medium_dir)
    assert (
        df.license.notna().tolist()
        == df.text.str.contains("licens|rights reserved", case=False).tolist()
    )
