"""Tests for the corpus pipeline, running each stage on the previous stage's output. The toxic text is synthetic."""

import pytest

import corpus_pipeline
from stayrisk.llm.corpus import store
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    make_df,
)

COLUMN_TYPES = {"lang": "string", "source": "string", "n_chars": "int64"}
BENCHMARK_ITEM = make_random_text(700, 12)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("corpus")
    make_df(
        spark, [(0, 0), (100, 1), (1, None)], doc_id="int64", toxic="int32"
    ).write.parquet(f"{input_dir}/labels.parquet")
    make_df(
        spark, [(1, BENCHMARK_ITEM), (2, None)], item_id="int64", text="string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    make_documents_df(spark, [], **COLUMN_TYPES).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    return str(input_dir)


def test_each_stage_removes_only_expected_documents(spark, data_dir):
    clean_rows = [(n, f"{make_random_text(n, 80)}\nsite footer") for n in range(60)]
    bad_rows = list(
        enumerate(
            [
                "you stupid idiot",
                f"pathetic scum {make_random_text(101, 20)}",
                make_random_text(5, 80),
                f"so {BENCHMARK_ITEM}",
            ],
            100,
        )
    )
    rows = [(*row, "en", "web", 0) for row in clean_rows + bad_rows] + [
        (*row, None, None, None) for row in make_edge_case_rows()
    ]
    docs_df = make_documents_df(spark, rows, **COLUMN_TYPES)
    input_columns, stage_outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = store(stage(spark, docs_df, data_dir))
        stage_outputs.append(docs_df.collect())

    ids_by_stage = [[row[0] for row in output] for output in (rows, *stage_outputs)]
    assert [
        set(before) - set(after)
        for before, after in zip(ids_by_stage, ids_by_stage[1:5])
    ] == [
        {100, 101},
        set(),
        {102, 9001, 9002},
        {103},
    ]
    assert all(
        "footer" not in row.text and row.n_chars == len(row.text)
        for row in stage_outputs[1]
        if row.text
    )
    assert [ids_by_stage[3].count(doc_id) for doc_id in (9010, 9011, None)] == [1, 2, 1]
    assert set() < set(ids_by_stage[5]) < set(ids_by_stage[4])


def test_handles_empty_corpus(spark, data_dir):
    assert corpus_pipeline.run_pipeline(spark, data_dir).isEmpty()
