"""Tests for raking (iterative proportional fitting) to target proportions and sampling at the fitted rates."""

import math
import random
from collections import Counter
from dataclasses import replace

import pytest

from stayrisk import limits
from stayrisk.llm.mixing import Mixture, mix_documents, assign_sampling_rates
from stayrisk.llm.topics import with_topics
from tests.llm.samples import count_row_values, make_documents_df, make_edge_case_rows

COLUMN_TYPES = {
    "source": "string",
    "lang": "string",
    "topic": "string",
    "n_tokens": "int64",
}
TARGETS = {
    "source": {"web": 5, "books": 3, "code": 2},
    "lang": {"en": 6, "fr": 4},
    "topic": {"law": 5, "sport": 5},
}
MIXTURE = Mixture(targets=TARGETS, token_share=0.25)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(["web", "books", "code"], [7, 2, 1], k=20_000)
    langs = [
        "en" if rng.random() < 0.5 + 0.3 * (source == "web") else "fr"
        for source in sources
    ]
    return [
        (n, "", *source_lang, ("law", "sport")[n % 3 > 0], n % 50)
        for n, source_lang in enumerate(zip(sources, langs))
    ]


def test_rates_and_sample_match_target_marginals(spark, rows):
    docs_df = make_documents_df(spark, rows, **COLUMN_TYPES)
    rates_pdf = assign_sampling_rates(docs_df, MIXTURE).toPandas()
    token_budget = 0.25 * rates_pdf.n_tokens.sum()
    for dimension, weights in TARGETS.items():
        expected = {
            level: token_budget * weight / 10 for level, weight in weights.items()
        }
        for column, tolerance in (("rate", 1e-4), ("n_copies", 0.08)):
            actual = (
                (rates_pdf[column] * rates_pdf.n_tokens)
                .groupby(rates_pdf[dimension])
                .sum()
            )
            assert actual.to_dict() == pytest.approx(expected, rel=tolerance)

    rates = rates_pdf.groupby(["source", "lang", "topic"]).rate.first()
    assert rates["web", "en", "law"] / rates["web", "fr", "law"] == pytest.approx(
        rates["books", "en", "sport"] / rates["books", "fr", "sport"]
    )
    mixed_df = mix_documents(
        make_documents_df(spark, rows[::-1], **COLUMN_TYPES).repartition(5), MIXTURE
    )
    assert sorted(row.doc_id for row in mixed_df.collect()) == sorted(
        rates_pdf.doc_id[rates_pdf.n_copies == 1]
    )


@pytest.mark.parametrize("small_rows", [limits.SMALL_TABLE_ROWS, 1])
def test_both_plans_compute_expected_rates_for_independent_dimensions(
    spark, monkeypatch, small_rows
):
    monkeypatch.setattr(limits, "SMALL_TABLE_ROWS", small_rows)
    strata = [
        ("web", "en", 720),
        ("web", "fr", 180),
        ("books", "en", 80),
        ("books", "fr", 20),
        ("spam", "en", 1000),
    ]
    docs_df = make_documents_df(
        spark,
        [
            (n, "", *source_lang, None, n_tokens)
            for n, (*source_lang, n_tokens) in enumerate(strata)
        ],
        **COLUMN_TYPES,
    )
    targets = {
        "source": {"web": 1, "books": 1, "absent": 9},
        "lang": {"en": 1, "fr": 1},
    }
    mixed_rows = mix_documents(
        docs_df, Mixture(("source", "lang"), targets, token_share=2, max_epochs=100)
    ).collect()
    rates = {row.doc_id: row.rate for row in mixed_rows}
    assert rates == pytest.approx({0: 1000 / 720, 1: 1000 / 180, 2: 12.5, 3: 50})
    for doc_id, n_copies in Counter(row.doc_id for row in mixed_rows).items():
        assert math.floor(rates[doc_id]) <= n_copies <= math.ceil(rates[doc_id])


@pytest.mark.parametrize("small_rows", [limits.SMALL_TABLE_ROWS, 1])
def test_both_plans_smooth_dimension_without_targets(spark, monkeypatch, small_rows):
    monkeypatch.setattr(limits, "SMALL_TABLE_ROWS", small_rows)
    docs_df = make_documents_df(
        spark,
        [(1, "", "web", None, None, 900), (2, "", None, None, None, 100)],
        **COLUMN_TYPES,
    )
    rate_rows = assign_sampling_rates(
        docs_df, Mixture(("source",), smoothing=0.5, token_share=0.2)
    ).collect()
    assert {row.doc_id: row.rate for row in rate_rows} == pytest.approx(
        {1: 150 / 900, 2: 50 / 100}
    )


def test_empty_or_zero_token_corpus_yields_empty_sample(spark):
    assert (
        assign_sampling_rates(
            make_documents_df(spark, [], **COLUMN_TYPES), MIXTURE
        ).count()
        == 0
    )
    no_tokens_df = assign_sampling_rates(
        make_documents_df(spark, [(1, None, "web", "en", "law", None)], **COLUMN_TYPES)
    )
    assert [(row.rate, row.n_copies) for row in no_tokens_df.collect()] == [(0, 0)]


def test_fully_samples_level_smaller_than_target(spark, rows):
    mixture = replace(
        MIXTURE, targets={"source": {"web": 1, "code": 1}}, token_share=0.5
    )
    rates_pdf = assign_sampling_rates(
        make_documents_df(spark, rows, **COLUMN_TYPES), mixture
    ).toPandas()
    assert set(rates_pdf.rate[rates_pdf.source == "code"]) == {1} and set(
        rates_pdf.rate[rates_pdf.source == "books"]
    ) == {0}
    assert (rates_pdf.rate * rates_pdf.n_tokens)[
        rates_pdf.source == "web"
    ].sum() == pytest.approx(rates_pdf.n_tokens.sum() / 4)


def test_handles_edge_case_rows_and_keyword_topics(spark):
    texts = [
        (1, "The patient's doctor went to court."),
        (2, "Football, LICENSED!"),
        *make_edge_case_rows(),
    ]
    rows = [(*row, "s" if row[1] else None, None, "old") for row in texts]
    docs_df = make_documents_df(
        spark, rows, source="string", lang="string", rate="string"
    )
    rates_df = assign_sampling_rates(with_topics(docs_df))
    actual = count_row_values(rates_df, "doc_id", "topic", "n_tokens")
    assert actual.total() == len(texts) and {
        (1, "health", 7),
        (2, "law", 2),
        (9003, "general", 40_000),
    } <= set(actual)
    assert all(
        0 < row.rate <= 1 if row.source else row.rate == row.n_copies == 0
        for row in rates_df.collect()
    )


def test_rejects_invalid_mixture_options():
    for options in (
        {"targets": {"colour": {}}},
        {"token_share": 0},
        {"targets": {"lang": {"en": -1}}},
    ):
        with pytest.raises(ValueError):
            Mixture(**options)
