"""Test the weakly supervised toxicity classifier. The toxic texts and the stem ``zorg`` are synthetic."""

import random

import numpy as np
import pytest

from stayrisk.llm.label_model import LabelModel
from stayrisk.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from tests.llm.samples import (
    count_row_values,
    make_documents_df,
    make_labels_df,
    make_edge_case_rows,
    make_random_text,
)

INSULTS = ["idiot", "Morons!", "pathetic", "scum", "disgusting"]


def make_toxic_text(seed: int, words: list[str]) -> str:
    return f"{make_random_text(seed, 30)} {' '.join(random.Random(seed).choices(words, k=3))} {make_random_text(seed + 5000, 30)}"


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.9, 0.8, 0.85, 0.75, 0.6, 0.6])
    y_true = np.where(rng.random(100_000) < 0.3, 1, -1)[:, None]
    votes = np.where(rng.random((len(y_true), 6)) < accuracies, y_true, -y_true) * (
        rng.random((len(y_true), 6)) < 0.8
    )
    votes[:, 5] = votes[:, 4]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))

    assert model.accuracies == pytest.approx(
        accuracies, abs=0.04
    ) and model.prior == pytest.approx(0.3, abs=0.04)
    assert (
        model.correlations[4, 5] > 0.99
        and np.abs(np.triu(model.correlations[:5, :5], 1)).max() < 0.15
    )
    assert model.parents[5] == 4 or model.parents[4] == 5
    predictions = model.posterior(votes) > 0.5, votes.sum(axis=1) > 0
    model_accuracy, majority_vote_accuracy = (
        np.mean(y_pred == (y_true[:, 0] > 0)) for y_pred in predictions
    )
    assert model_accuracy > majority_vote_accuracy + 0.02


def test_learns_unknown_terms_from_labels_without_flagging_edge_cases(spark):
    unknown_terms = [f"zorg{suffix}" for suffix in make_random_text(1, 200).split()]
    texts = {
        n: (
            make_toxic_text(n, (INSULTS, unknown_terms)[n % 2])
            if n % 10 < 2
            else make_random_text(n, 20 + n % 90)
        )
        for n in range(10, 800)
    }
    labels = [(n, int(n % 10 < 2)) for n in range(10, 300)] + [
        (10, 1),
        (12, 1),
        (13, None),
        (None, 1),
        (14, 7),
        (-5, 1),
    ]
    docs_df = make_documents_df(
        spark,
        [(*row, "old") for row in [*texts.items(), *make_edge_case_rows()]],
        score="string",
    )
    model = ToxicityModel.fit(docs_df, make_labels_df(spark, labels))
    scored_rows = score_toxicity(docs_df, model).collect()

    assert len(scored_rows) == docs_df.count() and all(
        0 <= row.score <= 1 and row.row == "spare" for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.predicted} == {
        n for n in texts if n % 10 < 2
    }
    assert "zorg*" in model.voters.lexicons["mined_certain"]
    assert {voter["voter"]: voter["accuracy"] for voter in model.describe_voters()}[
        "stupidity"
    ] > 0.9
    toxic_suffix_df = make_documents_df(
        spark,
        [(1, make_random_text(2, 3000) + " you are a stupid loser" * 20), (2, None)],
    )
    assert count_row_values(drop_toxic(toxic_suffix_df, model), "doc_id") == {(2,): 1}


def test_save_and_load_preserves_scores_of_model_trained_on_sample(spark, tmp_path):
    docs_df = make_documents_df(
        spark,
        [
            (n, make_toxic_text(n, INSULTS) if n < 40 else make_random_text(n, 50))
            for n in range(200)
        ],
    )
    model = ToxicityModel.fit(docs_df, make_labels_df(spark, []), training_rows=80)
    model.save(str(tmp_path))
    loaded_model = ToxicityModel.load(spark, str(tmp_path))
    before, after = (
        count_row_values(score_toxicity(docs_df, m), "doc_id", "score", "predicted")
        for m in (model, loaded_model)
    )

    assert before == after and loaded_model.describe_voters() == model.describe_voters()
    assert {doc_id for doc_id, _, predicted in after if predicted} == set(range(40))
    assert model.label_model.prior == pytest.approx(0.2, abs=0.005)


def test_labeling_functions_alone_detect_toxic_documents(spark):
    docs_df = make_documents_df(
        spark,
        [
            (n, make_toxic_text(n, INSULTS) if n < 2 else make_random_text(n, 50))
            for n in range(12)
        ],
    )
    filtered_df = drop_toxic(
        docs_df, ToxicityModel.fit(docs_df, make_labels_df(spark, []))
    )
    assert filtered_df.columns == docs_df.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == list(range(2, 12))


@pytest.mark.parametrize("n_rows", [0, 3])
def test_keeps_all_rows_of_non_toxic_corpus(spark, n_rows):
    docs_df = make_documents_df(
        spark, [(n, make_random_text(n, 50)) for n in range(n_rows)]
    )
    assert (
        drop_toxic(
            docs_df, ToxicityModel.fit(docs_df, make_labels_df(spark, [(1, 0)]))
        ).count()
        == n_rows
    )
