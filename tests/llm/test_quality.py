"""Test quality counts against a reference implementation and the classifier on held-out synthetic texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stayrisk.llm.linear import LinearModel
from stayrisk.llm.quality import COUNT_COLUMNS, QualityModel, assess_quality
from tests.llm.samples import (
    count_row_values,
    make_documents_df,
    make_labels_df,
    make_edge_case_rows,
    make_random_text,
)

ZERO_WEIGHT_MODEL = QualityModel(LinearModel(np.zeros(16), 0.0), 4)


def compute_reference_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_dup_lines = sum(line in lines[:index] for index, line in enumerate(lines))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_dup_lines,
        len(repeated),
        failed,
    )


def make_low_quality_text(seed: int) -> str:
    words = make_random_text(seed, 40).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(word for word in words for _ in range(4)),
    ][seed % 3]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    repeated_phrase = make_random_text(1, 9)
    texts = [
        "".join(rng.choices("aaa    \n\n\r\x0b\x1c\x85\xa0#<é😀", k=size))
        for size in range(0, 400, 7)
    ]
    texts += [
        f"{repeated_phrase} {make_random_text(2, n_words)} {repeated_phrase}"
        for n_words in (41, 42)
    ] + ["a " * 8, "a " * 9, make_random_text(3, 20)]
    return [*enumerate(texts), *make_edge_case_rows()]


def test_counts_and_rules_match_reference(spark, rows):
    assessed_df = assess_quality(
        make_documents_df(spark, [(*row, "old") for row in rows], kept="string"),
        ZERO_WEIGHT_MODEL,
    )
    expected = [
        (doc_id, *compute_reference_counts(text or "")) for doc_id, text in rows
    ]
    assert count_row_values(
        assessed_df, "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
    ) == Counter((*row, not row[-1]) for row in expected)


def test_score_is_independent_of_other_rows_in_batch(rows):
    model = QualityModel(LinearModel(np.random.default_rng(1).normal(size=256), 0.5), 8)
    texts = ["", "a", "b c", "", *(text or "" for _, text in rows), "d", ""]
    assert model.log_odds(pa.array(texts)) == pytest.approx(
        [model.log_odds(pa.array([text]))[0] for text in texts]
    )


def test_held_out_accuracy_and_calibration_with_noisy_labels(spark):
    rng = random.Random(2)
    docs_df = make_documents_df(
        spark,
        [
            (n, make_low_quality_text(n) if n % 4 == 0 else make_random_text(n, 60))
            for n in range(2400)
        ],
    )
    noisy_labels = [
        (n, int((n % 4 > 0) != (rng.random() < 0.1))) for n in range(2000)
    ] + [(None, 1), (3, None), (4, 5)]
    model = QualityModel.fit(
        docs_df, make_labels_df(spark, noisy_labels), max_rows=1800
    )
    held_out = assess_quality(docs_df.filter("doc_id >= 2000"), model).collect()
    assert np.mean([row.kept == (row.doc_id % 4 > 0) for row in held_out]) > 0.97
    assert np.mean(
        [row.probability for row in held_out if row.doc_id % 4]
    ) == pytest.approx(0.9, abs=0.06)


def test_handles_no_labels_single_class_and_empty_input(spark):
    docs_df = make_documents_df(spark, [(n, make_random_text(n, 30)) for n in range(9)])
    empty_df = make_documents_df(spark, [])
    untrained_model = QualityModel.fit(empty_df, make_labels_df(spark, []))
    assert assess_quality(empty_df, untrained_model).isEmpty()
    assert count_row_values(
        assess_quality(docs_df, untrained_model), "probability", "kept"
    ) == {(0.5, True): 9}
    positive_only_model = QualityModel.fit(
        docs_df, make_labels_df(spark, [(n, 1) for n in range(9)])
    )
    assert count_row_values(assess_quality(docs_df, positive_only_model), "kept") == {
        (True,): 9
    }


def test_save_and_load_preserves_log_odds(spark, tmp_path):
    model = QualityModel(
        LinearModel(np.random.default_rng(1).normal(size=2**8), 0.1), bits=8
    )
    model.save(str(tmp_path))
    texts = pa.array(["", make_random_text(1, 40)])
    assert (
        QualityModel.load(spark, str(tmp_path)).log_odds(texts) == model.log_odds(texts)
    ).all()
