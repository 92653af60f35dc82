"""Document quality: fixed rules on exact counts, and a calibrated classifier on hashed word and character n-grams."""

from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrisk.functions.draws import DEFAULT_SEED, random_fraction
from stayrisk.functions.vectors import sparse_row
from stayrisk.llm.corpus import store, text_or_empty, unpack_row, pack_row
from stayrisk.llm.kernels.batches import apply_in_slices
from stayrisk.llm.kernels.ngrams import ngram_families
from stayrisk.llm.linear import (
    SPARSE_ROW_TYPE,
    LinearModel,
    fit_logistic,
    labelled_sample,
    sigmoid,
    sparse_rows,
)
from stayrisk.llm.saved_model import JsonModelMixin

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 8

_WHITESPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_CALIBRATION_FRACTION = 0.25


@dataclass(frozen=True)
class Thresholds:
    """Quality filter thresholds. They are fixed, so a document's result does not depend on the rest of the corpus."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


DEFAULT_THRESHOLDS = Thresholds()


@dataclass(frozen=True)
class QualityModel(JsonModelMixin):
    """A logistic regression model on the relative frequencies of n-grams hashed into ``2 ** bits`` buckets."""

    linear: LinearModel
    bits: int

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_rows: int = 6000, bits: int = 16
    ) -> "QualityModel":
        """Train on at most ``max_rows`` labelled documents (``doc_id``, ``label``; 1 is high quality).

        Fits the weights on 75% of the sample and holds out the rest for calibration by Platt scaling, which is skipped
        if the holdout lacks a class or the fitted slope is not positive. With no labels the model predicts 0.5, and
        with one class, that class's smoothed rate. See ``labelled_sample`` for null, duplicate and conflicting labels.
        """
        sample_df = store(labelled_sample(docs, labels, max_rows))
        is_holdout = (
            random_fraction("text", "quality calibration", DEFAULT_SEED)
            < _CALIBRATION_FRACTION
        )
        features = F.arrow_udf(
            apply_in_slices(lambda texts: _extract_features(texts, bits)),
            SPARSE_ROW_TYPE,
        )("text")
        train_df = sample_df.filter(~is_holdout).select(
            features.alias("features"), F.col("label").alias("target")
        )
        linear = fit_logistic(
            train_df, 2**bits, ridge=0.05, noise_floor=3.0, max_steps=25
        )
        return cls(linear, bits)._calibrated(sample_df.filter(is_holdout))

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Return the log odds that each text is high quality. Texts must be non-null."""
        logits = np.full(len(texts), self.linear.intercept)
        for buckets, counts, values in ngram_families(texts, self.bits):
            has_ngrams = counts > 0
            starts = (np.cumsum(counts) - counts)[has_ngrams]
            logits[has_ngrams] += values[has_ngrams] * np.add.reduceat(
                self.linear.weights.take(buckets), starts
            )
        return logits

    def _calibrated(self, holdout_df: DataFrame) -> "QualityModel":
        """Apply Platt scaling (Platt 1999): regress smoothed labels on the log odds and rescale the weights."""
        n_pos, n_neg = holdout_df.agg(
            F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
        ).first()
        if not (n_pos and n_neg):
            return self
        log_odds = F.arrow_udf(
            apply_in_slices(lambda texts: pa.array(self.log_odds(texts))), "double"
        )("text")
        target = F.when(F.col("label") == 1, (n_pos + 1) / (n_pos + 2)).otherwise(
            1 / (n_neg + 2)
        )
        df = holdout_df.select(
            sparse_row(F.lit([0]), F.array(log_odds)).alias("features"),
            target.alias("target"),
        )
        calibrator = fit_logistic(df, 1, ridge=0.0)
        (slope,) = calibrator.weights
        calibrated = LinearModel(
            slope * self.linear.weights,
            slope * self.linear.intercept + calibrator.intercept,
        )
        return replace(self, linear=calibrated) if slope > 0 else self


def assess_quality(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute quality metrics, a score and filter flags for each full text, in one pass without a shuffle.

    Words are split on ASCII whitespace. Returns all input rows and columns plus the following, which overwrite input
    columns of the same names:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a repeated 8-gram, including its first occurrence;
    - ``base_failed``: whether the text has too few words, or too many in repeated 8-grams;
    - ``kept``: whether the text passes those rules and reaches ``min_probability``;
    - ``probability``: the predicted probability that the text is high quality.

    Null texts are treated as empty and fail. Rows are scored independently, regardless of id; empty input returns no
    rows.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        counts = np.array(
            [
                _compute_text_counts(text)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            np.int64,
        )
        columns = [
            *counts.reshape(-1, len(COUNT_COLUMNS)).T,
            sigmoid(model.log_odds(texts)),
        ]
        return pa.StructArray.from_arrays(columns, [*COUNT_COLUMNS, "probability"])

    schema = (
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS) + ", probability double"
    )
    df = docs.select(
        pack_row(),
        F.arrow_udf(apply_in_slices(compute_metrics), schema)(text_or_empty()).alias(
            "measures"
        ),
    )
    metrics = F.col("measures")
    failed = _fails_rules(metrics, thresholds)
    return unpack_row(
        df,
        **{name: metrics[name] for name in COUNT_COLUMNS},
        base_failed=failed,
        kept=~failed & (metrics["probability"] >= thresholds.min_probability),
        probability=metrics["probability"],
    )


def _fails_rules(counts: Column, thresholds: Thresholds) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"]
        > thresholds.max_repeat_percent * counts["n_words"]
    )
    return (counts["n_words"] < thresholds.min_words) | is_repetitive


def _extract_features(texts: pa.Array, bits: int) -> pa.Array:
    row_indices = np.arange(len(texts))
    families = ngram_families(texts, bits)
    entries = [
        (row_indices.repeat(counts), buckets, values.repeat(counts))
        for buckets, counts, values in families
    ]
    return sparse_rows(*map(np.concatenate, zip(*entries)), len(texts))


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(text.translate(None, _WHITESPACE).decode())
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[start:] for start in range(REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    repeat_starts = np.flatnonzero(
        np.fromiter(map(ngram_counts.get, ngrams), np.int64) > 1
    )
    return REPEAT_WINDOW + int(np.minimum(np.diff(repeat_starts), REPEAT_WINDOW).sum())
