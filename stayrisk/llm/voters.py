"""Noisy labelling functions (voters) for toxicity: word lists, regexes and lexicons mined from labelled texts."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrisk.llm.kernels.batches import iter_slices
from stayrisk.llm.kernels.words import Words
from stayrisk.llm.label_model import ABSTAIN, NEGATIVE, POSITIVE
from stayrisk.llm.linear import sparse_rows

MAX_VOTERS = 18
STEM_LENGTHS = (4, 5, 6, 7)

_DENSITY_THRESHOLD = 0.01
_NOTABLE_SHARE, _NOTABLE_HITS = 0.005, 3
_PADDING_WORDS = 30
_HIT_THRESHOLDS = (1, 2, 3)
_MINING_SLICE_BYTES = 2**22
_TERM_COUNT_COLUMNS = ("having", "toxic_having", "recurring", "toxic_recurring")

# Term selection rule per mined lexicon: (count column, minimum log-likelihood ratio, minimum precision).
_TIERS = {
    "mined_certain": ("having", 14.0, 0.9),
    "mined_likely": ("having", 7.0, 0.9),
    "mined_recurring": ("recurring", 5.5, 0.8),
}


@dataclass(frozen=True)
class Voters:
    """Labelling functions based on lexicons and regex patterns.

    A pattern votes toxic on any match, and a lexicon if it matches at least three words or 0.5% of the words;
    otherwise they abstain. An additional voter, ``density``, combines the lexicons: it votes toxic if they match at
    least two words and 1% of the words, and non-toxic if no lexicon or pattern matches.
    """

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    def __post_init__(self) -> None:
        if not self.lexicons or len(self.names) > MAX_VOTERS:
            raise ValueError(
                f"A lexicon is needed, and at most {MAX_VOTERS} voters keep the combinations of votes few"
            )

    @property
    def names(self) -> list[str]:
        """The voter names, in the column order of the vote matrix."""
        return ["density", *self.lexicons, *self.patterns]

    @property
    def terms(self) -> list[str]:
        """The words and stems of all lexicons. A word is attributed to the first matching term."""
        return [term for lexicon in self.lexicons.values() for term in lexicon]

    @property
    def n_features(self) -> int:
        """The size of the feature vectors returned by ``read``."""
        return len(self.names) + len(_HIT_THRESHOLDS) + len(self.terms)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, pa.StructArray]:
        """Return each text's votes and sparse features: the match density of each lexicon, pattern and term."""
        words = Words.of(texts)
        term_ids = words.find(self.terms)
        term_to_lexicon = np.repeat(
            np.arange(len(self.lexicons)),
            [len(terms) for terms in self.lexicons.values()],
        )
        lexicon_hits = words.tally(
            np.append(term_to_lexicon, -1)[term_ids], len(self.lexicons)
        )
        total_lexicon_hits = lexicon_hits.sum(axis=1)
        hits = np.column_stack(
            [
                lexicon_hits,
                *(pc.count_substring_regex(texts, p) for p in self.patterns.values()),
            ]
        )

        is_dense = total_lexicon_hits >= np.maximum(
            2, _DENSITY_THRESHOLD * words.n_words
        )
        lexicon_votes = (
            lexicon_hits
            >= np.clip(_NOTABLE_SHARE * words.n_words, 1, _NOTABLE_HITS)[:, None]
        )
        density_votes = np.select(
            [is_dense, hits.any(axis=1)], [POSITIVE, ABSTAIN], NEGATIVE
        )
        votes = np.column_stack(
            [density_votes, lexicon_votes, hits[:, len(self.lexicons) :] > 0]
        )

        scale = 1 / (words.n_words + _PADDING_WORDS)
        rates = np.sqrt(np.column_stack([total_lexicon_hits, hits]) * scale[:, None])
        summary_features = np.column_stack(
            [rates, total_lexicon_hits[:, None] >= _HIT_THRESHOLDS]
        )
        rows, columns = np.nonzero(summary_features)
        hit_rows = words.row[term_ids >= 0]
        hit_columns = summary_features.shape[1] + term_ids[term_ids >= 0]
        entries = (
            (rows, hit_rows),
            (columns, hit_columns),
            (summary_features[rows, columns], scale[hit_rows]),
        )
        return votes.astype(np.int8), sparse_rows(
            *map(np.concatenate, entries), len(texts)
        )


def mine_lexicons(sample: DataFrame, max_terms: int) -> dict[str, list[str]]:
    """Return the words and stems, in any language, that predict toxicity in a labelled sample, grouped by tier.

    A term is evaluated on the texts that contain it and on those that contain it repeatedly; the latter finds stems
    that also appear occasionally in non-toxic texts. Its ``evidence`` is the log-likelihood ratio of those texts'
    toxic rate against the sample's base rate.
    """
    length = F.length("text") + 1
    base_rate = (
        sample.agg((F.sum(length * F.col("label")) + 1) / (F.sum(length) + 2)).first()[
            0
        ]
        or 0.5
    )

    def log_likelihood_ratio(count_column: str) -> Column:
        n_texts = F.col(count_column)
        n_toxic = F.col(f"toxic_{count_column}")
        outcomes = (n_toxic, base_rate), (n_texts - n_toxic, 1 - base_rate)
        return sum(
            F.zeroifnull(n * F.log(F.try_divide(n, n_texts * prior)))
            for n, prior in outcomes
        )

    def match_tier(
        name: str, count_column: str, min_llr: float, min_precision: float
    ) -> Column:
        is_precise = F.col(f"toxic_{count_column}") >= max(
            min_precision, base_rate
        ) * F.col(count_column)
        tier = F.struct(
            log_likelihood_ratio(count_column).alias("evidence"),
            F.lit(name).alias("name"),
        )
        return F.when(
            is_precise & (log_likelihood_ratio(count_column) >= min_llr), tier
        )

    top_terms = (
        sample.mapInArrow(
            _count_terms,
            "term string, "
            + ", ".join(f"{name} bigint" for name in _TERM_COUNT_COLUMNS),
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in _TERM_COUNT_COLUMNS))
        .select(
            "term",
            F.coalesce(
                *(match_tier(name, *rule) for name, rule in _TIERS.items())
            ).alias("tier"),
        )
        .dropna()
        .orderBy(F.desc("tier.evidence"), "term")
        .take(max_terms)
    )
    return {
        name: [row.term for row in top_terms if row.tier.name == name]
        for name in _TIERS
    }


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequencies (``_TERM_COUNT_COLUMNS``) of each word and stem, pre-aggregated per slice."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _MINING_SLICE_BYTES):
            words = Words.of(batch["text"][row_slice])
            is_toxic = batch["label"][row_slice].to_numpy() == 1
            for word_forms in (words.vocabulary, *map(words.stems, STEM_LENGTHS)):
                terms = word_forms.dictionary_encode(null_encoding="encode")
                row_term_keys, counts = np.unique(
                    words.row << 32 | terms.indices.to_numpy()[words.entry],
                    return_counts=True,
                )
                row_indices = row_term_keys >> 32
                term_ids = row_term_keys.astype(np.int32)
                in_toxic_text = is_toxic[row_indices]
                is_recurring = counts >= np.maximum(
                    2, _NOTABLE_SHARE * words.n_words[row_indices]
                )
                term_subsets = (
                    term_ids,
                    term_ids[in_toxic_text],
                    term_ids[is_recurring],
                    term_ids[in_toxic_text & is_recurring],
                )
                doc_frequencies = (
                    np.bincount(subset, minlength=len(terms.dictionary))
                    for subset in term_subsets
                )
                yield pa.record_batch(
                    [terms.dictionary, *doc_frequencies], ["term", *_TERM_COUNT_COLUMNS]
                ).drop_null()
