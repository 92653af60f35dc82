"""Licence detection: match text passages against licence templates using the Dice coefficient of word bigrams.

With ``a`` and ``b`` bigrams, of which ``s`` are shared, the coefficient is ``2s / (a + b)``. It can reach a threshold
``t`` only if the smaller size is at least ``t / (2 - t)`` of the larger. This length filter prunes most templates for a
document, and most passages for the remaining templates, with no false negatives.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stayrisk.llm.corpus import text_or_empty, unpack_row, pack_row
from stayrisk.llm.license_templates import TEMPLATES

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "dice": pa.float64(),
            "first_line": pa.int32(),
            "last_line": pa.int32(),
        }
    )
)
_WORD = re.compile(r"[^\W_]+")
_SENTENCE_END = re.compile(r"[.!?;] ")
_LINE_PREFIX = re.compile(
    r"\W*(?:(?:\d\d?|[a-z])[.)] |(?:copyright|\(c\)|©)(?: \(c\)| ©)? \d{4}.*?(?:\. |$))"
)

# Spelling variants mapped to their canonical forms.
_VARIANTS = {
    "licence": "license",
    "licenci": "licensi",
    "https:": "http:",
    " & ": " and ",
}
_TOLERANCE = 1e-9


class _Match(NamedTuple):
    """A match that sorts best first by differing minus shared bigrams, so a full licence outranks a notice in it."""

    misfit: int
    license: str
    first: int
    last: int
    dice: float


def tokenize_sentences(text: str) -> list[tuple[int, list[str]]]:
    """Return the 1-based line number and normalised words of each sentence or line that contains words.

    Ignores case, punctuation, comment markers, list numbering, dated copyright statements and spelling variants.
    """
    text = text.lower()
    for variant, canonical in _VARIANTS.items():
        text = text.replace(variant, canonical)
    lines = (
        line[prefix.end() :] if (prefix := _LINE_PREFIX.match(line)) else line
        for line in text.split("\n")
    )
    return [
        (line_number, words)
        for line_number, line in enumerate(lines, 1)
        for sentence in _SENTENCE_END.split(line)
        if (words := _WORD.findall(sentence))
    ]


def _bigrams(sentences: list[tuple[int, list[str]]]) -> list[tuple[str, str]]:
    return list(pairwise(chain.from_iterable(words for _, words in sentences)))


class TemplateIndex:
    """Bigram counts for each licence template, with an inverted index from bigrams to templates."""

    def __init__(self, templates: Iterable[tuple[str, str]], min_dice: float):
        if not 0 < min_dice <= 1:
            raise ValueError("min_dice must be above 0 and at most 1")
        self.min_dice = min_dice
        self.size_ratio = min_dice / (2 - min_dice) - _TOLERANCE
        self.templates = [
            (name, Counter(_bigrams(tokenize_sentences(text))))
            for name, text in templates
        ]
        self.sizes = [bigram_counts.total() for _, bigram_counts in self.templates]
        self.postings = defaultdict(list)
        for template_idx, (_, bigram_counts) in enumerate(self.templates):
            for bigram, count in bigram_counts.items():
                self.postings[bigram].append((template_idx, count))

    def scan(self, text: str) -> list[dict]:
        """Return the best non-overlapping matches in rank order."""
        sentences = tokenize_sentences(text)
        bigrams = _bigrams(sentences)
        offsets = [0, *accumulate(len(words) for _, words in sentences)]
        matches = (
            match
            for idx in self.candidates(bigrams)
            for match in self._passages(idx, bigrams, offsets)
        )
        covered, results = set(), []
        for match in sorted(matches):
            if covered.isdisjoint(span := range(match.first, match.last + 1)):
                covered.update(span)
                line_range = {
                    "first_line": sentences[match.first][0],
                    "last_line": sentences[match.last][0],
                }
                results.append(
                    {"license": match.license, "dice": match.dice, **line_range}
                )
        return results

    def candidates(self, bigrams: list[tuple[str, str]]) -> list[int]:
        """Return the indices of templates that share enough bigrams with the full text for a match to be possible."""
        overlaps = Counter()
        for bigram, count in Counter(
            filter(self.postings.__contains__, bigrams)
        ).items():
            for idx, template_count in self.postings[bigram]:
                overlaps[idx] += min(count, template_count)
        return [
            idx
            for idx, count in overlaps.items()
            if count >= self.size_ratio * self.sizes[idx]
        ]

    def _passages(
        self, template_idx: int, bigrams: list, offsets: list[int]
    ) -> Iterator[_Match]:
        """Yield the spans of whole sentences that pass the length filter and reach ``min_dice`` for one template."""
        (name, template_counts), template_size = (
            self.templates[template_idx],
            self.sizes[template_idx],
        )
        min_length = self.size_ratio * template_size
        max_length = int(template_size / self.size_ratio)
        cumulative_hits = [
            0,
            *accumulate(bigram in template_counts for bigram in bigrams),
        ]
        for first, start in enumerate(offsets[:-1]):
            if (
                cumulative_hits[min(start + max_length, len(bigrams))]
                - cumulative_hits[start]
                < min_length
            ):
                continue
            for last in range(first, len(offsets) - 1):
                length = offsets[last + 1] - 1 - start
                if length > max_length:
                    break
                if length >= min_length:
                    overlap = (
                        Counter(bigrams[start : start + length]) & template_counts
                    ).total()
                    if (
                        dice := 2 * overlap / (length + template_size)
                    ) >= self.min_dice:
                        yield _Match(
                            length + template_size - 3 * overlap,
                            name,
                            first,
                            last,
                            dice,
                        )


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Detect licences in each full text, in one pass without a shuffle. ``templates`` holds (name, text) pairs.

    Any span of sentences or lines can match, so this detects one-line notices in long texts as well as licences that
    are line-wrapped, commented out or lightly edited. Where matches overlap, the one that accounts for the most
    bigrams is kept; ties are broken by name, then position.

    Returns all input rows and columns plus ``licenses``, which overwrites any input column of that name. It lists the
    matches, best first, each with ``license``, ``dice``, ``first_line`` and ``last_line``. Null and empty texts have
    no matches. Rows are scanned independently, regardless of id; empty input returns no rows.
    """
    index = TemplateIndex(templates, min_dice)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array([index.scan(text.as_py()) for text in texts], _MATCHES_TYPE)

    licenses = F.arrow_udf(scan_batch, from_arrow_type(_MATCHES_TYPE))(text_or_empty())
    return unpack_row(
        docs.select(pack_row(), licenses.alias("licenses")), licenses=F.col("licenses")
    )
