"""Dictionary-encoded words for a batch of texts, so that string operations run once per distinct word."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEM_WILDCARD = "*"


@dataclass(frozen=True)
class Words:
    """Tokenized texts: each word's text index (``row``) and ``vocabulary`` index (``entry``); ``n_words`` per text."""

    vocabulary: pa.Array
    entry: np.ndarray
    row: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize non-null texts into lowercase alphanumeric words."""
        tokens = pc.ascii_split_whitespace(
            pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN\pM\s]+", " ")
        )
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        row_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            row_ids,
            np.bincount(row_ids, minlength=len(texts)),
        )

    def stems(self, length: int) -> pa.Array:
        """Return each distinct word's first ``length`` characters plus ``STEM_WILDCARD``, or null if it is shorter."""
        stems = pc.utf8_replace_slice(self.vocabulary, length, 2**31 - 1, STEM_WILDCARD)
        return pc.if_else(
            pc.greater_equal(pc.utf8_length(self.vocabulary), length), stems, None
        )

    def find(self, terms: Sequence[str]) -> np.ndarray:
        """Return the index of each word's first matching term, or -1. A term is a word or a stem like ``idiot*``."""
        term_array = pa.array(terms, self.vocabulary.type)
        stem_lengths = {len(term) - 1 for term in terms if term.endswith(STEM_WILDCARD)}
        word_forms = [self.vocabulary, *map(self.stems, stem_lengths)]
        first_match = np.min(
            [
                pc.index_in(form, term_array).fill_null(len(terms))
                for form in word_forms
            ],
            axis=0,
        )
        return np.where(first_match < len(terms), first_match, -1)[self.entry]

    def tally(self, bin_ids: np.ndarray, n_bins: int) -> np.ndarray:
        """Count each text's words in bins 0 to ``n_bins - 1``, ignoring negative bin ids."""
        flat_indices = self.row[bin_ids >= 0] * n_bins + bin_ids[bin_ids >= 0]
        return np.bincount(flat_indices, minlength=len(self.n_words) * n_bins).reshape(
            -1, n_bins
        )
