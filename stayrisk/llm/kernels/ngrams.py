"""Hashed word and character n-gram features for a batch of texts (the hashing trick; Weinberger et al. 2009)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayrisk.llm.kernels.batches import byte_view

CHARACTER_ORDERS = (2, 3)

# Smoothing terms added to each text's n-gram count, so that very short texts provide only weak evidence.
_WORD_PADDING, _CHARACTER_PADDING = 20, 100
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return (values ^ (values >> np.uint32(15))) * _HASH_MULTIPLIER


def ngram_families(
    texts: pa.Array, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each n-gram family's hash buckets in order, n-gram count per text, and n-gram weight per text.

    Summing the weights in a bucket gives its relative frequency, which makes short and long texts comparable.
    """
    code_points = np.frombuffer(
        byte_view(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    text_lengths = pc.utf8_length(texts).to_numpy()
    offsets = np.append(0, np.cumsum(text_lengths))

    def build_family(
        hashes: np.ndarray, offsets: np.ndarray, order: int, padding: int
    ) -> tuple:
        within_text = np.ones(len(hashes) + order, bool)
        for shift in range(1, order):
            within_text[
                np.maximum(offsets[1:] - shift, offsets[:-1])[
                    offsets[1:] > offsets[:-1]
                ]
            ] = False
        counts = np.maximum(np.diff(offsets) - order + 1, 0)
        return (
            (hashes >> np.uint32(32 - bits))[within_text[: len(hashes)]],
            counts,
            1 / (counts + padding),
        )

    hashes = _mix_hash(code_points)
    for order in range(2, max(CHARACTER_ORDERS) + 1):
        hashes = _mix_hash(hashes[:-1] + code_points[order - 1 :])
        if order in CHARACTER_ORDERS:
            yield build_family(hashes, offsets, order, _CHARACTER_PADDING)

    word_hashes, word_starts = _word_hashes(code_points, offsets)
    word_offsets = np.searchsorted(word_starts, offsets)
    yield build_family(word_hashes, word_offsets, 1, _WORD_PADDING)
    # Hash bigrams by difference, so all consecutive duplicate words share a bucket and the model can learn repetition.
    yield build_family(
        _mix_hash(word_hashes[1:] - word_hashes[:-1]), word_offsets, 2, _WORD_PADDING
    )


def _word_hashes(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return each word's hash (summed over its character bigrams) and start offset."""
    in_word = (code_points != 32) & (code_points - np.uint32(9) > 4)
    prev_chars = np.append(np.uint32(0), (code_points + np.uint32(1)) * in_word)
    prev_chars[offsets] = 0
    starts = np.flatnonzero(in_word & (prev_chars[:-1] == 0))
    bigram_hashes = (
        _mix_hash(prev_chars[:-1] * _HASH_MULTIPLIER + code_points) * in_word
    )
    return _mix_hash(np.add.reduceat(bigram_hashes, starts, dtype=np.uint32)), starts
