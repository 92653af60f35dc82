"""Content-defined anchors (minimizers; Schleimer et al. 2003, Roberts et al. 2004).

A window's anchor is the minimum hash of its fixed-length substrings. It depends only on the window's bytes, so
identical windows always share an anchor and adjacent windows usually do.
"""

from collections.abc import Iterator

import numpy as np

from stayrisk.llm.kernels.batches import ragged_arange

MAX_RUN_LENGTH = 4096

_CHUNK_SIZE = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def prefix_sort_keys(data: np.ndarray, width: int) -> np.ndarray:
    """Encode the ``width`` bytes (at most 8) at each offset as an integer that preserves lexicographic order."""
    padded = np.append(data, np.zeros(8 - width, np.uint8))
    words = np.ndarray(len(data) - width + 1, ">u8", padded, strides=1).astype(
        np.uint64
    )
    return words >> np.uint64(64 - 8 * width) if width < 8 else words


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashed_length = min(length, 8)
    hashes = prefix_sort_keys(data, hashed_length) * _HASH_MULTIPLIER
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        prefix_hashes = hashes[:-step]
        hashes = (
            (prefix_hashes ^ (prefix_hashes >> np.uint64(29))) * _HASH_MULTIPLIER
            + hashes[step:]
        ) * _HASH_MULTIPLIER
        hashed_length += step
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> Iterator[dict]:
    """Group each text's windows into runs of at most ``MAX_RUN_LENGTH`` that share an anchor.

    ``offsets`` delimits the texts in ``data``. Yields dicts of columns: the text's ``row``, the run's ``start`` within
    the text, ``n_windows``, ``anchor`` and ``recurs``. ``recurs`` is true if the anchor occurs more than once in the
    run; only then can the run contain duplicate windows.
    """
    for base in range(0, len(data) - window + 1, _CHUNK_SIZE):
        hashes = _substring_hashes(
            data[base : base + _CHUNK_SIZE + window - 1], anchor_length
        )
        anchors = _sliding_minimum(hashes, window - anchor_length + 1)
        anchor_changed = anchors[1:] != anchors[:-1]
        recurrences = np.flatnonzero(
            (hashes[: len(anchor_changed)] == anchors[:-1]) & ~anchor_changed
        )
        text_starts = (
            offsets[slice(*np.searchsorted(offsets, [base, base + len(anchors)]))]
            - base
        )

        is_start = np.append(True, anchor_changed)
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        rows = np.searchsorted(offsets, base + starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(anchors)), offsets[rows + 1] - base - window + 1
        )

        n_parts = -(-np.maximum(ends - starts, 0) // MAX_RUN_LENGTH)
        starts = np.repeat(starts, n_parts) + MAX_RUN_LENGTH * ragged_arange(n_parts)
        rows = np.repeat(rows, n_parts)
        ends = np.minimum(np.repeat(ends, n_parts), starts + MAX_RUN_LENGTH)
        yield {
            "row": rows,
            "start": (base + starts - offsets[rows]).astype(np.int32),
            "n_windows": (ends - starts).astype(np.int32),
            "anchor": anchors[starts],
            "recurs": np.searchsorted(recurrences, starts)
            < np.searchsorted(recurrences, ends - 1),
        }
