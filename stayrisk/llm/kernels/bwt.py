"""Longest common prefix (LCP) arrays from a Burrows-Wheeler transform (Beller, Gog, Ohlebusch and Schnattinger 2013)."""

import numpy as np

from stayrisk.llm.kernels.anchors import prefix_sort_keys


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted unsigned keys. Indices are packed into the keys when there are spare bits."""
    index_bits = np.uint64(len(keys).bit_length())
    if keys.max() >> (np.uint64(64) - index_bits):
        order = np.argsort(keys)
        return order, keys[order]
    packed = np.sort(keys << index_bits | np.arange(len(keys), dtype=np.uint64))
    return (packed & ((1 << index_bits) - 1)).view(np.int64), packed >> index_bits


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the offsets of a text's rotations, sorted on at least the first ``depth`` bytes using prefix doubling."""
    size, prefix_length = len(text), 8
    order, keys = _sort_with_indices(
        prefix_sort_keys(np.resize(text, size + 7), prefix_length)
    )
    while prefix_length < depth:
        ranks = np.zeros(size, np.uint64)
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint64)
        order, keys = _sort_with_indices(
            ranks * np.uint64(size) + np.roll(ranks, -prefix_length)
        )
        prefix_length *= 2
    return order


def lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Compute the LCP length in bytes of each sorted rotation and its predecessor, capped at ``threshold``.

    The queue holds the row intervals of equal-length substrings. Extending each interval backward by every symbol in
    its BWT range gives the intervals of substrings one byte longer. The first interval to end at a row determines that
    row's LCP. Values are therefore assigned in increasing order, and rows left unassigned are at least ``threshold``.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable").astype(np.int32)
    same_symbol = bwt[symbol_order[1:]] == bwt[symbol_order[:-1]]
    lf_mapping = np.empty(size, np.int32)
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    prev_occurrence[symbol_order[1:]] = np.where(same_symbol, symbol_order[:-1], -1)
    next_occurrence[symbol_order[:-1]] = np.where(same_symbol, symbol_order[1:], size)

    lcp = np.full(size + 1, threshold, np.int32)
    lcp[[0, size]] = 0
    low = np.array([0], np.int32)
    high = np.array([size], np.int32)
    indices = np.arange(size)
    for length in range(threshold):
        widths = high - low
        interval_ids = np.repeat(indices[: len(low)], widths)
        rows = indices[: len(interval_ids)] + (high - np.cumsum(widths)).take(
            interval_ids
        )
        # A symbol's first and last rows bound its new interval. Intervals are disjoint, so sorting aligns the bounds.
        low = np.sort(
            lf_mapping.take(
                rows.compress(prev_occurrence.take(rows) < low.take(interval_ids))
            )
        )
        high = (
            np.sort(
                lf_mapping.take(
                    rows.compress(next_occurrence.take(rows) >= high.take(interval_ids))
                )
            )
            + 1
        )
        is_new = lcp.take(high) == threshold
        low = low.compress(is_new)
        high = high.compress(is_new)
        lcp[high] = length
        if not len(high):
            break
    return lcp[:size]


def mark_repeated_starts(
    text: np.ndarray, ranks: np.ndarray, length: int
) -> np.ndarray:
    """Flag each offset whose next ``length`` bytes also occur at an offset with a smaller rank."""
    suffixes = suffix_array(text, length)
    group_starts = np.flatnonzero(lcp_array(text[suffixes - 1], length) < length)
    suffix_ranks = ranks[suffixes]
    min_ranks = np.repeat(
        np.minimum.reduceat(suffix_ranks, group_starts),
        np.diff(group_starts, append=len(text)),
    )
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[suffixes[suffix_ranks > min_ranks]] = True
    return is_duplicate
