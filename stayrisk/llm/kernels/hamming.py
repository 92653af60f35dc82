"""SimHash fingerprints (Charikar 2002), Hamming distance search, and edge contraction into a star forest."""

from itertools import repeat

import numpy as np
import xxhash

_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash. A bit is set if it is set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[i : i + _SHINGLES_PER_BATCH]
                    for i in range(start, start + width)
                )
            ),
        )
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED))), np.uint8
        )
        bit_counts += np.unpackbits(hashes).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Return one row per (left, right) fingerprint pair with a Hamming distance from 1 to ``radius``."""
    distances = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
    rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
    pairs = np.column_stack([left[rows], right[columns]])
    return pairs[pairs[:, 0] != pairs[:, 1]]


def star_forest(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
    return np.column_stack([nodes, nodes[roots]])[roots != np.arange(len(nodes))]
