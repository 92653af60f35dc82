"""Test substring deduplication against a brute-force sliding-window reference."""

import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from stayrisk import limits
from stayrisk.llm import skew
from stayrisk.llm.kernels.anchors import anchor_runs
from stayrisk.llm.kernels.bwt import lcp_array, suffix_array
from stayrisk.llm.repeats import remove_repeated_substrings
from tests.llm.samples import make_documents_df, make_edge_case_rows, make_random_text

small_alphabet_bytes = st.text("ab\0", min_size=1, max_size=80).map(str.encode)


def deduplicate_brute_force(rows: list[tuple], min_length: int) -> Counter:
    def sort_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            row[0],
            int.from_bytes(xxhash.xxh64_digest(row[1], 42), signed=True),
        )

    rows, seen, results = (
        [(doc_id, (text or "").encode()) for doc_id, text in rows],
        set(),
        {},
    )
    for doc_id, text in sorted(set(rows), key=sort_key):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_length + 1):
            if text[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = True
            seen.add(text[start : start + min_length])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(text),
            tuple((run[0], len(run)) for run in runs),
            kept_bytes,
        )
    return Counter(results[row] for row in rows)


def run_deduplication(spark, rows: list[tuple], **options) -> Counter:
    result_rows = remove_repeated_substrings(
        make_documents_df(spark, rows), **options
    ).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )


@settings(deadline=None, database=None)
@given(small_alphabet_bytes, st.integers(1, 20))
def test_lcp_array_is_exact_up_to_threshold(text, threshold):
    symbols = np.frombuffer(text, np.uint8)
    suffixes = suffix_array(symbols, threshold)
    rotations = [
        (text * (threshold + 1))[start : start + threshold] for start in suffixes
    ]
    assert rotations == sorted(rotations)
    expected = [0] + [
        len(os.path.commonprefix(pair)) for pair in zip(rotations, rotations[1:])
    ]
    assert lcp_array(symbols[suffixes - 1], threshold).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(small_alphabet_bytes | st.just(b""), min_size=1, max_size=5),
    st.integers(1, 12),
    st.integers(0, 8),
)
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, anchor_length, extra_length
):
    window_length = anchor_length + extra_length
    anchors = {}
    positions = []
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    for runs in anchor_runs(data, offsets, window_length, anchor_length):
        for row, start, n_windows, anchor, may_repeat in zip(*runs.values()):
            windows = [
                texts[row][pos : pos + window_length]
                for pos in range(start, start + n_windows)
            ]
            assert all(
                anchors.setdefault(window, anchor) == anchor for window in windows
            )
            assert may_repeat or len(set(windows)) == len(windows)
            positions += [(row, pos) for pos in range(start, start + n_windows)]
    assert positions == [
        (row, pos)
        for row, text in enumerate(texts)
        for pos in range(len(text) - window_length + 1)
    ]


def test_duplicates_repeated_passages_and_edge_cases_match_brute_force(spark):
    original = make_random_text(1, 3000)
    passage = make_random_text(2, 55)
    texts = [
        original,
        original,
        original[:9000] + " edit " + original[9000:],
        f"{make_random_text(3, 20)} {passage} {make_random_text(4, 20)} {passage}",
        passage.encode()[:99].decode(errors="ignore"),
        "x" + "0123456789" * 5,
        "0123456789" * 5 + "y",
        "0123456789" * 10,
        "z" * 101,
        "ä" * 60 + "ö",
        "ä" * 60 + "ü",
    ]
    rows = [
        *reversed(list(enumerate(texts, -3))),
        *make_edge_case_rows(),
        (None, original[:400]),
    ]
    assert run_deduplication(spark, rows) == deduplicate_brute_force(rows, 100)


def test_skewed_anchors_and_salted_joins_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(limits, "SMALL_TABLE_ROWS", 3)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 5)
    rng = random.Random(5)
    footer = make_random_text(6, 12)
    texts = [
        f"{make_random_text(seed, 9)}{footer[: rng.randint(10, 80)]}{make_random_text(seed + 100, 9)}"
        for seed in range(10, 50)
    ]
    texts += [make_random_text(7, 40)] * 30 + ["-" * size for size in range(25, 45)]
    texts += ["".join(rng.choices("ab", [12, 1], k=200)) for _ in range(10)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    rows += rows[::9]
    assert run_deduplication(
        spark, rows, min_length=30, crowd=4
    ) == deduplicate_brute_force(rows, 30)


def test_handles_empty_input_and_rejects_invalid_min_length(spark):
    assert not run_deduplication(spark, [])
    with pytest.raises(ValueError):
        remove_repeated_substrings(make_documents_df(spark, []), min_length=0)
