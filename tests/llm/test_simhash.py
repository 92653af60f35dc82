"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from stayrisk import limits
from stayrisk.llm import simhash, skew
from stayrisk.llm.components import connected_components
from stayrisk.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
    shard_masks,
)
from tests.llm.samples import (
    count_row_values,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    make_df,
)

UINT64_MASK = 2**64 - 1


def signed(bits: int) -> int:
    return bits - 2**64 * (bits >> 63)


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def find_connected_components(
    fingerprints: set[int], max_distance: int
) -> dict[int, int]:
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if ((left ^ right) & UINT64_MASK).bit_count() <= max_distance and groups[
            left
        ] is not groups[right]:
            groups[left] |= groups[right]
            groups.update(dict.fromkeys(groups[right], groups[left]))
    return {value: min(group) for value, group in groups.items()}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    base = make_random_text(1, 2000)
    texts = [
        base,
        base.upper().replace("É", "é"),
        base.replace(" ", "\r\n"),
        "one",
        "one two",
        "É",
        "é",
        "a\xa0b c",
    ]
    return [
        *enumerate(
            texts + [f"{base} {make_random_text(seed, seed)}" for seed in range(2, 40)],
            5,
        ),
        *make_edge_case_rows(),
    ]


def test_groups_match_brute_force(spark, rows):
    fingerprints = [(doc_id, compute_reference_simhash(text)) for doc_id, text in rows]
    roots = find_connected_components({value for _, value in fingerprints}, 3)
    ids_by_root = {
        root: [doc_id for doc_id, value in fingerprints if roots[value] == root]
        for root in roots.values()
    }
    expected = Counter(
        (
            doc_id,
            value,
            min(set(ids_by_root[roots[value]]) - {None}, default=None),
            len(ids_by_root[roots[value]]),
        )
        for doc_id, value in fingerprints
    )
    groups_df = near_duplicate_groups(make_documents_df(spark, rows))
    assert (
        count_row_values(
            groups_df, "doc_id", "fingerprint", "component_id", "component_size"
        )
        == expected
    )
    assert len(ids_by_root) < len(roots)


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    roots = find_connected_components(
        {compute_reference_simhash(text) for _, text in rows}, 3
    )
    result_rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        roots[compute_reference_simhash(row.text)] for row in result_rows
    ) == sorted(set(roots.values()))
    assert {5, 9000, None} <= {row.doc_id for row in result_rows}


def test_small_tiles_and_skewed_shard_preserve_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_SIZE", 8)
    rng = random.Random(1)
    fingerprints = (
        [rng.getrandbits(64) for _ in range(150)]
        + [0, UINT64_MASK]
        + [rng.getrandbits(18) for _ in range(300)]
    )
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    fingerprints = set(map(signed, fingerprints))
    edges_df = find_near_duplicate_edges(
        make_df(spark, zip(fingerprints), fingerprint="int64"), 3
    )
    expected = {
        value: root
        for value, root in find_connected_components(fingerprints, 3).items()
        if value != root
    }
    assert dict(connected_components(edges_df).collect()) == expected


@pytest.mark.parametrize("n_shards", [1, 2**16, 2**20, 2**30])
def test_any_three_bits_are_excluded_by_at_least_one_shard_mask(n_shards):
    masks = shard_masks(3, n_shards)
    assert (
        min((mask & UINT64_MASK).bit_count() for mask in masks)
        >= n_shards.bit_length() - 1
    )
    for bits in combinations(range(0, 64, 3), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_connected_components_handles_chain_and_star_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(limits, "SMALL_TABLE_ROWS", 3)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(900, 1100) if leaf != 1000),
    ]
    edges_df = make_df(
        session, [(max(edge), min(edge)) for edge in edges], node="int64", root="int64"
    )
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(range(901, 1100), 900)
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
