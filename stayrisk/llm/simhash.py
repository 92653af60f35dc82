"""SimHash near-duplicate detection: documents are linked if their fingerprints are within a small Hamming distance.

Distinct fingerprints are sorted by popcount and split into tiles. Pairs of tiles are compared exactly, using XOR and
popcount, unless their popcounts differ by more than the radius. To avoid a quadratic number of comparisons, tiles are
built within shards: fingerprints within the radius differ in at most ``radius`` of their bit blocks, so they share a
shard for at least one combination of blocks. No matching pair is missed.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayrisk.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from stayrisk.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    store,
    text_or_empty,
    unpack_row,
    pack_row,
)
from stayrisk.llm.kernels.hamming import find_pairs_within_radius, simhash
from stayrisk.llm.skew import skew_join

TILE_SIZE = 512
TILES_PER_SHARD = 8


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A-Z are lowercased and words are split on ASCII whitespace. Every shingle counts, including duplicates. A text with
    fewer than ``shingle_words`` words is a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    return F.arrow_udf(compute_fingerprints, "bigint")(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in the cluster),
    ``component_size`` (its row count) and ``is_kept`` (whether this is the cluster's first document).

    Null and empty texts have fingerprint 0 and are linked like any other. Null ids sort last, different texts with
    the same id are ordered by hash, and duplicate rows share the same result. Other columns are ignored; empty input
    returns no rows.
    """
    return _cluster_documents(docs, shingle_words, radius).drop(*DOCUMENT_KEY)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` cluster: its first document, with all columns.

    If several rows contain that document, keep the one whose other columns sort first.
    """
    kept_keys = (
        _cluster_documents(docs, shingle_words, radius)
        .filter("is_kept")
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    deduplicated = (
        docs.select(pack_row(), *document_key_columns())
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*DOCUMENT_KEY).orderBy(tiebreaker)),
        )
        .filter(F.col("place") == 1)
    )
    return unpack_row(deduplicated.join(kept_keys, DOCUMENT_KEY, "left_semi"))


def find_near_duplicate_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges that connect all distinct ``fingerprint`` values within ``radius``, omitting redundant edges."""
    if not 0 <= radius < 32:
        raise ValueError("radius must be from 0 to 31")
    tiles = store(_build_tiles(fingerprints, radius))
    left = tiles.select(
        "shard", F.explode(F.sequence("tile", "last_partner")).alias("tile"), "members"
    )
    right = tiles.select("shard", "tile", F.col("members").alias("partners"))

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_pairs = (
            pair
            for batch in batches
            for pair in zip(batch["members"], batch["partners"])
        )
        return contract_edges(
            find_pairs_within_radius(
                tile_a.values.to_numpy(), tile_b.values.to_numpy(), radius
            )
            for tile_a, tile_b in tile_pairs
        )

    return left.join(right.hint("merge"), ["shard", "tile"]).mapInArrow(
        compare_tiles, EDGE_SCHEMA
    )


def _cluster_documents(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    doc_fingerprints = store(
        docs.select(
            "doc_id",
            *document_key_columns(),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    first_doc = F.min(F.struct(*DOCUMENT_KEY, "doc_id")).alias("first")
    distinct_fingerprints = store(
        doc_fingerprints.groupBy("fingerprint").agg(
            first_doc, F.count("*").alias("n_rows")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, radius)
    ).withColumnRenamed("node", "fingerprint")
    members = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    clusters = (
        members.groupBy("root")
        .agg(F.min("first").alias("first"), F.sum("n_rows").alias("size"))
        .filter("size > 1")
    )
    cluster_lookup = skew_join(
        members.drop("first"), clusters, ["root"], "size", F.col("fingerprint")
    )
    first_doc = F.coalesce("first", F.struct(*DOCUMENT_KEY, "doc_id"))
    return skew_join(
        doc_fingerprints,
        cluster_lookup,
        ["fingerprint"],
        "n_rows",
        F.struct(*DOCUMENT_KEY),
        "left",
    ).select(
        *DOCUMENT_KEY,
        "doc_id",
        "fingerprint",
        first_doc["doc_id"].alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
        (
            (first_doc["doc"] == F.col("doc")) & (first_doc["twin"] == F.col("twin"))
        ).alias("is_kept"),
    )


def shard_masks(radius: int, n_shards: int) -> list[int]:
    """Return signed bit masks wide enough for ``n_shards``; any ``radius`` bits are excluded by at least one mask."""
    n_blocks = next(
        n
        for n in range(radius + 1, 65)
        if 64 * (n - radius) // n >= math.log2(n_shards)
    )
    block_masks = [
        sum(1 << bit if bit < 63 else -(1 << bit) for bit in range(k, 64, n_blocks))
        for k in range(n_blocks)
    ]
    return [sum(subset) for subset in combinations(block_masks, n_blocks - radius)]


def _build_tiles(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return ``members`` per ``shard`` and ``tile``, and ``last_partner``, the last tile within ``radius`` by popcount.

    A fingerprint's position in its shard is derived from the shard's popcount histogram, with ties distributed by
    hash. This avoids sorting a shard in a single task; a skewed shard just gets more tiles.
    """
    n_shards = max(1, math.ceil(fingerprints.count() / (TILE_SIZE * TILES_PER_SHARD)))
    shard_ids = [
        F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), n_shards)
        + mask_index * n_shards
        for mask_index, mask in enumerate(shard_masks(radius, n_shards))
    ]
    sharded = fingerprints.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("ones"),
        F.explode(F.array(*shard_ids)).alias("shard"),
    )

    def cumulative_count(popcount_offset: int) -> Column:
        shard_window = Window.partitionBy("shard").orderBy("ones")
        return F.zeroifnull(
            F.sum("count").over(
                shard_window.rangeBetween(Window.unboundedPreceding, popcount_offset)
            )
        )

    histogram = sharded.groupBy("shard", "ones").count()
    histogram = histogram.withColumns(
        {"below": cumulative_count(-1), "reach": cumulative_count(radius)}
    )
    position = F.col("below") + F.pmod(F.xxhash64("fingerprint", "shard"), "count")
    return (
        skew_join(sharded, histogram, ["shard", "ones"], "count", F.col("fingerprint"))
        .groupBy("shard", F.floor(position / TILE_SIZE).alias("tile"))
        .agg(
            F.collect_list("fingerprint").alias("members"),
            F.floor((F.max("reach") - 1) / TILE_SIZE).alias("last_partner"),
        )
    )
