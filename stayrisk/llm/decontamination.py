"""Benchmark decontamination with sliding-window SimHash, using only DataFrame functions.

1. Slide windows sized to the benchmark items over every document and compute the SimHash of each window's words.
2. Find all item fingerprints within a Hamming radius using multi-index hashing (Norouzi, Punjani and Fleet 2012):
   one of four 16-bit blocks must differ by at most a quarter of the radius, and the index enumerates those variants.
3. Verify each candidate passage, which has the same length as its item, by weighted Jaccard similarity of shingles.

Windows start every ``stride`` words. They are shorter than their item by less than two strides, and items are
indexed at every offset, so an exact copy is always found regardless of its position. Candidate generation does not
shuffle the corpus: the index is broadcast one size-bounded shard at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain, combinations, pairwise, repeat
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrisk import limits
from stayrisk.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    store,
    store_for_join,
    text_or_empty,
    unpack_row,
    pack_row,
)
from stayrisk.llm.skew import skew_join
from stayrisk.operators.bounded import is_small
from stayrisk.session import configure_codegen_method_limit

MAX_WINDOW_SIZE = 64

_BLOCKS, _BLOCK_BITS = 4, 16
_WORDS_PER_STEP, _STEPS_PER_LOOP = 4, 4
_WEIGHT_SCALE = 10**6


@dataclass(frozen=True)
class MatchSettings:
    """Criteria for matching passages to items. With a ``stride`` of 1, window sizes equal the item sizes."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    stride: int = 4

    def __post_init__(self) -> None:
        if not 1 <= self.stride <= self.shingle_words or not 0 <= self.radius < 16:
            raise ValueError(
                "stride must be from 1 to shingle_words, and radius from 0 to 15"
            )


DEFAULT_MATCH_SETTINGS = MatchSettings()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
) -> DataFrame:
    """Find the ``benchmark`` items (``item_id``, ``text``) that appear in each document.

    Words are lowercased runs of letters and digits, so matching ignores case, punctuation and line breaks. Shingles
    are IDF-weighted by ``ln(1 + total items / items containing the shingle)``, which downweights common phrases.

    Returns one row per input row: ``doc_id``, ``contaminated`` and ``matches``. Each match is an item's best passage,
    with ``similarity``, ``item_id`` and 0-based ``first_word``, sorted by descending similarity, then ID and position.

    Null and empty texts are never flagged. Items shorter than a shingle are too weak a signal and never match; items
    with identical words match together. Null and duplicate IDs are preserved. Other columns are ignored, an empty
    benchmark flags nothing, and an empty corpus returns no rows.
    """
    joined = docs.select("doc_id", *document_key_columns()).join(
        _find_matches(docs, benchmark, settings), DOCUMENT_KEY, "left"
    )
    matches = F.coalesce("matches", F.array())
    return joined.select(
        "doc_id",
        F.col("matches").isNotNull().alias("contaminated"),
        matches.alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all input columns."""
    keyed_docs = docs.select(pack_row(), *document_key_columns())
    return unpack_row(
        keyed_docs.join(
            _find_matches(docs, benchmark, settings), DOCUMENT_KEY, "left_anti"
        )
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    configure_codegen_method_limit(docs.sparkSession)
    items = store(
        benchmark.groupBy(_tokenize().alias("words"))
        .agg(F.collect_set(F.struct("item_id")).alias("item_ids"))
        .filter(F.size("words") >= settings.shingle_words)
        .withColumn("item", F.xxhash64("words"))
    )
    # Every table derived from the items has at most one row per item word.
    maybe_broadcast = (
        F.broadcast
        if is_small(items.select("item_ids", F.explode("words")))
        else lambda df: df
    )
    item_ids = maybe_broadcast(items.drop("words"))
    items = items.drop("item_ids")
    texts = docs.select(*document_key_columns(), "text")
    passages = store(_extract_passages(texts, _find_candidates(texts, items, settings)))
    similar = _find_similar_passages(passages, items, settings, maybe_broadcast)
    verified = skew_join(passages, similar, ["item", "passage"], "count", F.col("doc"))
    ranked = F.sort_array(
        F.collect_list(F.struct("best.rank", "item_id", "best.first_word"))
    )

    def format_match(match: Column) -> Column:
        return F.struct(
            (-match["rank"]).alias("similarity"),
            *(match[k].alias(k) for k in ("item_id", "first_word")),
        )

    return store_for_join(
        verified.join(item_ids, "item")
        .select("*", F.inline("item_ids"))
        .groupBy(*DOCUMENT_KEY, "item_id")
        .agg(
            F.min(F.struct((-F.col("similarity")).alias("rank"), "first_word")).alias(
                "best"
            )
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.transform(ranked, format_match).alias("matches"))
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0
    )


def _find_candidates(
    texts: DataFrame, items: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return ``item``, ``n_words`` and the implied ``start`` for each window match within the Hamming radius."""
    max_size = F.size("words") - (settings.stride - 1)
    aligned_size = F.when(
        max_size >= settings.stride, max_size - max_size % settings.stride
    ).otherwise(max_size)
    items = items.withColumns(
        {
            "n_words": F.size("words"),
            "item_size": F.least(aligned_size, F.lit(MAX_WINDOW_SIZE)),
        }
    )
    n_windows = F.zeroifnull(F.sum(F.col("n_words") - F.col("item_size") + 1))
    sizes, n_windows = items.agg(
        F.sort_array(F.collect_set("item_size")), n_windows
    ).first()
    sizes = sizes or [settings.stride]

    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range(settings.radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), n_bits)
    ]
    item_windows = window_fingerprints(items, sizes, stride=1).filter(
        F.col("size") == F.col("item_size")
    )
    index = store(
        _with_block_keys(item_windows)
        .withColumn(
            "key",
            F.explode(
                F.transform(
                    F.lit(flip_masks), lambda mask: F.col("key").bitwiseXOR(mask)
                )
            ),
        )
        .select(
            "key",
            "item",
            "n_words",
            F.col("start").alias("offset"),
            F.col("fingerprint").alias("item_print"),
        )
    )
    tokenized = texts.select(*DOCUMENT_KEY, _tokenize().alias("words"))
    n_shards = max(
        1, math.ceil(n_windows * _BLOCKS * len(flip_masks) / limits.BROADCAST_KEYS)
    )

    def probe_shard(shard_id: int) -> DataFrame:
        shard = index.filter(F.pmod(F.xxhash64("item", "offset"), n_shards) == shard_id)
        return (
            _with_block_keys(window_fingerprints(tokenized, sizes, settings.stride))
            .join(F.broadcast(shard), "key")
            .filter(
                F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print")))
                <= settings.radius
            )
            .select(
                *DOCUMENT_KEY,
                "item",
                "n_words",
                (F.col("start") - F.col("offset")).alias("start"),
            )
        )

    if n_shards == 1:
        return probe_shard(0)
    # Run one job per shard; a single plan would force every executor to hold all shards at once.
    return reduce(
        DataFrame.unionByName,
        (store(probe_shard(shard_id).distinct()) for shard_id in range(n_shards)),
    )


def window_fingerprints(df: DataFrame, sizes: Sequence[int], stride: int) -> DataFrame:
    """Replace ``words`` with each window's ``start``, ``size`` and SimHash ``fingerprint``.

    A fingerprint bit is set if it is set in more than half of the word hashes. The 64 counters are bit-sliced: the
    k-th *bit plane* holds bit k of every counter, so adding a hash takes only a few bitwise operations. ``sizes`` must
    be ascending, since each size reuses the previous counts and adds only the extra words.
    """
    passthrough_columns = [name for name in df.columns if name != "words"]
    windows = (
        df.selectExpr(
            *passthrough_columns, "transform(words, word -> xxhash64(word)) AS hashes"
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(hashes) - {sizes[0]}, 0), {stride})) AS start",
        )
        .selectExpr(
            *passthrough_columns,
            "start",
            f"slice(hashes, start + 1, {sizes[-1]}) AS hashes",
        )
    )
    planes, retained_columns = [], windows.columns
    for step, (low, high) in enumerate(
        pairwise(sorted({*sizes, *range(0, sizes[-1], _WORDS_PER_STEP)}))
    ):
        hashes = {
            f"hash{word_index}": f"coalesce(get(hashes, {word_index}), 0L)"
            for word_index in range(low, high)
        }
        windows = windows if step % _STEPS_PER_LOOP else _break_codegen_stage(windows)
        windows = windows.selectExpr(
            *retained_columns, *planes, *_alias_expressions(hashes)
        )
        planes = dict(
            zip(
                (f"plane{bit}" for bit in range(high.bit_length())),
                _add_to_bit_planes(planes, hashes),
            )
        )
        windows = windows.selectExpr(*retained_columns, *_alias_expressions(planes))
        if high in sizes:
            windows = windows.selectExpr(
                "*", f"{_bits_at_least(planes, high // 2 + 1)} AS print{high}"
            )
            retained_columns = [*retained_columns, f"print{high}"]

    fingerprints = F.posexplode(F.array(*(f"print{size}" for size in sizes))).alias(
        "place", "fingerprint"
    )
    return (
        _break_codegen_stage(
            windows.select(*retained_columns)
            .withColumn("room", F.size("hashes"))
            .drop("hashes")
        )
        .select(*passthrough_columns, "start", "room", fingerprints)
        .withColumn("size", F.lit(list(sizes))[F.col("place")])
        .filter(F.col("size") <= F.col("room"))
        .drop("room", "place")
    )


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def _add_to_bit_planes(planes: Iterable[str], hashes: Iterable[str]) -> Iterator[str]:
    """Yield SQL for each bit plane, least significant first, after adding ``hashes`` with a carry-save adder."""
    carries = list(hashes)
    for plane in chain(planes, repeat("0L")):
        addends, carries = carries, []
        for group in batched(addends, 2):
            pair_carry = f" | ({' & '.join(group)})" if len(group) == 2 else ""
            carries.append(f"((({' ^ '.join(group)}) & {plane}){pair_carry})")
            plane = f"({' ^ '.join(group)} ^ {plane})"
        yield plane


def _bits_at_least(planes: Iterable[str], threshold: int) -> str:
    """Build SQL for the mask of bits whose count is at least ``threshold``, comparing from the lowest plane up."""
    mask = "-1L"
    for bit, plane in enumerate(planes):
        mask = f"({plane} {'&' if threshold >> bit & 1 else '|'} {mask})"
    return mask


def _break_codegen_stage(df: DataFrame) -> DataFrame:
    """Break whole-stage codegen with an observation; a single fused loop would be too large for the JVM to compile."""
    return df.observe(f"window_starts_{uuid4().hex}", F.count(F.lit(1)))


def _with_block_keys(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per block, with a ``key`` packing the window size, block index and bits."""
    keys = (
        f"shiftleft(size, {_BLOCK_BITS + 2}) | {block << _BLOCK_BITS} | "
        f"(shiftright(fingerprint, {block * _BLOCK_BITS}) & {2**_BLOCK_BITS - 1})"
        for block in range(_BLOCKS)
    )
    return windows.selectExpr("*", f"explode(array({', '.join(keys)})) AS key")


def _extract_passages(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the words of each candidate ``passage``, re-tokenizing only documents that have candidates."""
    first_word = F.greatest("start", F.lit(0))
    length = F.col("start") + F.col("n_words") - first_word
    spans = F.collect_set(
        F.struct("item", first_word.alias("first_word"), length.alias("length"))
    )
    passage = F.array_join(F.slice("words", F.col("first_word") + 1, "length"), " ")
    return (
        texts.join(
            store_for_join(
                candidates.groupBy(*DOCUMENT_KEY).agg(spans.alias("places"))
            ),
            DOCUMENT_KEY,
        )
        .select(*DOCUMENT_KEY, "places", _tokenize().alias("words"))
        .select(*DOCUMENT_KEY, "words", F.inline("places"))
        .select(*DOCUMENT_KEY, "item", "first_word", passage.alias("passage"))
    )


def _shingles(words: Column, width: int) -> Column:
    def build_shingle(start: Column) -> Column:
        return F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(width))
        )

    return F.array_distinct(
        F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0))),
            build_shingle,
        )
    )


def _find_similar_passages(
    passages: DataFrame,
    items: DataFrame,
    settings: MatchSettings,
    maybe_broadcast: Callable,
) -> DataFrame:
    """Return distinct (``item``, ``passage``) pairs meeting ``min_similarity``, with ``similarity`` and ``count``."""
    n_items = F.lit(items.count())

    def idf_weight(item_frequency: Column) -> Column:
        return F.round(_WEIGHT_SCALE * F.log1p(n_items / item_frequency)).cast("bigint")

    def explode_shingles(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "shingle", F.explode(_shingles(F.col("words"), settings.shingle_words))
        ).drop("words")

    item_shingles = explode_shingles(items)
    weights = maybe_broadcast(
        item_shingles.groupBy("shingle").agg(idf_weight(F.count("*")).alias("weight"))
    )
    item_weights = maybe_broadcast(
        item_shingles.join(weights, "shingle")
        .groupBy("item")
        .agg(F.sum("weight").alias("item_weight"))
    )
    item_membership = maybe_broadcast(item_shingles.withColumn("in_item", F.lit(True)))
    pairs = (
        passages.groupBy("item", "passage")
        .count()
        .withColumn("words", F.split("passage", " "))
    )
    shared_weight = F.zeroifnull(F.sum(F.when(F.col("in_item"), F.col("weight"))))
    passage_weight = F.sum(F.coalesce("weight", idf_weight(F.lit(1))))
    return (
        explode_shingles(pairs.join(item_weights, "item"))
        .join(weights, "shingle", "left")
        .join(item_membership, ["item", "shingle"], "left")
        .groupBy("item", "passage", "count", "item_weight")
        .agg(
            (
                shared_weight / (F.col("item_weight") + passage_weight - shared_weight)
            ).alias("similarity")
        )
        .filter(F.col("similarity") >= settings.min_similarity)
    )
