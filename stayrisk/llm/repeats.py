"""Exact substring deduplication: remove every long byte string that has already occurred anywhere in the corpus.

Duplicates are found with suffix arrays, whose common prefixes come from a breadth-first backward search on the
Burrows-Wheeler transform that stops at the minimum length. A corpus is too large for one suffix array, so its
*windows* (substrings of that length) are first partitioned into blocks such that identical windows are co-located:

1. Each window has a content-defined anchor. A window with a unique anchor has no duplicate.
2. Each shared anchor gets a partition key, ``home``, from one of the regions in which it occurs. Copies of a passage
   therefore stay contiguous through the shuffle.
3. An anchor is hot (``crowded``) if it occurs too often for one block. Its occurrences are salted across blocks, and
   each block's first copy of a window is repartitioned, now by all its bytes, until no hot anchors remain.

Hashes are used only for partitioning; matching compares bytes. The result is exact and independent of partitioning.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stayrisk.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    store,
    store_for_join,
    text_or_empty,
)
from stayrisk.llm.kernels.anchors import anchor_runs
from stayrisk.llm.kernels.batches import byte_view, ragged_arange, record_batches
from stayrisk.llm.kernels.bwt import mark_repeated_starts
from stayrisk.llm.skew import skew_join

REGION_BYTES = 8192
BLOCK_BYTES = 2**17

_POSITION_KEY = [*DOCUMENT_KEY, "offset"]
_DOCUMENT_FIELDS = [(name, pa.int64()) for name in DOCUMENT_KEY]
_RUN_SCHEMA = "doc bigint, twin bigint, offset int, start int, n_windows int, anchor bigint, recurs boolean"
_SPAN_TYPE = pa.struct([("offset", pa.int32()), ("length", pa.int32())])
_SPAN_SCHEMA = pa.schema([*_DOCUMENT_FIELDS, *_SPAN_TYPE])
_SEARCH_RESULT_SCHEMA = pa.schema([*_SPAN_SCHEMA, ("bytes", pa.binary())])
_PASSAGE_SCHEMA = pa.schema(
    [*_SEARCH_RESULT_SCHEMA, ("home", pa.int32()), ("crowded", pa.bool_())]
)
_CLEANED_TYPE = pa.struct([("spans", pa.list_(_SPAN_TYPE)), ("kept", pa.binary())])


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 100, crowd: int = 256
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id or at a smaller offset in the same one. Substrings are matched
    against the original input, may overlap and never cross documents. ``crowd`` is the maximum number of occurrences
    of an anchor per block; it affects the execution plan, not the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (0-based ``offset`` and
    ``length``) and the remaining bytes ``kept``, which may be cut mid-character where a span begins.

    Null text is treated as empty. Null ids sort last, different texts with the same id are ordered by hash, and
    duplicate rows count as one document and share its result. Other columns are ignored; empty input returns no rows.
    """
    if min_length < 1 or crowd < 4:
        raise ValueError("min_length must be positive, and crowd at least 4")
    texts = docs.select(
        "doc_id", *document_key_columns(), text_or_empty().cast("binary").alias("bytes")
    )
    spans = _find_repeated_spans(
        texts.select(*DOCUMENT_KEY, F.lit(0).alias("offset"), "bytes"),
        min_length,
        crowd,
    )
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(F.struct("offset", "length"))).alias("found")
    )
    bytes_to_clean = F.when(F.col("found").isNotNull(), F.col("bytes"))
    cleaned = F.arrow_udf(_remove_spans, from_arrow_schema(pa.schema(_CLEANED_TYPE)))(
        bytes_to_clean, "found"
    )
    return texts.join(store_for_join(spans_by_doc), DOCUMENT_KEY, "left").select(
        "doc_id",
        F.length("bytes").cast("bigint").alias("n_bytes"),
        cleaned["spans"].alias("spans"),
        F.coalesce(cleaned["kept"], "bytes").alias("kept"),
    )


def _find_repeated_spans(texts: DataFrame, window: int, crowd: int) -> DataFrame:
    """Return possibly overlapping byte ranges that together cover exactly the repeated windows."""
    span_dfs, anchor_length = [], -(-window // 3)
    while not span_dfs or not texts.isEmpty():
        passages = (
            _find_candidate_passages(texts, window, anchor_length, crowd)
            .repartition("home")
            .sortWithinPartitions("home")
        )
        results = store(
            passages.mapInArrow(
                partial(_search_blocks, window=window),
                from_arrow_schema(_SEARCH_RESULT_SCHEMA),
            )
        )
        span_dfs.append(results.where(F.isnull("bytes")).drop("bytes"))
        texts = results.dropna().drop("length")
        anchor_length = window
    return reduce(DataFrame.unionByName, span_dfs)


def _find_candidate_passages(
    texts: DataFrame, window: int, anchor_length: int, crowd: int
) -> DataFrame:
    """Return the passages whose anchors occur more than once, each with its partition key ``home``."""

    def find_anchor_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run_columns in anchor_runs(
                *byte_view(batch["bytes"]), window, anchor_length
            ):
                row_indices = run_columns.pop("row")
                yield pa.record_batch(
                    {name: batch[name].take(row_indices) for name in _POSITION_KEY}
                    | run_columns
                )

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from record_batches(
                _passages(batch, window), _PASSAGE_SCHEMA, "bytes"
            )

    runs = texts.mapInArrow(find_anchor_runs, _RUN_SCHEMA)
    region = F.hash(
        *DOCUMENT_KEY, F.floor((F.col("offset") + F.col("start")) / REGION_BYTES)
    )
    shared_anchors = (
        runs.groupBy("anchor")
        .agg(
            F.sum(F.col("recurs").cast("int") + 1).alias("n_places"),
            F.min(region).alias("region"),
        )
        .where(F.col("n_places") > 1)
    )
    # Round up to a power of two so adjacent anchors with similar counts get the same salt and stay in one passage.
    n_salts = F.pow(
        F.lit(2), F.greatest(F.ceil(F.log2(F.col("n_places") / crowd)), F.lit(0))
    ).cast("bigint")
    partition_key = F.hash("region", F.pmod(region, n_salts))
    run = F.struct(
        "start",
        "n_windows",
        partition_key.alias("home"),
        (n_salts > 1).alias("crowded"),
    )
    candidate_runs = (
        skew_join(runs, shared_anchors, ["anchor"], "n_places", region)
        .groupBy(*_POSITION_KEY)
        .agg(F.sort_array(F.collect_set(run)).alias("runs"))
    )
    return texts.join(store_for_join(candidate_runs), _POSITION_KEY).mapInArrow(
        extract_passages, from_arrow_schema(_PASSAGE_SCHEMA)
    )


def _passages(batch: pa.RecordBatch, window: int) -> Iterator[dict]:
    """Extract the candidate runs from their texts, merging adjacent runs with the same partition key."""
    for doc_key, text_hash, offset, text, runs in zip(
        *(batch[name].to_pylist() for name in [*_POSITION_KEY, "bytes"]), batch["runs"]
    ):
        merged_runs = []
        for start, n_windows, *destination in zip(
            *(field.to_pylist() for field in runs.values.flatten())
        ):
            end = start + n_windows + window - 1
            if end > len(
                text
            ):  # Duplicate rows can put two passages at one offset; this run belongs to the longer.
                continue
            if merged_runs and merged_runs[-1][1:] == [start + window - 1, destination]:
                merged_runs[-1][1] = end
            else:
                merged_runs.append([start, end, destination])
        for start, end, destination in merged_runs:
            yield dict(
                zip(
                    _PASSAGE_SCHEMA.names,
                    (
                        doc_key,
                        text_hash,
                        offset + start,
                        end - start,
                        text[start:end],
                        *destination,
                    ),
                )
            )


def _search_blocks(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Pack passages sorted by ``home`` into blocks without splitting a key, then search each deduplicated block."""
    block, block_bytes, span_key = {}, 0, itemgetter(*_SPAN_SCHEMA.names)
    for _, passages in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("home")
    ):
        if block_bytes >= BLOCK_BYTES:
            yield from _search_block([block[span] for span in sorted(block)], window)
            block, block_bytes = {}, 0
        for passage in passages:
            block[span_key(passage)] = passage
            block_bytes += passage["length"]
    if block:
        yield from _search_block([block[span] for span in sorted(block)], window)


def _search_block(passages: list[dict], window: int) -> Iterator[pa.RecordBatch]:
    """Find repeated windows in a block of passages sorted in document order.

    Yields the spans of windows that occur earlier in the block, with null ``bytes``. The remaining windows of hot
    anchors are yielded with their bytes for another pass, since another block may contain an earlier occurrence.
    """
    block = pa.RecordBatch.from_pylist(passages, _PASSAGE_SCHEMA)
    doc_keys, text_hashes, offsets, lengths = (
        block[name].to_numpy() for name in _SPAN_SCHEMA.names
    )
    text, bounds = byte_view(block["bytes"])
    local_offsets = ragged_arange(lengths)
    is_window_start = local_offsets <= np.repeat(lengths - window, lengths)
    is_hot = np.repeat(block["crowded"].to_numpy(zero_copy_only=False), lengths)
    document_ranks = np.cumsum(
        np.append(
            False,
            (doc_keys[1:] != doc_keys[:-1]) | (text_hashes[1:] != text_hashes[:-1]),
        )
    )
    precedence = np.where(
        is_window_start,
        np.repeat((document_ranks << 32) + offsets, lengths) + local_offsets,
        2**63 - 1,
    )
    is_repeated = mark_repeated_starts(text, precedence, window)

    for mask, is_unresolved in ((is_repeated, False), (is_hot & ~is_repeated, True)):
        starts = np.flatnonzero(mask & is_window_start)
        run_starts = np.flatnonzero(
            (np.diff(starts, prepend=-2) != 1) | (local_offsets[starts] == 0)
        )
        span_starts, span_lengths = (
            starts[run_starts],
            np.diff(run_starts, append=len(starts)) + window - 1,
        )
        rows = np.searchsorted(bounds, span_starts, "right") - 1
        span_bytes = [
            text[start : start + length].tobytes() if is_unresolved else None
            for start, length in zip(span_starts, span_lengths)
        ]
        yield pa.record_batch(
            [
                doc_keys[rows],
                text_hashes[rows],
                offsets[rows] + local_offsets[span_starts],
                span_lengths,
                span_bytes,
            ],
            _SEARCH_RESULT_SCHEMA,
        )


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Merge each text's sorted spans and remove them from the text. Texts without spans are passed as null."""
    cleaned = []
    for text, spans in zip(texts.to_pylist(), found.to_pylist()):
        merged_spans, kept_chunks, end = [], [], 0
        for span in spans or ():
            if not merged_spans or span["offset"] > end:
                kept_chunks.append(text[end : span["offset"]])
                merged_spans.append(span)
            end = max(end, span["offset"] + span["length"])
            merged_spans[-1]["length"] = end - merged_spans[-1]["offset"]
        cleaned.append(
            {
                "spans": merged_spans,
                "kept": b"".join([*kept_chunks, text[end:]]) if merged_spans else None,
            }
        )
    return pa.array(cleaned, _CLEANED_TYPE)
