"""Helpers for viewing, slicing and batching Arrow string and binary columns."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2**19
BATCH_BYTES = 2**23


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null values, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totaling about ``target_bytes`` each, to keep intermediate arrays small."""
    _, offsets = byte_view(texts)
    split_points = np.flatnonzero(np.diff(offsets[:-1] // target_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Wrap a function that returns one value per text so that it processes one slice at a time."""
    return lambda texts: pa.concat_arrays(
        [func(texts[row_slice]) for row_slice in iter_slices(texts)]
    )


def ragged_arange(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(length)`` for each of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def record_batches(
    records: Iterable[dict], schema: pa.Schema, payload_column: str
) -> Iterator[pa.RecordBatch]:
    """Group records into Arrow batches with about ``BATCH_BYTES`` of data in ``payload_column``."""
    pending, pending_bytes = [], 0
    for record in records:
        pending.append(record)
        pending_bytes += len(record.get(payload_column) or b"") + 8 * len(schema)
        if pending_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(pending, schema)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, schema)
