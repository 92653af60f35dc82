"""Conversions between Arrow feature columns and NumPy matrices."""

import numpy as np
import pyarrow as pa


def dense_matrix(rows: pa.ListArray) -> np.ndarray:
    """Convert equal-length numeric lists to a matrix. Nulls become NaN."""
    return (
        rows.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def sparse_entries(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse rows to COO format: row indices, column indices and values."""
    indices, values = rows.flatten()
    row_indices = np.repeat(np.arange(len(rows)), indices.value_lengths().to_numpy())
    return (
        row_indices,
        indices.flatten().to_numpy().astype(np.intp),
        values.flatten().to_numpy(),
    )


def densify(rows: pa.StructArray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense matrix of the selected columns, and each row's sum of squares over the remaining columns.

    ``columns`` must be sorted in ascending order.
    """
    row_indices, indices, values = sparse_entries(rows)
    positions = np.searchsorted(columns, indices)
    is_selected = np.append(columns, -1).take(positions) == indices
    matrix = np.zeros((len(rows), len(columns)))
    matrix.ravel()[(row_indices * len(columns) + positions)[is_selected]] = values[
        is_selected
    ]
    return matrix, np.bincount(
        row_indices[~is_selected], values[~is_selected] ** 2, len(rows)
    )


def sparse_product(rows: pa.StructArray, weights: np.ndarray) -> np.ndarray:
    """Compute ``rows @ weights.T`` for sparse rows. Identical rows give bitwise-identical results."""
    row_indices, indices, values = sparse_entries(rows)
    return np.column_stack(
        [
            np.bincount(row_indices, values * vector[indices], len(rows))
            for vector in weights
        ]
    )


def interpolate_sparse_rows(
    starts: pa.StructArray, ends: pa.StructArray, fractions: np.ndarray
) -> pa.StructArray:
    """Compute ``start + fraction * (end - start)`` for each pair of sparse rows, over the union of their indices."""
    endpoints = sparse_entries(starts), sparse_entries(ends)
    num_cols = max(indices.max(initial=0) for _, indices, _ in endpoints) + 1
    keys = [row_indices * num_cols + indices for row_indices, indices, _ in endpoints]
    merged_keys = np.sort(np.concatenate(keys), kind="stable")
    merged_keys = merged_keys[np.diff(merged_keys, prepend=-1) > 0]
    start_values, end_values = aligned = np.zeros((2, len(merged_keys)))
    for aligned_values, endpoint_keys, (_, _, values) in zip(aligned, keys, endpoints):
        aligned_values[np.searchsorted(merged_keys, endpoint_keys)] = values
    row_indices, indices = np.divmod(merged_keys, num_cols)
    entries = indices.astype(np.int32), start_values + fractions[row_indices] * (
        end_values - start_values
    )
    lengths = np.bincount(row_indices, minlength=len(starts))
    return pa.StructArray.from_arrays(
        [to_list_array(flat, lengths) for flat in entries], ["indices", "values"]
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def pack_arrays(**arrays: np.ndarray) -> bytes:
    """Flatten and serialize arrays into one compressed blob, which Spark transfers without per-element overhead."""
    batch = pa.record_batch(
        {
            name: to_list_array(array.ravel(), [array.size])
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_arrays(packed: pa.BinaryScalar) -> dict[str, np.ndarray]:
    """Deserialize the output of ``pack_arrays`` into flat arrays keyed by name."""
    batch = pa.ipc.open_stream(
        packed.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return {
        name: column.values.to_numpy()
        for name, column in zip(batch.schema.names, batch.columns)
    }
