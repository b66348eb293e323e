"""NumPy and Arrow helpers used by the operators to process Spark record batches."""

import numpy as np
import pyarrow as pa
import xxhash


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and string offsets. Nulls are treated as empty."""
    strings = strings.fill_null("").cast(pa.large_string())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from bytes and offsets. Inverse of `utf8_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def flatten(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list offsets. Null lists are treated as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of `flatten`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def matrix_rows(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to a list array. Inverse of `as_matrix`."""
    return as_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``keys`` (sorted ascending), or -1 if not found."""
    if not len(keys):
        return np.full(len(values), -1)
    indices = np.minimum(keys.searchsorted(values), len(keys) - 1)
    return np.where(keys[indices] == values, indices, -1)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))
