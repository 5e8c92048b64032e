"""Conversions between Arrow batches and flat NumPy arrays within a task, in bounded chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from punctual.shipping import ship_package

# Intermediate arrays are many times larger than the input text. This size keeps them in CPU cache.
CHUNK_SIZE = 2**19

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000


def prepare_workers() -> None:
    """Ship the package to the workers and cap the Arrow batch size unless already configured.

    The JVM and Python each hold a few copies of a batch, outside the executor's heap.
    """
    ship_package()
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)


def apply_in_chunks(
    func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply `func` to the columns as an Arrow UDF that returns one value per row.

    Each call receives whole rows, chunked so that the first column (a string or an array) totals at
    most `CHUNK_SIZE` bytes or elements. An oversized row gets its own chunk.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            args = batch.flatten()
            for chunk in chunk_slices(lengths_of(args[0]), CHUNK_SIZE):
                yield func(*[arg[chunk] for arg in args])

    prepare_workers()
    aliased_columns = [
        column.alias(f"argument_{i}") for i, column in enumerate(columns)
    ]
    return F.arrow_udf(process_batches, return_type)(F.struct(*aliased_columns))


def lengths_of(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the size of each list. Nulls have length 0."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy().astype(np.int64)


def chunk_slices(lengths: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices of total length at most `max_size`. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(lengths)
    start = 0
    while start < len(lengths):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def group_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the lengths of consecutive groups."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and every position where any key changes."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def lookup_sorted(
    sorted_keys: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up hashes, returning the indices of the matches in `hashes` and in `sorted_keys`."""
    # A bitmap of the low bits rejects most hashes at a fraction of the cost of a binary search.
    mask = 2 ** (len(sorted_keys).bit_length() + 4) - 1
    bitmap = np.zeros(mask + 1, bool)
    bitmap[sorted_keys & mask] = True
    candidates = np.flatnonzero(bitmap[hashes & mask])
    positions = np.searchsorted(sorted_keys, hashes[candidates]).clip(
        max=len(sorted_keys) - 1
    )
    found = sorted_keys[positions] == hashes[candidates]
    return candidates[found], positions[found]


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge components along the given edges and return each node's smallest connected node."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert numeric lists to the rows of a float64 matrix, padding short lists with zeros."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths_of(vectors)[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
