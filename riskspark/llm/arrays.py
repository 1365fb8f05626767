"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def concat_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``n`` texts and their ``n + 1`` offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a buffer at the given byte offsets into an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def align_to_char_boundaries(
    data: np.ndarray, offsets: np.ndarray, step: int
) -> np.ndarray:
    """Align byte offsets to UTF-8 character boundaries, moving backward (``step`` -1) or forward (1)."""
    for _ in range(3):
        offsets = offsets + step * (data.take(offsets, mode="clip") >> 6 == 0b10)
    return offsets


def release_freed_memory() -> None:
    """Release unused Arrow memory. Otherwise a Python worker retains its peak allocation across later tasks."""
    pa.default_memory_pool().release_unused()


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert ``n`` lengths to ``n + 1`` cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray | int, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each range ``[start, start + length)``, returning the range index and value of every element."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_bounds(lengths)[:-1])[range_ids],
    )


def split_ranges(
    starts: np.ndarray, ends: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most ``max_length``, returning each chunk's range index, start and end.

    Empty ranges produce no chunks.
    """
    range_ids, chunk_indices = expand_ranges(0, -((starts - ends) // max_length))
    chunk_starts = starts[range_ids] + chunk_indices * max_length
    return (
        range_ids,
        chunk_starts,
        np.minimum(chunk_starts + max_length, ends[range_ids]),
    )


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the row count."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of uint32 keys. Sorting packed (key, index) pairs is much faster than ``np.argsort``."""
    packed = keys.astype(np.uint64) << np.uint64(32) | np.arange(
        len(keys), dtype=np.uint64
    )
    return np.sort(packed).astype(np.uint32).astype(np.int64)


def find_true_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of True in ``mask``, split at ``boundaries``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate a structured array, returning one index per distinct row and the inverse mapping."""
    data = pa.py_buffer(np.ascontiguousarray(rows).view(np.uint8))
    encoded = pa.Array.from_buffers(
        pa.binary(rows.itemsize), len(rows), [None, data]
    ).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return unique_indices, inverse


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Stack numeric lists as matrix rows, zero-padded to the longest list or ``min_width``, whichever is larger."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def chunk_by_bytes(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, about ``chunk_bytes`` each, to limit a task's memory use."""
    release_freed_memory()
    _, text_offsets = concat_bytes(texts)
    chunk_offsets = run_bounds(text_offsets[:-1] // chunk_bytes).tolist()
    for start, end in zip(chunk_offsets, chunk_offsets[1:] or [0]):
        yield texts[start:end]
