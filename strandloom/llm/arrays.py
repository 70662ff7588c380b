"""NumPy helpers shared by the text kernels: hashing, ragged arrays and size-bounded chunking."""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_ROW_BYTES = 64

# Parameter ids for glibc's mallopt().
_M_TRIM_THRESHOLD, _M_MMAP_THRESHOLD = -1, -3


def mixed(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective and has full avalanche."""
    bits = values.view(np.uint64)
    bits = bits ^ (bits >> np.uint64(30))
    bits *= _MULTIPLIERS[0]
    bits ^= bits >> np.uint64(27)
    bits *= _MULTIPLIERS[1]
    bits ^= bits >> np.uint64(31)
    return bits


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to uniform floats in the open interval (0, 1), using their upper 52 bits."""
    return ((hashes >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate integer ranges with the given starts and lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the elements of each row, preserving the dtype. Empty rows sum to 0."""
    sums = np.zeros((len(counts), *values.shape[1:]), values.dtype)
    is_nonempty = counts > 0
    sums[is_nonempty] = np.add.reduceat(
        values, counts_to_offsets(counts)[:-1][is_nonempty], dtype=values.dtype
    )
    return sums


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of keys below 2**32. Sorting packed key-index pairs is faster than an indirect sort."""
    packed = keys.astype(np.uint64) << np.uint64(32) | np.arange(
        len(keys), dtype=np.uint64
    )
    packed.sort()
    return (packed & np.uint64(0xFFFFFFFF)).view(np.int64)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices covering about ``chunk_bytes`` each, to bound a kernel's memory usage."""
    offsets = counts_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    )
    start = 0
    while start < len(texts):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, side="right"))
            - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def _release_memory() -> None:
    """Release freed memory to the OS. Spark keeps idle workers alive, so they would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def enable_memory_reuse() -> None:
    """Configure the C allocator to retain freed memory for reuse.

    On virtual machines, faulting in new pages (especially huge pages) costs more than most work done on them.
    """
    np._core.multiarray._set_madvise_hugepage(False)
    if sys.platform == "linux" and (
        mallopt := getattr(ctypes.CDLL(None), "mallopt", None)
    ):
        mallopt(_M_MMAP_THRESHOLD, 32 << 20)
        mallopt(_M_TRIM_THRESHOLD, 256 << 20)


def iter_text_chunks(columns: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield a task's text columns in size-bounded chunks, then release unused memory."""
    for texts in columns:
        for row_slice in iter_chunk_slices(texts):
            yield texts[row_slice]
    _release_memory()


def iter_batch_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield a task's record batches in chunks sized by the ``text`` column, then release unused memory."""
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]
    _release_memory()
