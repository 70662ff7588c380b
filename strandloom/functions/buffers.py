"""Flat NumPy views of Arrow string columns, for kernels that operate on individual bases."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all rows and the ``len + 1`` row offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_byte_chunks(
    texts: pa.Array, chunk_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``flatten_bytes`` output in row-aligned chunks of about ``chunk_bytes``, to fit the CPU cache."""
    data, offsets = flatten_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, side="right"))
            - 1,
            start + 1,
        )
        yield data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[
            start
        ]
        start = end


def squeezed(texts: pa.Array) -> pa.Array:
    """Compress long strings with zstd before a shuffle. Sequences are twice as large with the shuffle codec."""
    buffers = (text.as_buffer() for text in texts.cast(pa.large_binary()))
    return pa.array(
        (
            len(text).to_bytes(4) + pa.compress(text, "zstd", asbytes=True)
            for text in buffers
        ),
        pa.binary(),
    )


def unsqueezed(text: bytes) -> bytes:
    """Decompress a single value produced by ``squeezed``."""
    return pa.decompress(text[4:], int.from_bytes(text[:4]), "zstd", asbytes=True)


def build_list_array(counts: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Build a list array from flat values and per-row element counts."""
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), values
    )


def ragged_range(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate integer ranges with the given starts and lengths."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def hash_int64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, for pseudorandom ordering."""
    hashes = values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys. All key arrays must have the same length."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_run_start)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by a numeric key so that no key spans two batches."""
    pending = []
    for batch in filter(len, batches):
        values = batch[key].to_numpy()
        last_group_start = np.searchsorted(values, values[-1])
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def split_by_key(
    batch: pa.RecordBatch, *keys: str
) -> Iterator[tuple[list[pa.Scalar], pa.RecordBatch]]:
    """Group a batch by the key columns and yield each key with its rows."""
    indexed = pa.table(batch.select(keys)).append_column("row", [np.arange(len(batch))])
    groups = indexed.group_by(list(keys), use_threads=False).aggregate(
        [("row", "list")]
    )
    for row_indices, *key in zip(groups["row_list"], *(groups[name] for name in keys)):
        yield key, batch.take(row_indices.values)
