"""Distributed Bloom filters for membership and duplicate detection, built in segments across the cluster.

A filter over a whole table grows with the table, so no single machine holds every segment. Map tasks shuffle
only the bit positions they hit, and each segment's task separates first hits from repeated ones. Sizes are
powers of two, so the sparse duplicate filter can be folded down to the smallest size its set bits allow. Only
the folded filter is broadcast, capped at ``MAX_FILTER_BYTES``. A saturated filter gives more false positives
but no false negatives, so results are unaffected.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.execution import materialize, scratch_scope
from strandloom.functions.buffers import build_list_array
from strandloom.llm.arrays import GOLDEN_GAMMA, mixed

N_PROBES = 3
SEGMENT_BYTES = 1 << 16
MAX_SEGMENT_BYTES = 1 << 24
MAX_FILTER_BYTES = 1 << 28

# Bits allocated per probe in a broadcast filter and in a segmented filter, respectively.
BROADCAST_ROOM, SEGMENTED_ROOM = 4, 16

_PROBE_BATCH_SIZE = 1 << 20
_TARGET_SEGMENTS = 1 << 10

BatchHasher = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]


def _filter_size_bytes(n_bits: int) -> int:
    return max(1 << (n_bits // 8).bit_length(), SEGMENT_BYTES)


def _compute_probes(hashes: np.ndarray) -> np.ndarray:
    """Return one row of values per probe. Their low bits give each hash's bit positions in a filter of any size."""
    return mixed(
        hashes.view(np.uint64)
        + np.arange(N_PROBES, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
    ).view(np.int64)


def _make_probe_hasher(hash_fn: BatchHasher) -> BatchHasher:
    return lambda batches: (
        _compute_probes(hashes).ravel() for hashes in hash_fn(batches)
    )


def _first_column(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (batch[0].to_numpy() for batch in batches)


def _test_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (bits[positions >> 3] >> (positions & 7) & 1).astype(bool)


def _set_bits(bits: np.ndarray, positions: np.ndarray) -> None:
    np.bitwise_or.at(bits, positions >> 3, (1 << (positions & 7)).astype(np.uint8))


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for array in arrays:
        buffer.append(array)
        n_buffered += len(array)
        if n_buffered >= _PROBE_BATCH_SIZE:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _map_segments(
    df: DataFrame,
    probe_fn: BatchHasher,
    n_bytes: int,
    finish: Callable[[int, np.ndarray, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Build each filter segment and return the columns that ``finish`` produces from it.

    ``finish`` receives the segment's byte offset and the bitmaps of positions hit at least once and at least twice.
    """
    segment_bytes = min(
        max(n_bytes // _TARGET_SEGMENTS, SEGMENT_BYTES), MAX_SEGMENT_BYTES, n_bytes
    )

    def partition_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for probes in _coalesce_arrays(probe_fn(batches)):
            positions, hit_counts = np.unique(
                probes & (8 * n_bytes - 1), return_counts=True
            )
            segments, offsets = np.divmod(
                np.repeat(positions, np.minimum(hit_counts, 2)), 8 * segment_bytes
            )
            segments, counts = np.unique(segments, return_counts=True)
            yield pa.record_batch(
                {
                    "segment": segments,
                    "hit": build_list_array(counts, pa.array(offsets, pa.int32())),
                }
            )

    def iter_segment_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for segment, start, count in zip(
                *np.unique(batch["segment"], return_index=True, return_counts=True)
            ):
                yield int(segment), batch["hit"].slice(
                    start, count
                ).flatten().to_numpy()

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, group in groupby(iter_segment_offsets(batches), itemgetter(0)):
            seen_bits, duplicate_bits = np.zeros((2, segment_bytes), np.uint8)
            for _, offsets in group:
                positions, hit_counts = np.unique(offsets, return_counts=True)
                _set_bits(
                    duplicate_bits,
                    positions[(hit_counts > 1) | _test_bits(seen_bits, positions)],
                )
                _set_bits(seen_bits, positions)
            yield pa.record_batch(
                finish(segment * segment_bytes, seen_bits, duplicate_bits)
            )

    hits_df = df.mapInArrow(partition_probes, "segment bigint, hit array<int>")
    return (
        hits_df.repartition("segment")
        .sortWithinPartitions("segment")
        .mapInArrow(build_segments, schema)
    )


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast Bloom filter that can be queried on executors."""

    bits: Broadcast

    def suspects(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that the filter might contain."""
        bits = self.bits.value
        return _test_bits(bits, _compute_probes(hashes) & (8 * len(bits) - 1)).all(
            axis=0
        )


def _build_broadcast_filter(
    df: DataFrame, probe_fn: BatchHasher, n_bytes: int
) -> BloomFilter:
    def serialize_segment(
        start: int, seen_bits: np.ndarray, duplicate_bits: np.ndarray
    ) -> dict:
        return {"start": [start], "bits": [seen_bits.tobytes()]}

    bits = np.zeros(min(n_bytes, MAX_FILTER_BYTES), np.uint8)
    for start, segment in _map_segments(
        df, probe_fn, len(bits), serialize_segment, "start bigint, bits binary"
    ).collect():
        bits[start : start + len(segment)] = np.frombuffer(segment, np.uint8)
    return BloomFilter(df.sparkSession.sparkContext.broadcast(bits))


def build_membership_filter(
    df: DataFrame, hash_fn: BatchHasher, n_hashes: int
) -> BloomFilter:
    """Build a Bloom filter of the hashes that ``hash_fn`` computes from ``df``, sized for at most ``n_hashes``."""
    return _build_broadcast_filter(
        df,
        _make_probe_hasher(hash_fn),
        _filter_size_bytes(n_hashes * N_PROBES * BROADCAST_ROOM),
    )


def build_duplicate_filter(
    df: DataFrame, hash_fn: BatchHasher, n_hashes: int
) -> BloomFilter:
    """Build a Bloom filter of the hashes that occur at least twice."""

    def get_duplicate_positions(
        start: int, seen_bits: np.ndarray, duplicate_bits: np.ndarray
    ) -> dict:
        positions = (8 * np.flatnonzero(duplicate_bits)[:, None] + np.arange(8)).ravel()
        return {"place": 8 * start + positions[_test_bits(duplicate_bits, positions)]}

    n_bytes = _filter_size_bytes(n_hashes * N_PROBES * SEGMENTED_ROOM)
    with scratch_scope(df.sparkSession):
        positions_df = materialize(
            _map_segments(
                df,
                _make_probe_hasher(hash_fn),
                n_bytes,
                get_duplicate_positions,
                "place bigint",
            )
        )
        return _build_broadcast_filter(
            positions_df,
            _first_column,
            min(_filter_size_bytes(positions_df.count() * BROADCAST_ROOM), n_bytes),
        )


def split_by_membership(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key might be in ``keys_df`` and rows whose key definitely is not.

    ``keys_df`` should be a materialized, single-column table. When few documents match, joining only the first
    result keeps most of the corpus out of the shuffle.
    """
    hashes_df = keys_df.select(F.xxhash64(*keys_df.columns))
    key_filter = build_membership_filter(hashes_df, _first_column, keys_df.count())

    @F.arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        return pa.array(key_filter.suspects(hashes.to_numpy()))

    is_candidate = might_contain(F.xxhash64(key))
    return df.where(is_candidate), df.where(~is_candidate)
