"""Canonical k-mers and minimizers of a sequence column.

A k-mer is packed into one integer, two bits per base in the order A, C, G, T, so numeric order matches
lexicographic order and a shuffle moves 8 bytes per k-mer. Spark has no rolling hash, and its array
lambdas are interpreted per base, so these functions are implemented as vectorized Arrow UDFs.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from strandloom.errors import InputError
from strandloom.functions.buffers import build_list_array, hash_int64, iter_byte_chunks
from strandloom.functions.columns import Expression, to_column

MAX_K = 31
NO_KMER = -1
CHUNK_BASES = 1 << 15

_SIGNATURE_BASES = 15
_OVERLAP_BASES = 17
_INVALID_BASE = 4
_BASE_CODES = np.full(256, _INVALID_BASE, np.uint8)
_BASE_CODES[list(b"ACGTacgt")] = [0, 1, 2, 3, 0, 1, 2, 3]


def _sliding_reduce(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum or maximum over sliding windows of ``width`` values, in log2(width) passes."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = ufunc(values[:-shift], values[shift:])
        current_width += shift
    return values


def _pack_kmers(bases: np.ndarray, k: int) -> np.ndarray:
    """Pack the k-mer at each position into an integer. Each pass doubles the number of bases per word."""
    words = np.concatenate((bases, np.zeros(31, np.uint8)))
    for n_bases, dtype in (
        (1, np.uint8),
        (2, np.uint8),
        (4, np.uint16),
        (8, np.uint32),
        (16, np.uint64),
    ):
        words = (words[:-n_bases].astype(dtype) << 2 * n_bases) | words[n_bases:]
    return (words >> 64 - 2 * k).view(np.int64)[: len(bases) - k + 1]


def _canonical_kmers(
    data: np.ndarray, offsets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the canonical k-mer (or ``NO_KMER``) and a reverse-strand flag for each position."""
    codes = np.concatenate((_BASE_CODES[data], np.full(k, _INVALID_BASE, np.uint8)))
    forward = _pack_kmers(codes & 3, k)[:-1]
    revcomp = _pack_kmers(~codes[::-1] & 3, k)[:0:-1]
    kmers = np.minimum(forward, revcomp)
    is_invalid = _sliding_reduce(np.maximum, codes == _INVALID_BASE, k)[:-1]
    if k > 1:
        is_row_start = np.zeros(len(codes), bool)
        is_row_start[offsets] = True
        is_invalid |= _sliding_reduce(np.maximum, is_row_start[1:], k - 1)[:-1]
    kmers[is_invalid] = NO_KMER
    return kmers, revcomp < forward


def _minimizer_positions(kmers: np.ndarray, w: int) -> np.ndarray:
    """Return positions whose k-mer is the minimum of at least one window of ``w`` valid k-mers."""
    padding = np.full(w - 1, NO_KMER)
    window_min = _sliding_reduce(
        np.minimum, np.concatenate((padding, kmers, padding)), w
    )
    return np.flatnonzero(
        (_sliding_reduce(np.maximum, window_min, w) == kmers) & (kmers != NO_KMER)
    )


def _group_positions_by_row(
    positions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert sorted flat positions to per-row counts and row-relative offsets."""
    counts = np.diff(np.searchsorted(positions, offsets))
    return counts, (positions - np.repeat(offsets[:-1], counts)).astype(np.int32)


def _build_struct_lists(
    chunks: list[tuple[np.ndarray, ...]], field_names: list[str]
) -> pa.ListArray:
    """Build one list of structs per row from each chunk's per-row counts and flat field arrays."""
    counts, *fields = (np.concatenate(values) for values in zip(*chunks))
    return build_list_array(counts, pa.StructArray.from_arrays(fields, field_names))


def check_k(k: int) -> None:
    """Validate that ``k`` is at least 2 and that a packed k-mer fits in a 64-bit integer."""
    if not 2 <= k <= MAX_K:
        raise InputError(f"k must be between 2 and {MAX_K}, not {k}")


def batch_kmers(seqs: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's canonical k-mers in order, with their reverse-strand flags. For use inside a task."""
    chunks = [(np.empty(0, np.int64), np.empty(0, bool))]
    for data, offsets in iter_byte_chunks(seqs, CHUNK_BASES):
        kmers, rev = _canonical_kmers(data, offsets, k)
        valid_positions = np.flatnonzero(kmers != NO_KMER)
        chunks.append((kmers[valid_positions], rev[valid_positions]))
    kmers, rev = zip(*chunks)
    return np.concatenate(kmers), np.concatenate(rev)


def iter_row_kmers(seqs: pa.Array, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and canonical k-mers for each chunk of a batch. For use inside a task."""
    start_row = 0
    for data, offsets in iter_byte_chunks(seqs, CHUNK_BASES):
        kmers, _ = _canonical_kmers(data, offsets, k)
        row_indices = np.repeat(
            np.arange(len(offsets) - 1) + start_row, np.diff(offsets)
        )
        yield row_indices[kmers != NO_KMER], kmers[kmers != NO_KMER]
        start_row += len(offsets) - 1


def kmer_minimizer_hashes(kmers: np.ndarray, k: int, m: int) -> np.ndarray:
    """Return the minimum canonical ``m``-mer hash of each packed k-mer. For use inside a task."""
    revcomp = ~kmers.view(np.uint64)
    for shift, mask in ((2, 0x3333333333333333), (4, 0x0F0F0F0F0F0F0F0F)):
        revcomp = (revcomp >> shift & mask) | (revcomp & mask) << shift
    revcomp, mask = (revcomp.byteswap() >> 64 - 2 * k).view(np.int64), 4**m - 1
    mmers = (
        np.minimum(kmers >> 2 * i & mask, revcomp >> 2 * (k - m - i) & mask)
        for i in range(k - m + 1)
    )
    return reduce(np.minimum, (hash_int64(mmer + 1) for mmer in mmers)).view(np.int64)


def batch_minimizers(seqs: pa.Array, k: int, w: int) -> pa.ListArray:
    """Compute ``minimizers`` for a batch of sequences. For use inside a task."""
    chunks = []
    for data, offsets in iter_byte_chunks(seqs, CHUNK_BASES):
        kmers, rev = _canonical_kmers(data, offsets, k)
        positions = _minimizer_positions(kmers, w)
        chunks.append(
            (
                *_group_positions_by_row(positions, offsets),
                kmers[positions],
                rev[positions],
            )
        )
    return _build_struct_lists(chunks, ["offset", "kmer", "rev"])


def stranded_kmers(seq: Expression, k: int) -> Column:
    """Encode the canonical k-mer and strand at each position as ``2 * kmer + rev``.

    The value is negative where the k-mer would run past the end or contain a non-ACGT base.
    """
    check_k(k)

    @F.arrow_udf("array<bigint>")
    def find_kmers(seqs: pa.Array) -> pa.Array:
        counts, values = [], []
        for data, offsets in iter_byte_chunks(seqs, CHUNK_BASES):
            kmers, rev = _canonical_kmers(data, offsets, k)
            counts.append(np.diff(offsets))
            values.append(2 * kmers + rev)
        return build_list_array(
            np.concatenate(counts), pa.array(np.concatenate(values))
        )

    return find_kmers(to_column(seq))


def minimizers(seq: Expression, k: int, w: int) -> Column:
    """Return ``(offset, kmer, rev)`` for each canonical k-mer that is the minimum of a window of ``w`` k-mers.

    All ties are included. Windows are skipped unless all their bases are ACGT (case-insensitive).
    """
    check_k(k)

    @F.arrow_udf("array<struct<offset: int, kmer: bigint, rev: boolean>>")
    def find_minimizers(seqs: pa.Array) -> pa.Array:
        return batch_minimizers(seqs, k, w)

    return find_minimizers(to_column(seq))


def overlap_key(seq: Expression) -> Column:
    """Compute a 17-mer MinHash key, which sequences overlapping on either strand are likely to share."""

    @F.arrow_udf("int")
    def find_keys(seqs: pa.Array) -> pa.Array:
        keys, max_hash = [], np.iinfo(np.uint64).max
        for data, offsets in iter_byte_chunks(seqs, CHUNK_BASES):
            kmers = np.append(
                _canonical_kmers(data, offsets, _OVERLAP_BASES)[0], NO_KMER
            )
            min_hashes = np.minimum.reduceat(
                np.where(kmers == NO_KMER, max_hash, hash_int64(kmers + 1)),
                offsets[:-1],
            )
            keys.append(np.where(np.diff(offsets) > 0, min_hashes, max_hash))
        return pa.array(np.concatenate(keys).astype(np.int32))

    return find_keys(to_column(seq))


def super_kmers(seq: Expression, k: int) -> Column:
    """Split a sequence into super-k-mers ``(offset, n, signature)``, each covering ``n`` consecutive k-mers.

    A k-mer's signature is the minimum hash of its canonical 15-mers. Identical k-mers on either strand
    share a signature, as do runs of about nine adjacent k-mers, so k-mers can be co-located by
    shuffling whole super-k-mers (Deorowicz et al. 2015).
    """
    check_k(k)
    m = min(k, _SIGNATURE_BASES)

    @F.arrow_udf("array<struct<offset: int, n: int, signature: bigint>>")
    def find_super_kmers(seqs: pa.Array) -> pa.Array:
        chunks = []
        for data, offsets in iter_byte_chunks(seqs, CHUNK_BASES):
            mmers, _ = _canonical_kmers(data, offsets, m)
            hashes = np.where(
                mmers == NO_KMER,
                NO_KMER,
                (hash_int64(mmers + 1) >> np.uint64(1)).view(np.int64),
            )
            signatures = _sliding_reduce(
                np.minimum,
                np.concatenate(([NO_KMER], hashes, np.full(k - m + 1, NO_KMER))),
                k - m + 1,
            )
            boundaries = np.flatnonzero(signatures[1:] != signatures[:-1])
            is_valid = signatures[boundaries[:-1] + 1] != NO_KMER
            starts = boundaries[:-1][is_valid]
            lengths = np.diff(boundaries)[is_valid].astype(np.int32)
            chunks.append(
                (
                    *_group_positions_by_row(starts, offsets),
                    lengths,
                    signatures[starts + 1],
                )
            )
        return _build_struct_lists(chunks, ["offset", "n", "signature"])

    return find_super_kmers(to_column(seq))
