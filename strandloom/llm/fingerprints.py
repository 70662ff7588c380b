"""Incrementally updatable text fingerprints, computed as multiset hashes of paragraphs.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors modulo powers of
two. Fingerprints are therefore independent of paragraph order, and a paragraph can be inserted or deleted by
adding or subtracting its vector. The first 1,024 lanes, modulo 2**16, are the lattice hash of Bellare and
Micciancio (1997) at the size recommended by Lewi et al. (2019). The other 256, modulo 2**32, add or subtract the
square root of the paragraph length, so the angle between two fingerprints estimates how much their texts overlap.

A paragraph is a non-empty newline-delimited segment of any length, hashed without normalization; duplicates
count once per occurrence. Null and empty texts have the zero fingerprint, and a null fingerprint is treated as
zero. All public functions are column functions: they return one value per row, including duplicate rows, and
leave other columns unchanged.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from strandloom.functions.buffers import build_list_array
from strandloom.llm.arrays import row_indices, row_sums

HASH_LANES = 1024
ANGLE_LANES = 256

_FINGERPRINT_DTYPE = np.dtype(
    [("hash", "<u2", HASH_LANES), ("angle", "<i4", ANGLE_LANES)]
)
_RANDOM_VECTOR_DTYPE = np.dtype(
    [("hash", "<u2", HASH_LANES), ("signs", "u1", ANGLE_LANES // 8)]
)
_VECTOR_BATCH_SIZE = 1024


def _compute_fingerprints(texts: pa.Array) -> np.ndarray:
    """Return the fingerprint of each text as a ``_FINGERPRINT_DTYPE`` record."""
    segments = pc.split_pattern(texts.cast(pa.binary()).fill_null(b""), b"\n")
    lengths = pc.binary_length(segments.flatten()).to_numpy()
    paragraphs = segments.flatten().filter(lengths > 0)
    text_indices = row_indices(pc.list_value_length(segments).to_numpy())[lengths > 0]
    weights = np.ceil(np.sqrt(lengths[lengths > 0])).astype(np.int32)
    sums = np.zeros(len(texts), _FINGERPRINT_DTYPE)
    for start in range(0, len(paragraphs), _VECTOR_BATCH_SIZE):
        chunk = slice(start, start + _VECTOR_BATCH_SIZE)
        hash_bytes = b"".join(
            hashlib.shake_128(text).digest(_RANDOM_VECTOR_DTYPE.itemsize)
            for text in paragraphs[chunk].to_pylist()
        )
        random_vectors = np.frombuffer(hash_bytes, _RANDOM_VECTOR_DTYPE)
        signs = 2 * np.unpackbits(random_vectors["signs"], axis=1).view(np.int8) - 1
        rows, counts = np.unique(text_indices[chunk], return_counts=True)
        sums["hash"][rows] += row_sums(random_vectors["hash"], counts)
        sums["angle"][rows] += row_sums(signs * weights[chunk, None], counts)
    return sums


def _to_binary(fingerprints: np.ndarray) -> pa.Array:
    return pa.array([record.tobytes() for record in fingerprints], pa.binary())


def _from_binary(fingerprints: pa.Array) -> np.ndarray:
    return np.frombuffer(
        b"".join(
            fingerprints.fill_null(bytes(_FINGERPRINT_DTYPE.itemsize)).to_pylist()
        ),
        _FINGERPRINT_DTYPE,
    )


def _cosine_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a["angle"].astype(float)
    y = b["angle"].astype(float)
    cosines = (x * y).sum(axis=1) / np.maximum(
        np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1)), 1
    )
    return np.where(
        (a["hash"] == b["hash"]).all(axis=1), 1.0, cosines.clip(0, np.nextafter(1, 0))
    )


def _iter_field_chunks(batches: Iterator[pa.StructArray]) -> Iterator[list[pa.Array]]:
    """Yield struct fields in small chunks of rows, since a fingerprint may be far larger than its text."""
    for batch in batches:
        for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
            yield batch[start : start + _VECTOR_BATCH_SIZE].flatten()


def _to_struct(*values: Column | str) -> Column:
    columns = (F.col(value) if isinstance(value, str) else value for value in values)
    return F.struct(*(column.alias(f"field{i}") for i, column in enumerate(columns)))


def fingerprint(text: Column | str) -> Column:
    """Compute a text's 3,072-byte fingerprint for use with ``update_fingerprint`` and ``likeness``."""

    @F.arrow_udf("binary")
    def multiset_hash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _to_binary(_compute_fingerprints(texts))
            for (texts,) in _iter_field_chunks(batches)
        )

    return multiset_hash(_to_struct(text))


def update_fingerprint(
    fingerprints: Column | str, inserted: Column | str, deleted: Column | str
) -> Column:
    """Update a fingerprint by adding the paragraphs in ``inserted`` and removing those in ``deleted``."""

    @F.arrow_udf("binary")
    def update_hash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for old_fingerprints, inserted_texts, deleted_texts in _iter_field_chunks(
            batches
        ):
            sums = _compute_fingerprints(inserted_texts)
            old_sums = _from_binary(old_fingerprints)
            deleted_sums = _compute_fingerprints(deleted_texts)
            for field in _FINGERPRINT_DTYPE.names:
                sums[field] += old_sums[field] - deleted_sums[field]
            yield _to_binary(sums)

    return update_hash(_to_struct(fingerprints, inserted, deleted))


def digest(fingerprints: Column | str) -> Column:
    """Return a fingerprint's SHA-256 hex digest, which supports equality checks but not incremental updates."""
    return F.sha2(fingerprints, 256)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimate the fraction of text in paragraphs shared by two fingerprints, from 0 to 1, where 1 means equal."""

    @F.arrow_udf("double")
    def hash_similarity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(_cosine_similarity(*map(_from_binary, pair)))
            for pair in _iter_field_chunks(batches)
        )

    return hash_similarity(_to_struct(a, b))


def compare_texts(text: Column | str, *others: Column | str) -> Column:
    """Return one struct per argument, in order, with its ``digest`` and its ``likeness`` to ``text``.

    Equivalent to calling the individual functions, but the large fingerprints never leave the Python worker.
    """

    @F.arrow_udf("array<struct<digest: string, likeness: double>>")
    def compare_hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_field_chunks(batches):
            fingerprints = [_compute_fingerprints(column) for column in texts]
            digests = [
                hashlib.sha256(record.tobytes()).hexdigest()
                for row in zip(*fingerprints)
                for record in row
            ]
            similarities = np.stack(
                [_cosine_similarity(fingerprints[0], other) for other in fingerprints],
                axis=1,
            ).ravel()
            structs = pa.StructArray.from_arrays(
                [pa.array(digests), pa.array(similarities)], ["digest", "likeness"]
            )
            yield build_list_array(np.full(len(texts[0]), len(texts)), structs)

    return compare_hashes(_to_struct(text, *others))
