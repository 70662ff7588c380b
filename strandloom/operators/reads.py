"""Quality control of reads before mapping. Each task pre-aggregates its bases to a small summary before any shuffle."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.execution import materialize, ensure_parallelism
from strandloom.functions.buffers import flatten_bytes, hash_int64, split_by_key
from strandloom.functions.columns import columns
from strandloom.functions.dna import decode_kmer
from strandloom.functions.kmers import NO_KMER, batch_kmers, check_k

READ_K = 29
PHRED_OFFSET = 33
HIGH_QUALITY = 30

_REGISTER_BITS = 14
_SKETCHES_PER_TASK = 256
_IS_GC = np.isin(np.arange(256), list(b"GCgc"))
_IS_AMBIGUOUS = ~np.isin(np.arange(256), list(b"ACGTacgt"))


def _cycle_counts(reads: pa.RecordBatch) -> dict[str, np.ndarray]:
    bases, offsets = flatten_bytes(reads["seq"])
    quality = flatten_bytes(reads["qual"])[0].astype(np.int16) - PHRED_OFFSET
    cycles = np.arange(len(bases)) - np.repeat(offsets[:-1], np.diff(offsets))
    metric_weights = {
        "n_bases": None,
        "quality": quality,
        "n_q30": quality >= HIGH_QUALITY,
        "n_gc": _IS_GC[bases],
        "n_ambiguous": _IS_AMBIGUOUS[bases],
    }
    counts = {
        name: np.bincount(cycles, weights).astype(np.int64)
        for name, weights in metric_weights.items()
    }
    return {"cycle": np.arange(1, len(counts["n_bases"]) + 1, dtype=np.int32), **counts}


def read_quality_profile(reads: DataFrame) -> DataFrame:
    """Compute quality and base composition metrics per sample, mate and sequencing cycle."""

    def count_cycles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (sample_id, mate), mate_reads in split_by_key(
                batch, "sample_id", "mate"
            ):
                counts = _cycle_counts(mate_reads)
                n_cycles = len(counts["cycle"])
                yield pa.record_batch(
                    {
                        "sample_id": pa.repeat(sample_id, n_cycles),
                        "mate": pa.repeat(mate, n_cycles),
                        **counts,
                    }
                )

    partial_schema = (
        "sample_id string, mate int, cycle int, "
        "n_bases bigint, quality bigint, n_q30 bigint, n_gc bigint, n_ambiguous bigint"
    )
    valid_reads = reads.where(
        "octet_length(seq) = octet_length(qual) AND seq != ''"
    ).select("sample_id", "mate", "seq", "qual")
    return (
        ensure_parallelism(valid_reads)
        .mapInArrow(count_cycles, partial_schema)
        .groupBy("sample_id", "mate", "cycle")
        .agg(
            *columns(
                "sum(n_bases) AS n_bases",
                "sum(quality) / sum(n_bases) AS mean_quality",
                "sum(n_q30) AS n_q30",
                "sum(n_gc) AS n_gc",
                "sum(n_ambiguous) AS n_ambiguous",
            )
        )
    )


class _MinHashSketch:
    """One-permutation MinHash: each k-mer hashes to a register and a fraction, and each register keeps its minimum."""

    def __init__(self):
        self.least = np.ones(1 << _REGISTER_BITS)
        self.n_kmers = 0

    def add(self, kmers: np.ndarray) -> None:
        hashes = hash_int64(kmers + 1)
        np.minimum.at(
            self.least,
            (hashes >> 64 - _REGISTER_BITS).view(np.int64),
            (hashes << _REGISTER_BITS) / 2.0**64,
        )
        self.n_kmers += len(kmers)

    def rows(self, sample_id: str) -> pa.RecordBatch:
        """Return the populated registers. Register 0 is always included, as its row holds the exact k-mer count."""
        indices = np.union1d(np.flatnonzero(self.least < 1), [0])
        values = {
            "register": indices,
            "least": self.least[indices],
            "n_kmers": np.where(indices == 0, self.n_kmers, 0),
        }
        return pa.record_batch(
            {"sample_id": pa.repeat(sample_id, len(indices)), **values}
        )


def distinct_kmers(reads: DataFrame, k: int = READ_K) -> DataFrame:
    """Count k-mer occurrences per sample and estimate the distinct count with a standard error of 0.8%.

    The estimate is based on the sketch's register minima, which decrease as cardinality grows.
    """
    check_k(k)
    n_registers = 1 << _REGISTER_BITS

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketches = defaultdict(_MinHashSketch)
        for batch in batches:
            for (sample_id,), sample_reads in split_by_key(batch, "sample_id"):
                sketches[sample_id.as_py()].add(batch_kmers(sample_reads["seq"], k)[0])
                if len(sketches) > _SKETCHES_PER_TASK:
                    oldest_sample_id = next(iter(sketches))
                    yield sketches.pop(oldest_sample_id).rows(oldest_sample_id)
        yield from (sketch.rows(sample_id) for sample_id, sketch in sketches.items())

    estimate_sql = f"bigint(round(count_if(least < 1) * {n_registers} / ({n_registers} - sum(1 - least))))"
    return (
        ensure_parallelism(reads.select("sample_id", "seq"))
        .mapInArrow(
            build_sketches,
            "sample_id string, register bigint, least double, n_kmers bigint",
        )
        .groupBy("sample_id", "register")
        .agg(*columns("min(least) AS least", "sum(n_kmers) AS n_kmers"))
        .groupBy("sample_id")
        .agg(*columns("sum(n_kmers) AS n_kmers", f"{estimate_sql} AS n_distinct"))
    )


def frequent_kmers(
    reads: DataFrame, k: int = READ_K, inverse_support: int = 10_000
) -> DataFrame:
    """Find all heavy-hitter k-mers, with relative frequency at least ``1 / inverse_support``, in a single pass.

    Each batch emits only the k-mers whose frequency within it reaches half the threshold. A k-mer's
    overall frequency is therefore underestimated by less than half the threshold, so no frequent k-mer
    is missed, and none below half the threshold is reported.
    """
    check_k(k)

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences, _ = batch_kmers(batch["seq"], k)
            kmers, counts = np.unique(occurrences, return_counts=True)
            is_candidate = counts * 2 * inverse_support >= len(occurrences)
            yield pa.record_batch(
                [
                    np.append(kmers[is_candidate], NO_KMER),
                    np.append(counts[is_candidate], len(occurrences)),
                ],
                ["kmer", "n"],
            )

    # The NO_KMER sentinel row holds the total occurrence count.
    counts = materialize(
        ensure_parallelism(reads.select("seq"))
        .mapInArrow(count_candidates, "kmer long, n long")
        .groupBy("kmer")
        .agg(F.sum("n").alias("n_estimate"))
    )
    total_row = counts.where(F.col("kmer") == NO_KMER).first()
    n_total = total_row.n_estimate if total_row else 0
    return counts.where(
        (F.col("kmer") != NO_KMER)
        & (F.col("n_estimate") >= -(-n_total // (2 * inverse_support)))
    ).select(
        decode_kmer("kmer", k).alias("kmer"),
        "n_estimate",
        F.lit(n_total).cast("bigint").alias("n_total"),
    )
