"""Quantify transcript expression from unstranded RNA reads by pseudoalignment (Bray et al. 2016).

A k-mer's colour is the set of transcripts that contain it, in the source genome or in another genome's copy of one
of their exons. A fragment is compatible with the transcripts in the intersection of its k-mers' colours. Fragments
with the same compatible set form an equivalence class, and maximum-likelihood abundances are estimated from the
class counts alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.errors import ConvergenceError
from strandloom.execution import (
    COMPRESSION_OPTIONS,
    materialize,
    write_with_metrics,
    prepare_for_skew_join,
    run_concurrently,
)
from strandloom.functions.buffers import (
    build_list_array,
    find_run_starts,
    rebatch_by_key,
)
from strandloom.functions.columns import columns
from strandloom.functions.kmers import (
    batch_kmers,
    kmer_minimizer_hashes,
    iter_row_kmers,
)
from strandloom.operators import ordered
from strandloom.operators.annotation import SPAN_COLUMNS
from strandloom.operators.graph import Graph, spell_paths
from strandloom.operators.packets import (
    map_shards,
    look_up_kmers,
    build_read_blocks,
    choose_shard_count,
)
from strandloom.operators.sequences import fetch_pieces, retile
from strandloom.operators.splicing import TRANSCRIPT_KEYS, transcript_blocks
from strandloom.operators.transfer import (
    DEFAULT_RULES,
    TransferRules,
    filter_transfers,
    span_copies,
)
from strandloom.operators.traversal import connected_components

K = 31

# A fit converges once its log-likelihood per fragment is guaranteed to be within this tolerance of the maximum.
TOLERANCE = 1e-9
MAX_ITERATIONS = 200_000

# Minimizer length for k-mer lookups: shared by about six adjacent k-mers, but too long to recur by chance.
_CORE_BASES = 21

_FRAGMENT_KEYS = ["read_id", "sample_id"]
_ESTIMATES_SCHEMA = """sample_id string, transcript_no bigint, length bigint, n_fitting bigint, n_unique bigint,
    est_count double, gain double"""


@dataclass(frozen=True)
class TranscriptIndex:
    """Pseudoalignment index: numbered ``transcripts`` with lengths, ``kmers`` with colours, and ``colours`` with members."""

    transcripts: DataFrame
    kmers: DataFrame
    colours: DataFrame


def _transcript_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_indices, kmers in iter_row_kmers(batch["seq"], K):
            yield pa.record_batch(
                {
                    "kmer": kmers,
                    "transcript_no": batch["transcript_no"].take(row_indices),
                }
            )


def _members(shard: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield each k-mer in a shard with its distinct transcript numbers in ascending order."""
    kmers, transcript_numbers = (
        shard[name].to_numpy() for name in ("kmer", "transcript_no")
    )
    transcript_numbers = transcript_numbers[np.lexsort((transcript_numbers, kmers))]
    pair_starts = find_run_starts(kmers, transcript_numbers)
    kmer_starts = find_run_starts(kmers[pair_starts])
    members = build_list_array(
        np.diff(kmer_starts, append=len(pair_starts)),
        pa.array(transcript_numbers[pair_starts]),
    )
    yield pa.record_batch({"kmer": kmers[pair_starts[kmer_starts]], "members": members})


def _read_colours(reads: pa.RecordBatch, known: pa.Table) -> Iterator[pa.RecordBatch]:
    """Look up each read's k-mers in ``known`` and yield one row per run of matches with the same ``colour``."""
    kmer_index = pd.Index(known["kmer"].to_numpy())
    colours = known["colour"].to_numpy()
    for row_indices, kmers in iter_row_kmers(reads["seq"], K):
        match_indices = kmer_index.get_indexer(kmers)
        row_indices = row_indices[match_indices >= 0]
        matched_colours = colours[match_indices[match_indices >= 0]]
        run_starts = find_run_starts(row_indices, matched_colours)
        yield reads.select(_FRAGMENT_KEYS).take(row_indices[run_starts]).append_column(
            "colour", pa.array(matched_colours[run_starts])
        )


def index_transcripts(
    exons: DataFrame, graph: Graph, source: str, rules: TransferRules = DEFAULT_RULES
) -> TranscriptIndex:
    """Build a k-mer index of the transcript sequences and the accepted copies of their exons in other genomes."""
    blocks, tiles, exon_copies = run_concurrently(
        graph.spark,
        lambda: materialize(transcript_blocks(exons)),
        lambda: materialize(spell_paths(graph), COMPRESSION_OPTIONS),
        lambda: materialize(filter_transfers(span_copies(exons, graph, source, rules))),
    )
    lengths = blocks.groupBy(*TRANSCRIPT_KEYS).agg(
        F.expr("sum(span_end - span_start) AS length")
    )
    transcripts = ordered.number_rows(lengths, TRANSCRIPT_KEYS, "transcript_no")
    # Canonical k-mers are strand-independent, so no reverse complement is needed.
    spliced_intervals = ordered.running_totals(
        blocks, TRANSCRIPT_KEYS, "span_start", {"offset": "span_end - span_start"}
    ).selectExpr(
        *TRANSCRIPT_KEYS,
        "0L AS text_id",
        "offset",
        "source_path AS path",
        "span_start AS lo",
        "span_end AS hi",
    )
    copy_intervals = exons.join(exon_copies, list(SPAN_COLUMNS)).selectExpr(
        *TRANSCRIPT_KEYS,
        "xxhash64(path, copy_start, copy_end)",
        "0L",
        "path",
        "copy_start",
        "copy_end",
    )
    sequence_keys = ["transcript_no", "text_id"]
    intervals = (
        spliced_intervals.union(copy_intervals)
        .distinct()
        .join(transcripts, TRANSCRIPT_KEYS)
        .select(*sequence_keys, "offset", "path", "lo", "hi")
    )
    chunks = fetch_pieces(intervals, tiles, ["path"], "lo", "hi", "false")
    transcript_tiles = retile(
        chunks.withColumn("start_pos", F.expr("offset + start_pos")),
        sequence_keys,
        overlap=K - 1,
    )
    distinct_tiles, n_bases = write_with_metrics(
        transcript_tiles.select("transcript_no", "seq")
        .distinct()
        .orderBy("transcript_no", F.hash("seq")),
        "coalesce(sum(octet_length(seq)), 0)",
    )
    transcript_kmers = distinct_tiles.mapInArrow(
        _transcript_kmers, "kmer bigint, transcript_no bigint"
    )
    kmer_members = map_shards(
        transcript_kmers,
        "kmer",
        choose_shard_count(transcript_kmers, n_bases),
        _members,
        "kmer bigint, members array<bigint>",
    )
    coloured_kmers = materialize(
        kmer_members.withColumn("colour", F.xxhash64("members")), COMPRESSION_OPTIONS
    )
    return TranscriptIndex(
        transcripts,
        coloured_kmers.drop("members"),
        coloured_kmers.drop("kmer").distinct(),
    )


def fragment_classes(reads: DataFrame, index: TranscriptIndex) -> DataFrame:
    """Count fragments per sample and equivalence class, where ``members`` lists the compatible transcripts.

    K-mers missing from the index are ignored. A fragment's k-mers are reduced to distinct colours before aggregation.
    """
    intersection_sql = "aggregate(colours, colours[0], (common, members) -> array_intersect(common, members))"
    fragment_colours = look_up_kmers(
        build_read_blocks(reads.select(*_FRAGMENT_KEYS, "seq")),
        index.kmers,
        choose_shard_count(index.kmers, index.kmers.count()),
        lambda seqs: batch_kmers(seqs, K)[0],
        _read_colours,
        f"{reads.select(_FRAGMENT_KEYS).schema.toNullable().toDDL()}, colour bigint",
        lambda kmers: kmer_minimizer_hashes(kmers, K, _CORE_BASES),
    )
    return (
        fragment_colours.distinct()
        .join(index.colours, "colour")
        .groupBy(*_FRAGMENT_KEYS)
        .agg(F.collect_list("members").alias("colours"))
        .selectExpr("sample_id", f"explode(array({intersection_sql})) AS members")
        .where("size(members) > 0")
        .groupBy("sample_id", "members")
        .agg(F.count("*").alias("n_fragments"))
    )


class _MixtureModel:
    """Mixture model vectorized over a batch of independent problems, with one entry per (class, transcript) pair."""

    def __init__(self, classes: pa.RecordBatch):
        self.sizes = classes["n_fragments"].to_numpy()
        self.classes = pc.list_parent_indices(classes["members"]).to_numpy()
        transcript_numbers, lengths = (
            field.to_numpy() for field in classes["members"].flatten().flatten()
        )
        self.class_problems = np.unique(classes["problem"], return_inverse=True)[1]
        keys = (
            self.class_problems[self.classes] * (transcript_numbers.max() + 1)
            + transcript_numbers
        )
        _, self.examples, self.transcripts = np.unique(
            keys, return_index=True, return_inverse=True
        )
        self.numbers, self.lengths = (
            transcript_numbers[self.examples],
            lengths[self.examples],
        )
        self.problems = self.class_problems[self.classes[self.examples]]

    def per_transcript(self, class_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.transcripts, class_values[self.classes])

    def densities(self, counts: np.ndarray) -> np.ndarray:
        return np.bincount(self.classes, (counts / self.lengths)[self.transcripts])

    def slopes(self, counts: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient, which is also the multiplicative expectation-maximization (EM) update."""
        return self.per_transcript(self.sizes / self.densities(counts)) / self.lengths

    def gains(self, counts: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.class_problems, self.sizes * np.log(self.densities(counts))
        )

    def fitted(self) -> np.ndarray:
        """Estimate maximum-likelihood counts using EM with SQUAREM acceleration (Varadhan and Roland 2008).

        Extrapolated steps are rejected if they score worse than plain EM. The log-likelihood is concave, so
        the optimality gap per fragment is at most the largest gradient component minus 1.
        """
        counts = self.lengths * self.slopes(self.lengths)
        for _ in range(MAX_ITERATIONS):
            gradient = self.slopes(counts)
            unconverged = (
                np.maximum.reduceat(gradient, find_run_starts(self.problems))
                > 1 + TOLERANCE
            )[self.problems]
            if not unconverged.any():
                return counts
            first_update = counts * gradient
            second_update = first_update * self.slopes(first_update)
            first_diff, second_diff = (
                first_update - counts,
                second_update - 2 * first_update + counts,
            )
            squared_norms = [
                np.bincount(self.problems, diff**2)
                for diff in (first_diff, second_diff)
            ]
            step_size = np.sqrt(
                squared_norms[0] / np.maximum(squared_norms[1], 1e-300)
            ).clip(1, 1e6)[self.problems]
            extrapolated = np.maximum(
                counts + 2 * step_size * first_diff + step_size**2 * second_diff,
                second_update / 10,
            )
            extrapolated *= self.slopes(extrapolated)
            accepted = (self.gains(extrapolated) >= self.gains(second_update) - 1e-12)[
                self.problems
            ]
            counts = np.where(
                unconverged,
                np.where(accepted, extrapolated, second_update).clip(1e-200),
                counts,
            )
        raise ConvergenceError(
            f"expression estimates did not settle in {MAX_ITERATIONS} rounds"
        )


def _estimate_abundances(classes: pa.RecordBatch) -> pa.RecordBatch:
    model = _MixtureModel(classes)
    counts = model.fitted()
    log_likelihoods = np.zeros(len(model.numbers))
    log_likelihoods[find_run_starts(model.problems)] = model.gains(counts)
    return pa.record_batch(
        {
            "sample_id": classes["sample_id"].take(model.classes[model.examples]),
            "transcript_no": model.numbers,
            "length": model.lengths,
            "n_fitting": model.per_transcript(model.sizes).astype(np.int64),
            "n_unique": model.per_transcript(
                model.sizes * (np.bincount(model.classes) == 1)
            ).astype(np.int64),
            "est_count": counts,
            "gain": log_likelihoods,
        }
    )


def estimate_expression(classes: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Estimate the maximum-likelihood fragment count and TPM for each sample and transcript with compatible fragments.

    Transcripts that are not linked by equivalence classes are independent, so each sample and connected component
    is fitted separately. ``log_likelihood`` is reported for the whole sample.
    """

    def estimate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_estimate_abundances, rebatch_by_key(batches, "problem"))

    class_members = materialize(
        classes.selectExpr(
            "*", "xxhash64(members) AS class", "explode(members) AS transcript_no"
        )
        .withColumn("vertex", F.expr("members[0]"))
        .drop("members")
    )
    edges = (
        class_members.selectExpr("vertex AS u", "transcript_no AS v")
        .where("u != v")
        .distinct()
    )
    estimates = materialize(
        class_members.join(
            transcripts.select("transcript_no", "length"), "transcript_no"
        )
        .join(connected_components(edges), "vertex", "left")
        .withColumn("problem", F.xxhash64("sample_id", F.coalesce("label", "vertex")))
        .repartition("problem")
        .groupBy("problem", "class", "sample_id", "n_fragments")
        .agg(
            F.sort_array(F.collect_list(F.struct("transcript_no", "length"))).alias(
                "members"
            )
        )
        .sortWithinPartitions("problem", "class")
        .mapInArrow(estimate_partition, _ESTIMATES_SCHEMA)
    )
    sample_totals = estimates.groupBy("sample_id").agg(
        *columns(
            "sum(est_count / length) AS density",
            "sum(gain) - round(sum(est_count)) * ln(round(sum(est_count))) AS log_likelihood",
        )
    )
    metric_cols = "length", "n_fitting", "n_unique", "est_count"
    return (
        estimates.join(transcripts.drop("length"), "transcript_no")
        .join(prepare_for_skew_join(sample_totals), "sample_id")
        .selectExpr(
            "sample_id",
            *TRANSCRIPT_KEYS,
            *metric_cols,
            "1e6 * est_count / length / density AS tpm",
            "log_likelihood",
        )
    )
