"""RNA-seq jobs: build a graph for splice-aware read mapping, and quantify each sample's expression."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom.errors import InputError
from strandloom.execution import (
    COMPRESSION_OPTIONS,
    materialize,
    scratch_scope,
    run_concurrently,
    write_table,
)
from strandloom.functions.columns import to_tsv_line
from strandloom.functions.filenames import safe_name
from strandloom.functions.walks import path_in_genome
from strandloom.operators import expression, samples, splicing
from strandloom.operators.annotation import place_features
from strandloom.operators.expression import TranscriptIndex
from strandloom.operators.graph import Graph, require_genomes
from strandloom.operators.splicing import TRANSCRIPT_KEYS, TRANSCRIPTOME
from strandloom.sources.stores import load_graph, save_graph
from strandloom.sources.text import union_sections, write_files, write_summary
from strandloom.storage import literal_path

_INDEX_TABLES = "transcripts", "kmers", "colours"
_EXPRESSION_COLUMNS = (
    *TRANSCRIPT_KEYS,
    "length",
    "n_fitting",
    "n_unique",
    "est_count",
    "tpm",
)


def _locate_exons(
    graph: Graph, features: DataFrame, source: str
) -> tuple[Graph, DataFrame]:
    require_genomes(graph, [source])
    exons = splicing.get_transcript_exons(place_features(features, graph, source))
    return run_concurrently(
        graph.spark, graph.with_offsets, partial(materialize, exons)
    )


def _read_stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{folder}/{name}"))


def build_spliced_graph(
    graph: Graph, features: DataFrame, source: str, out_dir: str
) -> Graph:
    """Save and return a new graph augmented with the source genome's splice junctions and transcripts.

    Alongside ``graph``, writes the tables ``transcripts``, ``junctions`` and ``pieces``, the last of which
    lists the segments that the original nodes were split into.
    """
    if not graph.steps.where(path_in_genome(TRANSCRIPTOME)).isEmpty():
        raise InputError(f"the graph has paths of a genome {TRANSCRIPTOME} already")
    with scratch_scope(graph.spark):
        graph, exons = _locate_exons(graph, features, source)
        blocks = materialize(splicing.transcript_blocks(exons))
        node_segments = materialize(splicing.split_nodes(graph, blocks, source))
        spliced_graph, junctions = splicing.splice_graph(
            graph, blocks, node_segments, source
        )
        transcripts = splicing.with_transcript_path(
            blocks.select(*TRANSCRIPT_KEYS).distinct()
        )
        tables = {
            "transcripts": transcripts,
            "junctions": junctions,
            "pieces": node_segments.drop("seq"),
        }
        writes = (
            partial(write_table, df, f"{out_dir}/{name}") for name, df in tables.items()
        )
        return run_concurrently(
            graph.spark, partial(save_graph, spliced_graph, f"{out_dir}/graph"), *writes
        )[0]


def transcript_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transcript step in a saved spliced graph, with its original node and any junction ending there."""
    transcripts, junctions, node_segments = (
        _read_stored_table(spark, folder, name)
        for name in ("transcripts", "junctions", "pieces")
    )
    junction_types = junctions.selectExpr(
        "path", "step_no", "if(known, 'known', 'new') AS junction"
    )
    return (
        load_graph(spark, f"{folder}/graph")
        .steps.where(path_in_genome(TRANSCRIPTOME))
        .join(transcripts, "path")
        .join(node_segments, "node_id")
        .join(junction_types, ["path", "step_no"], "left")
        .select(
            *TRANSCRIPT_KEYS,
            "step_no",
            "node_id",
            "rev",
            "old_node_id",
            "node_start",
            "node_end",
            "junction",
        )
    )


def save_transcript_index(
    graph: Graph, features: DataFrame, source: str, folder: str
) -> TranscriptIndex:
    """Index a source genome's transcripts and save the index to a new folder, for reuse across samples and runs."""
    with scratch_scope(graph.spark):
        graph, exons = _locate_exons(graph, features, source)
        index = expression.index_transcripts(exons, graph, source)
        writes = (
            partial(
                write_table,
                getattr(index, name),
                f"{folder}/{name}",
                COMPRESSION_OPTIONS,
            )
            for name in _INDEX_TABLES
        )
        return TranscriptIndex(*run_concurrently(graph.spark, *writes))


def load_transcript_index(spark: SparkSession, folder: str) -> TranscriptIndex:
    """Load an index saved by ``save_transcript_index``."""
    return TranscriptIndex(
        *(_read_stored_table(spark, folder, name) for name in _INDEX_TABLES)
    )


def quantify_samples(
    sample_report: DataFrame, reads: DataFrame, index: TranscriptIndex, out_dir: str
) -> DataFrame:
    """Estimate expression for the samples with no fault in ``sample_report``, and return the saved estimates.

    Writes the ``estimates`` table, ``expression/<sample>.tsv`` for each valid sample, and ``samples.tsv`` with the
    fault of each invalid sample.
    """
    spark = reads.sparkSession
    valid_samples = sample_report.where("fault IS NULL")
    with scratch_scope(spark):
        equivalence_classes = expression.fragment_classes(
            samples.sample_reads(reads, valid_samples), index
        )
        estimates = write_table(
            expression.estimate_expression(equivalence_classes, index.transcripts),
            f"{out_dir}/estimates",
        )
    lines = union_sections(
        valid_samples.select(
            "sample_id", F.lit("\t".join(_EXPRESSION_COLUMNS)).alias("line")
        ),
        estimates.select(
            "sample_id",
            *TRANSCRIPT_KEYS,
            to_tsv_line(*_EXPRESSION_COLUMNS).alias("line"),
        ),
    ).withColumn("file", F.concat(safe_name("sample_id"), F.lit(".tsv")))
    run_concurrently(
        spark,
        partial(
            write_files, lines, f"{out_dir}/expression", ["section", *TRANSCRIPT_KEYS]
        ),
        partial(write_summary, sample_report, f"{out_dir}/samples.tsv"),
    )
    return estimates
