"""Queries that summarize assemblies, align them to the reference and build graphs from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom.execution import materialize, resolve_output_folder
from strandloom.operators import anchors, assemblies
from strandloom.operators.anchors import Assemblies, find_anchors
from strandloom.operators.graph import path_fingerprints
from strandloom.plans import graphs
from strandloom.queries import REFERENCE
from strandloom.sources.tables import (
    read_assembly_tables,
    read_graph_tables,
    read_table,
)


def _prepare_assemblies(
    spark: SparkSession, tables_dir: str, reference: str
) -> Assemblies:
    return Assemblies.prepare(
        read_table(spark, tables_dir, "assembly_chunks"), reference
    )


def assembly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the size, contiguity and base composition of each assembly."""
    return assemblies.assembly_stats(read_table(spark, tables_dir, "assembly_chunks"))


def assembly_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute pairwise k-mer similarity between assemblies, to detect outliers before building a graph."""
    return assemblies.assembly_similarity(
        read_table(spark, tables_dir, "assembly_chunks")
    )


def anchor_assemblies(
    spark: SparkSession, tables_dir: str, reference: str = REFERENCE
) -> DataFrame:
    """Return the 31-mers that are unique in both an assembly and the reference, with their position in each."""
    prepared = _prepare_assemblies(spark, tables_dir, reference)
    return anchors.list_anchors(prepared, find_anchors(prepared))


def assign_contigs(
    spark: SparkSession, tables_dir: str, reference: str = REFERENCE
) -> DataFrame:
    """Assign each assembly contig to a reference chromosome and strand."""
    prepared = _prepare_assemblies(spark, tables_dir, reference)
    return anchors.assign_contigs(prepared, find_anchors(prepared))


def chain_anchors(
    spark: SparkSession, tables_dir: str, reference: str = REFERENCE
) -> DataFrame:
    """Return the non-overlapping blocks in which each assembly matches the reference exactly."""
    prepared = _prepare_assemblies(spark, tables_dir, reference)
    return anchors.chain_anchors(prepared, find_anchors(prepared))


def assembly_differences(
    spark: SparkSession, tables_dir: str, reference: str = REFERENCE
) -> DataFrame:
    """Return each assembly's substitutions, insertions, deletions, breakpoints and unaligned ends."""
    prepared = _prepare_assemblies(spark, tables_dir, reference)
    return anchors.assembly_differences(
        prepared, materialize(anchors.chain_anchors(prepared, find_anchors(prepared)))
    )


def build_graph(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    reference: str = REFERENCE,
) -> DataFrame:
    """Build the manifest's graph, write it as tables, GFA and VCF, and return each path's sequence fingerprint."""
    graph = graphs.build_graph(
        *read_assembly_tables(spark, tables_dir),
        reference,
        resolve_output_folder(spark, "build_graph", out_dir),
    )
    return path_fingerprints(graph, reference)


def add_genomes_to_graph(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    reference: str = REFERENCE,
) -> DataFrame:
    """Merge the manifest's new genomes into the graph, and return fingerprints of existing and ``added`` paths."""
    existing_graph = read_graph_tables(spark, tables_dir)
    folder = resolve_output_folder(spark, "add_genomes_to_graph", out_dir)
    merged_graph = graphs.add_genomes(
        existing_graph,
        *read_assembly_tables(spark, tables_dir),
        reference,
        f"{folder}/graph",
    )
    existing_paths = existing_graph.steps.select(
        "path", F.lit(False).alias("added")
    ).distinct()
    return (
        path_fingerprints(merged_graph, reference)
        .join(existing_paths, "path", "left")
        .fillna(True)
        .select("path", "added", "length", "seq_md5", "shared_bp")
    )
