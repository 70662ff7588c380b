"""Queries over an input graph: statistics, paths, topology and sequence shared between genomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strandloom.execution import resolve_output_folder
from strandloom.operators import graph, pangenome, topology
from strandloom.plans import graphs
from strandloom.queries import REFERENCE
from strandloom.sources.gfa import write_gfa
from strandloom.sources.stores import save_graph
from strandloom.sources.tables import read_graph_tables, read_table
from strandloom.storage import literal_path


def describe_graph(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the graph's statistics and path list, and return the statistics."""
    return graphs.describe_graph(
        read_graph_tables(spark, tables_dir),
        resolve_output_folder(spark, "describe_graph", out_dir),
    )


def list_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the paths by genome, haplotype and contig, with their sizes."""
    return graph.list_paths(read_graph_tables(spark, tables_dir))


def step_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the base coordinates of every step along its path."""
    return graph.step_offsets(read_graph_tables(spark, tables_dir))


def spell_paths(
    spark: SparkSession, tables_dir: str, size: int = 1000, overlap: int = 200
) -> DataFrame:
    """Reconstruct each haplotype's sequence from the graph in overlapping chunks."""
    return graph.spell_paths(read_graph_tables(spark, tables_dir), size, overlap)


def derive_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive edges from the paths, with the number of paths and genomes that traverse each."""
    return graph.derive_edges(read_table(spark, tables_dir, "graph_steps"))


def validate_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report inconsistencies between the nodes, edges and paths."""
    return graph.validate_graph(read_graph_tables(spark, tables_dir))


def verify_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each path's sequence matches the assembly of the same name."""
    return graph.verify_paths(
        read_graph_tables(spark, tables_dir),
        read_table(spark, tables_dir, "assembly_chunks"),
    )


def export_gfa(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the graph to ``graph.gfa`` and return the lines of that file."""
    path = f"{resolve_output_folder(spark, 'export_gfa', out_dir)}/graph.gfa"
    write_gfa(read_graph_tables(spark, tables_dir), path)
    return spark.read.text(literal_path(path)).selectExpr(
        "left(value, 1) AS kind", "value AS line"
    )


def extract_genome_subgraph(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str = REFERENCE,
    targets: Sequence[str] = ("aldra", "dorsk"),
) -> DataFrame:
    """Store the subgraph used by the source and target genomes, and return its node usage."""
    folder = resolve_output_folder(spark, "extract_genome_subgraph", out_dir)
    return graph.node_usage(
        graphs.extract_subgraph(
            read_graph_tables(spark, tables_dir), source, targets, f"{folder}/graph"
        )
    )


def graph_components(
    spark: SparkSession, tables_dir: str, reference: str = REFERENCE
) -> DataFrame:
    """Label each node with its connected component to reveal joined chromosomes and disconnected sequence."""
    return topology.graph_components(read_graph_tables(spark, tables_dir), reference)


def distance_to_reference(
    spark: SparkSession, tables_dir: str, reference: str = REFERENCE
) -> DataFrame:
    """Find the nearest reference node for each non-reference node, to locate novel sequence."""
    return topology.distance_to_reference(
        read_graph_tables(spark, tables_dir), reference
    )


def compact_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the unbranched chains of nodes that can be merged, and each node's position in its chain."""
    return topology.compact_chains(read_graph_tables(spark, tables_dir))


def compact_graph(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    reference: str = REFERENCE,
) -> DataFrame:
    """Store the graph with its chains merged to reduce downstream work, and return its path fingerprints."""
    folder = resolve_output_folder(spark, "compact_graph", out_dir)
    compacted_graph = save_graph(
        topology.compact_graph(read_graph_tables(spark, tables_dir)), f"{folder}/graph"
    )
    return graph.path_fingerprints(compacted_graph, reference)


def core_and_private_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down each genome's sequence by the number of genomes that share it."""
    return pangenome.core_and_private_sequence(read_graph_tables(spark, tables_dir))


def growth_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute total and core sequence size as genomes are added."""
    return pangenome.growth_curve(read_graph_tables(spark, tables_dir))


def genome_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the sequence shared by each pair of genomes in the graph."""
    return pangenome.genome_similarity(read_graph_tables(spark, tables_dir))


def nonreference_segments(
    spark: SparkSession, tables_dir: str, reference: str = REFERENCE
) -> DataFrame:
    """Find the segments of each genome that are absent from the reference."""
    return pangenome.nonreference_segments(
        read_graph_tables(spark, tables_dir), reference
    )
