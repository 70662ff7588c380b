"""Read input tables from a directory containing one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from strandloom import schemas
from strandloom.execution import SKEW_SETTINGS, apply_default_settings
from strandloom.operators.assemblies import manifest_entries
from strandloom.operators.graph import Graph
from strandloom.storage import literal_path

TABLE_SCHEMAS = {
    "genome_manifest": schemas.GENOME_MANIFEST,
    "assembly_chunks": schemas.SEQUENCES,
    "graph_nodes": schemas.NODES,
    "graph_edges": schemas.EDGES,
    "graph_steps": schemas.STEPS,
    "gff_lines": schemas.GFF_LINES,
    "fastq_files": schemas.FILES,
    "sample_sheet": schemas.SAMPLE_SHEET,
    "fastq_reads": schemas.READS,
    "alignments": schemas.TIMED_ALIGNMENTS,
    "stored_coverage": schemas.EDGE_COVERAGE,
    "vcf_records": schemas.VCF_RECORDS,
    "gaf_lines": schemas.GAF_LINES,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    apply_default_settings(spark, SKEW_SETTINGS)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        literal_path(f"{folder}/{name}.parquet")
    )


def read_assembly_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the genome manifest entries and the assembly sequences."""
    return manifest_entries(read_table(spark, folder, "genome_manifest")), read_table(
        spark, folder, "assembly_chunks"
    )


def read_graph_tables(spark: SparkSession, folder: str) -> Graph:
    """Read the node, edge and step tables into a ``Graph``."""
    return Graph(
        *(
            read_table(spark, folder, f"graph_{name}")
            for name in ("nodes", "edges", "steps")
        )
    )
