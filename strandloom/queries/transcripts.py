"""RNA-seq analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.execution import materialize, resolve_output_folder, run_concurrently
from strandloom.operators import samples
from strandloom.operators.features import parse_features
from strandloom.operators.graph import Graph
from strandloom.plans import transcripts
from strandloom.queries import REFERENCE
from strandloom.sources.tables import read_graph_tables, read_table


def _read_graph_and_features(
    spark: SparkSession, tables_dir: str
) -> tuple[Graph, DataFrame]:
    return read_graph_tables(spark, tables_dir), parse_features(
        read_table(spark, tables_dir, "gff_lines")
    )


def build_spliced_graph(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str = REFERENCE,
) -> DataFrame:
    """Store the graph with splice junctions as edges and transcripts as paths, and return the transcripts' steps."""
    folder = resolve_output_folder(spark, "build_spliced_graph", out_dir)
    transcripts.build_spliced_graph(
        *_read_graph_and_features(spark, tables_dir), source, folder
    )
    return transcripts.transcript_steps(spark, folder)


def quantify_transcripts(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str = REFERENCE,
) -> DataFrame:
    """Write and return transcript expression for each valid sample in the sheet, treating its reads as RNA-seq."""
    folder = resolve_output_folder(spark, "quantify_transcripts", out_dir)
    reads = read_table(spark, tables_dir, "fastq_reads")
    valid_samples = samples.valid_samples(read_table(spark, tables_dir, "sample_sheet"))
    index, checked_samples = run_concurrently(
        spark,
        lambda: transcripts.save_transcript_index(
            *_read_graph_and_features(spark, tables_dir), source, f"{folder}/index"
        ),
        lambda: materialize(samples.check_reads(reads, valid_samples)),
    )
    return transcripts.quantify_samples(checked_samples, reads, index, folder)
