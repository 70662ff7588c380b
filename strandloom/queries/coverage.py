"""Validation, reporting and coverage queries over existing alignments."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.execution import resolve_output_folder
from strandloom.functions.walks import format_steps
from strandloom.operators import alignments, annotation, coverage, gaf, pileup
from strandloom.operators.features import parse_features
from strandloom.operators.graph import Graph
from strandloom.plans import resequencing
from strandloom.queries import REFERENCE
from strandloom.schemas import READ_KEY
from strandloom.sources.stores import coverage_store
from strandloom.sources.tables import read_graph_tables, read_table


def _load_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Graph]:
    return read_table(spark, tables_dir, "alignments"), read_graph_tables(
        spark, tables_dir
    )


def _load_aligned_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.aligned_steps(
        read_table(spark, tables_dir, "alignments"),
        read_table(spark, tables_dir, "graph_nodes"),
    )


def validate_alignments(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each sample's alignments by status and quarantine the invalid ones."""
    folder = resolve_output_folder(spark, "validate_alignments", out_dir)
    return resequencing.validate_alignments(
        *_load_inputs(spark, tables_dir), f"{folder}/quarantine"
    )


def mapping_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize mapping rate, quality, error rate and duplication per sample."""
    return alignments.mapping_summary(
        read_table(spark, tables_dir, "alignments"),
        read_table(spark, tables_dir, "graph_nodes"),
    )


def project_alignments(
    spark: SparkSession, tables_dir: str, reference: str = REFERENCE
) -> DataFrame:
    """Project alignments onto reference coordinates for tools that expect a linear genome."""
    return alignments.project_alignments(*_load_inputs(spark, tables_dir), reference)


def mate_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the distance between the mates of each pair along the haplotypes that contain both."""
    return alignments.mate_distances(*_load_inputs(spark, tables_dir))


def fragment_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute fragment length quantiles per paired-end sample, used to set the pairing limit for mapping."""
    return alignments.fragment_length_quantiles(mate_distances(spark, tables_dir))


def pack_coverage(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, min_mapq: int = 0
) -> DataFrame:
    """Store each sample's node and edge coverage, and return the stored node coverage."""
    alignments_df, graph = _load_inputs(spark, tables_dir)
    return resequencing.pack_coverage(
        alignments_df,
        graph.nodes,
        resolve_output_folder(spark, "pack_coverage", out_dir),
        min_mapq,
    ).read("nodes")


def edge_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the reads that traverse each edge, per sample."""
    return coverage.edge_coverage(_load_aligned_steps(spark, tables_dir))


def base_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each sample's per-base depth across the graph, run-length encoded."""
    return coverage.base_coverage(_load_aligned_steps(spark, tables_dir))


def upsert_coverage(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Seed the store from ``stored_coverage`` if empty, upsert the alignments' coverage, and return its contents."""
    store = coverage_store(
        spark, f"{resolve_output_folder(spark, 'upsert_coverage', out_dir)}/coverage"
    )
    if store.samples().isEmpty():
        resequencing.store_edge_coverage(
            read_table(spark, tables_dir, "stored_coverage"), store
        )
    return resequencing.upsert_coverage(
        read_table(spark, tables_dir, "alignments"),
        read_table(spark, tables_dir, "graph_nodes"),
        store,
    )


def reference_depth_windows(
    spark: SparkSession, tables_dir: str, reference: str = REFERENCE
) -> DataFrame:
    """Compute each sample's depth in windows along the reference to detect deleted and amplified regions."""
    alignments_df, graph = _load_inputs(spark, tables_dir)
    return coverage.reference_depth_windows(
        coverage.aligned_steps(alignments_df, graph.nodes),
        alignments_df.select("sample_id").distinct(),
        graph,
        reference,
    )


def gene_coverage(
    spark: SparkSession, tables_dir: str, source: str = REFERENCE
) -> DataFrame:
    """Compute read coverage per sample and gene for assembly-free presence/absence analysis."""
    alignments_df, graph = _load_inputs(spark, tables_dir)
    genes = annotation.place_features(
        parse_features(read_table(spark, tables_dir, "gff_lines")).where(
            "type = 'gene'"
        ),
        graph,
        source,
    )
    depth_runs = coverage.base_coverage(
        coverage.aligned_steps(alignments_df, graph.nodes)
    )
    return annotation.gene_coverage(
        genes, depth_runs, alignments_df.select("sample_id").distinct(), graph, source
    )


def import_gaf_alignments(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each read's best GAF record to ``alignments`` for coverage and variant calling, and return the records."""
    folder = resolve_output_folder(spark, "import_gaf_alignments", out_dir)
    lines = read_table(spark, tables_dir, "gaf_lines")
    graph = read_graph_tables(spark, tables_dir)
    return resequencing.import_gaf(lines, graph, f"{folder}/alignments").select(
        *READ_KEY,
        "read_name",
        format_steps("walk").alias("walk"),
        "walk_start",
        "walk_end",
        "edits",
        "score",
        "mapq",
    )


def call_novel_variants(
    spark: SparkSession, tables_dir: str, reference: str = REFERENCE
) -> DataFrame:
    """Call substitutions, insertions and deletions relative to the graph from each sample's GAF alignments."""
    graph = read_graph_tables(spark, tables_dir).with_offsets()
    valid_records = gaf.kept_records(
        gaf.check_records(read_table(spark, tables_dir, "gaf_lines"), graph)
    )
    return pileup.novel_variants(valid_records, graph, reference)
