"""Queries that load gene models, project them onto the graph and transfer them to other genomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strandloom.execution import resolve_output_folder
from strandloom.operators import annotation, hierarchy, transfer
from strandloom.operators.features import parse_features
from strandloom.plans import annotations
from strandloom.plans.annotations import Transfer
from strandloom.queries import REFERENCE
from strandloom.sources.tables import read_graph_tables, read_table


def _load_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_features(read_table(spark, tables_dir, "gff_lines"))


def _run_gene_transfer(spark: SparkSession, tables_dir: str, source: str) -> Transfer:
    genes = _load_features(spark, tables_dir).where("type = 'gene'")
    return Transfer.run(read_graph_tables(spark, tables_dir), genes, source)


def filter_gff(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    chrom: str = "chr1",
    gff_path: str | None = None,
) -> DataFrame:
    """Write one chromosome's lines and the headers, from the table or a GFF3 file, to ``filtered.gff3.gz``."""
    gff = gff_path or read_table(spark, tables_dir, "gff_lines")
    folder = resolve_output_folder(spark, "filter_gff", out_dir)
    return annotations.filter_gff(spark, gff, chrom, f"{folder}/filtered.gff3.gz")


def load_gff3(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    gff_path: str | None = None,
) -> DataFrame:
    """Save and return typed features parsed from the table or a GFF3 file, quarantining malformed lines."""
    gff = gff_path or read_table(spark, tables_dir, "gff_lines")
    features = annotations.load_gff3(
        spark, gff, resolve_output_folder(spark, "load_gff3", out_dir)
    )
    return features.selectExpr(
        "* EXCEPT (attrs)",
        "size(attrs) AS n_attrs",
        "try_element_at(attrs, 'Note') AS note",
    )


def feature_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each feature's top-level ancestor, flagging missing parents and circular references."""
    return hierarchy.feature_hierarchy(_load_features(spark, tables_dir))


def project_features(
    spark: SparkSession, tables_dir: str, source: str = REFERENCE
) -> DataFrame:
    """Return the nodes that each feature covers, with the covered range within each node."""
    graph = read_graph_tables(spark, tables_dir)
    return annotation.project_features(
        annotation.place_features(_load_features(spark, tables_dir), graph, source),
        graph,
        source,
    )


def annotate_graph(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str = REFERENCE,
) -> DataFrame:
    """Write each feature as a walk through the graph to a GAF file, and return the walks."""
    folder = resolve_output_folder(spark, "annotate_graph", out_dir)
    return annotations.annotate_graph(
        read_graph_tables(spark, tables_dir),
        _load_features(spark, tables_dir),
        source,
        folder,
    )


def transfer_annotation(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str = REFERENCE,
    targets: Sequence[str] = (),
) -> DataFrame:
    """Transfer features to the targets (default: all other genomes), write one GFF3 each, and return the copies."""
    transfer_result = Transfer.run(
        read_graph_tables(spark, tables_dir),
        _load_features(spark, tables_dir),
        source,
        targets,
    )
    return transfer_result.write_annotations(
        resolve_output_folder(spark, "transfer_annotation", out_dir)
    )


def pav_matrix(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str = REFERENCE,
) -> DataFrame:
    """Write the gene presence/absence matrix to ``pav_matrix.tsv``, and return one row per gene and genome."""
    folder = resolve_output_folder(spark, "pav_matrix", out_dir)
    return _run_gene_transfer(spark, tables_dir, source).write_pav_matrix(
        f"{folder}/pav_matrix.tsv"
    )


def explain_absent_genes(
    spark: SparkSession, tables_dir: str, source: str = REFERENCE
) -> DataFrame:
    """Return the reason for each gene absence, distinguishing true gene loss from a contig break."""
    return _run_gene_transfer(spark, tables_dir, source).absent_genes()


def transfer_summary(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str = REFERENCE,
) -> DataFrame:
    """Write and return the number of transferred features per feature type and genome."""
    folder = resolve_output_folder(spark, "transfer_summary", out_dir)
    transfer_result = Transfer.run(
        read_graph_tables(spark, tables_dir), _load_features(spark, tables_dir), source
    )
    return transfer_result.write_summary(f"{folder}/transfer_summary.tsv")


def gene_haplotypes(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str = REFERENCE,
) -> DataFrame:
    """Write the distinct sequences of every gene to ``genes.fa``, and return them with their carriers."""
    folder = resolve_output_folder(spark, "gene_haplotypes", out_dir)
    return _run_gene_transfer(spark, tables_dir, source).write_gene_sequences(
        f"{folder}/genes.fa"
    )


def feature_differences(
    spark: SparkSession, tables_dir: str, source: str = REFERENCE
) -> DataFrame:
    """Return the substitutions, insertions and deletions within each copy of a feature."""
    graph = read_graph_tables(spark, tables_dir).with_offsets()
    return transfer.feature_differences(
        annotation.place_features(_load_features(spark, tables_dir), graph, source),
        graph,
        source,
    )
