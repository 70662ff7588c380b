"""Queries for the variants in a graph and the sample genotypes at those sites."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.execution import resolve_output_folder
from strandloom.operators import genotyping, nesting, sites
from strandloom.operators.annotation import place_features
from strandloom.operators.features import parse_features
from strandloom.plans import calling, graphs
from strandloom.queries import REFERENCE
from strandloom.schemas import SITE_KEY
from strandloom.sources.tables import read_graph_tables, read_table


def find_sites(
    spark: SparkSession, tables_dir: str, reference: str = REFERENCE
) -> DataFrame:
    """Find the top-level bubbles where paths diverge from the reference and rejoin it."""
    return sites.find_sites(read_graph_tables(spark, tables_dir), reference)


def site_alleles(
    spark: SparkSession, tables_dir: str, reference: str = REFERENCE
) -> DataFrame:
    """List the distinct walks through each site, with their haplotype counts."""
    return sites.site_alleles(
        sites.build_allele_catalog(read_graph_tables(spark, tables_dir), reference)
    )


def nested_sites(
    spark: SparkSession, tables_dir: str, reference: str = REFERENCE
) -> DataFrame:
    """Build the bubble tree, in which variants inside insertions, deletions and inversions are separate sites."""
    return nesting.nested_sites(read_graph_tables(spark, tables_dir), reference)


def graph_variants(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    reference: str = REFERENCE,
) -> DataFrame:
    """Write ``variants.vcf`` with one haploid genotype per haplotype, and return these genotypes."""
    folder = resolve_output_folder(spark, "graph_variants", out_dir)
    return graphs.export_variants(
        read_graph_tables(spark, tables_dir), reference, folder
    )


def structural_variants(
    spark: SparkSession, tables_dir: str, reference: str = REFERENCE
) -> DataFrame:
    """Find large insertions and deletions, with their carrier genomes and overlapping genes."""
    graph = read_graph_tables(spark, tables_dir)
    genes = parse_features(read_table(spark, tables_dir, "gff_lines")).where(
        "type = 'gene'"
    )
    return sites.structural_variants(
        sites.build_allele_catalog(graph, reference),
        place_features(genes, graph, reference),
    )


def path_breakpoints(
    spark: SparkSession, tables_dir: str, reference: str = REFERENCE
) -> DataFrame:
    """Find the inversions, translocations and backward jumps that are not represented as sites."""
    return sites.path_breakpoints(read_graph_tables(spark, tables_dir), reference)


def genotype_all_sites(
    spark: SparkSession, tables_dir: str, reference: str = REFERENCE
) -> DataFrame:
    """Compute read support, likelihoods and genotype for every stored sample at every site, for joint analysis."""
    coverage = read_table(spark, tables_dir, "stored_coverage")
    catalog = sites.build_allele_catalog(
        read_graph_tables(spark, tables_dir), reference
    )
    samples = coverage.select("sample_id").distinct()
    calls = genotyping.genotype_all_sites(
        coverage, catalog.alleles, catalog.edges, samples
    )
    return calls.select("sample_id", *SITE_KEY, "ad", "dp", "pl", "gt", "gq")


def call_variants(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    reference: str = REFERENCE,
) -> DataFrame:
    """Genotype every sample that has stored coverage, write one VCF per sample, and return the records."""
    coverage = read_table(spark, tables_dir, "stored_coverage")
    graph = read_graph_tables(spark, tables_dir)
    return calling.call_variants(
        coverage,
        graph,
        reference,
        resolve_output_folder(spark, "call_variants", out_dir),
    ).records


def call_nested_variants(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    reference: str = REFERENCE,
) -> DataFrame:
    """Call variants, including sites nested in deletions and inversions that a long top-level site would mask."""
    coverage = read_table(spark, tables_dir, "stored_coverage")
    graph = read_graph_tables(spark, tables_dir)
    folder = resolve_output_folder(spark, "call_nested_variants", out_dir)
    return calling.call_variants(
        coverage, graph, reference, folder, nested=True
    ).records


def impute_genotypes(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    reference: str = REFERENCE,
) -> DataFrame:
    """Impute and phase every stored sample's genotypes from the graph's haplotypes, and write one VCF per sample."""
    coverage = read_table(spark, tables_dir, "stored_coverage")
    graph = read_graph_tables(spark, tables_dir)
    imputed = calling.impute_samples(
        coverage,
        graph,
        reference,
        resolve_output_folder(spark, "impute_genotypes", out_dir),
    )
    return imputed.select(
        "sample_id",
        *SITE_KEY,
        "dp",
        "donor_1",
        "donor_2",
        "gt",
        "site_cost",
        "total_cost"
    )
