"""Queries on a cohort's variant calls: merging, quality control and population structure."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.execution import materialize, resolve_output_folder
from strandloom.operators import cohort, consequences, mixture, population, transfer
from strandloom.operators.annotation import place_features
from strandloom.operators.features import parse_features
from strandloom.operators.graph import spell_genome
from strandloom.plans import cohort as jobs
from strandloom.queries import REFERENCE
from strandloom.sources.tables import read_graph_tables, read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vcf_records")


def merge_cohort_vcf(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the per-sample files into ``cohort.vcf`` with consistent allele indices, and return its records."""
    return jobs.merge_cohort_vcf(
        _records(spark, tables_dir),
        f"{resolve_output_folder(spark, 'merge_cohort_vcf', out_dir)}/cohort.vcf",
    )


def cohort_allele_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each variant's genotype counts, allele frequency and deviation from expected heterozygosity."""
    return cohort.allele_frequencies(_records(spark, tables_dir))


def sample_variant_qc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute QC metrics for each sample's calls, to identify low-quality samples."""
    return cohort.sample_variant_qc(_records(spark, tables_dir))


def rerun_concordance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each re-called sample's VCF with its previous version."""
    return cohort.rerun_concordance(_records(spark, tables_dir))


def gene_variant_burden(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each sample's variant burden per gene, overall and within coding sequence."""
    return cohort.gene_variant_burden(
        _records(spark, tables_dir),
        parse_features(read_table(spark, tables_dir, "gff_lines")),
    )


def liftover_variants(
    spark: SparkSession, tables_dir: str, reference: str = REFERENCE
) -> DataFrame:
    """Lift over the cohort's variant positions to every other genome in the graph."""
    positions = (
        cohort.get_latest_records(_records(spark, tables_dir))
        .select("chrom", "pos")
        .distinct()
    )
    return transfer.liftover(
        materialize(positions), read_graph_tables(spark, tables_dir), reference
    )


def sample_relatedness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute pairwise distance and kinship between samples, to find duplicates and relatives."""
    return population.sample_relatedness(_records(spark, tables_dir))


def linked_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find nearby variants in linkage disequilibrium."""
    return population.linked_variants(_records(spark, tables_dir))


def sample_pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project the samples onto the first two principal components of genetic variation."""
    return population.sample_pca(_records(spark, tables_dir))


def sample_clusters(
    spark: SparkSession, tables_dir: str, n_clusters: int = 3
) -> DataFrame:
    """Cluster the samples into populations by genotype."""
    return population.sample_clusters(_records(spark, tables_dir), n_clusters)


def haplotype_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model each stored sample's coverage as a mixture of the graph's haplotypes."""
    return mixture.haplotype_mixture(
        read_table(spark, tables_dir, "stored_coverage"),
        read_graph_tables(spark, tables_dir),
    )


def call_filter_model(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model on confirmed and refuted calls, save it, and score every call."""
    return jobs.train_call_filter(
        _records(spark, tables_dir),
        resolve_output_folder(spark, "call_filter_model", out_dir),
    )


def consensus_genomes(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    reference: str = REFERENCE,
) -> DataFrame:
    """Write each sample's two consensus haplotypes as FASTA, and return each contig's length, MD5 and edits."""
    graph = read_graph_tables(spark, tables_dir)
    folder = resolve_output_folder(spark, "consensus_genomes", out_dir)
    return jobs.write_consensus_genomes(
        _records(spark, tables_dir), graph, reference, folder
    )


def variant_consequences(
    spark: SparkSession, tables_dir: str, reference: str = REFERENCE
) -> DataFrame:
    """Predict the protein consequence of each cohort variant for every transcript that it overlaps."""
    graph = read_graph_tables(spark, tables_dir).only_paths_of(reference).with_offsets()
    placed_features = place_features(
        parse_features(read_table(spark, tables_dir, "gff_lines")), graph, reference
    )
    variants = cohort.cohort_variants(_records(spark, tables_dir))
    return consequences.variant_consequences(
        variants, placed_features, spell_genome(graph, reference)
    )
