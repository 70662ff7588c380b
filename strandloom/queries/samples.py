"""Sample discovery and raw read quality control queries."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.execution import resolve_output_folder
from strandloom.operators import reads, samples
from strandloom.plans import samples as jobs
from strandloom.sources.tables import read_table


def discover_samples(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Pair the mate files in the archive listing, or in ``archive_dir`` if given, and write ``samples.csv``."""
    archive = archive_dir or read_table(spark, tables_dir, "fastq_files")
    return jobs.discover_samples(
        spark,
        archive,
        f"{resolve_output_folder(spark, 'discover_samples', out_dir)}/samples.csv",
    )


def audit_fastq_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the discovery outcome of each FASTQ file so that none is silently dropped."""
    return samples.audit_fastq_files(read_table(spark, tables_dir, "fastq_files"))


def read_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute per-cycle base quality and composition for each FASTQ file."""
    return reads.read_quality_profile(read_table(spark, tables_dir, "fastq_reads"))


def distinct_kmers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct 29-mers per sample, a measure of library complexity."""
    return reads.distinct_kmers(read_table(spark, tables_dir, "fastq_reads"))


def frequent_kmers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find 29-mers that are over-represented across all reads, such as adapters and satellites."""
    return reads.frequent_kmers(read_table(spark, tables_dir, "fastq_reads"))
