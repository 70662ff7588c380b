"""Sample ingestion jobs: build a sample sheet from an archive, and load a sheet's reads into a store."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom.execution import materialize, write_with_metrics
from strandloom.operators import samples
from strandloom.sources.fastq import read_fastq
from strandloom.sources.listing import list_files
from strandloom.sources.locations import resolve_relative_path
from strandloom.sources.sheets import read_sample_sheet, write_sample_sheet
from strandloom.sources.stores import fastq_store

log = logging.getLogger(__name__)

# Mates usually share the first token of their headers, apart from a trailing /1 or /2.
_FRAGMENT_NAME_SQL = r"regexp_replace(read_name, r'(?s)(/[12])?(\s.*)?\z', '')"


def discover_samples(
    spark: SparkSession, archive: DataFrame | str, sheet_path: str
) -> DataFrame:
    """Write the sample sheet for a FASTQ folder or its file listing. Write nothing if no samples are found."""
    files = archive if isinstance(archive, DataFrame) else list_files(spark, archive)
    discovered, n_samples = write_with_metrics(
        samples.discover_samples(files), "count(*)"
    )
    if n_samples:
        write_sample_sheet(discovered, sheet_path)
        log.info("found %d samples and wrote %s", n_samples, sheet_path)
    else:
        log.warning("found 0 samples and wrote no sheet")
    return discovered


def load_sample_sheet(
    spark: SparkSession, sheet_path: str, files: DataFrame
) -> DataFrame:
    """Return every sample sheet row with its layout, its status and whether its files appear in the listing."""
    sheet = read_sample_sheet(spark, sheet_path)
    samples.require_samples(sheet)
    return samples.check_sheet_files(samples.review_sheet(sheet), files)


def load_reads(
    spark: SparkSession, sheet_path: str, store_dir: str, require_names: bool = False
) -> DataFrame:
    """Load a sheet's FASTQ files, publish the reads of valid samples to a store, and return a per-sample report.

    Mates are paired by record number. Read names are used to detect missing or out-of-order mates. Two files
    with no names in common are accepted, unless ``require_names`` is set, which makes this a fault. A sample
    with a missing or corrupt file is reported with a fault and its ``file_error``; the others are still loaded.
    """
    valid_samples = samples.valid_samples(read_sample_sheet(spark, sheet_path))
    resolved_samples = valid_samples.withColumns(
        {
            col_name: resolve_relative_path(spark, sheet_path, col_name)
            for col_name in ("r1", "r2")
        }
    )
    with fastq_store(spark, store_dir).update() as update:
        staged_reads = update.written(
            "reads", read_fastq(resolved_samples), "file_error"
        )
        errors = (
            staged_reads.dropna(subset="file_error")
            .groupBy("sample_id")
            .agg(F.min("file_error").alias("file_error"))
        )
        report = materialize(
            samples.check_reads(
                staged_reads.where("file_error IS NULL"),
                valid_samples,
                _FRAGMENT_NAME_SQL,
                require_names,
            )
            .join(errors, "sample_id", "left")
            .withColumn(
                "fault",
                F.expr("coalesce(fault, if(file_error IS NULL, NULL, 'malformed'))"),
            )
        )
        update.publish(report.where("fault IS NULL"))
    return report
