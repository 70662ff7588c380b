"""Jobs that upsert a cohort's variant calls, merge them into one VCF, and score them."""

import json
import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom.execution import (
    COMPRESSION_OPTIONS,
    materialize_and_cleanup,
    materialize,
    write_with_metrics,
)
from strandloom.functions.filenames import safe_name
from strandloom.operators import cohort, consensus
from strandloom.operators.call_filter import (
    CallModel,
    extract_call_features,
    fit_call_model,
    held_out_quality,
)
from strandloom.operators.graph import Graph, spell_genome
from strandloom.sources.fasta import write_fasta_files
from strandloom.sources.stores import SampleStore
from strandloom.sources.vcf import VcfFiles, read_vcfs, write_vcf
from strandloom.storage import Storage

log = logging.getLogger(__name__)

_FILE_VERSION_SQL = "struct(written_at, file)"


def upsert_records(records: DataFrame, store: SampleStore) -> None:
    """Replace the stored records of each sample that has a newer file in the incoming batch.

    Older and duplicate files are ignored, so batches may arrive in any order and more than once.
    """
    stored_samples = store.samples().withColumnRenamed("written_at", "stored_at")
    newer_files = materialize(
        cohort.get_latest_files(records)
        .join(stored_samples, "sample_id", "left")
        .where("stored_at IS NULL OR written_at > stored_at")
    )
    if not newer_files.isEmpty():
        store.put(
            newer_files,
            records=records.join(
                newer_files, list(cohort.FILE_KEYS), "left_semi"
            ).distinct(),
        )


def _covered_contigs(files: VcfFiles) -> DataFrame:
    """Return each ``chrom`` covered per file and sample. A file that lists none gets null, meaning all contigs."""
    used_contigs = materialize(files.records.select("file", "chrom").distinct())
    stem_sql = r"replace(regexp_extract(file, r'([^/]*)\.vcf(\.gz)?$'), sample_id, '')"
    in_name_sql = f"""contains(translate(concat('.', {stem_sql}, '.'), '_-', '..'),
                           translate(concat('.', chrom, '.'), '_-', '..'))"""
    file_contigs = files.samples.join(
        files.contigs.withColumn("used", F.lit(False)).union(
            used_contigs.withColumn("used", F.lit(True))
        ),
        "file",
        "left",
    ).withColumn("in_name", F.expr(in_name_sql))
    single_contig_flags = file_contigs.groupBy("file", "sample_id").agg(
        F.expr("max(in_name) AND NOT max(used AND NOT in_name) AS of_one_contig")
    )
    covered = file_contigs.join(single_contig_flags, ["file", "sample_id"]).where(
        "in_name OR of_one_contig IS NOT TRUE"
    )
    return covered.select("file", *cohort.FILE_KEYS, "chrom").distinct()


def _with_latest_file(
    df: DataFrame, file_contigs: DataFrame, output_col: str
) -> DataFrame:
    """Add the timestamp and name of the latest file that covers each row's sample and contig, if any."""
    latest_versions = file_contigs.groupBy("sample_id", "chrom").agg(
        F.max(F.expr(_FILE_VERSION_SQL)).alias("of_contig")
    )
    return (
        df.join(latest_versions, ["sample_id", "chrom"], "left")
        .join(
            latest_versions.where("chrom IS NULL").selectExpr(
                "sample_id", "of_contig AS of_all"
            ),
            "sample_id",
            "left",
        )
        .select(*df.columns, F.greatest("of_contig", "of_all").alias(output_col))
    )


def load_vcf_files(folder: str, store: SampleStore) -> DataFrame:
    """Upsert the VCF files under a folder, such as variant calling output, into a cohort store and return its records.

    For each sample and contig, the store keeps the records of the latest covering file, even if it has none there.
    A file covers the contigs that it declares or uses, or all contigs if it lists none. A file named after the
    only contig it uses, like ``T.chr1.vcf``, covers just that contig. Loads are idempotent and order-independent.
    """
    files = read_vcfs(store.spark, folder)
    stored_contigs = store.read("covers")
    whole_genome_samples = (
        store.samples()
        .join(stored_contigs, "sample_id", "left_anti")
        .withColumn("file", F.lit(""))
    )
    stored_contigs = stored_contigs.unionByName(
        whole_genome_samples, allowMissingColumns=True
    )
    incoming_contigs = _with_latest_file(
        _covered_contigs(files), stored_contigs, "known"
    )
    updates, n_updates = write_with_metrics(
        incoming_contigs.where(f"({_FILE_VERSION_SQL} <= known) IS NOT TRUE").drop(
            "known"
        ),
        "count(*)",
    )
    if not n_updates:
        log.warning(
            "%s holds no VCF file that is newer than what is stored for its samples",
            folder,
        )
        return store.read("records")
    file_contigs = materialize(
        stored_contigs.join(updates, "sample_id", "left_semi").unionByName(updates)
    )
    stored_records = _with_latest_file(
        store.read("records").join(updates, "sample_id", "left_semi"),
        stored_contigs,
        "source",
    )
    incoming_records = files.records.join(
        updates, ["file", "sample_id"], "left_semi"
    ).withColumn("source", F.expr(_FILE_VERSION_SQL))
    latest_records = _with_latest_file(
        incoming_records.drop("file").unionByName(stored_records),
        file_contigs,
        "newest",
    ).where("source >= newest")
    latest_files = cohort.get_latest_files(file_contigs)
    store.put(
        latest_files,
        records=latest_records.drop("written_at", "source", "newest")
        .distinct()
        .join(latest_files, "sample_id"),
        covers=_with_latest_file(file_contigs, file_contigs, "newest").where(
            f"{_FILE_VERSION_SQL} = newest"
        ),
    )
    return store.read("records")


def merge_cohort_vcf(records: DataFrame, vcf_path: str) -> DataFrame:
    """Write each sample's latest records to one multi-sample VCF, and return the merged records."""
    merged = materialize(cohort.merge_cohort(records))
    sample_names = cohort.cohort_samples(records).selectExpr(
        "sample_id AS rank", "sample_id AS name"
    )
    write_vcf(
        merged, sample_names, merged.selectExpr("chrom AS contig").distinct(), vcf_path
    )
    return merged


def write_consensus_genomes(
    records: DataFrame, graph: Graph, reference: str, folder: str
) -> DataFrame:
    """Write ``<sample>.<hap>.fa`` for both haplotypes of every sample, and return a summary of each contig."""

    def write_and_summarize() -> DataFrame:
        tiles = spell_genome(graph, reference)
        edits = materialize(consensus.choose_edits(records, tiles))
        consensus_chunks = materialize(
            consensus.apply_edits(edits, tiles, records), COMPRESSION_OPTIONS
        )
        file_name = F.concat_ws(
            ".", safe_name("sample_id"), F.col("hap").cast("string"), F.lit("fa")
        )
        write_fasta_files(
            consensus_chunks.withColumns({"file": file_name, "name": F.col("contig")}),
            folder,
        )
        return consensus.describe_consensus(consensus_chunks, edits)

    return materialize_and_cleanup(graph.spark, write_and_summarize)


def train_call_filter(records: DataFrame, model_dir: str) -> DataFrame:
    """Fit the call filter, save it with its held-out evaluation metrics, and return every call's ``p_true``."""
    calls = materialize(extract_call_features(records))
    model = fit_call_model(calls)
    scored = calls.withColumn("p_true", model.probability())
    storage = Storage(records.sparkSession)
    for name, content in {
        "model": asdict(model),
        "held_out_quality": held_out_quality(scored),
    }.items():
        storage.create(
            f"{model_dir}/{name}.json", json.dumps(content, indent=2).encode()
        )
    return scored.select("sample_id", "chrom", "pos", "held_out", "p_true")


def load_call_filter(spark: SparkSession, model_dir: str) -> CallModel:
    """Load the model saved by ``train_call_filter``."""
    return CallModel(**json.loads(Storage(spark).read_small(f"{model_dir}/model.json")))


def score_calls(records: DataFrame, model_dir: str) -> DataFrame:
    """Predict ``p_true`` for each current variant call in new records, using a saved model."""
    model = load_call_filter(records.sparkSession, model_dir)
    return extract_call_features(records).select(
        "sample_id", "chrom", "pos", model.probability().alias("p_true")
    )
