"""Cohort-level operations on variant calls loaded from per-sample VCF files.

A file is identified by ``(sample_id, written_at)``, a locus by its position and reference allele, and a
variant by its locus and one alternate allele. Dosage is the number of copies of a variant in a sample:
0 if the sample has no record at the locus, and null if its genotype contains a dot. Dosages are stored
sparsely, with zeros omitted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandloom.execution import materialize
from strandloom.functions.columns import columns
from strandloom.functions.genotypes import (
    MISSING_GENOTYPE,
    genotype_alleles,
    is_missing,
    is_variant_call,
)
from strandloom.operators.grids import index_members
from strandloom.operators.intervals import merge_overlaps, overlap_join

FILE_KEYS = ("sample_id", "written_at")
LOCUS_KEYS = ("pos", "chrom", "ref_allele")
VARIANT_KEYS = (*LOCUS_KEYS, "alt_allele")
CALL_COLUMNS = (*FILE_KEYS, "chrom", "pos", "ref_allele", "alt_alleles", "gt")

# Single-base substitutions, written as the reference base followed by the alternate base.
TRANSITIONS = ("AG", "CT", "GA", "TC")
TRANSVERSIONS = ("AC", "AT", "CA", "CG", "GC", "GT", "TA", "TG")

_REGION_WIDTH = 1 << 26


def cohort_samples(records: DataFrame) -> DataFrame:
    """Return the distinct ``sample_id`` values in the records."""
    return records.select("sample_id").distinct()


def get_latest_files(records: DataFrame) -> DataFrame:
    """Return the key of each sample's latest file."""
    return records.groupBy("sample_id").agg(F.max("written_at").alias("written_at"))


def get_latest_records(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated records from each sample's latest file, with the call columns and ``extra_cols``."""
    return (
        records.select(*CALL_COLUMNS, *extra_cols)
        .join(materialize(get_latest_files(records)), list(FILE_KEYS), "left_semi")
        .distinct()
    )


def _record_dosages(latest_records: DataFrame) -> DataFrame:
    """Explode records into one row per alternate allele and compute that allele's ``dosage``."""
    return (
        latest_records.withColumn("entries", genotype_alleles())
        .selectExpr("*", "posexplode(split(alt_alleles, ',')) AS (alt_no, alt_allele)")
        .withColumn(
            "dosage",
            F.expr("int(entries[0] = alt_no + 1) + int(entries[1] = alt_no + 1)"),
        )
    )


def cohort_variants(records: DataFrame) -> DataFrame:
    """Return the distinct variants in the latest records, including those with no carriers."""
    return _record_dosages(get_latest_records(records)).select(*VARIANT_KEYS).distinct()


def build_dosage_rows(records: DataFrame, samples: DataFrame) -> DataFrame:
    """Build one sparse row per variant, with ``(member_no, value)`` ``entries`` for the indexed ``samples``.

    Zero dosages are omitted. A missing genotype produces a null value for every variant at its locus.
    """
    entry_sql = "struct(member_no, double(dosage) AS value)"
    return (
        _record_dosages(get_latest_records(records).join(samples, "sample_id"))
        .groupBy(*VARIANT_KEYS)
        .agg(
            *columns(
                f"collect_list({entry_sql}) FILTER (WHERE dosage > 0) AS carriers",
                f"collect_list({entry_sql}) FILTER (WHERE dosage IS NULL AND alt_no = 0) AS missing",
            )
        )
        .withColumn(
            "missing",
            F.flatten(F.collect_list("missing").over(Window.partitionBy(*LOCUS_KEYS))),
        )
        .selectExpr(*VARIANT_KEYS, "concat(carriers, missing) AS entries")
    )


def allele_frequencies(records: DataFrame) -> DataFrame:
    """Compute genotype counts, allele frequency and the observed/expected heterozygosity ratio per variant."""
    n_samples = cohort_samples(records).count()
    return (
        _record_dosages(get_latest_records(records))
        .groupBy(*VARIANT_KEYS)
        .agg(
            *columns(
                "count_if(dosage = 1) AS n_het",
                "count_if(dosage = 2) AS n_hom",
                "count_if(dosage IS NULL AND alt_no = 0) AS n_missing",
            )
        )
        .withColumn(
            "n_called",
            n_samples - F.sum("n_missing").over(Window.partitionBy(*LOCUS_KEYS)),
        )
        .withColumn("frequency", F.expr("try_divide(n_het + 2 * n_hom, 2 * n_called)"))
        .withColumn(
            "het_ratio",
            F.expr("try_divide(n_het, 2 * frequency * (1 - frequency) * n_called)"),
        )
        .select(
            "chrom",
            "pos",
            "ref_allele",
            "alt_allele",
            "n_called",
            "n_het",
            "n_hom",
            "frequency",
            "het_ratio",
        )
    )


def sample_variant_qc(records: DataFrame) -> DataFrame:
    """Compute per-sample QC metrics: missing, heterozygous and homozygous calls, mean depth and variant type counts."""
    dosages = _record_dosages(get_latest_records(records, "dp")).withColumn(
        "change", F.concat("ref_allele", "alt_allele")
    )
    return (
        dosages.withColumn(
            "n_carriers",
            F.count_if(F.col("dosage") > 0).over(Window.partitionBy(*VARIANT_KEYS)),
        )
        .groupBy("sample_id")
        .agg(
            *columns(
                "count_if(alt_no = 0) AS n_records",
                "count_if(alt_no = 0 AND dosage IS NULL) AS n_missing",
                "count_if(alt_no = 0 AND entries[0] != entries[1]) AS n_het",
                "count_if(alt_no = 0 AND entries[0] = entries[1] AND entries[0] > 0) AS n_hom",
                "avg(dp) FILTER (WHERE alt_no = 0) AS mean_dp",
                "count_if(dosage > 0 AND length(ref_allele) != length(alt_allele)) AS n_indels",
                f"count_if(dosage > 0 AND change IN {TRANSITIONS}) AS n_transitions",
                f"count_if(dosage > 0 AND change IN {TRANSVERSIONS}) AS n_transversions",
                "count_if(dosage > 0 AND n_carriers = 1) AS n_private",
            )
        )
    )


def rerun_concordance(records: DataFrame) -> DataFrame:
    """Compute genotype concordance between each file and the sample's previous file, comparing allele sequences."""
    sample_window = Window.partitionBy("sample_id").orderBy("written_at")
    reruns = (
        records.select(*FILE_KEYS)
        .distinct()
        .withColumn("previous_at", F.lag("written_at").over(sample_window))
        .dropna()
    )
    files_to_compare = reruns.selectExpr(
        *FILE_KEYS,
        "previous_at",
        "stack(2, written_at, true, previous_at, false) AS (file_at, newer)",
    )
    alleles_sql = "array_prepend(split(alt_alleles, ','), ref_allele)"
    called_alleles = F.sort_array(
        F.transform(
            genotype_alleles(),
            lambda allele_index: F.get(F.expr(alleles_sql), allele_index),
        )
    )
    paired_calls = (
        records.withColumnRenamed("written_at", "file_at")
        .join(files_to_compare, ["sample_id", "file_at"])
        .withColumn(
            "called",
            F.when(is_missing(), ".").otherwise(F.array_join(called_alleles, "/")),
        )
        .groupBy(*LOCUS_KEYS, *FILE_KEYS, "previous_at")
        .agg(
            *columns(
                "max(called) FILTER (WHERE newer) AS new",
                "max(called) FILTER (WHERE NOT newer) AS old",
            )
        )
    )
    totals = paired_calls.groupBy(*FILE_KEYS, "previous_at").agg(
        *columns(
            "count_if(old IS NULL) AS n_gained",
            "count_if(new IS NULL) AS n_lost",
            "count_if(old IS NOT NULL AND new IS NOT NULL AND '.' IN (old, new)) AS n_uncalled",
            "count_if(old = new AND old != '.') AS n_same",
            "count_if(old != new AND '.' NOT IN (old, new)) AS n_changed",
        )
    )
    return totals.withColumn(
        "concordance", F.expr("try_divide(n_same, n_same + n_changed)")
    )


def merge_cohort(records: DataFrame) -> DataFrame:
    """Merge calls into one row per locus, with shared allele indices and ``genotypes`` ordered by sample ID."""
    samples, n_samples = index_members(cohort_samples(records))
    call = F.struct(
        "member_no",
        F.split("alt_alleles", ",").alias("alts"),
        genotype_alleles().alias("entries"),
        F.expr("if(contains(gt, '|'), '|', '/') AS separator"),
    )
    alts_with_length_sql = "transform(array_distinct(flatten(calls.alts)), alt -> named_struct('length', length(alt), 'alt', alt))"
    loci = (
        get_latest_records(records)
        .join(samples, "sample_id")
        .repartition(*LOCUS_KEYS)
        .groupBy(*LOCUS_KEYS)
        .agg(F.sort_array(F.collect_list(call)).alias("calls"))
        .withColumn("merged", F.expr(f"sort_array({alts_with_length_sql}).alt"))
    )

    def build_padding_sql(n_calls: str, next_sample_index: str) -> str:
        """Build SQL for the missing genotypes between the first ``n_calls`` calls and a sample. Gap filling takes linear time."""
        prev_sample_index = f"coalesce(get(calls, {n_calls} - 1).member_no, -1)"
        return f"array_repeat('{MISSING_GENOTYPE}', {next_sample_index} - {prev_sample_index} - 1)"

    allele_index_sql = (
        "if(entry = 0, 0, array_position(merged, get(call.alts, entry - 1)))"
    )
    reindexed_gt_sql = f"array_join(transform(call.entries, entry -> string({allele_index_sql})), call.separator, '.')"
    padded_call_sql = f"(call, no) -> array_append({build_padding_sql('no', 'call.member_no')}, {reindexed_gt_sql})"
    trailing_padding_sql = build_padding_sql("size(calls)", str(n_samples))
    genotypes_sql = (
        f"concat(flatten(transform(calls, {padded_call_sql})), {trailing_padding_sql})"
    )
    return loci.selectExpr(
        "chrom",
        "pos",
        "ref_allele",
        "array_join(merged, ',') AS alt_alleles",
        f"{genotypes_sql} AS genotypes",
        "bigint(size(calls)) AS n_records",
    )


def _call_ranges(records: DataFrame) -> DataFrame:
    """Return the latest variant calls as half-open intervals with homozygosity and frameshift flags."""
    length_delta_sql = (
        "length(get(split(alt_alleles, ','), entry - 1)) - length(ref_allele)"
    )
    return (
        get_latest_records(records)
        .where(is_variant_call())
        .withColumn("entries", genotype_alleles())
        .selectExpr(
            "sample_id",
            "chrom AS seqid",
            f"pos div {_REGION_WIDTH} AS region",
            "greatest(pos - 1, 0) AS call_start",
            "pos - 1 + length(ref_allele) AS call_end",
            "entries[0] = entries[1] AS homozygous",
            f"exists(entries, entry -> entry > 0 AND ({length_delta_sql}) % 3 != 0) AS shifts",
        )
    )


def gene_variant_burden(records: DataFrame, features: DataFrame) -> DataFrame:
    """Count total, homozygous, coding and frameshift variant calls per sample and gene.

    Overlaps are computed on distinct call and gene intervals rather than once per sample.
    """
    calls = materialize(_call_ranges(records))
    region_keys = ["seqid", "region"]
    interval_keys = ["call_start", "call_end", *region_keys]
    gene_keys = ["start_pos", "end_pos", "seqid"]
    # Feature coordinates are unbounded, so clip them to the extent of the calls to limit the number of bins.
    extents = calls.groupBy(*region_keys).agg(
        *columns("min(call_start) AS lo", "max(call_end) AS hi")
    )
    clipped_features = (
        features.select("type", *gene_keys)
        .distinct()
        .join(extents, "seqid")
        .withColumns(
            {
                "lo": F.greatest("start_pos", "lo"),
                "hi": F.least("end_pos", "hi"),
                "weight": F.lit(1),
            }
        )
        .where("lo < hi")
    )

    def join_overlapping_calls(intervals: DataFrame) -> DataFrame:
        return overlap_join(
            calls.select(*interval_keys).distinct(),
            intervals,
            region_keys,
            ("call_start", "call_end"),
            ("lo", "hi"),
        )

    coding_calls = join_overlapping_calls(
        merge_overlaps(clipped_features.where("type = 'CDS'"), region_keys)
    ).selectExpr(*interval_keys, "true AS coding")
    count_exprs = {
        "n_calls": "count(*)",
        "n_homozygous": "count_if(homozygous)",
        "n_coding": "count_if(coding)",
        "n_frameshift": "count_if(coding AND shifts)",
    }
    totals = (
        calls.join(coding_calls.distinct(), interval_keys, "left")
        .join(
            join_overlapping_calls(clipped_features.where("type = 'gene'")),
            interval_keys,
        )
        .groupBy(*gene_keys, "sample_id")
        .agg(*(F.expr(expr).alias(name) for name, expr in count_exprs.items()))
    )
    return totals.join(features.where("type = 'gene'"), gene_keys).select(
        "sample_id", "line_no", *count_exprs
    )
