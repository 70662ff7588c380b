"""Predict the protein-level consequences of variants on reference transcripts.

A transcript is the set of CDS features that share a parent, contig and strand. Its spliced sequence is the
union of their bases, in forward-strand orientation. Only codons that overlap a variant are fetched.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.execution import materialize, prepare_for_skew_join
from strandloom.functions.columns import columns
from strandloom.functions.dna import orient_sequence, translate_dna
from strandloom.functions.gff import get_attribute
from strandloom.operators.intervals import merge_overlaps, overlap_join
from strandloom.operators.ordered import ordered_concat_agg, running_totals
from strandloom.operators.sequences import fetch_sequence, fetch_pieces, retile

TRANSCRIPT_KEYS = ["transcript_id", "contig", "strand"]

_VARIANT_KEYS = ["pos", "ref_allele", "alt_allele"]
_STOP_COUNT_DELTA_SQL = "regexp_count(alt_aa, '[*]') - regexp_count(ref_aa, '[*]')"
_EFFECT_SQL = f"""CASE WHEN (length(ref_allele) - length(alt_allele)) % 3 != 0 THEN 'frameshift'
                   WHEN length(ref_allele) != length(alt_allele) THEN 'inframe'
                   WHEN ref_aa = '' OR contains(concat(ref_aa, alt_aa), 'X') THEN 'unknown'
                   WHEN ref_aa = alt_aa THEN 'synonymous'
                   WHEN {_STOP_COUNT_DELTA_SQL} > 0 THEN 'stop_gained'
                   WHEN {_STOP_COUNT_DELTA_SQL} < 0 THEN 'stop_lost'
                   ELSE 'missense' END"""


def _get_coding_regions(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return exon intervals ``[lo, hi)`` with their spliced ``offset``, and each transcript's range of complete codons."""
    parent_ids = F.array_remove(F.split(get_attribute("attributes", "Parent"), ","), "")
    cds_features = materialize(
        features.where("type = 'CDS' AND strand IN ('+', '-')")
        .withColumn("transcript_id", F.explode(parent_ids))
        .withColumnRenamed("seqid", "contig")
        .selectExpr(
            *TRANSCRIPT_KEYS, "start_pos AS lo", "end_pos AS hi", "line_no", "phase"
        )
    )
    merged_cds = materialize(
        merge_overlaps(
            cds_features.withColumn("weight", F.lit(1)), TRANSCRIPT_KEYS
        ).drop("weight")
    )
    first_phase_sql = "min_by(if(phase IN ('1', '2'), int(phase), 0), struct(if(strand = '+', lo, -hi), line_no)) AS phase"
    reading_frames = (
        cds_features.groupBy(*TRANSCRIPT_KEYS)
        .agg(F.expr(first_phase_sql))
        .join(
            merged_cds.groupBy(*TRANSCRIPT_KEYS).agg(F.expr("sum(hi - lo) AS length")),
            TRANSCRIPT_KEYS,
        )
        .selectExpr(
            *TRANSCRIPT_KEYS,
            "if(strand = '+', phase, pmod(length - phase, 3)) AS codons_start",
            "length - if(strand = '+', pmod(length - phase, 3), phase) AS codons_end",
        )
    )
    return (
        materialize(
            running_totals(merged_cds, TRANSCRIPT_KEYS, "lo", {"offset": "hi - lo"})
        ),
        reading_frames,
    )


def _map_variants_to_transcripts(variants: DataFrame, exons: DataFrame) -> DataFrame:
    """Map variants to spliced transcript intervals ``[first, last)``, with the alternate bases in ``new``."""
    start = "greatest(lo, pos - 1)"
    end = "least(hi, pos - 1 + length(ref_allele))"
    variant_bounds = "greatest(pos - 1, 0)", "pos - 1 + length(ref_allele)"
    return (
        overlap_join(variants, exons, ["contig"], variant_bounds, ("lo", "hi"))
        .groupBy(*_VARIANT_KEYS, *TRANSCRIPT_KEYS)
        .agg(
            *columns(
                f"min(offset + {start} - lo) AS first",
                f"max(offset + {end} - lo) AS last",
            ),
            ordered_concat_agg(
                "lo",
                f"substr(alt_allele, int({start} - pos + 2), int({end} - {start}))",
            ).alias("new"),
        )
    )


def variant_consequences(
    variants: DataFrame, features: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Classify the ``effect`` of each variant ``(chrom, pos, ref_allele, alt_allele)`` on each overlapping transcript.

    Indels are ``inframe`` or ``frameshift``. For substitutions, ``ref_aa`` and ``alt_aa`` are the translations of
    the complete overlapping codons from the reference ``tiles``, before and after applying the alternate allele.
    """
    exons, reading_frames = _get_coding_regions(features)
    exon_chunks = fetch_pieces(exons, tiles, ["contig"], "lo", "hi", "false")
    spliced_tiles = retile(
        exon_chunks.withColumn("start_pos", F.expr("offset + start_pos")),
        TRANSCRIPT_KEYS,
    )
    is_substitution = F.length("ref_allele") == F.length("alt_allele")
    codon_intervals = (
        _map_variants_to_transcripts(
            variants.withColumnRenamed("chrom", "contig"), exons
        )
        .join(prepare_for_skew_join(reading_frames), TRANSCRIPT_KEYS)
        .withColumn(
            "lo",
            F.expr("greatest(first - pmod(first - codons_start, 3), codons_start)"),
        )
        .withColumn(
            "hi", F.expr("least(last + pmod(codons_start - last, 3), codons_end)")
        )
        .withColumn(
            "lo", F.when(is_substitution & (F.col("lo") < F.col("hi")), F.col("lo"))
        )
        .withColumn("hi", F.when(F.isnotnull("lo"), F.col("hi")))
    )
    alt_codons_sql = """concat(left(old, int(first - lo)),
                        substr(new, int(greatest(lo - first, 0)) + 1, int(least(hi, last) - greatest(lo, first))),
                        right(old, int(hi - last)))"""
    amino_acid_cols = {
        name: F.when(
            is_substitution, translate_dna(orient_sequence(bases, "strand = '-'"))
        )
        for name, bases in (
            ("ref_aa", "old"),
            ("alt_aa", f"coalesce({alt_codons_sql}, '')"),
        )
    }
    return (
        fetch_sequence(
            codon_intervals, spliced_tiles, TRANSCRIPT_KEYS, "lo", "hi", "old"
        )
        .withColumns(amino_acid_cols)
        .selectExpr(
            "contig AS chrom",
            *_VARIANT_KEYS,
            "transcript_id",
            "strand",
            f"{_EFFECT_SQL} AS effect",
            "ref_aa",
            "alt_aa",
        )
    )
