"""Build each sample's two consensus haplotypes by applying its called alleles to the reference."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandloom.execution import materialize
from strandloom.functions.genotypes import genotype_alleles
from strandloom.operators.cohort import cohort_samples, get_latest_records
from strandloom.operators.grids import fill_grid
from strandloom.operators.intervals import explode_bins
from strandloom.operators.ordered import running_totals
from strandloom.operators.sequences import (
    DIGEST_TILE_SIZE,
    digest_in_order,
    fetch_sequence,
    retile,
)

SEQUENCE_KEYS = ["sample_id", "hap", "contig"]


def _skip_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set ``applied`` to false for edits that overlap a previously applied edit. The input must be sorted."""
    prev_key, prev_end = None, 0
    for batch in batches:
        applied = []
        column_values = (
            batch[name].to_pylist()
            for name in ("start_pos", "end_pos", "applied", *SEQUENCE_KEYS)
        )
        for start, end, matches_ref, *key in zip(*column_values):
            applied.append(matches_ref and (key != prev_key or start >= prev_end))
            if applied[-1]:
                prev_key, prev_end = key, end
        yield batch.drop_columns("applied").append_column(
            "applied", pa.array(applied, pa.bool_())
        )


def _find_linked_tiles(edits: DataFrame) -> DataFrame:
    """Map each ``tile`` whose left boundary is crossed by an edit to the ``first_tile`` of its group.

    A tile group is a run of consecutive tiles linked by such edits. Any other tile forms its own group.
    """
    edit_tiles = explode_bins(
        edits.where("start_pos >= 0"),
        ("start_pos", "end_pos"),
        DIGEST_TILE_SIZE,
        "tile",
    )
    return (
        edit_tiles.where(f"tile > start_pos div {DIGEST_TILE_SIZE}")
        .select(*SEQUENCE_KEYS, "tile")
        .distinct()
        .withColumn(
            "run",
            F.col("tile")
            - F.row_number().over(Window.partitionBy(*SEQUENCE_KEYS).orderBy("tile")),
        )
        .select(
            *SEQUENCE_KEYS,
            "tile",
            (F.min("tile").over(Window.partitionBy(*SEQUENCE_KEYS, "run")) - 1).alias(
                "first_tile"
            ),
        )
    )


def choose_edits(records: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return each alternate ``allele`` per sample and ``hap`` (1 or 2), with its interval and an ``applied`` flag.

    An edit is skipped if its reference allele does not match the reference ``tiles``, or if it overlaps an applied
    edit at a lower position. Edits never cross tile groups, so overlaps are resolved independently in each group.
    """
    edits = materialize(
        get_latest_records(records)
        .select("*", F.posexplode(genotype_alleles()).alias("entry_no", "entry"))
        .where("entry > 0")
        .selectExpr(
            "sample_id",
            "entry_no + 1 AS hap",
            "chrom AS contig",
            "pos - 1 AS start_pos",
            "pos - 1 + length(ref_allele) AS end_pos",
            "ref_allele",
            "get(split(alt_alleles, ','), entry - 1) AS allele",
        )
    )
    interval_keys = ["start_pos", "end_pos", "contig"]
    ref_sequences = fetch_sequence(
        edits.where("start_pos >= 0").select(interval_keys).distinct(),
        tiles,
        ["contig"],
        *interval_keys[:2],
        "spelled",
    )
    validated_edits = edits.join(ref_sequences, interval_keys, "left").selectExpr(
        *SEQUENCE_KEYS,
        "start_pos",
        "end_pos",
        "allele",
        "spelled <=> ref_allele AND allele IS NOT NULL AS applied",
    )
    sorted_edits = (
        validated_edits.withColumn("tile", F.expr(f"start_pos div {DIGEST_TILE_SIZE}"))
        .join(materialize(_find_linked_tiles(edits)), [*SEQUENCE_KEYS, "tile"], "left")
        .repartition(F.coalesce("first_tile", "tile"), *SEQUENCE_KEYS)
        .select(validated_edits.columns)
        .sortWithinPartitions(*SEQUENCE_KEYS, "start_pos", "end_pos", "allele")
    )
    return sorted_edits.mapInArrow(_skip_overlaps, validated_edits.schema.toNullable())


def apply_edits(edits: DataFrame, tiles: DataFrame, records: DataFrame) -> DataFrame:
    """Apply edits per tile, returning ``(sample_id, hap, contig, start_pos, seq)`` chunks of each sample's haplotypes.

    Chunk offsets are derived from the lengths of preceding edits, so bases are joined last and the edited
    sequences are never shuffled.
    """
    change_sql = f"""struct(int(greatest(start_pos - tile * {DIGEST_TILE_SIZE}, 0)) AS lo,
                        int(least(end_pos - tile * {DIGEST_TILE_SIZE}, {DIGEST_TILE_SIZE})) AS hi,
                        if(start_pos div {DIGEST_TILE_SIZE} = tile, allele, '') AS allele)"""
    tile_changes = (
        explode_bins(
            edits.where("applied"), ("start_pos", "end_pos"), DIGEST_TILE_SIZE, "tile"
        )
        .selectExpr("tile", *SEQUENCE_KEYS, f"{change_sql} AS change")
        .groupBy("tile", *SEQUENCE_KEYS)
        .agg(
            F.sort_array(F.collect_list("change")).alias("changes"),
            F.expr(
                "sum(octet_length(change.allele) - change.hi + change.lo) AS growth"
            ),
        )
    )
    ref_tiles = materialize(retile(tiles, ["contig"], DIGEST_TILE_SIZE)).selectExpr(
        "contig", f"start_pos div {DIGEST_TILE_SIZE} AS tile", "binary(seq) AS bases"
    )
    haplotypes = cohort_samples(records).withColumn("hap", F.explode(F.lit([1, 2])))

    def build_ref_slice_sql(start: str, next_edit_index: str) -> str:
        return f"string(substr(bases, {start} + 1, coalesce(get(changes, {next_edit_index}).lo, {DIGEST_TILE_SIZE}) - {start}))"

    edited_segments_sql = f"transform(changes, (edit, no) -> concat(edit.allele, {build_ref_slice_sql('edit.hi', 'no + 1')}))"
    seq_sql = f"concat_ws('', {build_ref_slice_sql('0', '0')}, {edited_segments_sql})"
    grid = fill_grid(
        ref_tiles.selectExpr("contig", "tile", "length(bases) AS n_bases"),
        haplotypes,
        tile_changes,
    )
    nonempty_tiles = materialize(
        grid.withColumn("n_bases", F.expr("n_bases + coalesce(growth, 0)")).where(
            "n_bases > 0"
        )
    )
    return (
        running_totals(nonempty_tiles, SEQUENCE_KEYS, "tile", {"start_pos": "n_bases"})
        # A sort-merge join clusters all samples' versions of a tile, so the stored table compresses well.
        .join(ref_tiles.hint("merge"), ["tile", "contig"]).selectExpr(
            *SEQUENCE_KEYS, f"{seq_sql} AS seq", "start_pos"
        )
    )


def describe_consensus(chunks: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each consensus sequence's ``length``, MD5 checksum and counts of applied and skipped edits."""
    edit_counts = edits.groupBy(*SEQUENCE_KEYS).agg(
        F.count_if("applied").alias("n_applied"),
        F.count_if(~F.col("applied")).alias("n_skipped"),
    )
    return (
        chunks.groupBy(*SEQUENCE_KEYS)
        .agg(F.sum(F.octet_length("seq")).alias("length"))
        .join(
            digest_in_order(chunks, SEQUENCE_KEYS, "start_pos", "seq", "seq_md5"),
            SEQUENCE_KEYS,
        )
        .join(edit_counts, SEQUENCE_KEYS, "left")
        .fillna(0)
    )
