"""Compute read coverage per node, edge and base, and summarize it along the reference.

All counts are derived from aligned steps: one row per step of a valid alignment, with the next step and
the interval ``[node_start, node_end)`` that the read covers, in the node's stored orientation.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandloom.execution import materialize, prepare_for_skew_join
from strandloom.functions.columns import columns
from strandloom.functions.walks import canonical_edge
from strandloom.operators.graph import Graph, node_lengths, path_lengths
from strandloom.operators.grids import fill_grid
from strandloom.operators.intervals import explode_bins
from strandloom.operators.sites import backbone
from strandloom.schemas import EDGE_KEY, READ_KEY

TRUSTED_MAPQ = 20


def deduplicate_alignments(alignments: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per read with its walk, interval and ``extra_cols``. Assumes a read's rows are exact duplicates."""
    return alignments.select(
        *READ_KEY, "walk", "walk_start", "walk_end", *extra_cols
    ).distinct()


def filter_mapq(alignments: DataFrame, min_mapq: int = 0) -> DataFrame:
    """Keep mapped reads with a mapping quality of at least ``min_mapq``. A null quality is treated as 0."""
    return alignments.where(
        F.col("walk").isNotNull() & (F.zeroifnull("mapq") >= min_mapq)
    )


def with_node_ranges(steps: DataFrame) -> DataFrame:
    """Compute each step's covered node interval from its ``offset`` into an alignment of ``span`` bases."""
    lo = "least(greatest(-offset, 0), node_len)"
    hi = "least(greatest(span - offset, 0), node_len)"
    return steps.selectExpr(
        *READ_KEY,
        "mapq",
        "node_id",
        "rev",
        "node_len",
        "offset",
        f"int(if(rev, node_len - {hi}, {lo})) AS node_start",
        f"int(if(rev, node_len - {lo}, {hi})) AS node_end",
        "next_id",
        "next_rev",
    )


def aligned_steps(alignments: DataFrame, nodes: DataFrame) -> DataFrame:
    """Deduplicate alignments and explode the valid ones into aligned steps.

    An alignment is valid if every step has a known node and an orientation, and its interval is
    non-empty and lies within the walk's sequence.
    """
    read_window = Window.partitionBy("read_id", "mate", "sample_id").orderBy("step_no")
    full_window = read_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_window = read_window.rowsBetween(Window.unboundedPreceding, 0)
    steps = (
        deduplicate_alignments(
            alignments.where("0 <= walk_start AND walk_start < walk_end"), "mapq"
        )
        .selectExpr(
            *READ_KEY,
            "mapq",
            "walk_start",
            "walk_end",
            "posexplode(walk) AS (step_no, step)",
        )
        .select("*", "step.*")
        .join(node_lengths(nodes), "node_id", "left")
        .withColumns(
            {
                "offset": F.sum("node_len").over(cumulative_window)
                - F.expr("node_len + bigint(walk_start)"),
                "span": F.expr("walk_end - walk_start"),
                "walk_len": F.sum("node_len").over(full_window),
                "broken": F.expr("max(node_len IS NULL OR rev IS NULL)").over(
                    full_window
                ),
                "next_id": F.lead("node_id").over(read_window),
                "next_rev": F.lead("rev").over(read_window),
            }
        )
    )
    return with_node_ranges(steps.where("NOT broken AND walk_end <= walk_len"))


def node_coverage(steps: DataFrame) -> DataFrame:
    """Count aligned bases per sample and node, in total and for reads that meet ``TRUSTED_MAPQ``."""
    totals = (
        steps.where("node_start < node_end")
        .groupBy("sample_id", "node_id", "node_len")
        .agg(
            *columns(
                "sum(node_end - node_start) AS bases",
                f"sum(if(mapq >= {TRUSTED_MAPQ}, node_end - node_start, 0)) AS bases_q20",
            )
        )
    )
    return totals.selectExpr(
        "sample_id", "node_id", "bases", "bases_q20", "bases / node_len AS mean_depth"
    )


def edge_coverage(steps: DataFrame) -> DataFrame:
    """Count read traversals per sample and canonical edge, in either direction."""
    traversals = steps.where("next_id IS NOT NULL").select(
        "sample_id", *canonical_edge("node_id", "rev", "next_id", "next_rev")
    )
    return traversals.groupBy("sample_id", *EDGE_KEY).agg(F.count("*").alias("n_reads"))


def _sum_depth_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group_keys = ["node_id", "sample_id", "start_pos"]
    for batch in batches:
        sums = (
            pa.table(batch)
            .group_by(group_keys, use_threads=False)
            .aggregate([("change", "sum")])
        )
        sorted_sums = sums.rename_columns([*group_keys, "change"]).sort_by(
            [(name, "ascending") for name in group_keys]
        )
        yield from sorted_sums.select(batch.schema.names).to_batches()


def base_coverage(steps: DataFrame) -> DataFrame:
    """Compute run-length encoded depth per sample and node, omitting zero-depth runs.

    Reads are first aggregated into one depth delta per position, so the window processes at most one row
    per base regardless of pileup depth. Each batch is pre-aggregated map-side, because Spark's own
    partial aggregates would be shuffled by position and then again by node.
    """
    node_window = Window.partitionBy("node_id", "sample_id").orderBy("start_pos")
    depth_deltas = steps.selectExpr(
        "sample_id",
        "node_id",
        "stack(2, node_start, 1L, node_end, -1L) AS (start_pos, change)",
    )
    return (
        depth_deltas.mapInArrow(_sum_depth_deltas, depth_deltas.schema)
        .repartition("node_id", "sample_id")
        .groupBy("sample_id", "node_id", "start_pos")
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
        .select(
            "sample_id",
            "node_id",
            "start_pos",
            F.lead("start_pos").over(node_window).alias("end_pos"),
            F.sum("change")
            .over(node_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("depth"),
        )
        .where("depth > 0")
    )


def project_onto_backbone(steps: DataFrame, backbone_nodes: DataFrame) -> DataFrame:
    """Project the aligned steps that cover backbone bases onto reference intervals ``[lo, hi)``."""
    return (
        steps.where("node_start < node_end")
        .join(prepare_for_skew_join(backbone_nodes), "node_id")
        .selectExpr(
            "*",
            "if(ref_rev, ref_end - node_end, ref_start + node_start) AS lo",
            "if(ref_rev, ref_end - node_start, ref_start + node_end) AS hi",
        )
    )


def reference_depth_windows(
    steps: DataFrame,
    samples: DataFrame,
    graph: Graph,
    reference: str,
    width: int = 1000,
) -> DataFrame:
    """Compute mean backbone depth per sample and reference window, and its ratio to the sample's overall mean."""

    def count_bases_per_window(
        intervals: DataFrame, output_col: str, *keys: str
    ) -> DataFrame:
        binned = explode_bins(intervals, ("lo", "hi"), width).withColumn(
            "start_pos", F.col("_bin") * width
        )
        overlap_length_sql = f"least(hi, start_pos + {width}) - greatest(lo, start_pos)"
        return binned.groupBy(*keys, "contig", "start_pos").agg(
            F.expr(f"sum({overlap_length_sql}) AS {output_col}")
        )

    ref_graph = graph.only_paths_of(reference).with_offsets()
    backbone_nodes = backbone(ref_graph, reference)
    backbone_length = (
        backbone_nodes.selectExpr("sum(ref_end - ref_start)").first()[0] or 0
    )
    windows = (
        explode_bins(path_lengths(ref_graph), ("0", "length"), width)
        .selectExpr("contig", f"_bin * {width} AS start_pos")
        .join(
            count_bases_per_window(
                backbone_nodes.selectExpr("contig", "ref_start AS lo", "ref_end AS hi"),
                "backbone_bp",
            ),
            ["contig", "start_pos"],
            "left",
        )
    )
    window_depths = materialize(
        count_bases_per_window(
            project_onto_backbone(steps, backbone_nodes), "depth_sum", "sample_id"
        )
    )
    sample_depths = window_depths.groupBy("sample_id").agg(
        F.expr(f"try_divide(sum(depth_sum), {backbone_length}) AS sample_depth")
    )
    return (
        fill_grid(windows, samples, window_depths)
        .fillna(0, ["backbone_bp", "depth_sum"])
        .join(sample_depths, "sample_id", "left")
        .withColumn("mean_depth", F.try_divide("depth_sum", "backbone_bp"))
        .selectExpr(
            "sample_id",
            "contig",
            "start_pos",
            "backbone_bp",
            "depth_sum",
            "mean_depth",
            "try_divide(mean_depth, sample_depth) AS depth_ratio",
        )
    )
