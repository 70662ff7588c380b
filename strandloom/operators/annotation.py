"""Project the source genome's gene annotations onto graph nodes.

Genes, transcripts and exons often cover exactly the same bases. Results are therefore computed once per
distinct *span* (an interval on a source path) and joined back to the features at the end. A *piece* is
a span's overlap with one step of its path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.execution import materialize, prepare_for_skew_join
from strandloom.functions.columns import columns
from strandloom.functions.walks import format_step
from strandloom.operators import ordered
from strandloom.operators.graph import (
    Graph,
    path_ranges,
    step_offsets,
    with_segment_names,
)
from strandloom.operators.grids import fill_grid
from strandloom.operators.intervals import overlap_join

SPAN_COLUMNS = ("span_start", "span_end", "source_path")


def locate_features(features: DataFrame, graph: Graph, source: str) -> DataFrame:
    """Add each feature's span, and set ``problem`` if its contig is unknown or no path contains its full range."""
    path_ranges_agg = F.expr(
        "collect_list(struct(path, path_start, path_end)) AS _pieces"
    )
    contigs = (
        path_ranges(graph.only_paths_of(source))
        .where(F.col("path").startswith(f"{source}#0#"))
        .groupBy(F.col("contig").alias("seqid"))
        .agg(path_ranges_agg)
    )
    containing_path = "array_min(filter(_pieces, piece -> piece.path_start <= start_pos AND end_pos <= piece.path_end).path)"
    problem = """CASE WHEN _pieces IS NULL THEN 'unknown_contig'
                      WHEN span_end > array_max(_pieces.path_end) THEN 'beyond_contig_end'
                      WHEN source_path IS NULL THEN 'outside_walks' END"""
    return (
        features.join(prepare_for_skew_join(contigs), "seqid", "left")
        .withColumns(
            {
                "source_path": F.expr(containing_path),
                "span_start": F.col("start_pos"),
                "span_end": F.col("end_pos"),
            }
        )
        .withColumn("problem", F.expr(problem))
        .drop("_pieces")
    )


def place_features(features: DataFrame, graph: Graph, source: str) -> DataFrame:
    """Return the features contained in a path of the source genome, with their span columns."""
    return (
        locate_features(features, graph, source)
        .where("problem IS NULL")
        .drop("problem")
    )


def span_pieces(placed_features: DataFrame, graph: Graph, source: str) -> DataFrame:
    """Split each distinct span into pieces, with their ranges on the source path and on the node's forward strand."""
    steps = step_offsets(graph.only_paths_of(source)).withColumnRenamed(
        "path", "source_path"
    )
    spans = placed_features.select(*SPAN_COLUMNS).distinct()
    return (
        overlap_join(
            spans,
            steps,
            ["source_path"],
            ("span_start", "span_end"),
            ("start_pos", "end_pos"),
        )
        .selectExpr(
            "*",
            "greatest(span_start, start_pos) AS ref_start",
            "least(span_end, end_pos) AS ref_end",
        )
        .selectExpr(
            "*",
            "int(if(rev, end_pos - ref_end, ref_start - start_pos)) AS node_start",
            "int(if(rev, end_pos - ref_start, ref_end - start_pos)) AS node_end",
        )
    )


def _span_extents(pieces: DataFrame) -> DataFrame:
    """Return each span's first step and the overall start and end positions of the steps it overlaps."""
    return pieces.groupBy(*SPAN_COLUMNS).agg(
        *columns(
            "min(step_no) AS first_step",
            "min(start_pos) AS walk_from",
            "max(end_pos) AS walk_to",
        )
    )


def project_features(
    placed_features: DataFrame, graph: Graph, source: str
) -> DataFrame:
    """Return the node ranges that each feature covers, numbered in path order."""
    pieces = materialize(span_pieces(placed_features, graph, source))
    numbered_pieces = pieces.join(
        prepare_for_skew_join(_span_extents(pieces)), list(SPAN_COLUMNS)
    ).selectExpr(
        *SPAN_COLUMNS,
        "int(step_no - first_step + 1) AS piece_no",
        "node_id",
        "rev",
        "node_start",
        "node_end",
    )
    return (
        placed_features.select("line_no", *SPAN_COLUMNS)
        .join(prepare_for_skew_join(numbered_pieces), list(SPAN_COLUMNS))
        .drop(*SPAN_COLUMNS)
    )


def feature_walks(placed_features: DataFrame, graph: Graph, source: str) -> DataFrame:
    """Convert each feature to a graph walk and a range within that walk's sequence."""
    pieces = materialize(span_pieces(placed_features, graph, source))
    steps = with_segment_names(pieces, graph).withColumn(
        "walk", format_step("segment", "rev")
    )
    walks = ordered.concat_in_order(steps, SPAN_COLUMNS, "step_no", ["walk"])
    return placed_features.join(
        prepare_for_skew_join(walks.join(_span_extents(pieces), list(SPAN_COLUMNS))),
        list(SPAN_COLUMNS),
    ).selectExpr(
        "line_no",
        "id AS feature_id",
        "strand",
        "walk",
        "walk_to - walk_from AS walk_len",
        "span_start - walk_from AS walk_start",
        "span_end - walk_from AS walk_end",
    )


def gene_coverage(
    genes: DataFrame,
    depth_runs: DataFrame,
    samples: DataFrame,
    graph: Graph,
    source: str,
    min_covered: int = 80,
) -> DataFrame:
    """Compute read coverage per gene and sample. A gene is ``present`` if at least ``min_covered`` percent is covered."""
    piece_counts = (
        span_pieces(genes, graph, source)
        .groupBy(*SPAN_COLUMNS, "node_id", "node_start", "node_end")
        .count()
    )
    # Deduplicate node ranges so that coverage is computed once for a range shared by many genes.
    node_ranges = piece_counts.select("node_id", "node_start", "node_end").distinct()
    overlap_bp = "least(end_pos, node_end) - greatest(start_pos, node_start)"
    range_coverage = (
        overlap_join(
            depth_runs,
            node_ranges,
            ["node_id"],
            ("start_pos", "end_pos"),
            ("node_start", "node_end"),
        )
        .groupBy("sample_id", *node_ranges.columns)
        .agg(
            *columns(
                f"sum({overlap_bp}) AS covered", f"sum(({overlap_bp}) * depth) AS bases"
            )
        )
    )
    span_coverage = (
        range_coverage.join(piece_counts, node_ranges.columns)
        .groupBy("sample_id", *SPAN_COLUMNS)
        .agg(
            *columns(
                "sum(covered * count) AS covered_bp", "sum(bases * count) AS bases"
            )
        )
    )
    return (
        fill_grid(
            genes.selectExpr(
                "line_no", *SPAN_COLUMNS, "span_end - span_start AS gene_bp"
            ),
            samples,
            span_coverage,
        )
        .fillna(0)
        .selectExpr(
            "sample_id",
            "line_no",
            "gene_bp",
            "covered_bp",
            "bases / gene_bp AS mean_depth",
            f"100 * covered_bp >= {min_covered} * gene_bp AS present",
        )
    )
