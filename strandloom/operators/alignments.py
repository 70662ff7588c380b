"""Validation and metrics for graph alignments: validity, mapping rates, linear positions and mate distances."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandloom.execution import materialize, prepare_for_skew_join, run_concurrently
from strandloom.functions.columns import columns
from strandloom.functions.walks import canonical_edge
from strandloom.operators.coverage import aligned_steps, deduplicate_alignments
from strandloom.operators.graph import Graph, node_lengths
from strandloom.operators.ordered import asof_join_nearest
from strandloom.operators.sites import backbone
from strandloom.schemas import EDGE_KEY, READ_KEY

CONFIDENT_MAPQ = 30
INVALID_STATUSES = ("bad_walk", "bad_range")


def alignment_status(
    reads: DataFrame, nodes: DataFrame, edges: DataFrame | None = None
) -> DataFrame:
    """Replace each distinct alignment's ``walk`` with the first ``status`` that applies.

    In order of precedence: ``unmapped``, ``bad_walk`` (no steps, or a step with an unknown node or orientation),
    ``bad_range``, ``off_graph`` (consecutive steps not connected by an edge; checked only if ``edges`` is
    given) and ``ok``.
    """
    group_cols = [name for name in reads.columns if name != "walk"]
    steps = (
        reads.selectExpr(
            *group_cols,
            "walk IS NULL AS unmapped",
            "inline_outer(arrays_zip(walk, slice(walk, 2, size(walk)))) AS (step, next)",
        )
        # Salt the null join keys of unmapped reads with ids that match no node, to avoid skew.
        .withColumn(
            "node_id",
            F.coalesce("step.node_id", -F.abs(F.hash(*READ_KEY).cast("bigint"))),
        ).join(node_lengths(nodes), "node_id", "left")
    )
    off_graph = "false"
    if edges is not None:
        known_edges = edges.select(
            *canonical_edge(), F.lit(True).alias("listed")
        ).distinct()
        edge_cols = canonical_edge("node_id", "step.rev", "next.node_id", "next.rev")
        steps = steps.select("*", *edge_cols).join(known_edges, list(EDGE_KEY), "left")
        off_graph = "max(next IS NOT NULL AND listed IS NULL)"
    within_walk = (
        "0 <= walk_start AND walk_start < walk_end AND walk_end <= sum(node_len)"
    )
    status = f"""CASE WHEN max(unmapped) THEN 'unmapped'
                      WHEN max(node_len IS NULL OR step.rev IS NULL) THEN 'bad_walk'
                      WHEN ({within_walk}) IS NOT TRUE THEN 'bad_range'
                      WHEN {off_graph} THEN 'off_graph'
                      ELSE 'ok' END AS status"""
    return steps.groupBy(*group_cols).agg(F.expr(status))


def validate_alignments(alignments: DataFrame, graph: Graph) -> DataFrame:
    """Return the ``status`` and input row count of each distinct alignment."""
    reads = alignments.groupBy(*READ_KEY, "walk", "walk_start", "walk_end").agg(
        F.count("*").alias("n_rows")
    )
    return alignment_status(reads, graph.nodes, graph.edges).select(
        *READ_KEY, "status", "n_rows"
    )


def mapping_summary(alignments: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute per-sample metrics: reads, valid and confident alignments, aligned bases, error rate and duplicates.

    Duplicates are alignments with the same mate number that start at the same base of the same walk.
    """
    reads = deduplicate_alignments(alignments, "edits", "mapq").withColumn(
        "walk_key", F.expr("unhex(md5(string(walk)))")
    )
    stats_by_start = (
        alignment_status(reads, nodes)
        .groupBy(
            "sample_id",
            "mate",
            "walk_key",
            "walk_start",
            F.expr("status = 'ok' AS sound"),
        )
        .agg(
            *columns(
                "count(*) AS n",
                f"count_if(mapq >= {CONFIDENT_MAPQ}) AS n_confident",
                "sum(bigint(walk_end) - walk_start) AS bases",
                "sum(edits) AS edits",
                "sum(bigint(walk_end) - walk_start) FILTER (WHERE edits IS NOT NULL) AS checked_bases",
            )
        )
    )
    return stats_by_start.groupBy("sample_id").agg(
        *columns(
            "sum(n) AS n_reads",
            "sum(if(sound, n, 0)) AS n_mapped",
            "sum(if(sound, n_confident, 0)) AS n_mapq30",
            "sum(if(sound, bases, 0)) AS aligned_bp",
            "sum(edits) FILTER (WHERE sound) / sum(checked_bases) FILTER (WHERE sound) AS edit_rate",
            "sum(if(sound, n - 1, 0)) AS n_duplicates",
        )
    )


def project_alignments(
    alignments: DataFrame, graph: Graph, reference: str
) -> DataFrame:
    """Project each valid alignment onto the reference contig and strand that contain most of its backbone bases."""
    has_bases = "node_start < node_end"
    candidates = (
        aligned_steps(alignments, graph.nodes)
        .join(prepare_for_skew_join(backbone(graph, reference)), "node_id", "left")
        .groupBy(
            *READ_KEY,
            *columns(
                f"if({has_bases}, contig, NULL) AS contig",
                f"if({has_bases}, rev != ref_rev, NULL) AS rev",
            ),
        )
        .agg(
            *columns(
                f"min(if(ref_rev, ref_end - node_end, ref_start + node_start)) FILTER (WHERE {has_bases}) AS ref_start",
                f"max(if(ref_rev, ref_end - node_start, ref_start + node_end)) FILTER (WHERE {has_bases}) AS ref_end",
                "sum(if(ref_rev IS NULL, 0, node_end - node_start)) AS ref_bp",
            )
        )
    )
    rank_window = Window.partitionBy("read_id", "mate", "sample_id").orderBy(
        F.desc("ref_bp"), "contig", "rev"
    )
    return (
        candidates.withColumn("rank", F.row_number().over(rank_window))
        .where("rank = 1")
        .drop("rank")
    )


def _order_by_visit_count(pairs: DataFrame, graph: Graph) -> DataFrame:
    """Label each pair's positions ``rare`` and ``common``, by how often paths visit their nodes."""
    visit_counts = prepare_for_skew_join(graph.steps.groupBy("node_id").count())
    with_counts = pairs
    for side in ("a", "b"):
        with_counts = with_counts.withColumn("node_id", F.col(f"{side}.node_id")).join(
            visit_counts.toDF("node_id", f"{side}_visits"), "node_id", "left"
        )
    ordered_pairs = with_counts.selectExpr(
        *pairs.columns,
        "if(a_visits <= b_visits, a, b) AS rare",
        "if(a_visits <= b_visits, b, a) AS common",
    )
    return ordered_pairs.selectExpr(
        "*", "rare.node_id AS rare_node", "common.node_id AS common_node"
    )


def _find_closest_layouts(node_pairs: DataFrame, graph: Graph) -> DataFrame:
    """For each node pair, count the paths that visit both nodes and find the ``layouts`` of their closest visits.

    A layout consists of the orientations of two visits and the ``shift`` between their start positions. For each
    pair of orientations, only the smallest shift in each direction is needed.
    """
    visits = graph.steps.select("node_id", "path", "start_pos", "rev")
    rare_visits = node_pairs.join(
        visits.withColumnRenamed("node_id", "rare_node"), "rare_node"
    )
    common_visits = visits.withColumnRenamed("node_id", "common_node").join(
        node_pairs, "common_node", "left_semi"
    )
    gap_specs = {
        f"gap_{i}": spec
        for i, spec in enumerate(product((False, True), (False, True), (1, -1)))
    }
    gap_exprs = (
        f"min(abs(shift)) FILTER (WHERE rev = {rare_rev} AND other.rev = {common_rev} AND sign(shift) = {sign}) AS {gap_col}"
        for gap_col, (rare_rev, common_rev, sign) in gap_specs.items()
    )
    layout_exprs = (
        f"struct({rare_rev} AS here_rev, {common_rev} AS there_rev, {sign} * min({gap_col}) AS shift)"
        for gap_col, (rare_rev, common_rev, sign) in gap_specs.items()
    )
    return (
        asof_join_nearest(
            rare_visits, common_visits, ["common_node", "path"], "start_pos"
        )
        .selectExpr("*", "stack(2, before, after) AS other")
        .where("other IS NOT NULL")
        .withColumn("shift", F.expr("other.start_pos - start_pos"))
        .groupBy(*node_pairs.columns, "path")
        .agg(*columns(*gap_exprs))
        .groupBy(*node_pairs.columns)
        .agg(
            *columns(
                "count(*) AS n_paths",
                f"filter(array({', '.join(layout_exprs)}), layout -> layout.shift IS NOT NULL) AS layouts",
            )
        )
    )


def node_distances(pairs: DataFrame, graph: Graph) -> DataFrame:
    """Add the minimum ``distance`` between two graph positions along any path, and the ``n_paths`` containing both.

    Columns ``a`` and ``b`` hold the positions as ``struct<node_id, offset, node_len>``. Nodes in
    repeats have many visits, so visits are never cross-joined. Each visit of the rarer node looks up
    only the nearest visit of the other node in each direction, once per distinct node pair.
    """

    def oriented_offset(position: str, rev_field: str) -> str:
        return f"if(layout.{rev_field}, {position}.node_len - 1 - {position}.offset, {position}.offset)"

    def min_distance(source: str, target: str) -> str:
        distance = f"abs(layout.shift + {oriented_offset(target, 'there_rev')} - {oriented_offset(source, 'here_rev')})"
        return f"array_min(transform(layouts, layout -> {distance}))"

    offset_graph, ordered_pairs = run_concurrently(
        graph.spark,
        graph.with_offsets,
        lambda: materialize(_order_by_visit_count(pairs, graph)),
    )
    join_keys = ["rare_node", "common_node"]
    # Two positions on the same node may fall within a single visit, or on two visits in either order.
    same_node_distance = f"""CASE WHEN rare_node = common_node AND n_paths > 0
                           THEN least(abs(a.offset - b.offset), {min_distance("common", "rare")}) END"""
    layouts = _find_closest_layouts(
        ordered_pairs.select(*join_keys).distinct(), offset_graph
    )
    return ordered_pairs.join(
        prepare_for_skew_join(layouts), join_keys, "left"
    ).selectExpr(
        *pairs.columns,
        f"least({min_distance('rare', 'common')}, {same_node_distance}) AS distance",
        "coalesce(n_paths, 0) AS n_paths",
    )


def mate_distances(alignments: DataFrame, graph: Graph) -> DataFrame:
    """Compute the distance between the mates' first aligned bases for each read pair with two valid alignments."""
    first_bases = aligned_steps(alignments, graph.nodes).where(
        "offset <= 0 AND node_start < node_end"
    )

    def position_expr(mate: int) -> str:
        fields = {
            "node_id": "node_id",
            "offset": "if(rev, node_end - 1, node_start)",
            "node_len": "node_len",
        }
        return (
            "struct("
            + ", ".join(
                f"max({expr}) FILTER (WHERE mate = {mate}) AS {name}"
                for name, expr in fields.items()
            )
            + ")"
        )

    pairs = first_bases.groupBy("sample_id", "read_id").agg(
        *columns(f"{position_expr(1)} AS a", f"{position_expr(2)} AS b")
    )
    return node_distances(
        pairs.where("a.node_id IS NOT NULL AND b.node_id IS NOT NULL"), graph
    ).drop("a", "b")


def fragment_length_quantiles(
    distances: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate fragment length percentiles per sample, using a mergeable sketch with a rank error of 0.01%."""
    quantiles = (
        distances.where("distance IS NOT NULL")
        .groupBy("sample_id")
        .agg(
            F.count("*").alias("n_fragments"),
            F.percentile_approx(
                F.col("distance") + 1,
                [percentile / 100 for percentile in percentiles],
                10_000,
            ).alias("fragment_len"),
        )
        .withColumn("percentile", F.lit(list(percentiles)))
    )
    return quantiles.select(
        "sample_id", "n_fragments", F.inline(F.arrays_zip("percentile", "fragment_len"))
    ).select("sample_id", "percentile", "n_fragments", "fragment_len")
