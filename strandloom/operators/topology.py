"""Sequence graph topology: connected components, distances from the reference, and unbranched chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.execution import materialize, prepare_for_skew_join
from strandloom.functions.columns import columns
from strandloom.functions.dna import orient_sequence
from strandloom.functions.walks import canonical_edge, path_in_genome
from strandloom.operators.graph import (
    Graph,
    get_valid_edges,
    node_lengths,
    number_steps,
    path_edge_traversals,
    step_offsets,
    visited_nodes,
)
from strandloom.operators.ordered import ordered_concat_agg
from strandloom.operators.sequences import TILE_SIZE
from strandloom.operators.traversal import Blocks, connected_components, nearest_sources
from strandloom.schemas import EDGE_KEY

_JUMPS_PER_PASS = 3


def graph_components(graph: Graph, reference: str) -> DataFrame:
    """Label each node with its connected component's id (minimum node id), size and reference path count."""
    labels = connected_components(
        get_valid_edges(graph).selectExpr("src AS u", "dst AS v")
    ).toDF("node_id", "label")
    nodes = materialize(
        node_lengths(graph.nodes)
        .join(labels, "node_id", "left")
        .withColumn("label", F.coalesce("label", "node_id"))
    )
    sizes = nodes.groupBy("label").agg(
        *columns(
            "min(node_id) AS component",
            "count(*) AS n_nodes",
            "sum(node_len) AS total_bp",
        )
    )
    ref_path_counts = (
        graph.steps.where(path_in_genome(reference))
        .join(nodes, "node_id")
        .groupBy("label")
        .agg(F.count_distinct("path").alias("n_ref_paths"))
    )
    components = sizes.join(ref_path_counts, "label", "left").fillna(0)
    return nodes.join(materialize(components), "label").select(
        "node_id", "component", "n_nodes", "total_bp", "n_ref_paths"
    )


def distance_to_reference(graph: Graph, reference: str) -> DataFrame:
    """Find the nearest reference node and hop count for each non-reference node, breaking ties by smallest id."""
    ref_nodes = visited_nodes(graph.only_paths_of(reference)).withColumn(
        "on_reference", F.lit(True)
    )
    nodes = prepare_for_skew_join(
        graph.nodes.select("node_id").join(ref_nodes, "node_id", "left").fillna(False)
    )
    edges_to_non_ref = materialize(
        graph.edges.where("src != dst")
        .selectExpr("stack(2, src, dst, dst, src) AS (u, v)")
        .distinct()
        .join(
            nodes.where("NOT on_reference").selectExpr("node_id AS v"), "v", "left_semi"
        )
        .join(nodes.withColumnRenamed("node_id", "u"), "u")
    )
    # Removing the reference nodes splits the graph into many small connected components.
    seeds = edges_to_non_ref.where("on_reference").selectExpr(
        "v AS vertex", "1 AS hops", "u AS source"
    )
    nearest = nearest_sources(
        Blocks.of(edges_to_non_ref.where("NOT on_reference")), seeds
    ).withColumnRenamed("vertex", "node_id")
    return (
        nodes.where("NOT on_reference")
        .join(nearest, "node_id", "left")
        .selectExpr("node_id", "int(hops) AS hops", "source AS nearest_node")
    )


def _mergeable_links(graph: Graph) -> DataFrame:
    """Return each mergeable edge in both directions, as signed node ids ``(here, there)``; negative means reverse.

    A signed id also identifies the node's exit side. An edge is mergeable if it is the only edge on
    both sides it connects, no path ends at either side, and it is not a self-loop.
    """

    def signed_id_sql(node: str, rev: str) -> str:
        return f"if({rev}, -{node}, {node})"

    src_side = signed_id_sql("src", "src_rev")
    dst_side = f"-{signed_id_sql('dst', 'dst_rev')}"
    edges = get_valid_edges(graph).unionByName(
        path_edge_traversals(graph.steps).select(*EDGE_KEY)
    )
    signed_step = signed_id_sql("node_id", "rev")
    path_ends = graph.steps.groupBy("path").agg(
        F.expr(
            f"array(-min_by({signed_step}, step_no), max_by({signed_step}, step_no)) AS ends"
        )
    )
    degree_one_sides = (
        edges.selectExpr(
            f"stack(2, {src_side}, {dst_side}, {dst_side}, {src_side}) AS (side, facing)"
        )
        .unionByName(path_ends.selectExpr("explode(ends) AS side", "0L AS facing"))
        .groupBy("side")
        .agg(*columns("min(facing) AS facing", "max(facing) AS last_facing"))
        .where("facing = last_facing AND facing != 0 AND abs(facing) != abs(side)")
    )
    mutual_pairs = (
        degree_one_sides.groupBy(
            *columns("least(side, facing) AS a", "greatest(side, facing) AS b")
        )
        .count()
        .where("count = 2")
    )
    return mutual_pairs.selectExpr("stack(2, a, -b, b, -a) AS (here, there)")


def _traverse_chains(links: DataFrame, lengths: DataFrame) -> DataFrame:
    """Traverse from each linked signed node to the end of its chain using pointer jumping.

    ``bp`` counts the downstream bases. ``low`` is the downstream step with the smallest node id, with that node's
    length and the bases up to its end. A walk that reaches the same ``low`` twice is on a cycle, flagged as ``ring``.
    """
    active_walks = materialize(
        links.join(lengths, F.abs("there") == F.col("node_id")).selectExpr(
            "here",
            "there",
            "bigint(node_len) AS bp",
            "struct(there AS step, node_len, bigint(node_len) AS bp) AS low",
            "false AS ring",
        )
    )
    finished_walks = active_walks.limit(0)
    downstream_min_sql = "struct(far.low.step, far.low.node_len, bp + far.low.bp AS bp)"
    while not active_walks.isEmpty():
        successors = active_walks.unionByName(finished_walks).selectExpr(
            "here AS via", "struct(there, bp, low) AS far"
        )
        for _ in range(_JUMPS_PER_PASS):
            # Finished walks join to themselves as a no-op, which avoids skew on a shared null join key.
            active_walks = (
                active_walks.withColumn("via", F.coalesce("there", "here"))
                .join(successors, "via", "left")
                .withColumn("far", F.when(F.isnotnull("there"), F.col("far")))
                .selectExpr(
                    "here",
                    "if(far.low.step = low.step, NULL, far.there) AS there",
                    "bp + coalesce(far.bp, 0) AS bp",
                    f"if(abs(far.low.step) < abs(low.step), {downstream_min_sql}, low) AS low",
                    "ring OR far.low.step <=> low.step AS ring",
                )
            )
        walks = materialize(active_walks)
        active_walks = walks.where("there IS NOT NULL")
        finished_walks = finished_walks.unionByName(walks.where("there IS NULL"))
    return finished_walks


def compact_chains(graph: Graph) -> DataFrame:
    """Return each node's unbranched chain, identified by its smallest node id, and the node's offset in it.

    A chain is oriented so that the node with the smallest id is forward, and a cycle starts at that node.
    """
    lengths = node_lengths(graph.nodes)
    chain_walks = _traverse_chains(_mergeable_links(graph), lengths)
    return (
        lengths.join(
            chain_walks.where("here > 0").selectExpr(
                "here AS node_id", "struct(bp, low, ring) AS right"
            ),
            "node_id",
            "left",
        )
        .join(
            chain_walks.where("here < 0").selectExpr(
                "-here AS node_id", "struct(bp, low, ring) AS left"
            ),
            "node_id",
            "left",
        )
        .withColumn(
            "chain_id",
            F.expr("least(node_id, abs(right.low.step), abs(left.low.step))"),
        )
        .withColumn(
            "rev",
            F.expr(
                "chain_id != node_id AND (right.low.step <=> -chain_id OR left.low.step <=> chain_id)"
            ),
        )
        .selectExpr(
            "node_id",
            "chain_id",
            "rev",
            """CASE WHEN right.ring AND chain_id = node_id THEN 0
                    WHEN right.ring THEN if(rev, right, left).low.bp
                    ELSE coalesce(if(rev, right, left).bp, 0) END AS start_pos""",
            """CASE WHEN right.ring AND chain_id = node_id THEN right.low.bp
                    WHEN right.ring THEN left.low.bp + node_len + right.low.bp - right.low.node_len
                    ELSE coalesce(left.bp, 0) + node_len + coalesce(right.bp, 0) END AS chain_bp""",
        )
    )


def compact_graph(graph: Graph) -> Graph:
    """Merge unbranched chains into longer nodes. Every path keeps its sequence, in fewer steps.

    Nodes that start in the same ``TILE_SIZE``-base tile of a chain are merged under their smallest id.
    """
    tile_window = f"OVER (PARTITION BY chain_id, start_pos div {TILE_SIZE})"
    node_mapping = materialize(
        compact_chains(graph).selectExpr(
            "node_id",
            "start_pos AS place",
            f"""struct(min(node_id) {tile_window} AS id, rev,
                       start_pos = min(start_pos) {tile_window} AS is_first,
                       start_pos = max(start_pos) {tile_window} AS is_last) AS merged""",
        )
    )

    def is_entry_sql(merged: str, rev: str) -> str:
        return f"if(({rev}) = {merged}.rev, {merged}.is_first, {merged}.is_last)"

    nodes = materialize(
        graph.nodes.join(node_mapping, "node_id")
        .withColumn("seq", orient_sequence("seq", "merged.rev"))
        .groupBy(F.col("merged.id").alias("node_id"))
        .agg(ordered_concat_agg("place", "seq").alias("seq"))
    )
    edges = (
        graph.edges.join(
            node_mapping.selectExpr("node_id AS src", "merged AS a"), "src"
        )
        .join(node_mapping.selectExpr("node_id AS dst", "merged AS b"), "dst")
        .where(f"{is_entry_sql('a', 'NOT src_rev')} AND {is_entry_sql('b', 'dst_rev')}")
        .select(
            *canonical_edge("a.id", "(src_rev != a.rev)", "b.id", "(dst_rev != b.rev)")
        )
        .distinct()
    )
    steps = (
        step_offsets(graph)
        .join(node_mapping, "node_id")
        .where(is_entry_sql("merged", "rev"))
        .selectExpr(
            "path", "merged.id AS node_id", "rev != merged.rev AS rev", "start_pos"
        )
        .join(node_lengths(nodes), "node_id")
        .withColumn("end_pos", F.expr("start_pos + node_len"))
    )
    return Graph(nodes, edges, number_steps(steps))
