"""Transcripts and the spliced graph, which adds splice junctions as edges and transcripts as paths.

A *transcript* is the set of placed exons that share a contig, a strand and a parent. Its *blocks* are the
maximal contiguous intervals that they cover, and a *junction* connects two consecutive blocks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandloom.execution import (
    materialize,
    write_with_metrics,
    prepare_for_skew_join,
    run_concurrently,
)
from strandloom.functions.columns import columns
from strandloom.functions.gff import get_attribute
from strandloom.functions.walks import canonical_edge, path_in_genome
from strandloom.operators import ordered
from strandloom.operators.annotation import SPAN_COLUMNS, span_pieces
from strandloom.operators.graph import Graph, number_steps, path_edges
from strandloom.operators.intervals import merge_overlaps, overlap_join
from strandloom.schemas import EDGE_KEY

TRANSCRIPT_KEYS = ["seqid", "strand", "transcript_id"]

# Genome name used for transcript paths.
TRANSCRIPTOME = "transcriptome"


def get_transcript_exons(placed_features: DataFrame) -> DataFrame:
    """Return the distinct exon spans of each transcript. An exon with several parents is assigned to each."""
    parents = F.array_remove(F.split(get_attribute("attributes", "Parent"), ","), "")
    exons = placed_features.where("type = 'exon' AND strand IN ('+', '-')").withColumn(
        "transcript_id", F.explode(parents)
    )
    return exons.select(*TRANSCRIPT_KEYS, *SPAN_COLUMNS).distinct()


def transcript_blocks(exons: DataFrame) -> DataFrame:
    """Merge each transcript's overlapping or adjacent exons into blocks and return their spans."""
    keys = [*TRANSCRIPT_KEYS, "source_path"]
    padded_spans = exons.selectExpr(
        *keys, "span_start AS lo", "span_end + 1 AS hi", "1 AS weight"
    )
    return merge_overlaps(padded_spans, keys).selectExpr(
        *keys, "lo AS span_start", "hi - 1 AS span_end"
    )


def with_transcript_path(blocks: DataFrame) -> DataFrame:
    """Add the transcript's ``path`` name, URL-encoding the ids so that they cannot break a file format."""
    encoded_ids = (
        F.replace(F.url_encode(name), F.lit("+"), F.lit("%20"))
        for name in ("seqid", "transcript_id")
    )
    return blocks.withColumn(
        "path",
        F.concat(
            F.lit(f"{TRANSCRIPTOME}#0#"), F.concat_ws(":", *encoded_ids, "strand")
        ),
    )


def split_nodes(graph: Graph, blocks: DataFrame, source_genome: str) -> DataFrame:
    """Split nodes at block boundaries into *pieces*, each spanning ``node_start`` to ``node_end`` of ``old_node_id``.

    Every node is returned, and its first piece keeps its id, so references to unsplit nodes remain valid.
    """
    boundaries = span_pieces(blocks, graph, source_genome).selectExpr(
        "node_id AS old_node_id",
        "end_pos - start_pos AS node_len",
        "explode(array(node_start, node_end)) AS cut",
    )
    (old_nodes, max_node_id), split_points = run_concurrently(
        graph.spark,
        lambda: write_with_metrics(
            graph.nodes.toDF("old_node_id", "seq"), "coalesce(max(old_node_id), 0)"
        ),
        lambda: materialize(
            boundaries.where("0 < cut AND cut < node_len")
            .select("old_node_id", "cut")
            .distinct()
        ),
    )
    new_nodes = ordered.number_rows(
        split_points, ["old_node_id", "cut"], "node_id", first=max_node_id + 1
    )
    node_window = Window.partitionBy("old_node_id").orderBy("cut")
    return (
        old_nodes.selectExpr("old_node_id", "0 AS cut", "old_node_id AS node_id")
        .unionByName(new_nodes)
        .withColumn("next_cut", F.lead("cut").over(node_window))
        .join(old_nodes, "old_node_id")
        .selectExpr(
            "*",
            "cut AS node_start",
            "coalesce(next_cut, octet_length(seq)) AS node_end",
        )
        .selectExpr(
            "node_id",
            "substr(seq, cut + 1, node_end - cut) AS seq",
            "old_node_id",
            "node_start",
            "node_end",
        )
    )


def _remap_steps_to_pieces(graph: Graph, pieces: DataFrame) -> DataFrame:
    return (
        graph.steps.withColumnRenamed("node_id", "old_node_id")
        .join(pieces.drop("seq"), "old_node_id")
        .selectExpr(
            "path",
            "node_id",
            "rev",
            "if(rev, end_pos - node_end, start_pos + node_start) AS start_pos",
            "if(rev, end_pos - node_start, start_pos + node_end) AS end_pos",
        )
    )


def _remap_edges_to_pieces(edges: DataFrame, pieces: DataFrame) -> DataFrame:
    """Remap edge endpoints to the first or last piece of their nodes. Edges referencing unknown nodes are dropped."""
    end_pieces = pieces.groupBy("old_node_id").agg(
        *(agg_fn("node_id", "node_start") for agg_fn in (F.min_by, F.max_by))
    )
    return (
        edges.join(
            prepare_for_skew_join(end_pieces.toDF("src", "src_first", "src_last")),
            "src",
        )
        .join(
            prepare_for_skew_join(end_pieces.toDF("dst", "dst_first", "dst_last")),
            "dst",
        )
        .select(
            *canonical_edge(
                src="if(src_rev, src_first, src_last)",
                dst="if(dst_rev, dst_last, dst_first)",
            )
        )
    )


def _transcript_steps(blocks: DataFrame, source_steps: DataFrame) -> DataFrame:
    """Build the steps of the transcript paths. ``opens`` flags the first step of each block."""
    steps = source_steps.selectExpr(
        "path AS source_path", "node_id", "rev", "start_pos AS lo", "end_pos AS hi"
    )
    block_steps = overlap_join(
        with_transcript_path(blocks),
        steps,
        ["source_path"],
        ("span_start", "span_end"),
        ("lo", "hi"),
    )
    oriented = block_steps.selectExpr(
        "path",
        "node_id",
        "rev != (strand = '-') AS rev",
        "if(strand = '-', -hi, lo) AS place",
        "hi - lo AS node_len",
        "if(strand = '-', hi = span_end, lo = span_start) AS opens",
    )
    numbered = ordered.running_totals(
        materialize(oriented),
        ["path"],
        "place",
        {"step_no": "1", "start_pos": "node_len"},
    )
    position_exprs = "start_pos", "start_pos + node_len AS end_pos"
    return numbered.selectExpr(
        "path", "step_no", "node_id", "rev", *position_exprs, "opens"
    )


def splice_graph(
    graph: Graph, blocks: DataFrame, pieces: DataFrame, source_genome: str
) -> tuple[Graph, DataFrame]:
    """Return the spliced graph and its junctions.

    The graph has ``pieces`` as nodes, and all original paths and edges plus those of the transcripts.
    A junction is keyed by the ``path`` and ``step_no`` where it ends, and is ``known`` if the original graph had it.
    """
    old_steps = number_steps(_remap_steps_to_pieces(graph, pieces))
    old_edges, new_steps = run_concurrently(
        graph.spark,
        lambda: materialize(
            _remap_edges_to_pieces(graph.edges, pieces)
            .unionByName(path_edges(old_steps))
            .distinct()
        ),
        lambda: materialize(
            _transcript_steps(blocks, old_steps.where(path_in_genome(source_genome)))
        ),
    )
    junctions = materialize(
        ordered.with_neighbours(
            new_steps, ["path"], "step_no", ["node_id", "rev"], "opens AND step_no > 0"
        )
        .select(
            "path",
            "step_no",
            *canonical_edge("previous.node_id", "previous.rev", "node_id", "rev"),
        )
        .join(old_edges.withColumn("known", F.lit(True)), list(EDGE_KEY), "left")
        .select("path", "step_no", *EDGE_KEY, *columns("known IS NOT NULL AS known"))
    )
    edges = old_edges.unionByName(
        junctions.where("NOT known").select(*EDGE_KEY).distinct()
    )
    return (
        Graph(
            pieces.select("node_id", "seq"),
            edges,
            old_steps.unionByName(new_steps.drop("opens")),
        ),
        junctions,
    )
