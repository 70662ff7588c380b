"""Sequence graph model (nodes, edges and steps DataFrames) and its core queries."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strandloom.errors import InputError
from strandloom.execution import materialize, prepare_for_skew_join
from strandloom.functions.columns import columns
from strandloom.functions.dna import orient_sequence
from strandloom.functions.walks import (
    canonical_edge,
    path_in_genome,
    path_contig,
    path_genome,
    path_hap,
    path_parts,
    format_step,
)
from strandloom.operators import ordered
from strandloom.operators.sequences import (
    TILE_SIZE,
    digest_in_order,
    retile,
    sequence_digests,
)
from strandloom.schemas import EDGE_KEY


@dataclass(frozen=True)
class Graph:
    """A bidirected graph: ``nodes`` store sequences, ``edges`` connect them and ``steps`` define the contig paths.

    Steps may include the offset columns ``start_pos`` and ``end_pos``. Stored graphs always have them; for other
    graphs, operators compute them on demand. Offsets are relative to the start of the contig, so a path that
    covers only part of a contig may not start at 0. If the source file's segments are not simply numbered,
    ``names`` maps each node to its original ``segment`` name.
    """

    nodes: DataFrame
    edges: DataFrame
    steps: DataFrame
    names: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.nodes.sparkSession

    @property
    def has_offsets(self) -> bool:
        return "start_pos" in self.steps.columns

    def only_paths_of(self, genome: str) -> "Graph":
        """Filter the paths to one genome, leaving nodes and edges unchanged."""
        return replace(self, steps=self.steps.where(path_in_genome(genome)))

    def with_offsets(self) -> "Graph":
        """Return the graph with step offsets, computing and materializing them for reuse if missing."""
        return (
            self
            if self.has_offsets
            else replace(self, steps=materialize(step_offsets(self)))
        )


def node_lengths(nodes: DataFrame) -> DataFrame:
    """Project nodes to ``(node_id, node_len)``, the only columns most joins need."""
    return nodes.selectExpr("node_id", "octet_length(seq) AS node_len")


def steps_with_node_lengths(graph: Graph) -> DataFrame:
    """Return the steps with a ``node_len`` column."""
    if graph.has_offsets:
        return graph.steps.selectExpr("*", "int(end_pos - start_pos) AS node_len")
    return graph.steps.join(node_lengths(graph.nodes), "node_id", "left")


def step_offsets(graph: Graph) -> DataFrame:
    """Return each step with the half-open base interval it covers on its path."""
    if graph.has_offsets:
        return graph.steps
    offsets = ordered.running_totals(
        steps_with_node_lengths(graph), ["path"], "step_no", {"start_pos": "node_len"}
    )
    return offsets.selectExpr(
        "path",
        "step_no",
        "node_id",
        "rev",
        "start_pos",
        "start_pos + node_len AS end_pos",
    )


def number_steps(steps: DataFrame) -> DataFrame:
    """Build the steps table of a new graph by assigning ``step_no`` in offset order within each path."""
    numbered = ordered.running_totals(
        materialize(steps), ["path"], "start_pos", {"step_no": "1"}
    )
    return materialize(
        numbered.select("path", "step_no", "node_id", "rev", "start_pos", "end_pos")
    )


def genomes(graph: Graph) -> DataFrame:
    """Return the distinct genomes that have at least one path."""
    return graph.steps.select(path_genome()).distinct()


def haplotypes(graph: Graph) -> DataFrame:
    """Return the distinct ``(genome, hap)`` pairs that have at least one path."""
    return graph.steps.select(path_genome(), path_hap()).distinct()


def require_genomes(graph: Graph, names: Iterable[str]) -> None:
    """Raise ``InputError`` if any of the named genomes has no path."""
    required = set(names)
    found = {
        row.genome
        for row in genomes(graph).where(F.col("genome").isin(*required)).collect()
    }
    if required - found:
        raise InputError(
            f"the graph has no path for genome {', '.join(sorted(required - found))}"
        )


def select_genomes(graph: Graph, source: str, targets: Sequence[str] = ()) -> Graph:
    """Filter the paths to the source and target genomes, or keep all genomes if ``targets`` is empty."""
    require_genomes(graph, [source, *targets])
    if not targets:
        return graph
    return replace(graph, steps=graph.steps.where(path_genome().isin(source, *targets)))


def get_valid_edges(graph: Graph) -> DataFrame:
    """Return the distinct canonical edges whose endpoints both exist."""
    edges = graph.edges.select(*canonical_edge()).distinct()
    for endpoint in ("src", "dst"):
        edges = edges.join(
            graph.nodes.selectExpr(f"node_id AS {endpoint}"), endpoint, "left_semi"
        )
    return edges.select(*EDGE_KEY)


def visited_subgraph(graph: Graph) -> Graph:
    """Drop the nodes that no path visits, along with their incident edges."""
    subgraph = replace(
        graph,
        nodes=materialize(
            graph.nodes.join(visited_nodes(graph), "node_id", "left_semi")
        ),
    )
    return replace(subgraph, edges=get_valid_edges(subgraph))


def visited_nodes(graph: Graph) -> DataFrame:
    """Return the distinct ``node_id`` values visited by any path."""
    return graph.steps.select("node_id").distinct()


def path_edge_traversals(steps: DataFrame) -> DataFrame:
    """Return the path and canonical edge for each pair of consecutive steps."""
    bucket = f"step_no div {ordered.BUCKET_WIDTH}"
    # Copy each bucket's first step into the previous bucket so one window also finds pairs that span a boundary.
    buckets = f"if(step_no % {ordered.BUCKET_WIDTH} = 0, array({bucket} - 1, {bucket}), array({bucket}))"
    window = Window.partitionBy("path", "bucket").orderBy("step_no")
    return (
        steps.selectExpr(
            "path", "step_no", "node_id", "rev", f"explode({buckets}) AS bucket"
        )
        .withColumns(
            {
                "next_id": F.lead("node_id").over(window),
                "next_rev": F.lead("rev").over(window),
            }
        )
        .where("next_id IS NOT NULL")
        .select("path", *canonical_edge("node_id", "rev", "next_id", "next_rev"))
    )


def path_edges(steps: DataFrame) -> DataFrame:
    """Return the distinct canonical edges traversed by any path."""
    return path_edge_traversals(steps).select(*EDGE_KEY).distinct()


def derive_edges(steps: DataFrame) -> DataFrame:
    """Derive edges from the steps, with traversal, path and genome counts per edge."""
    per_path = path_edge_traversals(steps).groupBy(*EDGE_KEY, "path").count()
    return per_path.groupBy(*EDGE_KEY).agg(
        F.sum("count").alias("n_crossings"),
        F.count("*").alias("n_paths"),
        F.count_distinct(path_genome()).alias("n_genomes"),
    )


def path_lengths(graph: Graph) -> DataFrame:
    """Return one row per path with its name components, step count and length in bases."""
    totals = (
        steps_with_node_lengths(graph)
        .groupBy("path")
        .agg(*columns("count(*) AS n_steps", "sum(node_len) AS length"))
    )
    return totals.select("path", *path_parts(), "n_steps", "length")


def path_ranges(graph: Graph) -> DataFrame:
    """Return one row per path with its ``contig`` and the interval it covers on that contig."""
    if not graph.has_offsets:
        return path_lengths(graph).selectExpr(
            "path", "contig", "0L AS path_start", "length AS path_end"
        )
    ranges = graph.steps.groupBy("path").agg(
        *columns("min(start_pos) AS path_start", "max(end_pos) AS path_end")
    )
    return ranges.select("path", path_contig(), "path_start", "path_end")


def genome_contigs(graph: Graph, genome: str) -> DataFrame:
    """Return each ``contig`` of a genome, using the maximum end position of its paths as ``length``."""
    return (
        path_ranges(graph.only_paths_of(genome))
        .groupBy("contig")
        .agg(F.max("path_end").alias("length"))
    )


def with_segment_names(
    df: DataFrame, graph: Graph, node_col: str = "node_id", name_col: str = "segment"
) -> DataFrame:
    """Add a column with each node's segment name from the graph's source file."""
    if graph.names is None:
        return df.withColumn(name_col, F.col(node_col).cast("string"))
    return df.join(graph.names.toDF(node_col, name_col), node_col, "left")


def list_paths(graph: Graph) -> DataFrame:
    """Return the ``path_lengths`` columns plus each path's counts of reverse steps and distinct nodes."""
    per_node = steps_with_node_lengths(graph).groupBy("path", "node_id")
    totals = (
        per_node.agg(
            *columns("count(*) AS n", "count_if(rev) AS n_rev", "sum(node_len) AS bp")
        )
        .groupBy("path")
        .agg(
            *columns(
                "sum(n) AS n_steps",
                "sum(n_rev) AS n_reversed",
                "count(*) AS n_nodes",
                "sum(bp) AS length",
            )
        )
    )
    return totals.select(
        "path", *path_parts(), "n_steps", "n_reversed", "n_nodes", "length"
    )


def graph_stats(graph: Graph) -> DataFrame:
    """Return a single row with the node, edge, self-loop, base, path and genome counts."""
    node_stats = node_lengths(graph.nodes).selectExpr(
        "count(*) AS n_nodes", "sum(node_len) AS total_bp"
    )
    edge_stats = get_valid_edges(graph).selectExpr(
        "count(*) AS n_edges", "count_if(src = dst) AS n_self_loops"
    )
    per_genome = graph.steps.select("path").distinct().groupBy(path_genome()).count()
    path_stats = per_genome.selectExpr("sum(count) AS n_paths", "count(*) AS n_genomes")
    counts = node_stats.unionByName(edge_stats, allowMissingColumns=True).unionByName(
        path_stats, allowMissingColumns=True
    )
    metric_cols = (
        "n_nodes",
        "n_edges",
        "n_self_loops",
        "total_bp",
        "n_paths",
        "n_genomes",
    )
    return counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in metric_cols)
    )


def node_usage(graph: Graph) -> DataFrame:
    """Return each visited node's length and its visit, genome and edge counts. Edges must be deduplicated."""
    visits = graph.steps.groupBy("node_id").agg(
        F.count("*").alias("n_visits"),
        F.count_distinct(path_genome()).alias("n_genomes"),
    )
    degrees = (
        graph.edges.selectExpr("explode(array_distinct(array(src, dst))) AS node_id")
        .groupBy("node_id")
        .count()
    )
    return (
        node_lengths(graph.nodes)
        .join(visits, "node_id")
        .join(degrees, "node_id", "left")
        .selectExpr(
            "node_id",
            "node_len AS length",
            "n_visits",
            "n_genomes",
            "coalesce(count, 0) AS n_edges",
        )
    )


def validate_graph(graph: Graph) -> DataFrame:
    """Return one ``(problem, item, n)`` row per inconsistency between nodes, edges and paths.

    Reports dangling, duplicate, unused and missing edges, as well as unused nodes. ``n`` is the row count
    of a declared edge, the traversal count of a missing edge or the length of a node in bases.
    """
    declared_edges = graph.edges.select(*canonical_edge(), F.lit(True).alias("listed"))
    traversed_edges = path_edge_traversals(graph.steps).select(
        *EDGE_KEY, F.lit(False).alias("listed")
    )
    edges = (
        declared_edges.unionByName(traversed_edges)
        .groupBy(*EDGE_KEY)
        .agg(
            *columns(
                "count_if(listed) AS n_rows", "count_if(NOT listed) AS n_crossings"
            )
        )
    )
    for endpoint in ("src", "dst"):
        edges = edges.join(
            graph.nodes.selectExpr(
                f"node_id AS {endpoint}", f"true AS {endpoint}_known"
            ),
            endpoint,
            "left",
        )
    checks_expr = """stack(4,
        'dangling_edge', n_rows, n_rows > 0 AND (src_known AND dst_known) IS NULL,
        'repeated_edge', n_rows, n_rows > 1,
        'unused_edge', n_rows, n_crossings = 0 AND src_known AND dst_known,
        'missing_edge', n_crossings, n_rows = 0) AS (problem, n, applies)"""
    edge_problems = (
        edges.selectExpr(*EDGE_KEY, checks_expr)
        .where("applies")
        .select(
            "problem",
            F.concat(
                format_step("src", "src_rev"), format_step("dst", "dst_rev")
            ).alias("item"),
            "n",
        )
    )
    node_problems = (
        node_lengths(graph.nodes)
        .join(visited_nodes(graph), "node_id", "left_anti")
        .selectExpr(
            "'unused_node' AS problem",
            "string(node_id) AS item",
            "bigint(node_len) AS n",
        )
    )
    return edge_problems.unionByName(node_problems)


def steps_with_sequences(graph: Graph) -> DataFrame:
    """Return each step with its offsets and its node's ``seq`` in the step's orientation."""
    return (
        step_offsets(graph)
        .join(graph.nodes, "node_id", "left")
        .withColumn("seq", orient_sequence("seq", "rev"))
    )


def pad_to_tile_start(step_sequences: DataFrame, tile_size: int) -> DataFrame:
    """Left-pad each path's first step with N to the tile boundary if the path starts mid-tile."""
    pad_length = f"if(step_no = 0, int(start_pos % {tile_size}), 0)"
    padded_seq = F.expr(
        f"if({pad_length} = 0, seq, concat(repeat('N', {pad_length}), seq))"
    )
    return step_sequences.withColumns(
        {"seq": padded_seq, "start_pos": F.expr(f"start_pos - {pad_length}")}
    )


def spell_paths(
    graph: Graph, tile_size: int = TILE_SIZE, overlap: int = 0
) -> DataFrame:
    """Reconstruct each path's sequence as ``(path, start_pos, seq)`` tiles, independent of node boundaries."""
    return retile(
        pad_to_tile_start(steps_with_sequences(graph), tile_size),
        ["path"],
        tile_size,
        overlap,
    )


def spell_genome(graph: Graph, genome: str) -> DataFrame:
    """Reconstruct a genome as materialized ``(contig, start_pos, seq)`` tiles. Requires one complete path per contig."""
    genome_graph = graph.only_paths_of(genome)
    require_genomes(genome_graph, [genome])
    contigs = (
        path_ranges(genome_graph)
        .groupBy("contig")
        .agg(*columns("count(*) AS n_paths", "min(path_start) AS path_start"))
    )
    if invalid_row := contigs.where("n_paths > 1 OR path_start > 0").first():
        raise InputError(
            f"contig {invalid_row.contig} of {genome} is not one whole path"
        )
    return materialize(
        spell_paths(genome_graph).select(path_contig(), "start_pos", "seq")
    )


def path_fingerprints(graph: Graph, reference: str) -> DataFrame:
    """Return each path's length, MD5, step count and bases on reference nodes, to verify a graph against its input."""
    reference_nodes = visited_nodes(graph.only_paths_of(reference)).withColumn(
        "shared", F.lit(True)
    )
    totals = (
        steps_with_node_lengths(graph)
        .join(prepare_for_skew_join(reference_nodes), "node_id", "left")
        .groupBy("path")
        .agg(
            *columns(
                "sum(node_len) AS length",
                "count(*) AS n_steps",
                "sum(if(shared, node_len, 0)) AS shared_bp",
            )
        )
    )
    digests = sequence_digests(steps_with_sequences(graph), ["path"])
    return totals.join(digests, "path").select(
        "path", "length", "seq_md5", "n_steps", "shared_bp"
    )


def walk_fingerprints(graph: Graph) -> DataFrame:
    """Return each path's step count, length, walk string MD5 and number of consecutive step pairs with no edge."""
    walk_chunks = (
        graph.steps.withColumn("text", format_step("node_id", "rev"))
        .groupBy("path", F.expr(f"step_no div {ordered.BUCKET_WIDTH} AS bucket"))
        .agg(ordered.ordered_concat_agg("step_no", "text").alias("text"))
    )
    unlinked_counts = (
        path_edge_traversals(graph.steps)
        .join(graph.edges.select(*canonical_edge()), list(EDGE_KEY), "left_anti")
        .groupBy("path")
        .count()
    )
    return (
        path_lengths(graph)
        .join(
            digest_in_order(walk_chunks, ["path"], "bucket", "text", "walk_md5"), "path"
        )
        .join(unlinked_counts, "path", "left")
        .selectExpr(
            "path", "n_steps", "length", "walk_md5", "coalesce(count, 0) AS n_unlinked"
        )
    )


def verify_paths(graph: Graph, sequences: DataFrame) -> DataFrame:
    """Compare each path of haplotype 0, tile by tile, with the assembly contig of the same name."""
    contig_keys = ["genome", "contig"]
    primary_graph = replace(graph, steps=graph.steps.where(path_hap() == 0))
    path_tiles = retile(
        steps_with_sequences(primary_graph).select(*path_parts(), "start_pos", "seq"),
        contig_keys,
    )
    assembly_tiles = retile(sequences.withColumn("seq", F.upper("seq")), contig_keys)
    mismatch_expr = (
        "zip_with(split(spelled, ''), split(assembled, ''), (a, b) -> a != b)"
    )
    totals = (
        path_tiles.withColumnRenamed("seq", "spelled")
        .join(
            assembly_tiles.withColumnRenamed("seq", "assembled"),
            ["start_pos", *contig_keys],
            "full",
        )
        .withColumn(
            "differing", F.expr(f"if(spelled != assembled, {mismatch_expr}, array())")
        )
        .groupBy(*contig_keys)
        .agg(
            *columns(
                "sum(octet_length(spelled)) AS path_len",
                "sum(octet_length(assembled)) AS assembly_len",
                "sum(size(filter(differing, differs -> differs))) AS n_mismatches",
                "min(start_pos + nullif(array_position(differing, true), 0) - 1) AS first_mismatch",
            )
        )
    )
    return totals.selectExpr(
        *contig_keys,
        """CASE WHEN assembly_len IS NULL THEN 'graph_only'
                WHEN path_len IS NULL THEN 'assembly_only'
                WHEN path_len = assembly_len AND n_mismatches = 0 THEN 'same'
                ELSE 'different' END AS status""",
        "path_len",
        "assembly_len",
        "if(path_len IS NULL OR assembly_len IS NULL, NULL, n_mismatches) AS n_mismatches",
        "first_mismatch",
    )
