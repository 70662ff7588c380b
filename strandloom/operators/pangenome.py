"""Sequence sharing between the genomes of a graph. A genome *contains* a node if any of its paths visits it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandloom.execution import materialize, prepare_for_skew_join
from strandloom.functions.columns import columns
from strandloom.functions.dna import orient_sequence, reverse_complement
from strandloom.functions.walks import path_in_genome, path_genome
from strandloom.operators import ordered
from strandloom.operators.graph import Graph, genomes, node_lengths, visited_nodes
from strandloom.operators.grids import index_members
from strandloom.operators.intervals import overlap_join
from strandloom.operators.matrices import name_pairs, pairwise_sums, product


def _node_genome_visits(graph: Graph) -> DataFrame:
    """Return each visited node's length and ``owners``: one ``(genome, n_visits)`` per genome that contains it."""
    return (
        graph.steps.groupBy("node_id", path_genome())
        .agg(F.count("*").alias("n_visits"))
        .groupBy("node_id")
        .agg(F.collect_list(F.struct("genome", "n_visits")).alias("owners"))
        .join(node_lengths(graph.nodes), "node_id")
    )


def core_and_private_sequence(graph: Graph) -> DataFrame:
    """Count each genome's nodes and bases by how many genomes share them: ``private``, ``shell`` or ``core``."""
    n_genomes = genomes(graph).count()
    category = f"CASE n_sharing WHEN {n_genomes} THEN 'core' WHEN 1 THEN 'private' ELSE 'shell' END AS category"
    return (
        _node_genome_visits(graph)
        .selectExpr("node_len", "size(owners) AS n_sharing", "inline(owners)")
        .groupBy("genome", "n_sharing", F.expr(category))
        .agg(
            *columns(
                "count(*) AS n_nodes",
                "sum(node_len) AS node_bp",
                "sum(node_len * n_visits) AS path_bp",
            )
        )
    )


def growth_curve(graph: Graph) -> DataFrame:
    """Compute the mean pangenome and core genome size over all genome subsets of each size.

    Subsets are never enumerated: the probability that none or all of a subset's genomes contain a node is
    hypergeometric and depends only on how many genomes share the node.
    """
    total_genomes = genomes(graph).count()
    bp_histogram = (
        _node_genome_visits(graph)
        .groupBy(F.size("owners").alias("n_sharing"))
        .agg(F.sum("node_len").alias("bp"))
    )
    cumulative_window = (
        Window.partitionBy("n_sharing")
        .orderBy("n_genomes")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def prob_all_drawn_from(pool_size: str):
        return F.product(
            F.expr(
                f"greatest({pool_size} - n_genomes + 1, 0) / ({total_genomes} - n_genomes + 1)"
            )
        ).over(cumulative_window)

    return (
        bp_histogram.selectExpr(
            "*", f"explode(sequence(1, {max(total_genomes, 1)})) AS n_genomes"
        )
        .withColumns(
            {
                "in_none": prob_all_drawn_from(f"{total_genomes} - n_sharing"),
                "in_all": prob_all_drawn_from("n_sharing"),
            }
        )
        .groupBy("n_genomes")
        .agg(
            *columns(
                "sum(bp * if(n_genomes = 1, in_all, 1 - in_none)) AS pan_bp",
                "sum(bp * in_all) AS core_bp",
            )
        )
    )


def genome_similarity(graph: Graph) -> DataFrame:
    """Compute the shared bases, union size and Jaccard similarity of each pair of genomes."""
    members, n_members = index_members(genomes(graph))
    sparse_rows = (
        graph.steps.select("node_id", path_genome())
        .join(members, "genome")
        .groupBy("node_id")
        .agg(F.sort_array(F.collect_set("member_no")).alias("owners"))
        .join(node_lengths(graph.nodes), "node_id")
        .groupBy("owners")
        .agg(F.sum("node_len").alias("bp"))
        .selectExpr(
            "transform(owners, member_no -> named_struct('member_no', member_no, 'value', double(bp))) AS entries"
        )
    )
    measures = {
        "shared": lambda left, right: product(left, right > 0),
        "both_sizes": lambda left, right: left.sum(axis=0)[:, None] + right.sum(axis=0),
    }
    return name_pairs(
        pairwise_sums(sparse_rows, n_members, measures), members, "genome"
    ).selectExpr(
        "genome_a",
        "genome_b",
        "bigint(shared) AS shared_bp",
        "bigint(both_sizes - shared) AS union_bp",
        "shared / (both_sizes - shared) AS jaccard",
    )


def nonreference_segments(
    graph: Graph, reference: str, min_length: int = 50
) -> DataFrame:
    """Find maximal path segments on non-reference nodes and count the genomes that share each segment's sequence."""
    graph = graph.with_offsets()
    reference_nodes = visited_nodes(graph.only_paths_of(reference))
    novel_steps = materialize(
        ordered.with_neighbours(
            graph.steps.where(~path_in_genome(reference)),
            ["path"],
            "step_no",
            ["node_id"],
        )
        .join(prepare_for_skew_join(reference_nodes), "node_id", "left_anti")
        .selectExpr(
            *graph.steps.columns,
            "previous.node_id AS before_node",
            "next.node_id AS after_node",
        )
    )
    fields = ["step_no", "start_pos", "end_pos", "before_node", "after_node"]
    runs = (
        ordered.merge_runs(
            novel_steps,
            ["path"],
            "step_no",
            fields,
            lambda a, b: f"{a}.step_no + 1 = {b}.step_no",
        )
        .selectExpr(
            "first.start_pos AS run_start",
            "last.end_pos AS run_end",
            "path",
            "first.before_node",
            "last.after_node",
        )
        .where(F.col("run_end") - F.col("run_start") >= min_length)
    )
    steps = overlap_join(
        runs,
        novel_steps.select(*graph.steps.columns),
        ["path"],
        ("run_start", "run_end"),
        ("start_pos", "end_pos"),
    )
    step_sequences = steps.join(graph.nodes, "node_id").withColumn(
        "seq", orient_sequence("seq", "rev")
    )
    segments = materialize(
        ordered.concat_in_order(
            step_sequences, runs.columns, "step_no", ["seq"]
        ).withColumn("content", F.sha2(F.least("seq", reverse_complement("seq")), 256))
    )
    genome_counts = segments.groupBy("content").agg(
        F.count_distinct(path_genome()).alias("n_genomes")
    )
    return segments.join(prepare_for_skew_join(genome_counts), "content").selectExpr(
        "path",
        "run_start AS start_pos",
        "run_end AS end_pos",
        "seq",
        "before_node",
        "after_node",
        "n_genomes",
    )
