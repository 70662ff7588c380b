"""Connected components, shortest paths and cycle detection on edge lists ``(u, v)`` with integer vertex IDs.

Sequence graphs have a very large diameter, so an algorithm that advances one edge per Spark job would
need millions of jobs. These algorithms do as much work as possible locally, on a bounded partition of
the edges in each task, and shuffle only what cannot be resolved within a partition.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.execution import materialize, prepare_for_skew_join, get_parallelism
from strandloom.functions.buffers import hash_int64
from strandloom.operators.ordered import number_rows

EDGES_PER_TASK = 1 << 19

# Contracting a vertex with at most three neighbours never increases the edge count.
_LOW_DEGREE_THRESHOLD = 3
_EDGES_PER_CONTRACTION = 64

_VERTEX_ROOT_SCHEMA = "vertex bigint, root bigint"


def local_components(u: np.ndarray, v: np.ndarray, seed: int = 0) -> pa.RecordBatch:
    """Map each vertex of an in-memory edge list to the root of its connected component.

    The root is the vertex with the smallest hash, so tasks that see the same vertices tend to pick the same root.
    """
    vertices, endpoint_indices = np.unique(np.concatenate((u, v)), return_inverse=True)
    hash_order = np.argsort(hash_int64(vertices + seed))
    a, b = np.argsort(hash_order)[endpoint_indices].reshape(2, -1)
    parent = np.arange(len(vertices))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[a] != parent[b]
        a, b = parent[a[unmerged]], parent[b[unmerged]]
    return pa.record_batch(
        [vertices[hash_order], vertices[hash_order][parent]], ["vertex", "root"]
    )


def _contract_components(
    edges: DataFrame, n_edges: int, min_tasks: int, level: int
) -> DataFrame:
    max_buffered_edges = 2 * EDGES_PER_TASK

    def find_partition_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.stack([batch["u"].to_numpy(), batch["v"].to_numpy()]))
            if sum(chunk.shape[1] for chunk in buffer) > max_buffered_edges:
                yield local_components(*np.hstack(buffer), level)
                buffer = []
        if buffer:
            yield local_components(*np.hstack(buffer), level)

    n_tasks = max(math.ceil(2 * n_edges / EDGES_PER_TASK), min_tasks)
    if n_tasks == 1:
        return (
            edges.repartition(1)
            .mapInArrow(find_partition_components, _VERTEX_ROOT_SCHEMA)
            .withColumnRenamed("root", "label")
        )
    symmetric_edges = (
        edges.selectExpr("stack(2, u, v, v, u) AS (u, v)")
        .repartitionByRange(n_tasks, "u", "v")
        .sortWithinPartitions("u")
    )
    local_roots = materialize(
        symmetric_edges.mapInArrow(find_partition_components, _VERTEX_ROOT_SCHEMA)
    )
    labels = local_roots.groupBy("vertex").agg(F.min("root").alias("label"))
    root_edges = materialize(
        local_roots.join(labels, "vertex")
        .where("root != label")
        .selectExpr("label AS u", "root AS v")
        .distinct()
    )
    n_root_edges = root_edges.count()
    if not n_root_edges:
        return labels
    merged_labels = _contract_components(root_edges, n_root_edges, 1, level + 1).toDF(
        "label", "merged"
    )
    return labels.join(
        prepare_for_skew_join(merged_labels), "label", "left"
    ).selectExpr("vertex", "coalesce(merged, label) AS label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` that has an edge, with its component's representative vertex as ``label``.

    Each task finds the components of its partition, and the edges between their roots form the next,
    smaller graph. The graph shrinks immediately when IDs follow genome order, and by a constant factor
    per level when they are random. The edges of a high-degree vertex are partitioned like any others.
    """
    edges = materialize(edges.select("u", "v"))
    return _contract_components(
        edges, edges.count(), get_parallelism(edges.sparkSession), 0
    )


@dataclass(frozen=True)
class Blocks:
    """Edges ``(u, v, block)`` partitioned into blocks that each fit in one task.

    Each small component is contained in a single block with a non-negative ID. If ``has_split`` is true,
    some components were too large and are split across several blocks with negative IDs.
    """

    edges: DataFrame
    has_split: bool

    @classmethod
    def of(cls, edges: DataFrame) -> "Blocks":
        """Partition edges into blocks. The edges must already be distinct."""
        edges = materialize(edges.select("u", "v"))
        n_edges = edges.count()
        parallelism = get_parallelism(edges.sparkSession)
        labelled = edges.join(
            prepare_for_skew_join(
                _contract_components(edges, n_edges, parallelism, 0)
            ).toDF("u", "label"),
            "u",
        )
        block = F.pmod(
            F.xxhash64("label"),
            F.lit(max(math.ceil(2 * n_edges / EDGES_PER_TASK), parallelism)),
        ).alias("block")
        labelled = materialize(labelled.select("u", "v", "label", block))
        large_components = (
            labelled.groupBy("label").count().where(F.col("count") > EDGES_PER_TASK)
        )
        if n_edges <= EDGES_PER_TASK or large_components.isEmpty():
            return cls(labelled.drop("label"), False)
        split_edges = number_rows(
            labelled.join(large_components, "label", "left_semi"),
            ["label", "u", "v"],
            "rank",
            first=0,
        )
        unsplit_edges = labelled.join(large_components, "label", "left_anti").drop(
            "label"
        )
        return cls(
            materialize(
                unsplit_edges.unionByName(
                    split_edges.selectExpr(
                        "u", "v", f"-1 - rank div {EDGES_PER_TASK} AS block"
                    )
                )
            ),
            True,
        )


def _build_adjacency_list(
    edges: pa.Table, src_col: str = "u", dst_col: str = "v"
) -> defaultdict[int, list[int]]:
    successors = defaultdict(list)
    for u, v in zip(
        edges[src_col].to_numpy().tolist(), edges[dst_col].to_numpy().tolist()
    ):
        successors[u].append(v)
    return successors


def _run_dijkstra(edges: pa.Table) -> pa.Table:
    """Run multi-source Dijkstra on one block, starting from each ``u`` with non-null ``hops`` and ``source``."""
    seeds = edges.select(["hops", "source", "u"]).drop_null()
    queue = sorted(set(zip(*(values.to_numpy().tolist() for values in seeds.columns))))
    successors, settled = defaultdict(list), {}
    for u, *edge in zip(
        *(edges[name].to_numpy().tolist() for name in ("u", "v", "length"))
    ):
        successors[u].append(edge)
    while queue:
        hops, source, vertex = heapq.heappop(queue)
        if vertex not in settled:
            settled[vertex] = vertex, hops, source
            for successor, length in successors[vertex]:
                heapq.heappush(queue, (hops + length, source, successor))
    return pa.table(
        list(np.array(list(settled.values()), np.int64).reshape(-1, 3).T),
        ["vertex", "hops", "source"],
    )


def _best_per_vertex(candidates: DataFrame, *tie_break_cols: str) -> DataFrame:
    best = F.min(F.struct("hops", "source", *tie_break_cols)).alias("best")
    return candidates.groupBy("vertex").agg(best).select("vertex", "best.*")


def _search_blocks(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Run Dijkstra within each block, seeded with the best known ``distances``."""
    seeded_edges = edges.join(
        distances.selectExpr("vertex AS u", "hops", "source"), "u", "left"
    )
    return seeded_edges.groupBy("block").applyInArrow(
        _run_dijkstra, "vertex bigint, hops bigint, source bigint"
    )


def _relax_edges(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Return ``distances`` plus the candidate distances obtained by following each outgoing edge."""
    candidates = edges.join(distances.withColumnRenamed("vertex", "u"), "u").selectExpr(
        "v", "hops + length", "source"
    )
    return distances.union(candidates)


def _sample_independent_set(edges: DataFrame, level: int) -> DataFrame:
    """Return a random independent set of low-degree vertices."""
    neighbours = materialize(
        edges.selectExpr("stack(2, u, v, v, u) AS (vertex, other)").distinct()
    )
    low_degree = (
        neighbours.groupBy("vertex")
        .count()
        .where(F.col("count") <= _LOW_DEGREE_THRESHOLD)
        .select("vertex")
    )
    excluded = neighbours.where(
        f"xxhash64(other, {level}) < xxhash64(vertex, {level})"
    ).join(low_degree.toDF("other"), "other")
    return low_degree.join(excluded, "vertex", "left_anti")


def _search_until_converged(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Iteratively search the blocks of a dense subgraph, propagating improved distances until convergence."""
    blocks = number_rows(edges, ["u", "v"], "rank", first=0).withColumn(
        "block", F.expr(f"rank div {EDGES_PER_TASK}")
    )
    frontier = distances
    while not frontier.isEmpty():
        active_blocks = (
            blocks.join(frontier.selectExpr("vertex AS u"), "u", "left_semi")
            .select("block")
            .distinct()
        )
        candidates = _search_blocks(
            blocks.join(active_blocks, "block", "left_semi"), frontier
        ).withColumn("improved", F.lit(True))
        updated = materialize(
            _best_per_vertex(
                distances.withColumn("improved", F.lit(False)).union(candidates),
                "improved",
            )
        )
        distances = updated.drop("improved")
        frontier = updated.where("improved")
    return distances


def _search_by_contraction(
    edges: DataFrame, distances: DataFrame, level: int
) -> DataFrame:
    """Find shortest distances in a graph of any size: contract low-degree vertices, recurse, then restore them."""
    edges = materialize(
        edges.where("u != v").groupBy("u", "v").agg(F.min("length").alias("length"))
    )
    n_edges = edges.count()
    if n_edges <= EDGES_PER_TASK:
        return _best_per_vertex(
            distances.union(
                _search_blocks(edges.withColumn("block", F.lit(0)), distances)
            )
        )
    independent_set = materialize(_sample_independent_set(edges, level))
    if independent_set.count() * _EDGES_PER_CONTRACTION < n_edges:
        return _search_until_converged(edges, distances)
    in_edges, out_edges = (
        edges.join(independent_set.toDF(endpoint), endpoint, "left_semi").select(
            *edges.columns
        )
        for endpoint in ("v", "u")
    )
    shortcuts = in_edges.toDF("u", "via", "before").join(
        out_edges.toDF("via", "v", "length"), "via"
    )
    unaffected_edges = edges.join(independent_set.toDF("u"), "u", "left_anti").join(
        independent_set.toDF("v"), "v", "left_anti"
    )
    reduced_edges = unaffected_edges.unionByName(
        shortcuts.selectExpr("u", "v", "before + length AS length")
    )
    settled = materialize(
        _search_by_contraction(
            reduced_edges,
            materialize(_best_per_vertex(_relax_edges(out_edges, distances))),
            level + 1,
        )
    )
    return _best_per_vertex(_relax_edges(in_edges, settled))


def nearest_sources(blocks: Blocks, seeds: DataFrame, hop: int = 1) -> DataFrame:
    """Return the minimum ``(hops, source)`` for each ``vertex`` reachable from ``seeds``.

    A component that fits in a block is fully searched in one task. For larger ones, each contraction level removes
    a fixed fraction of their chains and bubbles, so the number of levels is logarithmic in their length. Only a
    dense subgraph that is still too large falls back to iterative search, with one pass per block that a path enters.
    """
    edges = blocks.edges.withColumn("length", F.lit(hop).cast("bigint"))
    distances = _best_per_vertex(
        seeds.selectExpr("vertex", "bigint(hops) AS hops", "source")
    )
    distances = _best_per_vertex(
        distances.union(_search_blocks(edges.where("block >= 0"), distances))
    )
    return (
        _search_by_contraction(edges.where("block < 0"), materialize(distances), 0)
        if blocks.has_split
        else distances
    )


def _local_cycle_edges(edges: pa.Table) -> pa.Table:
    """Return the edges within strongly connected components, using Kosaraju's algorithm."""
    successors = _build_adjacency_list(edges)
    postorder = []
    visited = set()
    for start in list(successors):
        stack = [] if start in visited else [start]
        visited.add(start)
        while stack:
            if not successors[stack[-1]]:
                postorder.append(stack.pop())
            elif (successor := successors[stack[-1]].pop()) not in visited:
                visited.add(successor)
                stack.append(successor)
    predecessors = _build_adjacency_list(edges, "v", "u")
    component = {}
    for root in reversed(postorder):
        pending = [root]
        while pending:
            if (vertex := pending.pop()) not in component:
                component[vertex] = root
                pending.extend(predecessors[vertex])
    same_component = [
        component[u] == component[v]
        for u, v in zip(edges["u"].to_pylist(), edges["v"].to_pylist())
    ]
    return edges.select(["u", "v"]).filter(same_component)


def edges_on_cycles(blocks: Blocks, level: int = 0) -> DataFrame:
    """Return the directed edges that belong to at least one cycle.

    In a split component, each vertex is coloured with two minimum hashes: one over the vertices that reach it
    and one over those it reaches. Both are constant along a cycle, so edges whose endpoints differ are
    dropped, which breaks the component into smaller ones.
    """
    cycle_edges = (
        blocks.edges.where("block >= 0")
        .groupBy("block")
        .applyInArrow(_local_cycle_edges, "u bigint, v bigint")
    )
    if not blocks.has_split:
        return cycle_edges
    split_edges = blocks.edges.where("block < 0")
    seeds = split_edges.selectExpr("explode(array(u, v)) AS vertex").selectExpr(
        "vertex", "0 AS hops", f"xxhash64(vertex, {level}) AS source"
    )
    forward_colours = nearest_sources(
        Blocks(split_edges, True), seeds, hop=0
    ).selectExpr("vertex", "source AS above")
    backward_colours = nearest_sources(
        Blocks(split_edges.selectExpr("v AS u", "u AS v", "block"), True), seeds, hop=0
    ).selectExpr("vertex", "source AS below")
    colours = forward_colours.join(backward_colours, "vertex")
    same_colour_edges = split_edges.join(
        colours.withColumnRenamed("vertex", "u"), "u"
    ).join(colours.toDF("v", "above", "below"), ["v", "above", "below"])
    remaining_cycle_edges = edges_on_cycles(
        Blocks.of(same_colour_edges.where("above != below")), level + 1
    )
    return cycle_edges.unionByName(
        same_colour_edges.where("above = below").select("u", "v")
    ).unionByName(remaining_cycle_edges)
