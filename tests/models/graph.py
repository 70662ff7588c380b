"""Reference models for queries on an existing pangenome graph."""

from collections import Counter, defaultdict
from itertools import combinations, groupby
from statistics import mean

from tests.models.dataset import (
    contig_of,
    edges_of,
    genome_of,
    group_by,
    haplotype_of,
    md5,
    revcomp,
    walk_of,
    format_walk,
)


def describe_graph(data):
    n_self_loops = sum(edge[0] == edge[2] for edge in data.edges)
    return [
        (
            len(data.nodes),
            len(data.edges),
            n_self_loops,
            sum(map(len, data.nodes.values())),
            len(data.paths),
            len(data.genomes),
        )
    ]


def list_paths(data):
    for path, steps in data.paths.items():
        counts = (
            len(steps),
            sum(step.rev for step in steps),
            len({step.node for step in steps}),
            steps[-1].end,
        )
        yield path, *haplotype_of(path), contig_of(path), *counts


def step_offsets(data):
    return data.steps


def spell_paths(data):
    return [
        (path, pos, seq[pos : pos + 1200])
        for path, seq in data.spelled.items()
        for pos in range(0, len(seq), 1000)
    ]


def derive_edges(data):
    edge_paths = defaultdict(list)
    for path, steps in data.paths.items():
        for edge in edges_of(walk_of(steps)):
            edge_paths[edge].append(path)
    return [
        (*edge, len(paths), len(set(paths)), len(set(map(genome_of, paths))))
        for edge, paths in edge_paths.items()
    ]


def validate_graph(data):
    for edge in data.listed_edges | data.crossed_edges:
        edge_label = format_walk([edge[:2], edge[2:]])
        n_rows = data.listed_edges[edge]
        if n_rows and edge not in data.edges:
            yield "dangling_edge", edge_label, n_rows
        if n_rows > 1:
            yield "repeated_edge", edge_label, n_rows
        if edge in data.edges and edge not in data.crossed_edges:
            yield "unused_edge", edge_label, n_rows
        if not n_rows:
            yield "missing_edge", edge_label, data.crossed_edges[edge]
    yield from (
        ("unused_node", str(node), len(seq))
        for node, seq in data.nodes.items()
        if not data.visits.get(node)
    )


def verify_paths(data):
    path_seqs = {
        (genome_of(path), contig_of(path)): seq
        for path, seq in data.spelled.items()
        if haplotype_of(path)[1] == 0
    }
    for key in path_seqs | data.contigs:
        a, b = path_seqs.get(key), data.contigs.get(key)
        if a and b:
            mismatches = [
                pos for pos, pair in enumerate(zip(a, b)) if pair[0] != pair[1]
            ]
            yield *key, "same" if a == b else "different", len(a), len(b), len(
                mismatches
            ), min(mismatches, default=None)
        else:
            yield *key, "graph_only" if a else "assembly_only", a and len(a), b and len(
                b
            ), None, None


def export_gfa(data):
    lines = [["H", "VN:Z:1.1"]]
    lines += [["S", node, seq] for node, seq in data.nodes.items()]
    lines += [
        ["L", src, "+-"[src_rev], dst, "+-"[dst_rev], "0M"]
        for src, src_rev, dst, dst_rev in data.edges
    ]
    lines += [
        ["W", *path.split("#"), 0, steps[-1].end, format_walk(walk_of(steps))]
        for path, steps in data.paths.items()
    ]
    return [(fields[0], "\t".join(map(str, fields))) for fields in lines]


def extract_genome_subgraph(data):
    subgraph = group_by(
        (
            step
            for step in data.steps
            if genome_of(step.path) in ("ref", "aldra", "dorsk")
        ),
        lambda step: step.node,
    )
    degrees = Counter(
        node
        for src, _, dst, _ in data.edges
        if src in subgraph and dst in subgraph
        for node in {src, dst}
    )
    for node, steps in subgraph.items():
        yield node, len(data.nodes[node]), len(steps), len(
            {genome_of(step.path) for step in steps}
        ), degrees[node]


def _build_adjacency(data):
    neighbours = defaultdict(set)
    for src, _, dst, _ in data.edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    return neighbours


def graph_components(data):
    neighbours = _build_adjacency(data)
    visited = set()
    for root in sorted(data.nodes):
        component, frontier = set(), {root} - visited
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        visited |= component
        ref_paths = {
            step.path for node in component for step in data.ref_visits.get(node, [])
        }
        total_bp = sum(len(data.nodes[node]) for node in component)
        yield from (
            (node, root, len(component), total_bp, len(ref_paths)) for node in component
        )


def distance_to_reference(data):
    neighbours = _build_adjacency(data)
    nearest = frontier = {node: (0, node) for node in data.ref_visits}
    while frontier:
        candidates = [
            (dst, hops + 1, source)
            for node, (hops, source) in frontier.items()
            for dst in neighbours[node]
        ]
        frontier = {
            node: (hops, source)
            for node, hops, source in sorted(candidates, reverse=True)
            if node not in nearest
        }
        nearest = nearest | frontier
    return [
        (node, *nearest.get(node, (None, None)))
        for node in data.nodes
        if node not in data.ref_visits
    ]


def compact_chains(data):
    def exit_side(node, rev):
        return node, "left" if rev else "right"

    def entry_side(node, rev):
        return exit_side(node, not rev)

    edges = data.edges | set(data.crossed_edges)
    side_degrees = Counter(
        side for edge in edges for side in (exit_side(*edge[:2]), entry_side(*edge[2:]))
    )
    for steps in data.paths.values():
        side_degrees.update(
            [
                entry_side(steps[0].node, steps[0].rev),
                exit_side(steps[-1].node, steps[-1].rev),
            ]
        )
    successors = {}
    for src, src_rev, dst, dst_rev in edges:
        if (
            src != dst
            and side_degrees[exit_side(src, src_rev)]
            == side_degrees[entry_side(dst, dst_rev)]
            == 1
        ):
            successors[src, src_rev], successors[dst, not dst_rev] = (dst, dst_rev), (
                src,
                not src_rev,
            )
    visited = set()
    for root in sorted(data.nodes):
        if root in visited:
            continue
        chain = [(root, False)]
        visited.add(root)
        while (step := successors.get(chain[-1])) and step[0] not in visited:
            chain.append(step)
            visited.add(step[0])
        while (step := successors.get((chain[0][0], not chain[0][1]))) and step[
            0
        ] not in visited:
            chain.insert(0, (step[0], not step[1]))
            visited.add(step[0])
        yield from (
            (node, root, rev, len(data.spell(chain[:i])), len(data.spell(chain)))
            for i, (node, rev) in enumerate(chain)
        )


def compact_graph(data):
    merge_groups = group_by(compact_chains(data), lambda row: (row[1], row[3] // 1024))
    retained_nodes = {min(members)[0] for members in merge_groups.values()}
    for path, steps in data.paths.items():
        shared_bp = sum(
            step.end - step.start for step in steps if step.node in data.ref_visits
        )
        yield path, steps[-1].end, md5(data.spelled[path]), sum(
            step.node in retained_nodes for step in steps
        ), shared_bp


def _node_sets(data):
    return {
        genome: {step.node for step in steps}
        for genome, steps in group_by(
            data.steps, lambda step: genome_of(step.path)
        ).items()
    }


def _count_bases(data, nodes):
    return sum(len(data.nodes[node]) for node in nodes)


def core_and_private_sequence(data):
    genome_counts = Counter(
        node for nodes in _node_sets(data).values() for node in nodes
    )
    for (genome, n), steps in group_by(
        data.steps, lambda step: (genome_of(step.path), genome_counts[step.node])
    ).items():
        nodes = [step.node for step in steps]
        category = (
            "core" if n == len(data.genomes) else "private" if n == 1 else "shell"
        )
        yield genome, n, category, len(set(nodes)), _count_bases(
            data, set(nodes)
        ), _count_bases(data, nodes)


def growth_curve(data):
    for n in range(1, len(data.genomes) + 1):
        genome_subsets = list(combinations(_node_sets(data).values(), n))
        yield (
            n,
            *(
                float(
                    mean(
                        _count_bases(data, set_op(*node_sets))
                        for node_sets in genome_subsets
                    )
                )
                for set_op in (set.union, set.intersection)
            ),
        )


def genome_similarity(data):
    nodes = _node_sets(data)
    for a, b in combinations(data.genomes, 2):
        shared_bp = _count_bases(data, nodes[a] & nodes[b])
        union_bp = _count_bases(data, nodes[a] | nodes[b])
        yield a, b, shared_bp, union_bp, shared_bp / union_bp


def nonreference_segments(data):
    segments = []
    for path, steps in data.paths.items():
        nodes = [None, *(step.node for step in steps), None]
        for on_reference, run in groupby(
            steps, lambda step: step.node in data.ref_visits
        ):
            run = list(run)
            seq = data.spell(walk_of(run))
            if not on_reference and len(seq) >= 50:
                segments.append(
                    (
                        path,
                        run[0].start,
                        run[-1].end,
                        seq,
                        nodes[run[0].no],
                        nodes[run[-1].no + 2],
                    )
                )
    by_seq = group_by(segments, lambda segment: min(segment[3], revcomp(segment[3])))
    return [
        (*segment, len({genome_of(other[0]) for other in group}))
        for group in by_seq.values()
        for segment in group
    ]
