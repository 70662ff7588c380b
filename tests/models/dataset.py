"""In-memory access to a folder of input tables, and helpers shared by all reference models."""

import hashlib
import re
from collections import Counter, defaultdict, namedtuple
from functools import cached_property
from itertools import pairwise

import pyarrow.parquet as pq

Step = namedtuple("Step", "path no node rev start end")

_COMPLEMENT = str.maketrans("ACGT", "TGCA")


def revcomp(seq):
    return seq.translate(_COMPLEMENT)[::-1]


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def safe_divide(numerator, denominator):
    return numerator / denominator if numerator is not None and denominator else None


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def kmers(seq, k):
    """Yield ``(position, canonical k-mer, reversed)`` for every k-mer without ambiguous bases."""
    for match in re.finditer(f"[ACGT]{{{k},}}", (seq or "").upper()):
        bases = match.group()
        rc_bases = revcomp(match.group())
        for offset in range(len(bases) - k + 1):
            forward = bases[offset : offset + k]
            reverse = rc_bases[len(bases) - offset - k : len(bases) - offset]
            yield match.start() + offset, min(forward, reverse), reverse < forward


def genome_of(path):
    return path.split("#")[0]


def haplotype_of(path):
    return genome_of(path), int(path.split("#")[1])


def contig_of(path):
    return path.split("#")[2]


def reverse_walk(walk):
    return tuple((node, not rev) for node, rev in reversed(walk))


def walk_of(steps):
    return tuple((step.node, step.rev) for step in steps)


def format_walk(walk):
    return "".join(f"{'<' if rev else '>'}{node}" for node, rev in walk)


def parse_walk(text):
    return tuple(
        (int(node), orientation == "<")
        for orientation, node in re.findall(r"([<>])(\d+)", text)
    )


def canonical_edge(src, src_rev, dst, dst_rev):
    return min((src, src_rev, dst, dst_rev), (dst, not dst_rev, src, not src_rev))


def edges_of(walk):
    return [canonical_edge(*src, *dst) for src, dst in pairwise(walk)]


class Dataset:
    """Lazily loaded Parquet tables, each exposed at ``data.<table>`` as a list of named tuples."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        row_type = namedtuple(name, table.column_names)
        setattr(self, name, [row_type(**values) for values in table.to_pylist()])
        return getattr(self, name)

    @cached_property
    def nodes(self):
        return dict(self.graph_nodes)

    @cached_property
    def listed_edges(self):
        return Counter(canonical_edge(*edge) for edge in self.graph_edges)

    @cached_property
    def edges(self):
        return {
            edge
            for edge in self.listed_edges
            if edge[0] in self.nodes and edge[2] in self.nodes
        }

    @cached_property
    def paths(self):
        paths = defaultdict(list)
        for path, step_no, node, rev in sorted(self.graph_steps):
            start = paths[path][-1].end if paths[path] else 0
            paths[path].append(
                Step(path, step_no, node, rev, start, start + len(self.nodes[node]))
            )
        return dict(paths)

    @cached_property
    def steps(self):
        return [step for steps in self.paths.values() for step in steps]

    @cached_property
    def visits(self):
        return group_by(self.steps, lambda step: step.node)

    @cached_property
    def crossed_edges(self):
        return Counter(
            edge for steps in self.paths.values() for edge in edges_of(walk_of(steps))
        )

    @cached_property
    def genomes(self):
        return sorted({genome_of(path) for path in self.paths})

    @cached_property
    def ref_visits(self):
        return dict(
            group_by(
                (step for step in self.steps if genome_of(step.path) == "ref"),
                lambda step: step.node,
            )
        )

    @cached_property
    def backbone(self):
        return {
            node: steps[0] for node, steps in self.ref_visits.items() if len(steps) == 1
        }

    @cached_property
    def spelled(self):
        return {path: self.spell(walk_of(steps)) for path, steps in self.paths.items()}

    @cached_property
    def raw_contigs(self):
        by_contig = group_by(
            sorted(self.assembly_chunks), lambda chunk: (chunk.genome, chunk.contig)
        )
        return {
            key: "".join(chunk.seq for chunk in chunks)
            for key, chunks in by_contig.items()
        }

    @cached_property
    def contigs(self):
        return {key: seq.upper() for key, seq in self.raw_contigs.items()}

    def spell(self, walk):
        return "".join(
            revcomp(self.nodes[node]) if rev else self.nodes[node] for node, rev in walk
        )

    def node_bases(self, walk, start, end):
        """Return ``(node, forward-strand offset, rev)`` for each base in ``[start, end)`` of a walk."""
        bases, walk_pos = [], 0
        for node, rev in walk:
            length = len(self.nodes[node])
            bases += [
                (node, length - 1 - i if rev else i, rev)
                for i in range(max(start - walk_pos, 0), min(end - walk_pos, length))
            ]
            walk_pos += length
        return bases
