"""Reference models for gene annotations and their transfer between genomes."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict, namedtuple
from functools import cache
from itertools import pairwise
from urllib.parse import unquote

from tests.models.dataset import (
    genome_of,
    group_by,
    haplotype_of,
    md5,
    revcomp,
    walk_of,
    format_walk,
)

Feature = namedtuple("Feature", "line_no seqid type start end strand id fields")
Piece = namedtuple("Piece", "step start end node_start node_end")
Hit = namedtuple("Hit", "start end piece reversed")
Copy = namedtuple("Copy", "path no hits start end reversed shared accepted")


def attributes(text):
    return dict(
        reversed([item.split("=", 1) for item in text.split(";") if "=" in item])
    )


@cache
def features(data):
    parsed = []
    for line_no, line in data.gff_lines:
        fields = tuple(line.split("\t"))
        if (
            line.startswith("#")
            or len(fields) != 9
            or not all(re.fullmatch("[0-9]{1,18}", field) for field in fields[3:5])
        ):
            continue
        start, end = int(fields[3]), int(fields[4])
        if 1 <= start <= end:
            parsed.append(
                Feature(
                    line_no,
                    fields[0],
                    fields[2],
                    start - 1,
                    end,
                    fields[6],
                    attributes(fields[8]).get("ID"),
                    fields,
                )
            )
    return parsed


@cache
def placed(data):
    return [
        feature
        for feature in features(data)
        if feature.end <= len(data.spelled.get(f"ref#0#{feature.seqid}", ""))
    ]


@cache
def genes(data):
    return [feature for feature in placed(data) if feature.type == "gene"]


def overlapping_steps(steps, start, end):
    return steps[
        bisect_right(steps, start, key=lambda step: step.end) : bisect_left(
            steps, end, key=lambda step: step.start
        )
    ]


def pieces(data, feature):
    for step in overlapping_steps(
        data.paths[f"ref#0#{feature.seqid}"], feature.start, feature.end
    ):
        start = max(step.start, feature.start)
        end = min(step.end, feature.end)
        node_range = (
            (step.end - end, step.end - start)
            if step.rev
            else (start - step.start, end - step.start)
        )
        yield Piece(step, start, end, *node_range)


@cache
def copies(data, feature):
    hits = defaultdict(list)
    for node, (piece, *repeats) in group_by(
        pieces(data, feature), lambda piece: piece.step.node
    ).items():
        for step in data.visits[node]:
            if not repeats and genome_of(step.path) != "ref":
                start = (
                    step.end - piece.node_end
                    if step.rev
                    else step.start + piece.node_start
                )
                hits[step.path].append(
                    Hit(
                        start,
                        start + piece.end - piece.start,
                        piece,
                        step.rev != piece.step.rev,
                    )
                )
    candidates = []
    for path, path_hits in hits.items():
        chains = []
        for hit in sorted(path_hits):
            prev = chains[-1][-1] if chains else None
            is_collinear = prev and (
                hit.piece.start < prev.piece.start
                if hit.reversed
                else hit.piece.start > prev.piece.start
            )
            if (
                is_collinear
                and hit.reversed == prev.reversed
                and hit.start - prev.end <= 10_000
            ):
                chains[-1].append(hit)
            else:
                chains.append([hit])
        for copy_no, chain in enumerate(chains, 1):
            shared_bp = sum(hit.end - hit.start for hit in chain)
            accepted = 5 * shared_bp >= 4 * max(
                feature.end - feature.start, chain[-1].end - chain[0].start
            )
            candidates.append(
                Copy(
                    path,
                    copy_no,
                    chain,
                    chain[0].start,
                    chain[-1].end,
                    chain[0].reversed,
                    shared_bp,
                    accepted,
                )
            )
    return candidates


def filter_gff(data):
    for line_no, line in data.gff_lines:
        if (
            "chr1" in line
            if line.startswith("##sequence-region")
            else line.startswith(("#", "chr1\t"))
        ):
            yield line_no, line


def load_gff3(data):
    id_counts = Counter(feature.id for feature in features(data))
    for feature in features(data):
        seqid, source, feature_type, start, end, score, strand, phase, raw_attrs = (
            feature.fields
        )
        attrs = attributes(raw_attrs)
        yield (
            feature.line_no,
            (
                feature.id
                if feature.id is not None and id_counts[feature.id] == 1
                else f"{feature.id or ''}@{seqid}:{start}-{end}"
            ),
            *(seqid, source, feature_type, feature.start, feature.end),
            (
                float(score)
                if re.fullmatch(
                    r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", score, re.ASCII
                )
                else None
            ),
            strand if strand in ("+", "-") else None,
            int(phase) if phase in ("0", "1", "2") else None,
            len(attrs),
            unquote(attrs["Note"]) if "Note" in attrs else None,
        )


def feature_hierarchy(data):
    by_id = group_by(features(data), lambda feature: feature.id)

    def get_parent_ids(feature):
        return [
            parent_id
            for parent_id in attributes(feature.fields[8]).get("Parent", "").split(",")
            if parent_id
        ]

    for feature in features(data):
        root, depth, level, ancestors = None, 0, {feature}, set()
        while level:
            root = root or min(
                ((depth, node.line_no) for node in level if not get_parent_ids(node)),
                default=None,
            )
            level = {
                parent
                for node in level
                for parent_id in get_parent_ids(node)
                for parent in by_id[parent_id]
            } - ancestors
            ancestors |= level
            depth += 1
        yield (
            feature.line_no,
            *(root or (None, None)),
            any(not by_id[parent_id] for parent_id in get_parent_ids(feature)),
            feature in ancestors,
        )


def project_features(data):
    for feature in placed(data):
        for piece_no, piece in enumerate(pieces(data, feature), 1):
            yield feature.line_no, piece_no, piece.step.node, piece.step.rev, piece.node_start, piece.node_end


def annotate_graph(data):
    for feature in placed(data):
        steps = [piece.step for piece in pieces(data, feature)]
        origin = steps[0].start
        yield (
            feature.line_no,
            feature.id,
            feature.strand,
            format_walk(walk_of(steps)),
            steps[-1].end - origin,
            feature.start - origin,
            feature.end - origin,
        )


def transfer_annotation(data):
    for feature in placed(data):
        for copy in copies(data, feature):
            strand = (
                {"+": "-", "-": "+"}.get(feature.strand, feature.strand)
                if copy.reversed
                else feature.strand
            )
            if copy.accepted:
                yield (
                    feature.line_no,
                    copy.path,
                    copy.no,
                    genome_of(copy.path),
                    copy.start + 1,
                    copy.end,
                    strand,
                    copy.shared,
                )


def pav_matrix(data):
    for gene in genes(data):
        carriers = {"ref"} | {
            genome_of(copy.path) for copy in copies(data, gene) if copy.accepted
        }
        yield from (
            (gene.line_no, genome, gene.id, int(genome in carriers), len(carriers))
            for genome in data.genomes
        )


def explain_absent_genes(data):
    for gene in genes(data):
        length = gene.end - gene.start
        for genome in set(data.genomes) - {"ref"}:
            genome_copies = [
                copy for copy in copies(data, gene) if genome_of(copy.path) == genome
            ]
            if not genome_copies:
                yield gene.line_no, genome, gene.id, "missing", length, 0, None, None, None
            elif not any(copy.accepted for copy in genome_copies):
                best = min(
                    genome_copies,
                    key=lambda copy: (-copy.shared, copy.path, copy.start),
                )
                by_haplotype = group_by(
                    genome_copies, lambda copy: haplotype_of(copy.path)
                ).values()
                max_shared_bp = max(
                    sum(copy.shared for copy in group) for group in by_haplotype
                )
                reason = (
                    "interrupted"
                    if 5 * best.shared >= 4 * length
                    else "split" if 5 * max_shared_bp >= 4 * length else "partial"
                )
                yield gene.line_no, genome, gene.id, reason, length, best.shared, best.path, best.start, best.end


def transfer_summary(data):
    for genome in set(data.genomes) - {"ref"}:
        for feature_type, group in group_by(
            placed(data), lambda feature: feature.type
        ).items():
            counts = Counter()
            for feature in group:
                genome_copies = [
                    copy
                    for copy in copies(data, feature)
                    if genome_of(copy.path) == genome
                ]
                per_haplotype = Counter(
                    haplotype_of(copy.path) for copy in genome_copies if copy.accepted
                )
                counts[
                    (
                        "whole"
                        if per_haplotype
                        else "partial" if genome_copies else "absent"
                    )
                ] += 1
                counts["several"] += max(per_haplotype.values(), default=0) > 1
            yield genome, feature_type, len(group), counts["whole"], counts[
                "partial"
            ], counts["absent"], counts["several"]


def gene_haplotypes(data):
    for gene in genes(data):
        ranges = [(f"ref#0#{gene.seqid}", gene.start, gene.end, False)]
        ranges += [
            (copy.path, copy.start, copy.end, copy.reversed)
            for copy in copies(data, gene)
            if copy.accepted
        ]
        carriers = defaultdict(list)
        for path, start, end, rev in ranges:
            seq = data.spelled[path][start:end]
            carriers[revcomp(seq) if rev != (gene.strand == "-") else seq].append(
                genome_of(path)
            )
        yield from (
            (
                gene.line_no,
                md5(seq),
                len(seq),
                len(genomes),
                sorted(set(genomes)),
                "ref" in genomes,
            )
            for seq, genomes in carriers.items()
        )


def feature_differences(data):
    for feature in placed(data):
        for copy in copies(data, feature):
            key = feature.line_no, copy.path, copy.no
            for prev_hit, hit in pairwise(copy.hits):
                left, right = sorted([prev_hit.piece, hit.piece])
                source = data.spelled[left.step.path][left.end : right.start]
                target = data.spelled[copy.path][prev_hit.end : hit.start]
                target = revcomp(target) if copy.reversed else target
                if source != target:
                    yield (
                        *key,
                        left.end,
                        right.start,
                        (
                            "insertion"
                            if not source
                            else "substitution" if target else "deletion"
                        ),
                        source,
                        target,
                    )
            span_start, span_end = min(hit.piece.start for hit in copy.hits), max(
                hit.piece.end for hit in copy.hits
            )
            yield from (
                (*key, start, end, "deletion", None, None)
                for start, end in ((feature.start, span_start), (span_end, feature.end))
                if start < end
            )
