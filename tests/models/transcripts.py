"""Result checks for the spliced graph (from exon positions) and transcript quantification (from k-mer sets)."""

import math
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby, pairwise

from tests.models.annotation import attributes, copies, placed
from tests.models.dataset import canonical_edge, group_by, kmers, walk_of
from tests.models.samples import sheet_samples


@cache
def exons(data):
    by_transcript = defaultdict(list)
    for feature in placed(data):
        if feature.type == "exon" and feature.strand in ("+", "-"):
            for parent in filter(
                None, attributes(feature.fields[8]).get("Parent", "").split(",")
            ):
                by_transcript[feature.seqid, feature.strand, parent].append(feature)
    return by_transcript


def covered_positions(features):
    return sorted(
        {pos for feature in features for pos in range(feature.start, feature.end)}
    )


def check_build_spliced_graph(data, rows):
    bases = {
        path: data.node_bases(walk_of(steps), 0, steps[-1].end)
        for path, steps in data.paths.items()
    }
    breakpoints = defaultdict(set)
    for (seqid, *_), features in exons(data).items():
        exonic = set(covered_positions(features))
        for pos in exonic:
            node, offset, rev = bases[f"ref#0#{seqid}"][pos]
            breakpoints[node] |= {
                offset + ((side > 0) != rev)
                for side in (-1, 1)
                if pos + side not in exonic
            }

    def find_segment(node, offset):
        bounds = breakpoints[node] | {0, len(data.nodes[node])}
        return (
            node,
            max(bound for bound in bounds if bound <= offset),
            min(bound for bound in bounds if bound > offset),
        )

    def is_known_junction(src, src_rev, dst, dst_rev):
        exit_pos = src[1 if src_rev else 2]
        entry_pos = dst[2 if dst_rev else 1]
        at_ends = (
            exit_pos == len(data.nodes[src[0]]) * (not src_rev)
            and entry_pos == len(data.nodes[dst[0]]) * dst_rev
        )
        edge = canonical_edge(src[0], src_rev, dst[0], dst_rev)
        contiguous = (src[0], src_rev, exit_pos) == (dst[0], dst_rev, entry_pos)
        return contiguous or (
            at_ends and (edge in data.edges or edge in data.crossed_edges)
        )

    expected = []
    for (seqid, strand, name), features in exons(data).items():
        steps = []
        for pos in covered_positions(features):
            node, offset, rev = bases[f"ref#0#{seqid}"][pos]
            _, lo, hi = find_segment(node, offset)
            start = pos - (hi - 1 - offset if rev else offset - lo)
            steps.append((start, hi - lo, (node, lo, hi), rev != (strand == "-")))
        steps = [step for step, _ in groupby(steps)][:: -1 if strand == "-" else 1]
        junctions = [
            (
                None
                if sum(min(a, b)[:2]) == max(a, b)[0]
                else "known" if is_known_junction(*a[2:], *b[2:]) else "new"
            )
            for a, b in pairwise(steps)
        ]
        expected += [
            (seqid, strand, name, step_no, rev, *segment, junction)
            for step_no, ((*_, segment, rev), junction) in enumerate(
                zip(steps, [None, *junctions])
            )
        ]
    assert Counter(row[:4] + row[5:] for row in rows) == Counter(expected)
    node_segments = {(row[4], row[6:9]) for row in rows}
    assert (
        len(node_segments)
        == len(dict(node_segments))
        == len({segment for _, segment in node_segments})
    )


def check_quantify_transcripts(data, rows):
    kmer_index, lengths = defaultdict(set), {}
    for transcript, features in exons(data).items():
        spliced = "".join(
            data.spelled[f"ref#0#{transcript[0]}"][pos]
            for pos in covered_positions(features)
        )
        copy_seqs = [
            data.spelled[c.path][c.start : c.end]
            for exon in features
            for c in copies(data, exon)
            if c.accepted
        ]
        lengths[transcript] = len(spliced)
        for _, kmer, _ in kmers("N".join([spliced, *copy_seqs]), 31):
            kmer_index[kmer].add(transcript)

    results = group_by(rows, lambda row: row[0])
    for sample, (_, reads, *_, error) in sheet_samples(data).items():
        eq_classes, actual = Counter(), {
            row[1:4]: row[4:] for row in results.pop(sample, [])
        }
        for mates in group_by(
            [] if error else reads, lambda read: read.read_id
        ).values():
            hits = [
                kmer_index[kmer]
                for read in mates
                for _, kmer, _ in kmers(read.seq, 31)
                if kmer in kmer_index
            ]
            eq_classes[frozenset(set.intersection(*hits or [set()]))] += 1
        del eq_classes[frozenset()]
        assert actual.keys() == set().union(*eq_classes)
        rates = {
            transcript: row[3] / lengths[transcript]
            for transcript, row in actual.items()
        }
        density = {
            members: sum(rates[transcript] for transcript in members)
            for members in eq_classes
        }
        expected_loglik = sum(
            n * math.log(density[members] / eq_classes.total())
            for members, n in eq_classes.items()
        )
        assert math.isclose(sum(row[3] for row in actual.values()), eq_classes.total())
        for transcript, (
            length,
            n_compatible,
            n_unique,
            _,
            tpm,
            loglik,
        ) in actual.items():
            compatible = [members for members in eq_classes if transcript in members]
            assert (length, n_unique) == (
                lengths[transcript],
                eq_classes[frozenset([transcript])],
            )
            assert n_compatible == sum(eq_classes[members] for members in compatible)
            assert math.isclose(tpm, 1e6 * rates[transcript] / sum(rates.values()))
            assert math.isclose(loglik, expected_loglik)
            # The log-likelihood is concave, so it is maximised when no transcript's partial derivative exceeds 1.
            assert (
                sum(eq_classes[members] / density[members] for members in compatible)
                / length
                < 1 + 1e-8
            )
    assert not results
