"""Reference models for assembly statistics, k-mer anchoring and graph construction."""

import re
from collections import Counter, namedtuple
from functools import cache
from itertools import accumulate, combinations, pairwise

from tests.models.dataset import genome_of, group_by, kmers, md5, safe_divide, revcomp

K = 31

Block = namedtuple("Block", "start end ref_contig ref_start ref_end rev")


def manifest(data):
    """Map each genome in the manifest to its file path, keeping the first entry for duplicates."""
    entries = (
        re.split("[ \t]+", line.strip(" \t"), maxsplit=1)
        for _, line in sorted(data.genome_manifest, reverse=True)
    )
    return dict(
        fields
        for fields in entries
        if len(fields) == 2 and not fields[0].startswith("#")
    )


@cache
def genomes(data):
    return {
        genome: {key[1]: data.contigs[key] for key in contig_keys}
        for genome, contig_keys in group_by(data.contigs, lambda key: key[0]).items()
    }


def _find_unique_kmers(contigs):
    by_kmer = group_by(
        (
            (kmer, name, pos, rev)
            for name, seq in contigs.items()
            for pos, kmer, rev in kmers(seq, K)
        ),
        lambda occurrence: occurrence[0],
    )
    return {
        kmer: occurrences[0][1:]
        for kmer, occurrences in by_kmer.items()
        if len(occurrences) == 1
    }


def _find_anchors(contigs, ref_kmers):
    for kmer, (contig, pos, rev) in _find_unique_kmers(contigs).items():
        if kmer in ref_kmers:
            ref_contig, ref_pos, ref_rev = ref_kmers[kmer]
            yield contig, pos, ref_contig, ref_pos, rev != ref_rev


@cache
def anchor_assemblies(data):
    ref_kmers = _find_unique_kmers(genomes(data).get("ref", {}))
    return sorted(
        (genome, *anchor)
        for genome, contigs in genomes(data).items()
        if genome != "ref"
        for anchor in _find_anchors(contigs, ref_kmers)
    )


def _anchors_by_contig(data):
    by_contig = group_by(anchor_assemblies(data), lambda anchor: anchor[:2])
    return {
        key: [anchor[2:] for anchor in by_contig[key]]
        for key in data.contigs
        if key[0] != "ref"
    }


def assembly_stats(data):
    for genome, contigs in genomes(data).items():
        lengths, base_counts = sorted(
            map(len, contigs.values()), reverse=True
        ), Counter("".join(contigs.values()))
        l50 = next(
            rank
            for rank, cumulative_bp in enumerate(accumulate(lengths), 1)
            if 2 * cumulative_bp >= sum(lengths)
        )
        n_acgt = sum(base_counts[base] for base in "ACGT")
        yield (
            genome,
            len(lengths),
            sum(lengths),
            lengths[0],
            lengths[l50 - 1],
            l50,
            sum(lengths) - n_acgt,
            safe_divide(base_counts["G"] + base_counts["C"], n_acgt),
        )


def check_assembly_similarity(data, rows):
    kmer_sets = {
        genome: {kmer for seq in contigs.values() for _, kmer, _ in kmers(seq, K)}
        for genome, contigs in genomes(data).items()
    }
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(kmer_sets), 2))
    for a, b, jaccard in rows:
        exact = safe_divide(
            len(kmer_sets[a] & kmer_sets[b]), len(kmer_sets[a] | kmer_sets[b])
        )
        assert (
            jaccard is None
            if exact is None
            else 0 <= jaccard <= 1 and abs(jaccard - exact) <= 0.05
        )


def assign_contigs(data):
    for key, anchors in _anchors_by_contig(data).items():
        votes = Counter((ref_contig, rev) for _, ref_contig, _, rev in anchors)
        best = min(
            votes,
            key=lambda candidate: (-votes[candidate], candidate),
            default=(None, None),
        )
        yield *key, *best, votes[best], len(anchors)


def _build_anchor_blocks(anchors):
    runs = []
    for pos, ref_contig, ref_pos, rev in anchors:
        if runs and runs[-1][-1] == (
            pos - 1,
            ref_contig,
            ref_pos + (1 if rev else -1),
            rev,
        ):
            runs[-1].append((pos, ref_contig, ref_pos, rev))
        else:
            runs.append([(pos, ref_contig, ref_pos, rev)])
    untrimmed = [
        Block(
            run[0][0],
            run[-1][0] + K,
            run[0][1],
            min(run[0][2], run[-1][2]),
            max(run[0][2], run[-1][2]) + K,
            run[0][3],
        )
        for run in runs
    ]
    trimmed = untrimmed[:1]
    for prev, block in pairwise(untrimmed):
        trim_bp = max(prev.end - block.start, 0)
        ref_overlap = (
            block.ref_end - prev.ref_start
            if block.rev
            else prev.ref_end - block.ref_start
        )
        if (prev.ref_contig, prev.rev) == (
            block.ref_contig,
            block.rev,
        ) and trim_bp < ref_overlap < block.end - block.start:
            trim_bp = ref_overlap
        ref_update = (
            {"ref_end": block.ref_end - trim_bp}
            if block.rev
            else {"ref_start": block.ref_start + trim_bp}
        )
        trimmed.append(block._replace(start=block.start + trim_bp, **ref_update))
    return trimmed


def chain_anchors(data):
    return [
        (*key, *block)
        for key, anchors in _anchors_by_contig(data).items()
        for block in _build_anchor_blocks(anchors)
    ]


def assembly_differences(data):
    for key, anchors in _anchors_by_contig(data).items():
        seq, blocks = data.contigs[key], _build_anchor_blocks(anchors)
        flanks = (
            [(0, blocks[0].start), (blocks[-1].end, len(seq))]
            if blocks
            else [(0, len(seq))]
        )
        yield from (
            (*key, start, end, "unaligned", seq[start:end], None, None, None)
            for start, end in flanks
            if start < end
        )
        for left, right in pairwise(blocks):
            bases = seq[left.end : right.start]
            start, end = (
                (right.ref_end, left.ref_start)
                if left.rev
                else (left.ref_end, right.ref_start)
            )
            ref_bases = data.contigs["ref", left.ref_contig][start:end]
            if (left.ref_contig, left.rev) != (
                right.ref_contig,
                right.rev,
            ) or start > end:
                yield *key, left.end, right.start, "breakpoint", bases, None, None, None
            elif bases != (revcomp(ref_bases) if left.rev else ref_bases):
                yield (
                    *key,
                    left.end,
                    right.start,
                    (
                        "insertion"
                        if not ref_bases
                        else "substitution" if bases else "deletion"
                    ),
                    bases,
                    left.ref_contig,
                    start,
                    end,
                )


def _check_new_paths(data, genome_names, reference, rows):
    """Check ``(path, length, seq_md5, shared_bp)`` rows against the given genomes.

    Paths must match the contig sequences, and each genome's shared bases must total at least 90% of its anchored bases.
    """
    expected = {
        (f"{genome}#0#{contig}", len(seq), md5(seq))
        for (genome, contig), seq in data.contigs.items()
        if genome in genome_names
    }
    assert sorted(row[:3] for row in rows) == sorted(expected)
    ref_kmers = _find_unique_kmers(reference)
    for genome, path_rows in group_by(rows, lambda row: genome_of(row[0])).items():
        starts = sorted(
            anchor[:2] for anchor in _find_anchors(genomes(data)[genome], ref_kmers)
        )
        anchored_bp = sum(
            min(b[1] - a[1], K) if a[0] == b[0] else K
            for a, b in pairwise([*starts, (None, 0)])
        )
        assert 10 * sum(row[3] for row in path_rows) >= 9 * anchored_bp


def check_build_graph(data, rows):
    _check_new_paths(
        data,
        manifest(data),
        genomes(data)["ref"],
        [
            (path, length, digest, shared_bp)
            for path, length, digest, _, shared_bp in rows
        ],
    )
    assert all(
        length <= 1024 * n_steps and n_steps <= length
        for _, length, _, n_steps, _ in rows
    )


def check_add_genomes_to_graph(data, rows):
    existing_rows = [
        (
            path,
            False,
            steps[-1].end,
            md5(data.spelled[path]),
            sum(
                step.end - step.start for step in steps if step.node in data.ref_visits
            ),
        )
        for path, steps in data.paths.items()
    ]
    assert sorted(row for row in rows if not row[1]) == sorted(existing_rows)
    reference = {
        path: seq for path, seq in data.spelled.items() if genome_of(path) == "ref"
    }
    _check_new_paths(
        data,
        set(manifest(data)) - set(data.genomes),
        reference,
        [(row[0], *row[2:]) for row in rows if row[1]],
    )
