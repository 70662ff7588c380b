"""Reference models and result checks for read mapping, computed per read."""

from collections import Counter, defaultdict, namedtuple
from functools import cache

import numpy as np

from tests.models.alignment import best_scores, apply_cs_tag, written
from tests.models.annotation import overlapping_steps
from tests.models.dataset import (
    edges_of,
    group_by,
    haplotype_of,
    kmers,
    reverse_walk,
    parse_walk,
    revcomp,
    walk_of,
    format_walk,
)

K, W = 29, 11

Placement = namedtuple("Placement", "path rev start end edits score walk walk_start")


def minimizers(seq):
    all_kmers, selected = list(kmers(seq, K)), set()
    for start in range(len(all_kmers) - W + 1):
        window = all_kmers[start : start + W]
        if window[-1][0] - window[0][0] == W - 1:
            min_kmer = min(kmer for _, kmer, _ in window)
            selected.update(entry for entry in window if entry[1] == min_kmer)
    return sorted(selected)


@cache
def prefix_distances(read, target):
    """Return the edit distance from the read to each target prefix, using unbanded dynamic programming."""
    target_bases = np.frombuffer(target.encode(), np.uint8)
    offsets = np.arange(len(target) + 1)
    row = offsets
    for i, base in enumerate(read.encode(), 1):
        row = np.concatenate(
            ([i], np.minimum(row[1:] + 1, row[:-1] + (target_bases != base)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.tolist()


def count_mismatches(a, b):
    return 0 if a == b else sum(x != y for x, y in zip(a, b))


def prefix_match(read, target, max_edits, max_length_diff=5):
    """Align the read to a prefix of the target and return ``(edits, length)``, or None if there is no match."""
    if (
        len(target) >= len(read)
        and (mismatches := count_mismatches(read, target[: len(read)])) <= max_edits
    ):
        return mismatches, len(read)
    candidates = [
        (edits, length)
        for length, edits in enumerate(prefix_distances(read, target))
        if abs(length - len(read)) <= max_length_diff
    ]
    return min(
        (candidate for candidate in candidates if candidate[0] <= max_edits),
        default=None,
    )


def path_range_to_walk(data, path, start, end, rev):
    """Return the walk covering a path range and the range's start offset within that walk."""
    steps = overlapping_steps(data.paths[path], start, end)
    return (
        (reverse_walk(walk_of(steps)), steps[-1].end - end)
        if rev
        else (walk_of(steps), start - steps[0].start)
    )


@cache
def index_graph(data):
    return [
        (path, *entry)
        for path, seq in data.spelled.items()
        for entry in minimizers(seq)
    ]


@cache
def _build_index(data):
    index = group_by(index_graph(data), lambda hit: hit[2])
    repetitive = {
        kmer
        for kmer, hits in index.items()
        if max(Counter(haplotype_of(hit[0]) for hit in hits).values()) > 500
    }
    return index, repetitive


def _find_seeds(data, read):
    index, repetitive = _build_index(data)
    for offset, kmer, rev in minimizers(read.seq):
        for path, pos, _, path_rev in () if kmer in repetitive else index.get(kmer, ()):
            yield (
                (path, False, pos - offset)
                if rev == path_rev
                else (path, True, pos - (len(read.seq) - K - offset))
            )


def seed_reads(data):
    for read in data.fastq_reads:
        read_minimizers, seeds = minimizers(read.seq), list(_find_seeds(data, read))
        yield (
            *read[:3],
            len(read_minimizers),
            sum(kmer in _build_index(data)[1] for _, kmer, _ in read_minimizers),
            len(seeds),
            len({seed[0] for seed in seeds}),
        )


@cache
def _find_candidates(data, read):
    counts = Counter(_find_seeds(data, read))
    candidates = []
    for path, seeds in group_by(counts, lambda seed: seed[0]).items():
        ranked = sorted(seeds, key=lambda seed: (-counts[seed], seed[2], seed[1]))
        candidates += [
            (path, rank, seed[1], seed[2], counts[seed])
            for rank, seed in enumerate(ranked[:8], 1)
        ]
    return candidates


def cluster_seeds(data):
    return [
        (*read[:3], *candidate)
        for read in data.fastq_reads
        for candidate in _find_candidates(data, read)
    ]


@cache
def _find_placements(data, read):
    placements = []
    for path, _, rev, start, _ in _find_candidates(data, read):
        seq = revcomp(read.seq.upper()) if rev else read.seq.upper()
        if start >= 0 and (
            match := prefix_match(
                seq, data.spelled[path][start : start + len(seq) + 5], len(seq) // 10
            )
        ):
            edits, end = match[0], start + match[1]
            placements.append(
                Placement(
                    path,
                    rev,
                    start,
                    end,
                    edits,
                    len(seq) - 5 * edits,
                    *path_range_to_walk(data, path, start, end, rev),
                )
            )
    return placements


def score_candidates(data):
    return [
        (*read[:3], *placement[:6], format_walk(placement.walk))
        for read in data.fastq_reads
        for placement in _find_placements(data, read)
    ]


def _proper_pairs(data, mates):
    """Yield ``(forward mate, forward placement, reverse mate, reverse placement)`` for each proper pair."""
    for forward_mate, reverse_mate in (mates, mates[::-1]) if len(mates) == 2 else ():
        by_path = group_by(
            _find_placements(data, reverse_mate), lambda placement: placement.path
        )
        for a in _find_placements(data, forward_mate):
            yield from (
                (forward_mate, a, reverse_mate, b)
                for b in by_path[a.path]
                if not a.rev
                and b.rev
                and a.start <= b.start
                and b.end - a.start <= 1000
            )


def pair_mates(data):
    for key, mates in group_by(data.fastq_reads, lambda read: read[:2]).items():
        pairs = sorted(
            (-a.score - b.score, b.end - a.start, a.path, a.start)
            for _, a, _, b in _proper_pairs(data, mates)
        )
        if pairs:
            neg_score, fragment_length, path, start = pairs[0]
            yield *key, len(pairs), path, start, fragment_length, -neg_score
        elif len(mates) == 2:
            yield *key, 0, None, None, None, None


def best_alignments(data):
    @cache
    def aligned_bases(walk, start, length):
        return {
            (i, node, offset)
            for i, (node, offset, _) in enumerate(
                data.node_bases(walk, start, start + length)
            )
        }

    for mates in group_by(data.fastq_reads, lambda read: read[:2]).values():
        properly_paired = {
            end for pair in _proper_pairs(data, mates) for end in (pair[:2], pair[2:])
        }
        for read in mates:
            paired = [
                placement
                for placement in _find_placements(data, read)
                if (read, placement) in properly_paired
            ]
            ranked = sorted(
                {
                    (
                        -p.score,
                        format_walk(p.walk),
                        p.walk_start,
                        p.end - p.start,
                        p.walk,
                    )
                    for p in paired or _find_placements(data, read)
                }
            )
            if not ranked:
                yield *read[:3], None, None, None, None, False, 0
                continue
            neg_score, walk_str, start, length, walk = ranked[0]
            mapq_bounds = [
                6 * (other[0] - neg_score)
                for other in ranked
                if not aligned_bases(walk, start, length)
                & aligned_bases(other[4], other[2], other[3])
            ]
            yield *read[:3], walk_str, start, start + length, -neg_score, bool(
                paired
            ), min([60, *mapq_bounds])
        aligned_bases.cache_clear()


@cache
def _kmer_positions(data):
    positions = defaultdict(list)
    for path, seq in data.spelled.items():
        for pos in range(len(seq) - 19):
            positions[seq[pos : pos + 20]].append((path, pos))
    return positions


@cache
def best_spots(data, seq):
    """Return a read's lowest mismatch count (at most two) on either strand of any path, and all loci with that count."""
    loci_by_mismatches = defaultdict(set)
    for rev, query in ((False, seq.upper()), (True, revcomp(seq.upper()))):
        # With at most two mismatches, at least one of three disjoint 20-mers matches exactly.
        starts = {
            (path, pos - offset)
            for offset in (0, 20, 40)
            for path, pos in _kmer_positions(data).get(query[offset : offset + 20], ())
        }
        for path, start in starts:
            target = data.spelled[path][max(start, 0) : start + len(query)]
            if (
                len(target) == len(query)
                and (mismatches := count_mismatches(query, target)) <= 2
            ):
                loci_by_mismatches[mismatches].add(
                    path_range_to_walk(data, path, start, start + len(query), rev)
                )
    return min(loci_by_mismatches.items(), default=(None, set()))


def mapping_accuracy(data, rows):
    """Return the fractions of mappable reads found, unique reads with high MAPQ and ambiguous reads with low MAPQ."""
    results = {row[:3]: row for row in rows}
    mate_counts = Counter(read[:2] for read in data.fastq_reads)
    outcomes = defaultdict(list)
    for read in data.fastq_reads:
        min_mismatches, loci = (
            best_spots(data, read.seq)
            if 60 <= len(read.seq or "") <= 250
            else (None, set())
        )
        *_, edits, _, mapq = results[read[:3]]
        if loci:
            outcomes["found"].append(edits is not None and edits <= min_mismatches)
        if len(loci) == 1:
            outcomes["confident"].append(mapq >= 30)
        node_sets = {frozenset(node for node, _ in walk) for walk, _ in loci}
        if mate_counts[read[:2]] == 1 and any(
            not a & b for a in node_sets for b in node_sets
        ):
            outcomes["doubtful"].append(mapq < 10)
    return {name: sum(values) / len(values) for name, values in outcomes.items()}


def check_map_reads(data, rows):
    reads = {read[:3]: read.seq for read in data.fastq_reads}
    assert sorted(row[:3] for row in rows) == sorted(reads)
    for *key, walk_str, start, end, edits, score, mapq in rows:
        if walk_str is None:
            assert (start, end, edits, score, mapq) == (None, None, None, None, 0)
            continue
        seq, walk = reads[tuple(key)].upper(), parse_walk(walk_str)
        assert all(
            edge in data.edges or edge in data.crossed_edges for edge in edges_of(walk)
        )
        assert 0 <= start < len(data.spell(walk[:1])) and len(
            data.spell(walk[:-1])
        ) < end <= len(data.spell(walk))
        target = data.spell(walk)[start:end]
        assert (
            len(target) == len(seq) and count_mismatches(seq, target) <= edits
        ) or prefix_distances(seq, target)[-1] <= edits
        assert (
            10 * edits <= len(seq) and score == len(seq) - 5 * edits and 0 <= mapq <= 60
        )
    rates = mapping_accuracy(data, rows)
    assert (
        rates.get("found", 1) >= 0.9
        and rates.get("confident", 1) >= 0.85
        and rates.get("doubtful", 1) >= 0.85
    ), rates


def check_align_reads_to_gaf(data, rows):
    reads = {read[:3]: read.seq for read in data.fastq_reads}
    assert sorted(row[:3] for row in rows) == sorted(reads)
    for *key, qstart, qend, walk_str, start, end, cs, score, mapq in rows:
        if walk_str is None:
            assert (qstart, qend, start, end, cs, score, mapq) == (None,) * 6 + (0,)
            continue
        seq, walk = reads[tuple(key)], parse_walk(walk_str)
        assert all(
            edge in data.edges or edge in data.crossed_edges for edge in edges_of(walk)
        )
        assert 0 <= start < len(data.spell(walk[:1])) and len(
            data.spell(walk[:-1])
        ) < end <= len(data.spell(walk))
        query, cs_score = apply_cs_tag(cs, written(data.spell(walk)[start:end]))
        assert (
            query == written(seq[qstart:qend])
            and score == cs_score + 5 * (qstart == 0) + 5 * (qend == len(seq)) >= 30
        )
    rates = mapping_accuracy(data, [(*row[:3], 0, row[-1]) for row in rows])
    assert rates.get("confident", 1) >= 0.85 and rates.get("doubtful", 1) >= 0.85, rates

    # Full DP matrices are slow, so only compare against the optimal score for reads penalised by more than one
    # substitution. Skip long reads in tandem repeats, which would need thousands of matrices each.
    def needs_rescoring(seq, score):
        max_kmer_count = max(
            Counter(kmer for _, kmer, _ in kmers(seq, K)).values(), default=0
        )
        return score < len(seq) + 5 and (len(seq) <= 150 or max_kmer_count < 40)

    to_rescore = [
        row for row in rows if needs_rescoring(reads[row[:3]] or "", row[-2] or 0)
    ][:150]
    optimal_scores = best_scores(
        data.spelled.values(), (reads[row[:3]] or "" for row in to_rescore)
    )
    near_optimal = [
        (row[-2] or 0) >= 0.98 * optimal
        for row, optimal in zip(to_rescore, optimal_scores)
        if optimal
    ]
    assert sum(near_optimal) >= 0.95 * len(near_optimal)
