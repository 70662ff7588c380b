"""Brute-force models of variant site detection, allele enumeration and genotyping."""

import math
from collections import Counter, defaultdict, deque, namedtuple
from functools import cache
from itertools import pairwise

from tests.models.annotation import genes
from tests.models.dataset import (
    contig_of,
    edges_of,
    genome_of,
    group_by,
    haplotype_of,
    reverse_walk,
    parse_walk,
    walk_of,
    format_walk,
)

Site = namedtuple("Site", "contig start end left right n_excursions")
Allele = namedtuple("Allele", "walk seq paths edges")


def _backbone_transitions(data):
    """Yield each pair of consecutive backbone steps with the matching reference steps and the transition type."""
    for steps in data.paths.values():
        for a, b in pairwise(step for step in steps if step.node in data.backbone):
            ref_a = data.backbone[a.node]
            ref_b = data.backbone[b.node]
            if ref_a.path != ref_b.path:
                kind = "translocation"
            elif (a.rev != ref_a.rev) != (b.rev != ref_b.rev):
                kind = "inversion"
            elif ref_b.no < ref_a.no if a.rev != ref_a.rev else ref_b.no > ref_a.no:
                kind = "collinear"
            else:
                kind = "back_jump"
            yield a, b, ref_a, ref_b, kind


@cache
def sites(data):
    excursions = sorted(
        sorted([ref_a, ref_b])
        for a, b, ref_a, ref_b, kind in _backbone_transitions(data)
        if kind == "collinear" and (b.no - a.no > 1 or abs(ref_a.no - ref_b.no) > 1)
    )
    merged = []
    for left, right in excursions:
        if merged and merged[-1][0].path == left.path and left.no < merged[-1][1].no:
            merged[-1] = merged[-1][0], max(merged[-1][1], right), merged[-1][2] + 1
        else:
            merged.append((left, right, 1))
    return [
        Site(
            contig_of(left.path),
            left.end,
            right.start,
            (left.node, left.rev),
            (right.node, right.rev),
            n,
        )
        for left, right, n in merged
    ]


def crossings(data, left, right):
    """Map each walk between two oriented nodes to the paths that traverse it, with one entry per crossing."""
    paths_by_walk = defaultdict(list)
    for a, b in pairwise(sorted(data.visits[left[0]] + data.visits[right[0]])):
        subwalk = (
            walk_of(data.paths[a.path][a.no : b.no + 1]) if a.path == b.path else ()
        )
        for walk in (subwalk, reverse_walk(subwalk)):
            if walk and (walk[0], walk[-1]) == (left, right):
                paths_by_walk[walk[1:-1]].append(a.path)
    return paths_by_walk


@cache
def catalog(data, site_finder=sites):
    alleles_by_site = {}
    for site in site_finder(data):
        alleles = [
            Allele(
                format_walk(walk),
                data.spell(walk),
                paths,
                edges_of((site.left, *walk, site.right)),
            )
            for walk, paths in crossings(data, site.left, site.right).items()
        ]
        if len(alleles) > 1:
            alleles_by_site[site] = sorted(
                alleles,
                key=lambda a: (
                    "ref" not in map(genome_of, a.paths),
                    len(a.seq),
                    a.seq,
                    a.walk,
                ),
            )
    return alleles_by_site


def vcf_fields(data, site, site_finder=sites):
    seqs = [allele.seq for allele in catalog(data, site_finder)[site]]
    if len(set(map(len, seqs))) == 1:
        return site.contig, site.start + 1, seqs[0], ",".join(seqs[1:])
    padding_base = data.spelled[f"ref#0#{site.contig}"][site.start - 1]
    return (
        site.contig,
        site.start,
        padding_base + seqs[0],
        ",".join(padding_base + seq for seq in seqs[1:]),
    )


def call_genotype(ad):
    """Call a diploid genotype from allele depths and return ``(pl, gt, gq)``."""
    if not sum(ad):
        return None, "./.", None
    genotypes = [(a, b) for b in range(len(ad)) for a in range(b + 1)]
    raw_pl = [
        -10
        * sum(
            depth * math.log10(0.49 * genotype.count(i) + 0.02 / len(ad))
            for i, depth in enumerate(ad)
        )
        for genotype in genotypes
    ]
    pl = [math.floor(score - min(raw_pl) + 0.5) for score in raw_pl]
    best = pl.index(0)
    return pl, "{}/{}".format(*genotypes[best]), min(99, *pl[:best], *pl[best + 1 :])


def site_depths(data, coverage, site_finder=sites):
    """Yield ``(sample, site, ad)`` for every site and every sample in the edge coverage rows."""
    for sample, rows in group_by(coverage, lambda row: row[0]).items():
        edge_depths = Counter({tuple(row[1:5]): row[5] for row in rows})
        for site, alleles in catalog(data, site_finder).items():
            yield sample, site, [
                min(edge_depths[edge] for edge in allele.edges) for allele in alleles
            ]


def find_sites(data):
    return [
        (
            site.contig,
            site.start,
            site.end,
            site.left[0],
            site.right[0],
            site.n_excursions,
        )
        for site in sites(data)
    ]


def site_alleles(data):
    for site, alleles in catalog(data).items():
        for allele_no, allele in enumerate(alleles):
            yield (
                site.contig,
                site.start,
                allele_no,
                allele.walk,
                allele.seq,
                len(allele.paths),
                len(set(map(haplotype_of, allele.paths))),
            )


@cache
def _side_adjacency(data):
    """Map each node side to its adjacent sides. A side is keyed by the ``(node, rev)`` step that exits through it."""
    adjacency = defaultdict(set)
    for src, src_rev, dst, dst_rev in data.edges | set(data.crossed_edges):
        adjacency[src, src_rev].add((dst, not dst_rev))
        adjacency[dst, not dst_rev].add((src, src_rev))
    return adjacency


def enclosed_nodes(data, left, right):
    """Return the nodes between two boundary steps using BFS, or None if it reaches either boundary's outer side."""
    inner_sides = {left, (right[0], not right[1])}
    interior, queue = set(), deque(inner_sides)
    while queue:
        for node, rev in _side_adjacency(data)[queue.popleft()] - inner_sides:
            if node in (left[0], right[0]):
                return None
            if node not in interior:
                interior.add(node)
                queue += [(node, rev), (node, not rev)]
    return interior


@cache
def _reference_bubbles(data):
    """Map each bubble on the reference to its interior nodes.

    A bubble is bounded by the reference's first visits to two nodes and encloses no reference nodes other than
    those between them. Linear chains are excluded.
    """
    bubbles = {}
    for steps in group_by(
        (visits[0] for visits in data.ref_visits.values()), lambda step: step.path
    ).values():
        for i, a in enumerate(steps):
            for j, b in enumerate(steps[i + 1 :], i + 1):
                interior = enclosed_nodes(data, *walk_of([a, b]))
                if interior is not None and interior & data.ref_visits.keys() == {
                    s.node for s in steps[i + 1 : j]
                }:
                    interior_sides = [
                        (node, rev) for node in interior for rev in (False, True)
                    ]
                    sides = [*interior_sides, (a.node, a.rev), (b.node, not b.rev)]
                    if (
                        len(
                            {
                                frozenset((side, other))
                                for side in sides
                                for other in _side_adjacency(data)[side]
                            }
                        )
                        > len(interior) + 1
                    ):
                        bubbles[
                            Site(
                                contig_of(a.path),
                                a.end,
                                b.start,
                                *walk_of([a, b]),
                                None,
                            )
                        ] = interior
                    break
    return bubbles


def _enclosing_bubbles(bubbles, node):
    """Return the left boundary nodes of the bubbles that enclose a node, innermost first."""
    return sorted(
        (left for left, nodes in bubbles.items() if node in nodes),
        key=lambda left: len(bubbles[left]),
    )


def check_nested_sites(data, rows):
    bubbles = {}
    for left, right, _, _, path, start, end, *counts in rows:
        a = next(
            step for step in data.visits[left] if (step.path, step.end) == (path, start)
        )
        b = next(
            step
            for step in data.visits[right]
            if (step.path, step.start) == (path, end)
        )
        bubbles[left] = enclosed_nodes(data, *walk_of([a, b]))
        assert (
            bubbles[left] is not None
        ), f"{left} and {right} do not separate the graph"
        walks = crossings(data, *walk_of([a, b]))
        lengths = [len(data.spell(walk)) for walk in walks]
        haplotypes = {haplotype_of(path) for paths in walks.values() for path in paths}
        assert counts == [
            len(walks),
            len(haplotypes),
            min(lengths, default=None),
            max(lengths, default=None),
        ]
    assert len(bubbles) == len(rows)
    for left, _, parent, depth, *_ in rows:
        ancestors = _enclosing_bubbles(bubbles, left)
        assert (parent, depth) == (ancestors[0] if ancestors else None, len(ancestors))
    reference_sites = {row[:2] for row in rows if genome_of(row[4]) == "ref"}
    assert reference_sites == {
        (site.left[0], site.right[0]) for site in _reference_bubbles(data)
    }


def graph_variants(data):
    non_ref_haplotypes = {
        haplotype_of(path) for path in data.paths if genome_of(path) != "ref"
    }
    for site, alleles in catalog(data).items():
        chrom, pos, ref, alts = vcf_fields(data, site)
        for haplotype in non_ref_haplotypes:
            allele_indices = [
                i
                for i, allele in enumerate(alleles)
                if haplotype in map(haplotype_of, allele.paths)
            ]
            yield chrom, pos, *haplotype, ref, alts, (
                allele_indices[0] if len(allele_indices) == 1 else None
            )


def structural_variants(data):
    for site, alleles in catalog(data).items():
        for allele_no, allele in enumerate(alleles):
            length_diff = len(allele.seq) - len(alleles[0].seq)
            if abs(length_diff) >= 50:
                n_overlapping_genes = sum(
                    gene.seqid == site.contig
                    and gene.start < site.end
                    and gene.end > site.start
                    for gene in genes(data)
                )
                sv_type = "insertion" if length_diff > 0 else "deletion"
                yield (
                    site.contig,
                    site.start,
                    allele_no,
                    site.end,
                    sv_type,
                    length_diff,
                    sorted(set(map(genome_of, allele.paths))),
                    n_overlapping_genes,
                )


def path_breakpoints(data):
    for a, b, ref_a, ref_b, kind in _backbone_transitions(data):
        if kind != "collinear":
            yield a.path, a.no, a.end, kind, a.node, b.node, contig_of(
                ref_a.path
            ), contig_of(ref_b.path)


def genotype_all_sites(data):
    return [
        (sample, site.contig, site.start, ad, sum(ad), *call_genotype(ad))
        for sample, site, ad in site_depths(data, data.stored_coverage)
    ]


def variant_records(data, coverage, site_finder=sites):
    for sample, site, ad in site_depths(data, coverage, site_finder):
        pl, gt, gq = call_genotype(ad)
        if gt not in ("./.", "0/0"):
            yield sample, *vcf_fields(data, site, site_finder), gt, sum(ad), ad, gq, pl[
                0
            ]


def call_variants(data):
    return variant_records(data, data.stored_coverage)


def _nested_on_backbone(data):
    return [
        site
        for site in _reference_bubbles(data)
        if {site.left[0], site.right[0]} <= data.backbone.keys()
    ]


def call_nested_variants(data):
    bubbles = {
        site.left[0]: interior for site, interior in _reference_bubbles(data).items()
    }
    depths = site_depths(data, data.stored_coverage, _nested_on_backbone)
    covered_sites = {
        (sample, site.left[0]): (site, ad) for sample, site, ad in depths if sum(ad)
    }
    for (sample, left), (site, ad) in covered_sites.items():
        ancestors, max_bypass = _enclosing_bubbles(bubbles, left), (0, 0)
        for outer_site, outer_ad in filter(
            None, (covered_sites.get((sample, ancestor)) for ancestor in ancestors)
        ):
            called_alleles = [
                int(allele_no) for allele_no in call_genotype(outer_ad)[1].split("/")
            ]
            walks = [
                allele.walk for allele in catalog(data, _nested_on_backbone)[outer_site]
            ]
            bypass_depths = [
                outer_ad[i]
                for i in called_alleles
                if left not in dict(parse_walk(walks[i]))
            ]
            max_bypass = max(
                max_bypass, (len(bypass_depths), max(bypass_depths, default=0))
            )
        pl, gt, gq = call_genotype(ad)
        if max_bypass[0]:
            pl = [
                math.floor(10 * (max(ad) - depth) * math.log10(1 + 49 * len(ad)) + 0.5)
                for depth in ad
            ]
            gt, gq = str(pl.index(0)), min(sorted(pl)[1], 99)
        if gt not in ("0", "0/0") and (
            max_bypass[0] < 2 or 2 * sum(ad) >= max_bypass[1]
        ):
            call = gt, sum(ad), ad, gq, pl[0]
            yield sample, *vcf_fields(data, site, _nested_on_backbone), *call, left, (
                *ancestors,
                None,
            )[0], len(ancestors)


def check_impute_genotypes(data, rows):
    def get_haplotype_alleles(site):
        carriers = [
            {"#".join(path.split("#")[:2]) for path in allele.paths}
            for allele in catalog(data)[site]
        ]
        return {
            hap: i
            for i, haps in enumerate(carriers)
            for hap in haps
            if sum(hap in c for c in carriers) == 1
        }

    def genotype_cost(pl, a, b):
        return pl[max(a, b) * (max(a, b) + 1) // 2 + min(a, b)] if pl else 0

    def switch_cost(prev_pair, next_pair):
        return 20 * sum(a != b for a, b in zip(prev_pair, next_pair))

    actual = {row[:3]: row[3:] for row in rows}
    calls = group_by(
        site_depths(data, data.stored_coverage), lambda call: (call[0], call[1].contig)
    )
    assert len(rows) == len(actual) == sum(map(len, calls.values()))
    for (sample, contig), contig_calls in calls.items():
        min_costs, path_cost, prev_pair, reported_totals = {(): 0}, 0, (), set()
        for _, site, ad in sorted(contig_calls, key=lambda call: call[1].start):
            alleles, pl = get_haplotype_alleles(site), call_genotype(ad)[0]
            dp, hap1, hap2, gt, site_cost, total = actual[sample, contig, site.start]
            assert (dp, gt) == (sum(ad), f"{alleles[hap1]}|{alleles[hap2]}")
            assert site_cost == genotype_cost(pl, alleles[hap1], alleles[hap2])
            path_cost, prev_pair = path_cost + site_cost + switch_cost(
                prev_pair, (hap1, hap2)
            ), (hap1, hap2)
            beam = [
                item
                for best in [min(min_costs.values())]
                for item in min_costs.items()
                if item[1] < best + 40
            ]
            min_costs = {
                (a, b): genotype_cost(pl, alleles[a], alleles[b])
                + min(cost + switch_cost(pair, (a, b)) for pair, cost in beam)
                for a in alleles
                for b in alleles
            }
            reported_totals.add(total)
        assert reported_totals == {path_cost} == {min(min_costs.values())}
