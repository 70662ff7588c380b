"""Reference models for cohort variant calls, using a dense dosage matrix."""

import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, pairwise, product

import numpy as np
from pytest import approx

from tests.models.annotation import attributes, features, overlapping_steps, placed
from tests.models.dataset import (
    contig_of,
    edges_of,
    genome_of,
    group_by,
    haplotype_of,
    md5,
    safe_divide,
    revcomp,
    walk_of,
)


def _parse_genotype(record):
    return (
        None
        if "." in record.gt
        else [int(allele_idx) for allele_idx in re.split("[/|]", record.gt)]
    )


def _alleles(record):
    return [record.ref_allele, *record.alt_alleles.split(",")]


def _locus(record):
    return record.chrom, record.pos, record.ref_allele


@cache
def _records_by_file(data):
    by_file = group_by(data.vcf_records, lambda record: record[:2])
    return {
        file_key: {_locus(record): record for record in by_file[file_key]}
        for file_key in sorted(by_file)
    }


@cache
def _latest_records_by_sample(data):
    """Return each sample's latest records keyed by locus, ordered by sample ID."""
    return {sample: records for (sample, _), records in _records_by_file(data).items()}


def latest_records(data):
    return [
        record
        for records in _latest_records_by_sample(data).values()
        for record in records.values()
    ]


def _variant_calls(data):
    return [
        record for record in latest_records(data) if any(_parse_genotype(record) or ())
    ]


@cache
def _dosages(data):
    def get_dosage(record, alt):
        if record is None:
            return 0
        return _parse_genotype(record) and sum(
            _alleles(record)[idx] == alt for idx in _parse_genotype(record) if idx
        )

    variants = sorted(
        {
            (*_locus(record), alt)
            for record in latest_records(data)
            for alt in _alleles(record)[1:]
        }
    )
    return {
        variant: [
            get_dosage(records.get(variant[:3]), variant[3])
            for records in _latest_records_by_sample(data).values()
        ]
        for variant in variants
    }


def merge_cohort_vcf(data):
    for locus, records in group_by(latest_records(data), _locus).items():
        alts = sorted(
            {alt for record in records for alt in _alleles(record)[1:]},
            key=lambda alt: (len(alt), alt),
        )
        genotypes = dict.fromkeys(_latest_records_by_sample(data), "./.")
        for record in records:
            index_map = {
                str(idx): str(alts.index(alt) + 1)
                for idx, alt in enumerate(_alleles(record)[1:], 1)
            }
            genotypes[record.sample_id] = "".join(
                index_map.get(part, part) for part in re.split("([/|])", record.gt)
            )
        yield *locus, ",".join(alts), list(genotypes.values()), len(records)


def cohort_allele_frequencies(data):
    for variant, dosages in _dosages(data).items():
        called = len(dosages) - dosages.count(None)
        het = dosages.count(1)
        hom = dosages.count(2)
        frequency = safe_divide(het + 2 * hom, 2 * called)
        yield *variant, called, het, hom, frequency, safe_divide(
            het, frequency and 2 * frequency * (1 - frequency) * called
        )


def sample_variant_qc(data):
    for sample_idx, (sample, records) in enumerate(
        _latest_records_by_sample(data).items()
    ):
        calls = [
            _parse_genotype(record)
            for record in records.values()
            if _parse_genotype(record)
        ]
        depths = [record.dp for record in records.values() if record.dp is not None]
        sample_variants = {
            variant: dosages
            for variant, dosages in _dosages(data).items()
            if dosages[sample_idx]
        }
        snvs = [
            {ref, alt}
            for _, _, ref, alt in sample_variants
            if ref != alt and {ref, alt} <= set("ACGT")
        ]
        transitions = sum(snv in ({"A", "G"}, {"C", "T"}) for snv in snvs)
        yield (
            *(sample, len(records), len(records) - len(calls)),
            *(
                sum(a != b for a, b in calls),
                sum(a == b > 0 for a, b in calls),
                safe_divide(sum(depths), len(depths)),
            ),
            *(
                sum(len(ref) != len(alt) for _, _, ref, alt in sample_variants),
                transitions,
                len(snvs) - transitions,
            ),
            sum(sum(map(bool, dosages)) == 1 for dosages in sample_variants.values()),
        )


def rerun_concordance(data):
    def decode_genotype(record):
        return _parse_genotype(record) and sorted(
            _alleles(record)[idx] for idx in _parse_genotype(record)
        )

    for ((sample, old_run), old), ((next_sample, new_run), new) in pairwise(
        _records_by_file(data).items()
    ):
        if sample == next_sample:
            gt_pairs = [
                (decode_genotype(old[locus]), decode_genotype(new[locus]))
                for locus in old.keys() & new.keys()
            ]
            concordant = [a == b for a, b in gt_pairs if a and b]
            counts = (
                len(new) - len(gt_pairs),
                len(old) - len(gt_pairs),
                len(gt_pairs) - len(concordant),
                sum(concordant),
                len(concordant) - sum(concordant),
            )
            yield sample, new_run, old_run, *counts, safe_divide(
                sum(concordant), len(concordant)
            )


def gene_variant_burden(data):
    @cache
    def find_overlapping_features(chrom, pos, ref):
        return [
            feature
            for feature in features(data)
            if feature.seqid == chrom
            and feature.start < pos + len(ref) - 1
            and pos <= feature.end
        ]

    totals = defaultdict(lambda: np.zeros(4, int))
    for record in _variant_calls(data):
        genotype, overlapping = _parse_genotype(record), find_overlapping_features(
            *_locus(record)
        )
        coding = any(feature.type == "CDS" for feature in overlapping)
        frameshift = any(
            (len(_alleles(record)[idx]) - len(record.ref_allele)) % 3
            for idx in genotype
        )
        for gene in (feature for feature in overlapping if feature.type == "gene"):
            totals[record.sample_id, gene.line_no] += (
                1,
                genotype[0] == genotype[1],
                coding,
                coding and frameshift,
            )
    return [(*key, *counts.tolist()) for key, counts in totals.items()]


def liftover_variants(data):
    for chrom, pos in {(record.chrom, record.pos) for record in latest_records(data)}:
        lifted_loci = []
        for source in overlapping_steps(
            data.paths.get(f"ref#0#{chrom}", []), pos - 1, pos
        ):
            offset = source.end - pos if source.rev else pos - 1 - source.start
            target_steps = (
                step
                for step in data.visits[source.node]
                if genome_of(step.path) != "ref"
            )
            lifted_loci += [
                (
                    step.path,
                    step.end - offset if step.rev else step.start + offset + 1,
                    step.rev != source.rev,
                )
                for step in target_steps
            ]
        yield from (
            (chrom, pos, *locus) for locus in lifted_loci or [(None, None, None)]
        )


def sample_relatedness(data):
    for (i, sample_a), (j, sample_b) in combinations(
        enumerate(_latest_records_by_sample(data)), 2
    ):
        pairs = Counter(
            (row[i], row[j])
            for row in _dosages(data).values()
            if None not in (row[i], row[j])
        )
        ibs0 = pairs[0, 2] + pairs[2, 0]
        hets = sum(n * pair.count(1) for pair, n in pairs.items())
        distance = safe_divide(
            sum(n * abs(x - y) for (x, y), n in pairs.items()), 2 * pairs.total()
        )
        yield sample_a, sample_b, pairs.total(), pairs[
            1, 1
        ], ibs0, distance, safe_divide(pairs[1, 1] - 2 * ibs0, hets)


def linked_variants(data):
    biallelic = [
        group[0]
        for group in group_by(_dosages(data), lambda variant: variant[:2]).values()
        if len(group) == 1
    ]
    for idx, a in enumerate(biallelic):
        for b in biallelic[idx + 1 :]:
            if a[0] != b[0] or b[1] - a[1] > 10_000:
                break
            pairs = [
                pair
                for pair in zip(_dosages(data)[a], _dosages(data)[b])
                if None not in pair
            ]
            sums = [sum(pair[side] for pair in pairs) for side in (0, 1)]
            xy, xx, yy = (
                len(pairs) * sum(pair[i] * pair[j] for pair in pairs)
                - sums[i] * sums[j]
                for i, j in ((0, 1), (0, 0), (1, 1))
            )
            if xx * yy and 5 * xy**2 >= 4 * xx * yy:
                yield a[0], a[1], b[1], len(pairs), xy**2 / (xx * yy)


def _centred_dosages(data):
    matrix = np.array(list(_dosages(data).values()), float).T
    return np.nan_to_num(
        matrix - np.nansum(matrix, axis=0) / np.maximum((matrix >= 0).sum(axis=0), 1)
    )


def sample_pca(data):
    matrix = _centred_dosages(data)
    result = np.zeros((len(_latest_records_by_sample(data)), 4))
    left_vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    for component in np.flatnonzero(singular_values[:2] > 1e-6):
        scores = left_vectors[:, component] * singular_values[component]
        result[:, component] = scores * np.sign(
            scores[np.abs(scores).round(8).argmax()]
        )
        result[:, 2 + component] = singular_values[component] ** 2 / (matrix**2).sum()
    return [
        (sample, *row)
        for sample, row in zip(_latest_records_by_sample(data), result.tolist())
    ]


def _clustering_cost(gram, labels):
    return np.trace(gram) - sum(
        gram[np.ix_(labels == label, labels == label)].sum() / (labels == label).sum()
        for label in set(labels)
    )


def _best_clustering_cost(gram):
    """Minimise the k-means cost for k=3: exhaustively for up to 8 samples, else by random-restart hill climbing."""
    if len(gram) <= 8:
        return min(
            _clustering_cost(gram, np.array(labels))
            for labels in product(range(3), repeat=len(gram))
        )
    costs = []
    for labels in np.random.default_rng(1).integers(3, size=(10, len(gram))):
        for sample_idx in [*range(len(gram))] * 4:
            labels[sample_idx] = np.argmin(
                [
                    _clustering_cost(
                        gram,
                        np.where(np.arange(len(gram)) == sample_idx, label, labels),
                    )
                    for label in range(3)
                ]
            )
        costs.append(_clustering_cost(gram, labels))
    return min(costs)


def check_sample_clusters(data, rows):
    matrix, (samples, labels, distances) = _centred_dosages(data), zip(*sorted(rows))
    assert list(samples) == list(_latest_records_by_sample(data))
    assert len(set(labels)) == min(3, len(np.unique(matrix.round(9), axis=0)))
    assert all(samples[labels.index(label)] == label for label in labels)
    centroid_distances = {
        label: ((matrix - matrix[np.array(labels) == label].mean(axis=0)) ** 2).sum(
            axis=1
        )
        for label in set(labels)
    }
    assert list(distances) == approx(
        [centroid_distances[label][idx] for idx, label in enumerate(labels)], abs=1e-7
    )
    assert list(distances) == approx(
        np.min(list(centroid_distances.values()), axis=0), abs=1e-7
    )
    assert sum(distances) <= 1.1 * _best_clustering_cost(matrix @ matrix.T) + 1e-7


def check_haplotype_mixture(data, rows):
    haplotypes = sorted(set(map(haplotype_of, data.paths)))
    edges = list(data.crossed_edges)
    traversal_counts = Counter(
        (edge, haplotype_of(path))
        for path, steps in data.paths.items()
        for edge in edges_of(walk_of(steps))
    )
    design = np.array(
        [
            [traversal_counts[edge, haplotype] for haplotype in haplotypes]
            for edge in edges
        ],
        float,
    )
    coverage = Counter({(row[0], row[1:5]): row[5] for row in data.stored_coverage})
    assert sorted(row[:3] for row in rows) == sorted(
        {(sample, *haplotype) for sample, _ in coverage for haplotype in haplotypes}
    )
    for sample, sample_rows in group_by(sorted(rows), lambda row: row[0]).items():
        weights = np.array([row[3] for row in sample_rows])
        residual = (
            np.array([coverage[sample, edge] for edge in edges]) - design @ weights
        )
        assert [row[4] for row in sample_rows] == approx(
            [np.sqrt((residual**2).mean())] * len(sample_rows), abs=1e-9
        )
        # KKT conditions: neither increasing a weight nor decreasing a positive one can reduce the squared error.
        neg_gradient = design.T @ residual
        assert (
            weights.min() >= 0
            and neg_gradient.max() < 1e-5
            and np.abs(neg_gradient[weights > 0]).max(initial=0) < 1e-5
        )


def _roc_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def check_call_filter_model(data, rows):
    calls = _variant_calls(data)
    scores = {row[:3]: row[4] for row in rows}
    assert sorted(row[:4] for row in rows) == sorted(
        (call.sample_id, call.chrom, call.pos, call.pos % 3 == 0) for call in calls
    )
    assert all(0 <= score <= 1 for score in scores.values())
    test_calls = [
        call for call in calls if call.pos % 3 == 0 and call.confirmed is not None
    ]
    labels = np.array([call.confirmed for call in test_calls], bool)
    if min(labels.sum(), (~labels).sum()) >= 50:
        predicted = np.array(
            [scores[call.sample_id, call.chrom, call.pos] for call in test_calls]
        )
        base_rate = np.mean(
            [
                call.confirmed
                for call in calls
                if call.pos % 3 and call.confirmed is not None
            ]
        )
        assert (
            _roc_auc(predicted, labels)
            >= _roc_auc([call.qual or 0 for call in test_calls], labels) - 0.05
        )
        assert ((predicted - labels) ** 2).mean() < ((base_rate - labels) ** 2).mean()


def consensus_genomes(data):
    contigs = {
        contig_of(path): seq
        for path, seq in data.spelled.items()
        if genome_of(path) == "ref"
    }
    for (sample, records), hap, (contig, seq) in product(
        _latest_records_by_sample(data).items(), (1, 2), contigs.items()
    ):
        segments, prev_end, n_skipped = [], 0, 0
        for (chrom, pos, ref), record in sorted(records.items()):
            allele_idx = re.split("[/|]", record.gt)[hap - 1]
            if chrom != contig or allele_idx in (".", "0"):
                continue
            if pos > prev_end and seq[pos - 1 : pos - 1 + len(ref)] == ref:
                segments.append(
                    seq[prev_end : pos - 1] + _alleles(record)[int(allele_idx)]
                )
                prev_end = pos - 1 + len(ref)
            else:
                n_skipped += 1
        consensus = "".join(segments) + seq[prev_end:]
        yield sample, hap, contig, len(consensus), md5(consensus), len(
            segments
        ), n_skipped


# The standard genetic code, mapping each residue to a regex that matches its codons.
_CODON_PATTERNS = dict(
    pair.split(":")
    for pair in """A:GC. C:TG[CT] D:GA[CT] E:GA[AG] F:TT[CT] G:GG. H:CA[CT] I:AT[ACT] K:AA[AG] L:CT.|TT[AG] M:ATG
        N:AA[CT] P:CC. Q:CA[AG] R:CG.|AG[AG] S:TC.|AG[CT] T:AC. V:GT. W:TGG Y:TA[CT] *:TA[AG]|TGA""".split()
)


def _translate_codon(codon):
    is_acgt = set(codon) <= set("ACGT")
    return next(
        (
            residue
            for residue, pattern in _CODON_PATTERNS.items()
            if is_acgt and re.fullmatch(pattern, codon)
        ),
        "X",
    )


def _classify_effect(ref_aa, alt_aa):
    if not ref_aa or "X" in ref_aa + alt_aa:
        return "unknown"
    stop_delta = alt_aa.count("*") - ref_aa.count("*")
    if stop_delta:
        return "stop_gained" if stop_delta > 0 else "stop_lost"
    return "synonymous" if ref_aa == alt_aa else "missense"


def variant_consequences(data):
    transcripts = defaultdict(list)
    for feature in placed(data):
        for parent in attributes(feature.fields[8]).get("Parent", "").split(","):
            if parent and feature.type == "CDS" and feature.strand in ("+", "-"):
                transcripts[feature.seqid, parent, feature.strand].append(feature)
    variants = {
        (*_locus(record), alt)
        for record in latest_records(data)
        for alt in _alleles(record)[1:]
    }
    by_contig = group_by(variants, lambda variant: variant[0])
    for (contig, transcript_id, strand), cds_parts in transcripts.items():
        coding_sites, seq = {
            i for cds in cds_parts for i in range(cds.start, cds.end)
        }, data.spelled[f"ref#0#{contig}"]
        positions = sorted(coding_sites, reverse=strand == "-")
        phase = {"1": 1, "2": 2}.get(
            min(cds for cds in cds_parts if cds.start <= positions[0] < cds.end).fields[
                7
            ],
            0,
        )
        codons = [positions[i : i + 3] for i in range(phase, len(positions) - 2, 3)]
        orient = revcomp if strand == "-" else str
        for chrom, pos, ref, alt in by_contig[contig]:
            ref_span = range(pos - 1, pos - 1 + len(ref))
            if coding_sites.isdisjoint(ref_span):
                continue
            consequence = (
                "frameshift" if (len(ref) - len(alt)) % 3 else "inframe",
                None,
                None,
            )
            if len(ref) == len(alt):
                affected = [
                    codon for codon in codons if any(i in ref_span for i in codon)
                ]
                proteins = [
                    "".join(
                        _translate_codon(
                            "".join(orient(edits.get(i, seq[i])) for i in codon)
                        )
                        for codon in affected
                    )
                    for edits in ({}, dict(zip(ref_span, alt)))
                ]
                consequence = _classify_effect(*proteins), *proteins
            yield chrom, pos, ref, alt, transcript_id, strand, *consequence
