"""Result checks for end-to-end pipeline runs."""

from collections import Counter

from tests.models import annotation, assemblies, mapping, variants
from tests.models.dataset import edges_of
from tests.models.samples import sheet_samples


def check_resequence_samples(data, rows):
    samples = sheet_samples(data)
    assert sorted(row[0] for row in rows) == sorted(samples)
    for sample, n_reads, error, n_mapped, covered_bp, status in rows:
        _, reads, _, _, expected_error = samples[sample]
        assert (n_reads, error, status) == (
            len(reads),
            expected_error,
            "SUCCESS" if covered_bp else "FAILED",
        )
        if error:
            assert n_mapped == covered_bp == 0
        else:
            mappable = [
                read
                for read in reads
                if 60 <= len(read.seq) <= 250 and mapping.best_spots(data, read.seq)[1]
            ]
            assert 0.9 * len(mappable) <= n_mapped <= n_reads
            assert (
                0.9 * sum(len(read.seq) for read in mappable)
                <= covered_bp
                <= sum(len(read.seq) + 5 for read in reads)
            )


def check_reads_to_genotypes(data, rows):
    samples = {
        sample: entry[1]
        for sample, entry in sheet_samples(data).items()
        if not entry[4]
    }
    sites = {
        variants.vcf_fields(data, site)[:2]: alleles
        for site, alleles in variants.catalog(data).items()
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (sample, *site) for sample in samples for site in sites
    )
    unique_support = Counter()
    for sample, reads in samples.items():
        for mismatches, loci in (
            mapping.best_spots(data, read.seq)
            for read in reads
            if 60 <= len(read.seq) <= 250
        ):
            if mismatches == 0 and len(loci) == 1:
                unique_support.update(
                    (sample, edge) for walk, _ in loci for edge in edges_of(walk)
                )
    depth_checks = []
    for sample, chrom, pos, ad, dp, gt, gq in rows:
        assert (len(ad), dp, gt, gq) == (
            len(sites[chrom, pos]),
            sum(ad),
            *variants.call_genotype(ad)[1:],
        )
        min_depths = (
            min(unique_support[sample, edge] for edge in allele.edges)
            for allele in sites[chrom, pos]
        )
        depth_checks += [
            depth >= min_depth for depth, min_depth in zip(ad, min_depths) if min_depth
        ]
    assert sum(depth_checks) >= 0.9 * len(depth_checks)


def check_run_all_stages(data, rows):
    genomes = {
        genome: contigs
        for genome, contigs in assemblies.genomes(data).items()
        if genome in assemblies.manifest(data)
    }
    samples = sheet_samples(data)
    report = {row[:2]: row[2:] for row in rows}
    stage_inputs = {
        "build": genomes,
        "index": genomes,
        "annotate": genomes,
        "map": samples,
        "call": samples,
    }
    assert sorted(row[:2] for row in rows) == sorted(
        (stage, name) for stage, names in stage_inputs.items() for name in names
    )
    n_genes = sum(
        gene.type == "gene" and gene.end <= len(genomes["ref"].get(gene.seqid, ""))
        for gene in annotation.features(data)
    )
    for genome, contigs in genomes.items():
        assert report["build", genome][::2] == (
            sum(map(len, contigs.values())),
            "SUCCESS",
        )
        assert report["index", genome] == (
            len(contigs),
            sum(len(mapping.minimizers(seq)) for seq in contigs.values()),
            "SUCCESS",
        )
        assert (
            report["annotate", genome][::2] == (n_genes, "SUCCESS")
            and report["annotate", genome][1] <= n_genes
        )
    assert report["annotate", "ref"][1] == n_genes
    for sample, (_, reads, _, _, error) in samples.items():
        (n_reads, n_mapped, status), call_result = (
            report["map", sample],
            report["call", sample],
        )
        assert (
            call_result[::2]
            == (n_reads, status)
            == (len(reads), "SUCCESS" if n_mapped else "FAILED")
        )
        assert n_mapped <= (0 if error else n_reads) and (
            n_mapped or not call_result[1]
        )
