"""Reference models for sample discovery, sample sheets and read quality control."""

from collections import Counter, defaultdict
from functools import cache

from tests.models.dataset import group_by, kmers

FIRST, SECOND = "_1_clean.fq.gz", "_2_clean.fq.gz"


@cache
def _run_discovery(data):
    """Return the sample sheet keyed by sample ID, and the role and sample ID of each FASTQ file."""
    all_paths = {file.path for file in data.fastq_files}
    files = sorted(
        (file.path for file in data.fastq_files if not file.is_dir),
        key=lambda path: path.split("/"),
    )
    sheet, roles = {}, {}
    for path in files:
        folder, _, name = path.rpartition("/")
        if name.endswith(FIRST) and name != FIRST:
            sample = name.removesuffix(FIRST)
            mate = f"{folder}/{name.replace(FIRST, SECOND)}"
            sheet[sample], roles[path] = (path, mate if mate in all_paths else None), (
                "first_mate",
                sample,
            )
            roles[mate] = min(
                roles.get(mate, ("second_mate", sample)), ("second_mate", sample)
            )
    for path in files:
        if path not in roles and path.endswith(
            (".fq.gz", ".fastq.gz", ".fq", ".fastq")
        ):
            sample = path.rpartition("/")[2]
            for suffix in (".fastq.gz", ".fq.gz", ".fastq", ".clean", ".fq"):
                sample = sample.removesuffix(suffix)
            sheet.setdefault(sample, (path, None))
            roles[path] = "single", sample
    return sheet, {path: roles[path] for path in files if path in roles}


def discover_samples(data):
    return [(sample, *paths) for sample, paths in _run_discovery(data)[0].items()]


def audit_fastq_files(data):
    sheet, roles = _run_discovery(data)
    used_paths = {path for paths in sheet.values() for path in paths}
    return [
        (path, role, sample, path in used_paths, sheet[sample][0])
        for path, (role, sample) in roles.items()
    ]


def cleaned_sheet(data):
    return [
        (
            line_no,
            *(cell.lstrip(" ") if cell and cell.strip() else None for cell in cells),
        )
        for line_no, *cells in sorted(data.sample_sheet)
    ]


@cache
def sheet_samples(data):
    """Return ``(is_paired, reads, n_malformed, n_unpaired, error)`` for each sample in the sample sheet."""
    by_sample = group_by(data.fastq_reads, lambda read: read.sample_id)
    samples = {}
    for _, sample, r1, r2 in cleaned_sheet(data):
        if sample and r1:
            reads = [read for read in by_sample[sample] if read.mate == 1 or r2]
            n_malformed = sum(
                not read.seq or not read.qual or len(read.seq) != len(read.qual)
                for read in reads
            )
            n_unpaired = (
                list(Counter(read.read_id for read in reads).values()).count(1)
                if r2
                else 0
            )
            error = (
                "no_reads"
                if not reads
                else "malformed" if n_malformed else "unpaired" if n_unpaired else None
            )
            samples[sample] = bool(r2), reads, n_malformed, n_unpaired, error
    return samples


def read_quality_profile(data):
    calls_by_cycle = defaultdict(list)
    for read in data.fastq_reads:
        if read.seq and read.qual and len(read.seq) == len(read.qual):
            for cycle, (base, score) in enumerate(zip(read.seq.upper(), read.qual), 1):
                calls_by_cycle[read.sample_id, read.mate, cycle].append(
                    (base, ord(score) - 33)
                )
    for key, calls in calls_by_cycle.items():
        bases, scores = zip(*calls)
        base_counts = sum(base in "GC" for base in bases), sum(
            base not in "ACGT" for base in bases
        )
        yield *key, len(calls), sum(scores) / len(calls), sum(
            score >= 30 for score in scores
        ), *base_counts


def _kmer_counts(reads):
    return Counter(kmer for read in reads for _, kmer, _ in kmers(read.seq, 29))


def check_distinct_kmers(data, rows):
    by_sample = group_by(data.fastq_reads, lambda read: read.sample_id)
    assert sorted(row[0] for row in rows) == sorted(by_sample)
    for sample, n_kmers, n_distinct in rows:
        counts = _kmer_counts(by_sample[sample])
        assert n_kmers == counts.total()
        assert abs(n_distinct - len(counts)) <= (
            max(0.05 * len(counts), 2) if counts else 0
        )


def check_frequent_kmers(data, rows):
    counts = _kmer_counts(data.fastq_reads)
    total = counts.total()
    assert {kmer for kmer, n in counts.items() if n * 10_000 >= total} <= {
        row[0] for row in rows
    }
    for kmer, estimate, n_total in rows:
        assert n_total == total
        assert counts[kmer] * 20_000 >= total >= abs(estimate - counts[kmer]) * 20_000
