"""Expected results of the streaming jobs after all input rows have been processed."""

from tests.models import coverage, samples, variants
from tests.models.dataset import group_by, safe_divide


def stream_sample_discovery(data):
    mtimes = {file.path: file.modified_at for file in data.fastq_files}
    return [
        (sample, r1, r2, max(mtimes[r1], mtimes[r2 or r1]))
        for sample, r1, r2 in samples.discover_samples(data)
    ]


def stream_mapping_progress(data):
    hourly_windows = group_by(
        coverage.distinct(data),
        lambda row: (
            row.sample_id,
            row.aligned_at.replace(minute=0, second=0, microsecond=0),
        ),
    )
    for key, rows in hourly_windows.items():
        mapqs = [row.mapq for row in rows if row.walk and row.mapq is not None]
        yield (
            *key,
            len(rows),
            sum(bool(row.walk) for row in rows),
            sum(mapq >= 30 for mapq in mapqs),
            safe_divide(sum(mapqs), len(mapqs)),
        )


def stream_mate_pairs(data):
    for key, mates in group_by(coverage.distinct(data), lambda row: row[:2]).items():
        if len(mates) == 2:
            a, b = mates
            score = None if None in (a.score, b.score) else a.score + b.score
            yield (
                *key,
                bool(a.walk) + bool(b.walk),
                score,
                min(a.mapq or 0, b.mapq or 0),
                max(a.aligned_at, b.aligned_at),
            )


def stream_genotypes(data):
    for sample, site, ad in variants.site_depths(data, coverage.edge_coverage(data)):
        if sum(ad):
            yield sample, site.contig, site.start, ad, sum(ad), *variants.call_genotype(
                ad
            )[1:]
