"""Reference models for precomputed alignments and their per-base coverage."""

from collections import Counter, defaultdict
from functools import cache

from tests.models import gaf
from tests.models.annotation import genes, pieces
from tests.models.dataset import contig_of, edges_of, genome_of, group_by, safe_divide

import_gaf_alignments = gaf.import_gaf_alignments
call_novel_variants = gaf.call_novel_variants


@cache
def distinct(data):
    rows = {row[:3]: row for row in data.alignments}.values()
    return [
        row._replace(
            walk=row.walk
            and tuple(
                (step["node_id"], step["rev"]) if step else (None, None)
                for step in row.walk
            )
        )
        for row in rows
    ]


def _alignment_status(data, row):
    if row.walk is None:
        return "unmapped"
    if not row.walk or any(
        node not in data.nodes or rev is None for node, rev in row.walk
    ):
        return "bad_walk"
    if None in (
        row.walk_start,
        row.walk_end,
    ) or not 0 <= row.walk_start < row.walk_end <= len(data.spell(row.walk)):
        return "bad_range"
    return (
        "ok"
        if all(edge in data.listed_edges for edge in edges_of(row.walk))
        else "off_graph"
    )


@cache
def sound(data):
    return [
        row
        for row in distinct(data)
        if _alignment_status(data, row) in ("ok", "off_graph")
    ]


def _aligned_bases(data, row):
    return data.node_bases(row.walk, row.walk_start, row.walk_end)


def _sample_ids(data):
    return {row.sample_id for row in data.alignments}


@cache
def _depths(data):
    depths = defaultdict(Counter)
    for row in sound(data):
        for node, offset, _ in _aligned_bases(data, row):
            depths[row.sample_id, node][offset] += 1
    return dict(depths)


def validate_alignments(data):
    row_counts = Counter(row[:3] for row in data.alignments)
    for key, rows in group_by(
        distinct(data), lambda row: (row.sample_id, _alignment_status(data, row))
    ).items():
        yield *key, sum(row_counts[row[:3]] for row in rows), len(rows)


def mapping_summary(data):
    by_sample = group_by(sound(data), lambda row: row.sample_id)
    for sample, n_reads in Counter(row.sample_id for row in distinct(data)).items():
        rows = by_sample[sample]
        scored_rows = [row for row in rows if row.edits is not None]
        yield (
            *(sample, n_reads, len(rows)),
            sum((row.mapq or 0) >= 30 for row in rows),
            sum(row.walk_end - row.walk_start for row in rows),
            safe_divide(
                sum(row.edits for row in scored_rows),
                sum(row.walk_end - row.walk_start for row in scored_rows),
            ),
            len(rows) - len({(row.mate, row.walk, row.walk_start) for row in rows}),
        )


def project_alignments(data):
    for row in sound(data):
        ref_positions = defaultdict(list)
        for node, offset, rev in _aligned_bases(data, row):
            if step := data.backbone.get(node):
                ref_positions[contig_of(step.path), rev != step.rev].append(
                    step.end - 1 - offset if step.rev else step.start + offset
                )
        best = min(
            ref_positions, key=lambda key: (-len(ref_positions[key]), key), default=None
        )
        yield (
            *row[:3],
            *(
                (
                    *best,
                    min(ref_positions[best]),
                    max(ref_positions[best]) + 1,
                    len(ref_positions[best]),
                )
                if best
                else (None, None, None, None, 0)
            ),
        )


def mate_distances(data):
    def get_start_positions(row):
        node, offset, _ = data.node_bases(row.walk, row.walk_start, row.walk_start + 1)[
            0
        ]
        return [
            (step.path, step.end - 1 - offset if step.rev else step.start + offset)
            for step in data.visits[node]
        ]

    for key, mates in group_by(sound(data), lambda row: row[:2]).items():
        if len(mates) == 2:
            first, second = map(get_start_positions, mates)
            pairs = [
                (path, abs(a - b))
                for path, a in first
                for mate_path, b in second
                if path == mate_path
            ]
            yield *key, min((distance for _, distance in pairs), default=None), len(
                {path for path, _ in pairs}
            )


def check_fragment_length_quantiles(data, rows):
    fragments = group_by(
        (row for row in mate_distances(data) if row[2] is not None), lambda row: row[0]
    )
    assert sorted(row[:2] for row in rows) == sorted(
        (sample, percentile)
        for sample in fragments
        for percentile in (5, 25, 50, 75, 95)
    )
    for sample, sample_rows in group_by(sorted(rows), lambda row: row[0]).items():
        lengths = sorted(row[2] + 1 for row in fragments[sample])
        assert [row[3] for row in sample_rows] == sorted(row[3] for row in sample_rows)
        for _, percentile, n, value in sample_rows:
            assert n == len(lengths)
            assert any(
                length == value and abs(rank - n * percentile / 100) <= n / 100 + 1
                for rank, length in enumerate(lengths, 1)
            )


def pack_coverage(data):
    total_bp, high_mapq_bp = Counter(), Counter()
    for row in sound(data):
        base_counts = Counter(
            (row.sample_id, node) for node, _, _ in _aligned_bases(data, row)
        )
        total_bp.update(base_counts)
        high_mapq_bp.update(base_counts if (row.mapq or 0) >= 20 else {})
    return [
        (sample, node, n, high_mapq_bp[sample, node], n / len(data.nodes[node]))
        for (sample, node), n in total_bp.items()
    ]


def edge_coverage(data):
    return [
        (*key, n)
        for key, n in Counter(
            (row.sample_id, *edge) for row in sound(data) for edge in edges_of(row.walk)
        ).items()
    ]


def base_coverage(data):
    for key, depth in _depths(data).items():
        for start in (offset for offset in depth if depth[offset - 1] != depth[offset]):
            end = start
            while depth[end] == depth[start]:
                end += 1
            yield *key, start, end, depth[start]


def upsert_coverage(data):
    batch = edge_coverage(data)
    stored_samples = {row[0] for row in data.stored_coverage}
    batch_samples = {row[0] for row in batch}
    yield from (
        (*row, "kept") for row in data.stored_coverage if row[0] not in batch_samples
    )
    yield from (
        (*row, "replaced" if row[0] in stored_samples else "added") for row in batch
    )


def reference_depth_windows(data):
    windows = {
        (contig_of(path), window_start): []
        for path, seq in data.spelled.items()
        if genome_of(path) == "ref"
        for window_start in range(0, len(seq), 1000)
    }
    for node, step in data.backbone.items():
        for pos in range(step.start, step.end):
            windows[contig_of(step.path), pos - pos % 1000].append(
                (node, step.end - 1 - pos if step.rev else pos - step.start)
            )
    depths = _depths(data)
    for sample in _sample_ids(data):
        depth_sums = {
            window: sum(
                depths.get((sample, node), {}).get(offset, 0) for node, offset in bases
            )
            for window, bases in windows.items()
        }
        sample_mean = safe_divide(
            sum(depth_sums.values()), sum(map(len, windows.values()))
        )
        for window, bases in windows.items():
            window_mean = safe_divide(depth_sums[window], len(bases))
            yield sample, *window, len(bases), depth_sums[
                window
            ], window_mean, safe_divide(window_mean, sample_mean)


def gene_coverage(data):
    depths, samples = _depths(data), _sample_ids(data)
    for gene in genes(data):
        bases = [
            (piece.step.node, offset)
            for piece in pieces(data, gene)
            for offset in range(piece.node_start, piece.node_end)
        ]
        for sample in samples:
            base_depths = [
                depths.get((sample, node), {}).get(offset, 0) for node, offset in bases
            ]
            covered = len(base_depths) - base_depths.count(0)
            yield sample, gene.line_no, len(base_depths), covered, sum(
                base_depths
            ) / len(base_depths), 5 * covered >= 4 * len(base_depths)
