"""Reference models for GAF alignment import and novel variant calling."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, namedtuple
from functools import cache
from itertools import accumulate

from tests.models.dataset import (
    contig_of,
    group_by,
    reverse_walk,
    parse_walk,
    revcomp,
    walk_of,
    format_walk,
)

Record = namedtuple(
    "Record",
    "line_no sample read mate minus walk start end edits score mapq secondary differences",
)


def _parse_record(data, line_no, sample, line):
    fields = line.split("\t")
    if line.startswith("@") or len(fields) < 12 or not fields[0]:
        return None
    tags = {tag[:5]: tag[5:] for tag in reversed(fields[12:])}
    read_info = (
        line_no,
        sample,
        re.sub(r"/[12]\Z", "", fields[0]),
        1 + (fields[0].endswith("/2") or "fp:Z:" in tags),
    )
    if fields[5] == "*":
        return Record(*read_info, False, None, None, None, None, None, 0, False, None)
    walk = (
        parse_walk(fields[5]) if re.fullmatch("([<>][0-9]{1,18})+", fields[5]) else ()
    )
    walk, numeric_fields = walk or walk_of(data.paths.get(fields[5], ())), [
        *fields[6:9],
        fields[11],
    ]
    if fields[4] not in ("+", "-") or not all(
        re.fullmatch("[0-9]{1,18}", field) for field in numeric_fields
    ):
        return None
    length, start, end, mapq = map(int, numeric_fields)
    if not all(
        node in data.nodes for node, _ in walk
    ) or not start < end <= length == len(data.spell(walk)):
        return None
    tag_matches = (
        re.fullmatch("-?[0-9]{1,9}", tags.get(key, "")) for key in ("NM:i:", "AS:i:")
    )
    metrics = *(match and int(match[0]) for match in tag_matches), (
        None if mapq == 255 else min(mapq, 60)
    )
    return Record(
        *read_info,
        fields[4] == "-",
        walk,
        start,
        end,
        *metrics,
        tags.get("tp:A:") == "S",
        tags.get("cs:Z:"),
    )


@cache
def _retained_records(data):
    """Return ``(read_id, record)`` for the best alignment of each mate."""
    records = filter(None, (_parse_record(data, *row) for row in data.gaf_lines))
    retained = []
    for read_records in group_by(
        records, lambda record: (record.sample, record.read)
    ).values():
        for candidates in group_by(read_records, lambda record: record.mate).values():
            best = min(
                candidates,
                key=lambda r: (
                    not r.walk,
                    r.secondary,
                    r.score is None,
                    -(r.score or 0),
                    r.line_no,
                ),
            )
            retained.append((min(record.line_no for record in read_records), best))
    return retained


def import_gaf_alignments(data):
    for read_id, record in _retained_records(data):
        location = None, None, None
        if record.walk:
            walk, start, end, length = (
                record.walk,
                record.start,
                record.end,
                len(data.spell(record.walk)),
            )
            if record.minus:
                walk, start, end = reverse_walk(walk), length - end, length - start
            offsets = list(
                accumulate((len(data.nodes[node]) for node, _ in walk), initial=0)
            )
            first = bisect_right(offsets, start) - 1
            last = bisect_left(offsets, end)
            location = (
                format_walk(walk[first:last]),
                start - offsets[first],
                end - offsets[first],
            )
        yield record.sample, read_id, record.mate, record.read, *location, record.edits, record.score, record.mapq


def call_novel_variants(data):
    depths, support = Counter(), Counter()
    for _, record in _retained_records(data):
        cs_tag = (record.differences or "").upper()
        operations = re.findall(r":[0-9]{1,18}|\*[ACGTN]{2}|[+-][ACGTN]+", cs_tag)
        spans = [
            int(op[1:]) if op[0] == ":" else {"*": 1, "+": 0, "-": len(op) - 1}[op[0]]
            for op in operations
        ]
        if (
            not operations
            or "".join(operations) != cs_tag
            or sum(spans) != record.end - record.start
        ):
            continue
        bases = data.node_bases(record.walk, record.start, record.end)
        depths.update((record.sample, node, pos) for node, pos, _ in bases)
        for op, pos, span in zip(operations, accumulate(spans, initial=0), spans):
            sites = bases[pos : pos + span] if op[0] in "*-" else []
            if op[0] == "+":
                sites = [base for base in bases[max(pos - 1, 0) : pos] if not base[2]]
                sites += [base for base in bases[pos : pos + 1] if base[2]]
            prefix, alt = {"*": ("", op[2:]), "+": ("+", op[1:])}.get(op[0], ("-", ""))
            support.update(
                (record.sample, n, i, prefix + (revcomp(alt) if rev else alt))
                for n, i, rev in sites
            )
    for (sample, node, pos, allele), count in support.items():
        if "N" not in allele and count >= 3 and 5 * count >= depths[sample, node, pos]:
            step = data.backbone.get(node)
            locus = (
                (
                    contig_of(step.path),
                    step.end - pos if step.rev else step.start + pos + 1,
                )
                if step
                else (None, None)
            )
            yield sample, node, pos, allele, count, depths[sample, node, pos], *locus
