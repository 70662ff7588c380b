"""Reference base-level alignment using unbanded dynamic programming."""

import re
from collections import defaultdict

import numpy as np

from tests.models.dataset import revcomp

_CS_OP_PATTERN = re.compile(r":(\d+)|\*([acgtn])([acgtn])|\+([acgtn]+)|-([acgtn]+)")
_NEG_INF = -(10**6)


def written(seq):
    return re.sub("[^acgt]", "n", seq.lower())


def apply_cs_tag(cs, target):
    """Apply a cs tag to the target and return the reconstructed read and its alignment score."""
    read, pos, score = "", 0, 0
    assert _CS_OP_PATTERN.sub("", cs) == ""
    for match_length, ref, alt, inserted, deleted in _CS_OP_PATTERN.findall(cs):
        matched = target[pos : pos + int(match_length or 0)]
        gap = inserted + deleted
        assert (
            "n" not in matched
            and target.startswith(ref + deleted, pos)
            and (ref != alt or ref in "n")
        )
        read = read + matched + alt + inserted
        pos = pos + int(match_length or 0) + len(ref + deleted)
        score += len(matched) - 4 * len(ref) - (5 + len(gap) if gap else 0)
    assert pos == len(target)
    return read, score


def best_extension_score(read, target):
    """Return the maximum score gained by extending an exact match in one direction."""
    target_bases = np.frombuffer(target.replace("n", "x").encode(), np.uint8)
    positions = np.arange(len(target) + 1)
    row = np.where(positions, -5 - positions, 0)
    insertion_scores = _NEG_INF
    best_score = 0
    for base in read.encode():
        insertion_scores = np.maximum(insertion_scores - 1, row - 6)
        row = np.maximum(
            np.append(_NEG_INF, row[:-1] + np.where(target_bases == base, 1, -4)),
            insertion_scores,
        )
        row = np.maximum(row, np.maximum.accumulate(row + positions) - positions - 5)
        best_score = max(best_score, row.max())
    return int(max(best_score, row.max() + 5))


def best_scores(path_seqs, read_seqs):
    """Yield each read's best score among alignments with at least 40 consecutive matches, or None if there are none."""
    kmer_index = defaultdict(list)
    for path in map(written, path_seqs):
        for pos in range(0, len(path) - 31, 8):
            kmer_index[path[pos : pos + 32]].append((path, pos))
    for seq in read_seqs:
        flanks = set()
        for read in (written(seq), written(revcomp(seq.upper()))):
            diagonals = {
                (path, pos - i)
                for i in range(len(read))
                for path, pos in kmer_index.get(read[i : i + 32], ())
            }
            for path, start in diagonals:
                target_window = "x" * -start + path[max(start, 0) : start + len(read)]
                match_mask = "".join(
                    "01"[a == b != "n"] for a, b in zip(read, target_window)
                )
                if seed := max(
                    re.finditer("1{40,}", match_mask),
                    key=lambda run: len(run[0]),
                    default=None,
                ):
                    lo, hi = seed.span()
                    left_flank = path[max(start - lo, 0) : start + lo]
                    right_flank = path[start + hi : start + 2 * len(read) - hi]
                    flanks.add(
                        (
                            hi - lo,
                            (read[:lo][::-1], left_flank[::-1]),
                            (read[hi:], right_flank),
                        )
                    )
        yield max(
            (
                n + best_extension_score(*left) + best_extension_score(*right)
                for n, left, right in flanks
            ),
            default=None,
        )
