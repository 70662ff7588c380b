"""Word shingle sets stored as sorted 64-bit hashes, and their exact intersection sizes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from strandloom.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    mixed,
    concat_ranges,
    row_indices,
    row_sums,
)
from strandloom.llm.words import Words

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """A batch of sets. ``hashes`` concatenates each set's sorted, distinct hashes, and ``sizes`` holds the set sizes."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build each text's set of ``width``-word shingles. Shorter texts get one shingle, or none if they have no words."""
        words = Words.of(texts)
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        # Zero-pad each text to fill out short texts and keep shingles from crossing text boundaries.
        padded_offsets = counts_to_offsets(words.counts + width)
        padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for step in range(width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded_hashes[step : step + len(rolling_hashes)]
        hashes = mixed(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)])
        offsets = counts_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return cls(hashes[is_first[:-1]], np.diff(counts_to_offsets(is_first)[offsets]))

    def split(self) -> list[np.ndarray]:
        return np.split(self.hashes, counts_to_offsets(self.sizes)[1:-1])

    def digests(self) -> np.ndarray:
        """Return a fingerprint of each set, made of two 64-bit hash sums."""
        return np.stack(
            [
                row_sums(part, self.sizes)
                for part in (self.hashes, mixed(self.hashes + GOLDEN_GAMMA))
            ],
            axis=1,
        )

    def overlaps(self, other: "ShingleSets") -> np.ndarray:
        """Compute pairwise intersection sizes with the sets in ``other`` by multiplying incidence matrices."""
        common_hashes = np.intersect1d(self.hashes, other.hashes)
        overlaps = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        chunk_size = _MATRIX_CELLS // max(*overlaps.shape, 1)
        for start in range(0, len(common_hashes), chunk_size):
            shingles = common_hashes[start : start + chunk_size]
            overlaps += (
                self._incidence(shingles) @ other._incidence(shingles).T
            ).astype(np.int64)
        return overlaps

    def _incidence(self, shingles: np.ndarray) -> np.ndarray:
        positions = np.minimum(
            np.searchsorted(shingles, self.hashes), len(shingles) - 1
        )
        is_match = shingles[positions] == self.hashes
        matrix = np.zeros((len(self.sizes), len(shingles)), np.float32)
        matrix[row_indices(self.sizes)[is_match], positions[is_match]] = 1
        return matrix


def intersection_size(a: np.ndarray, b: np.ndarray) -> int:
    """Count the hashes common to two sorted sets."""
    return (
        int(np.count_nonzero(b.take(np.searchsorted(b, a), mode="clip") == a))
        if len(b)
        else 0
    )
