"""Internal pattern matching: find nearby occurrences of a block within the same text (Kociumaka et al. 2015).

The suffixes that start with a block form a contiguous range of the suffix array, so finding the block's next
occurrence at or after any position is a range successor query.
"""

import numpy as np

from strandloom.llm.arrays import counts_to_offsets, row_indices, stable_argsort
from strandloom.llm.wavelets import NO_SUCCESSOR, WaveletTree


class TextIndex:
    """Suffix array over concatenated, sentinel-terminated texts of word ids >= 0. Text ``t`` begins at ``starts[t]``.

    Words from different texts never compare equal, so matches never cross a text boundary.
    """

    def __init__(self, word_ids: np.ndarray, word_counts: np.ndarray):
        stream = np.insert(word_ids + 1, counts_to_offsets(word_counts)[1:], 0).astype(
            np.int64
        )
        self.starts = counts_to_offsets(word_counts + 1)[:-1]
        self.size = len(stream)
        self._suffixes = stable_argsort(stream)
        self._names = self._sort_suffixes(
            (stream << 32 | row_indices(word_counts + 1))[self._suffixes]
        )
        self._wavelets = WaveletTree(self._suffixes.astype(np.int32))

    def _sort_suffixes(self, keys: np.ndarray) -> list[np.ndarray]:
        """Complete the suffix array by prefix doubling, re-sorting only suffixes that are still tied.

        Level ``k`` of the result ranks the ``2 ** k`` words at each position by the start of their suffix array range.
        """
        levels = []
        active_indices = np.arange(self.size)
        ranks = np.empty(self.size, np.int32)
        while len(active_indices):
            is_group_start = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
            ranks[self._suffixes[active_indices]] = np.maximum.accumulate(
                active_indices * is_group_start[:-1]
            )
            active_indices = active_indices[~(is_group_start[:-1] & is_group_start[1:])]
            tied_suffixes = self._suffixes[active_indices]
            keys = (
                ranks[tied_suffixes].astype(np.int64) << 32
                | ranks[tied_suffixes + (1 << len(levels))]
            )
            order = np.argsort(keys)
            self._suffixes[active_indices], keys = tied_suffixes[order], keys[order]
            levels.append(ranks.copy())
        return levels

    @property
    def n_levels(self) -> int:
        """Number of doubling steps. No sequence of ``2 ** n_levels`` words occurs twice."""
        return len(self._names) - 1

    def agree_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length, in words, starting at each pair of distinct positions."""
        lengths = np.zeros(len(left), np.int64)
        for level in reversed(range(self.n_levels)):
            ranks = self._names[level]
            lengths += (ranks[left + lengths] == ranks[right + lengths]) * (1 << level)
        return lengths

    def agree_before(self, earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length, in words, ending just before each pair of positions."""
        lengths = np.zeros(len(earlier), np.int64)
        for level in reversed(range(self.n_levels)):
            ranks = self._names[level]
            extended_lengths = lengths + (1 << level)
            is_match = ranks.take(
                earlier - extended_lengths, mode="clip"
            ) == ranks.take(later - extended_lengths, mode="clip")
            lengths = np.where(
                is_match & (extended_lengths <= earlier), extended_lengths, lengths
            )
        return lengths

    def _suffix_ranges(
        self, block_starts: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        ranks = self._names[level]
        return ranks[block_starts], np.searchsorted(
            ranks, ranks[block_starts], "right", self._suffixes
        )

    def repeated_blocks(self, level: int) -> np.ndarray:
        """Return the start positions of aligned blocks of ``2 ** level`` words that occur more than once."""
        block_starts = np.arange(0, self.size, 1 << level)
        range_starts, range_stops = self._suffix_ranges(block_starts, level)
        return block_starts[range_stops - range_starts > 1]

    def next_occurrences(
        self, block_starts: np.ndarray, level: int, lo: np.ndarray, hi: np.ndarray
    ) -> np.ndarray:
        """Return the first start position in ``[lo, hi)`` of each block of ``2 ** level`` words, or ``NO_SUCCESSOR``."""
        successors = self._wavelets.successors(
            *self._suffix_ranges(block_starts, level), lo
        )
        return np.where(successors < hi, successors, NO_SUCCESSOR)
