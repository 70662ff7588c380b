"""A wavelet tree for batched range queries."""

import numpy as np

from strandloom.llm.arrays import counts_to_offsets

NO_SUCCESSOR = -1


class _RankBitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8")
        self._before = counts_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._before[-1]

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A sequence of non-negative integers, stored as one bit vector per bit position.

    Uses the wavelet matrix layout (Claude, Navarro and Ordóñez 2015): each level's nodes are concatenated, 0-bit
    nodes first. A range therefore stays contiguous at every level, and all queries in a batch descend together.
    """

    def __init__(self, values: np.ndarray):
        self._levels: list[tuple[int, _RankBitVector]] = []
        for bit_pos in reversed(range(int(values.max(initial=0)).bit_length())):
            bits = values & (1 << bit_pos) != 0
            self._levels.append((bit_pos, _RankBitVector(bits)))
            values = np.concatenate((values.compress(~bits), values.compress(bits)))

    def _count_below(self, bounds: np.ndarray, limits: np.ndarray) -> np.ndarray:
        count = np.zeros(len(limits), np.int64)
        all_below = limits >> len(self._levels) > 0
        sizes = bounds[1] - bounds[0]
        for bit_pos, bits in self._levels:
            ones = bits.ones_before(bounds)
            bit_is_set = limits >> bit_pos & 1 == 1
            zeros = bounds - ones
            count += bit_is_set * (zeros[1] - zeros[0])
            bounds = np.where(bit_is_set, bits.n_zeros + ones, zeros)
        return np.where(all_below, sizes, count)

    def _nth_smallest(self, bounds: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        values = np.zeros(len(ranks), np.int64)
        for bit_pos, bits in self._levels:
            ones = bits.ones_before(bounds)
            zeros = bounds - ones
            bit_is_set = ranks >= zeros[1] - zeros[0]
            ranks = ranks - bit_is_set * (zeros[1] - zeros[0])
            values += bit_is_set * (1 << bit_pos)
            bounds = np.where(bit_is_set, bits.n_zeros + ones, zeros)
        return values

    def successors(
        self, starts: np.ndarray, stops: np.ndarray, min_values: np.ndarray
    ) -> np.ndarray:
        """Return each range's smallest value that is at least its ``min_values`` entry, or ``NO_SUCCESSOR``."""
        bounds = np.stack((starts, stops)).astype(np.int64)
        n_below = self._count_below(bounds, min_values)
        result = np.full(len(min_values), NO_SUCCESSOR)
        has_successor = n_below < stops - starts
        result[has_successor] = self._nth_smallest(
            bounds[:, has_successor], n_below[has_successor]
        )
        return result
