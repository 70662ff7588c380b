"""Find token runs shared across pages using a suffix array over their concatenated token streams."""

import numpy as np

from strandloom.llm.arrays import GOLDEN_GAMMA, counts_to_offsets, mixed, row_indices


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    sorted_keys = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = (
        1 + counts_to_offsets(sorted_keys[1:] != sorted_keys[:-1])[: len(keys)]
    )
    return order, ranks


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and dense ranks of the suffixes, comparing only their first ``depth`` tokens.

    Uses prefix doubling (Manber and Myers 1993).
    """
    (order, ranks), length = _sort_and_rank(tokens), 1
    while length < min(depth, len(tokens)) and ranks[order[-1]] < len(tokens):
        step = min(length, depth - length)
        keys = ranks * (len(tokens) + 1)
        keys[:-step] += ranks[step:]
        (order, ranks), length = _sort_and_rank(keys), length + step
    return order, ranks


class RunIndex:
    """Index of the distinct ``min_run``-token runs, in suffix order. ``whole`` marks runs that end within their page.

    Suffixes that start with the same run are adjacent in the suffix array. Any longer repeat is made up of
    repeats of length ``min_run``, so there is no need to sort beyond that depth.
    """

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray, min_run: int):
        page_ends = counts_to_offsets(lengths)[1:]
        page_ids = row_indices(lengths + 1)
        self._min_run = min_run
        self._separators = page_ends + np.arange(len(lengths))
        self._stream = np.insert(
            tokens, page_ends, ~np.arange(len(lengths)).astype(tokens.dtype)
        )
        order, ranks = suffix_array(self._stream, min_run)
        self._run_nos = ranks - 1
        self._starts = order[np.diff(ranks[order], prepend=0) > 0]
        run_page_keys = np.sort(self._run_nos * len(lengths) + page_ids)
        self._visited, self._visitors = np.divmod(
            run_page_keys[np.diff(run_page_keys, prepend=-1) > 0], len(lengths)
        )
        self.whole = self._starts + min_run <= self._separators[page_ids[self._starts]]

    def count(self, page_mask: np.ndarray) -> np.ndarray:
        """Count the pages selected by ``page_mask`` that contain each run."""
        return np.bincount(
            self._visited[page_mask[self._visitors]], minlength=len(self._starts)
        )

    def hashes(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return content hashes of the selected runs, comparable across suffix arrays."""
        starts = self._starts[selection]
        hashes = np.uint64(0)
        for step in range(self._min_run):
            hashes = mixed(
                self._stream.take(starts + step, mode="clip") + hashes + GOLDEN_GAMMA
            )
        return hashes.view(np.int64)

    def covering(self, counts: np.ndarray) -> np.ndarray:
        """Return the maximum count among the runs that cover each token."""
        start_counts = counts[self._run_nos]
        max_counts = start_counts.copy()
        for shift in range(1, self._min_run):
            np.maximum(
                max_counts[shift:], start_counts[:-shift], out=max_counts[shift:]
            )
        return np.delete(max_counts, self._separators)
