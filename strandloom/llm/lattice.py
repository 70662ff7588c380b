"""Segmentation lattice for sampling subword tokenizations of texts according to their probability.

A piece cannot span a byte pair that occurs in no vocabulary piece, so a text splits into *units*, mostly words,
that are segmented independently. The lattice is built once per distinct unit in a chunk, vectorized across units.
Very long texts are split at unit boundaries into *passages*, each with its own lattice.
"""

import numpy as np
import pyarrow as pa

from strandloom.functions.buffers import flatten_bytes
from strandloom.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    mixed,
    concat_ranges,
    stable_argsort,
    uniform,
)
from strandloom.llm.pieces import Pieces, PieceTrie

END = 0

# UTF-8 character length, indexed by leading byte; 0 for continuation bytes.
_CHAR_BYTES = np.repeat([1, 0, 2, 3, 4], [128, 64, 32, 16, 16]).astype(np.uint8)

Matches = tuple[int, np.ndarray, np.ndarray]


def _find_matches(
    unit_bytes: np.ndarray, remaining: np.ndarray, vocabulary: Pieces, trie: PieceTrie
) -> list[Matches]:
    """Return start positions and IDs of matching pieces by ascending length, with byte fallback for unknown characters."""
    matches = []
    needs_fallback = np.ones(len(unit_bytes), bool)
    positions = np.arange(len(unit_bytes))
    states = np.zeros(len(unit_bytes), np.int64)
    length = 0
    while len(positions):
        states = trie.children[256 * states + unit_bytes[length:][positions]].astype(
            np.int64
        )
        length += 1
        ids = trie.pieces[states]
        matched = np.flatnonzero(ids >= 0)
        starts = positions[matched]
        matches.append((length, starts, ids[matched]))
        needs_fallback[starts[_CHAR_BYTES[unit_bytes[starts]] == length]] = False
        active = np.flatnonzero((states > 0) & (remaining[positions] > length))
        positions = positions[active]
        states = states[active]
    return [
        (
            1,
            np.flatnonzero(needs_fallback),
            vocabulary.byte_ids[unit_bytes[needs_fallback]],
        ),
        *matches,
    ]


def _unit_boundaries(data: np.ndarray, trie: PieceTrie) -> np.ndarray:
    """Return a mask over ``data[1:]`` of the bytes that start a new unit."""
    return ~trie.adjacent[data[:-1].astype(np.uint16) << 8 | data[1:]] & (
        data[1:] >> 6 != 2
    )


def split_passages(text: pa.Array, trie: PieceTrie, target_bytes: int) -> pa.Array:
    """Split one text at unit boundaries into passages of about ``target_bytes``. Longer units stay intact."""
    data, offsets = flatten_bytes(text)[0], [0]
    for start in range(target_bytes, len(data), target_bytes):
        offsets += (
            start
            + np.flatnonzero(
                _unit_boundaries(data[start - 1 : start + target_bytes], trie)
            )[:1]
        ).tolist()
    buffers = [None, pa.py_buffer(np.array([*offsets, len(data)])), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets), buffers)


class Lattice:
    """A graph whose nodes are byte positions in distinct units and whose edges are pieces.

    The outgoing edges of node n run from ``first_edge[n]`` to ``first_edge[n + 1]``, longest first. Each edge has
    a ``source``, a ``target`` (``END`` at the end of a unit), a ``piece``, a ``length`` and a log transition
    probability ``log_p``. A path's probability is proportional to the product of its piece weights raised to
    the power ``alpha``.
    """

    def __init__(
        self, texts: pa.Array, vocabulary: Pieces, trie: PieceTrie, alpha: float
    ):
        data, self.text_bounds = flatten_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = _unit_boundaries(data, trie)
        is_boundary[self.text_bounds] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        units = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        unit_bytes, bounds = flatten_bytes(units.dictionary)
        remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(unit_bytes))
        nodes = np.zeros(len(unit_bytes) + 1, np.int64)
        nodes[stable_argsort(remaining)] = np.arange(1, len(unit_bytes) + 1)
        self._unit_starts = offsets[:-1]
        self._unit_nodes = nodes[bounds[:-1]][units.indices.to_numpy()]
        self._link(
            _find_matches(unit_bytes, remaining, vocabulary, trie), nodes, remaining
        )
        self._weigh(
            alpha * vocabulary.log_weights[self.piece],
            1 + counts_to_offsets(np.bincount(remaining)[1:]),
        )

    def _link(
        self, matches: list[Matches], nodes: np.ndarray, remaining: np.ndarray
    ) -> None:
        degrees = np.bincount(
            nodes[np.concatenate([positions for _, positions, _ in matches])],
            minlength=len(nodes),
        )
        self.first_edge, self.source = counts_to_offsets(degrees), np.repeat(
            np.arange(len(nodes)), degrees
        )
        self.target = np.empty(len(self.source), np.int64)
        self.piece, self.length = np.empty((2, len(self.source)), np.int32)
        next_edge = self.first_edge[nodes]
        for length, positions, ids in reversed(matches):
            edges = next_edge[positions]
            next_edge[positions] = edges + 1
            self.piece[edges], self.length[edges] = ids, length
            self.target[edges] = np.where(
                remaining[positions] > length, nodes[positions + length], END
            )

    def _weigh(self, log_weights: np.ndarray, level_offsets: np.ndarray) -> None:
        """Compute edge probabilities with the backward algorithm. Nodes are numbered by distance from the unit's end."""
        log_beta, self.log_p = np.zeros(len(self.first_edge) - 1), log_weights
        for low, high in zip(level_offsets.tolist(), level_offsets[1:].tolist()):
            edges = slice(self.first_edge[low], self.first_edge[high])
            sources = self.source[edges] - low
            scores = log_weights[edges] + log_beta[self.target[edges]]
            max_scores = np.full(high - low, -np.inf)
            np.maximum.at(max_scores, sources, scores)
            log_beta[low:high] = max_scores + np.log(
                np.bincount(sources, np.exp(scores - max_scores[sources]))
            )
            self.log_p[edges] = scores - log_beta[low:high][sources]
        self._chances = np.exp(self.log_p)
        self._chances[self.first_edge[2:] - 1] = np.inf

    def first_node(self, text_index: int) -> int:
        return self._unit_nodes[
            np.searchsorted(self._unit_starts, self.text_bounds[text_index])
        ]

    def _drawn_edges(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        edges = self.first_edge[nodes]
        draws -= self._chances[edges]
        pending = np.flatnonzero(draws > 0)
        draws, candidates = draws[pending], edges[pending]
        while len(pending):
            candidates += 1
            edges[pending] = candidates
            draws -= self._chances[candidates]
            active = np.flatnonzero(draws > 0)
            pending = pending[active]
            draws = draws[active]
            candidates = candidates[active]
        return edges

    def draw_rests(
        self,
        texts: np.ndarray,
        offsets: np.ndarray,
        nodes: np.ndarray,
        keys: np.ndarray,
    ) -> list[np.ndarray]:
        """Sample a path of edges to the end of each given text, from the node reached after ``offsets`` bytes.

        Each draw depends only on the text's key and the position in that text, not on other texts in the chunk.
        """
        starts = self.text_bounds[texts]
        ends = self.text_bounds[texts + 1]
        first_units, end_units = np.searchsorted(
            self._unit_starts, [starts + offsets, ends]
        )
        units = concat_ranges(first_units, end_units - first_units)
        in_unit = nodes != END
        keys = keys.view(np.uint64) - starts.view(np.uint64) * GOLDEN_GAMMA
        keys = np.concatenate((keys[in_unit], np.repeat(keys, end_units - first_units)))
        positions = np.concatenate(
            ((starts + offsets)[in_unit], self._unit_starts[units])
        )
        nodes = np.concatenate((nodes[in_unit], self._unit_nodes[units]))
        sampled_edges = np.full(self.text_bounds[-1], -1, np.int32)
        while len(positions):
            sampled_edges[positions] = edges = self._drawn_edges(
                nodes, uniform(mixed(keys + positions.view(np.uint64) * GOLDEN_GAMMA))
            )
            nodes = self.target[edges]
            active = np.flatnonzero(nodes != END)
            positions = (positions + self.length[edges])[active]
            nodes = nodes[active]
            keys = keys[active]
        positions = np.flatnonzero(sampled_edges >= 0)
        return np.split(
            sampled_edges[positions].astype(np.int64),
            np.searchsorted(positions, starts[1:]),
        )
