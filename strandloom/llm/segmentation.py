"""Sample distinct SentencePiece encodings of full texts, and decode them.

Adding Gumbel noise to the log-probability of every segmentation and taking the top k samples k of them
without replacement (Kool et al. 2019). A* search finds the top k without enumerating the rest (Maddison et al.
2014): it tracks sets of segmentations that share a prefix, scores each by its maximum perturbed value, and
always expands the highest-scoring set. The argmax within a set is an ordinary random path through it.
"""

import heapq
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.errors import InputError
from strandloom.execution import ensure_parallelism
from strandloom.functions.buffers import build_list_array
from strandloom.llm.arrays import iter_batch_chunks
from strandloom.llm.lattice import END, Lattice, split_passages
from strandloom.llm.pieces import Pieces, PieceTrie
from strandloom.llm.words import null_to_empty

# Approximate limit on text bytes per lattice, since a lattice uses about 100x the memory of its text.
LATTICE_BYTES = 1 << 19

_SAMPLES_SCHEMA = "doc_id bigint, sample_no int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"

_NO_IDS = np.zeros(0, np.int32)

# A request for a random path: (passage index, byte offset in the passage, current node, random key).
_DrawRequest = tuple[int, int, int, int]


@dataclass(frozen=True)
class _Prefix:
    """A path prefix that ends ``n_bytes`` into ``passage``, with its piece ``ids`` stored in chunks."""

    ids: tuple[np.ndarray, ...] = (_NO_IDS,)
    log_p: float = 0.0
    passage: int = 0
    n_bytes: int = 0


@dataclass(order=True, frozen=True)
class _Branch:
    """The set of paths that start with ``prefix`` and leave ``node`` by an edge not in ``closed``.

    ``cost`` is the negative of their maximum perturbed log-probability.
    """

    cost: float
    prefix: _Prefix = field(compare=False)
    node: int = field(compare=False)
    closed: tuple[int, ...] = field(compare=False)


class _Search:
    """A* search for one text. Yields a request for each random path so sampling can be batched across texts."""

    def __init__(
        self,
        get_lattice: Callable[[int], Lattice],
        n_passages: int,
        text: int,
        seed: int,
        n_samples: int,
    ):
        self._lattice_of = get_lattice
        self._n_passages = n_passages
        self._n_samples = n_samples
        self._random = np.random.default_rng(seed % 2**64)
        lattice = get_lattice(0)
        self.found: list[_Prefix] = []
        self.branches: list[_Branch] = []
        if lattice.text_bounds[text] == lattice.text_bounds[text + 1]:
            self.found.append(_Prefix())
        else:
            self.branches.append(
                _Branch(-self._random.gumbel(), _Prefix(), lattice.first_node(text), ())
            )

    def draws(self) -> Generator[_DrawRequest, np.ndarray, None]:
        """Draw each sample by following the lowest-cost branch's best path to the end of the text."""
        while self.branches and len(self.found) < self._n_samples:
            branch = heapq.heappop(self.branches)
            prefix = branch.prefix
            lattice = self._lattice_of(branch.prefix.passage)
            out_edges = range(*lattice.first_edge[branch.node : branch.node + 2])
            edges = [edge for edge in out_edges if edge not in branch.closed]
            edge = edges.pop(
                (lattice.log_p[edges] + self._random.gumbel(size=len(edges))).argmax()
            )
            n_bytes = prefix.n_bytes + lattice.length[edge]
            remaining_log_p = np.logaddexp.reduce(lattice.log_p[edges])
            suffix = (
                yield prefix.passage,
                n_bytes,
                lattice.target[edge],
                self._random.integers(2**63),
            )
            prefix = self._follow(
                branch, prefix, np.append(edge, suffix), remaining_log_p
            )
            while prefix.passage < self._n_passages:
                prefix = self._follow(
                    branch,
                    prefix,
                    (yield prefix.passage, 0, END, self._random.integers(2**63)),
                )
            self.found.append(prefix)

    def _follow(
        self,
        branch: _Branch,
        prefix: _Prefix,
        path: np.ndarray,
        remaining_log_p: float | None = None,
    ) -> _Prefix:
        """Extend the branch's best path to the end of a passage and partition its other paths by where they diverge."""
        lattice = self._lattice_of(prefix.passage)
        is_branch_start = remaining_log_p is not None
        edge_log_p = lattice.log_p[path]
        ids = lattice.piece[path]
        cumulative_log_p = prefix.log_p + np.cumulative_sum(
            edge_log_p, include_initial=True
        )
        with np.errstate(divide="ignore"):
            diverge_log_p = np.log(np.abs(np.expm1(edge_log_p)))
        if is_branch_start:
            diverge_log_p[0] = remaining_log_p
        scores = (
            cumulative_log_p[:-1]
            + diverge_log_p
            - np.log(self._random.standard_exponential(len(diverge_log_p)))
        )
        top_k = min(self._n_samples - len(self.found), len(scores))
        for step in np.argpartition(scores, -top_k)[-top_k:].tolist():
            if scores[step] > -np.inf:
                edge = int(path[step])
                n_bytes = prefix.n_bytes + lattice.length[path[:step]].sum()
                closed = (
                    (*branch.closed, edge) if is_branch_start and not step else (edge,)
                )
                shared_prefix = _Prefix(
                    (*prefix.ids, ids[:step]),
                    cumulative_log_p[step],
                    prefix.passage,
                    n_bytes,
                )
                # Truncate the Gumbel so no score in the new branch exceeds the parent branch's maximum.
                cost = np.logaddexp(branch.cost, -scores[step])
                heapq.heappush(
                    self.branches,
                    _Branch(cost, shared_prefix, lattice.source[edge], closed),
                )
        return _Prefix((*prefix.ids, ids), cumulative_log_p[-1], prefix.passage + 1)


def _log_inclusion(margins: np.ndarray) -> np.ndarray:
    """Return log P(value + Gumbel noise > threshold), where ``margins`` is value minus threshold."""
    return np.where(
        margins < -30, margins, np.log(-np.expm1(-np.exp(margins.clip(-30, 30))))
    )


def _resume_search(
    generator: Generator[_DrawRequest, np.ndarray, None], path: np.ndarray | None
) -> _DrawRequest | None:
    try:
        return generator.send(path)
    except StopIteration:
        return None


def sample_chunk(
    texts: pa.Array,
    seeds: list[int],
    vocabulary: Pieces,
    trie: PieceTrie,
    n_samples: int,
    alpha: float,
) -> pa.RecordBatch:
    """Return the source ``row``, ``sample_no``, ``ids``, ``log_prob`` and ``log_inclusion`` of each sampled encoding."""
    prefixed_texts = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )
    passages = (
        split_passages(prefixed_texts, trie, LATTICE_BYTES)
        if len(texts) == 1
        else prefixed_texts
    )
    get_lattice = lru_cache(1)(
        lambda passage: Lattice(
            passages[passage : passage + len(texts)], vocabulary, trie, alpha
        )
    )
    searches = [
        _Search(get_lattice, len(passages) // len(texts), row, seed, n_samples)
        for row, seed in enumerate(seeds)
    ]
    active = {row: (search.draws(), None) for row, search in enumerate(searches)}
    while requests := {
        row: request
        for row, state in active.items()
        if (request := _resume_search(*state))
    }:
        (passage, *_), *draw_args = np.array(list(requests.values()), np.int64).T.copy()
        paths = get_lattice(int(passage)).draw_rests(
            np.array(list(requests)), *draw_args
        )
        active = {row: (active[row][0], path) for row, path in zip(requests, paths)}
    rows, sample_numbers, samples = zip(
        *(
            (row, i, sample)
            for row, search in enumerate(searches)
            for i, sample in enumerate(search.found)
        )
    )
    log_probs = np.array([sample.log_p for sample in samples])
    ids = [chunk for sample in samples for chunk in sample.ids]
    next_costs = np.array(
        [search.branches[0].cost if search.branches else np.inf for search in searches]
    )
    return pa.record_batch(
        {
            "row": np.array(rows),
            "sample_no": np.array(sample_numbers, np.int32),
            "ids": build_list_array(
                [sum(map(len, sample.ids)) for sample in samples],
                pa.array(np.concatenate(ids)),
            ),
            "log_prob": log_probs,
            "log_inclusion": _log_inclusion(log_probs + next_costs[list(rows)]),
        }
    )


def sample_encodings(
    docs: DataFrame,
    model: Path | str,
    n_samples: int = 2,
    alpha: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``n_samples`` distinct encodings of each row's full ``text``, returning one row per sample.

    The output columns are ``doc_id``, ``sample_no`` (draw order), the piece ``ids``, ``log_prob`` (natural
    log), ``log_inclusion`` (log inclusion probability given the best unsampled score; dividing by this
    probability makes sums over samples unbiased) and ``round_trip`` (whether the ids decode to the original
    text). A lower ``alpha`` gives more diverse segmentations.

    Sampling depends only on ``seed``, ``doc_id`` and the text, so reruns and duplicate rows give the same result.
    A null id is treated like any other key. A text with fewer than ``n_samples`` segmentations returns them all,
    each with inclusion probability 1. Null and empty texts return one sample with no ids. Other columns are
    ignored, and empty input gives an empty result. A long text is searched one passage at a time and uses about
    15x its size in memory, mostly for the results.
    """
    if n_samples < 1:
        raise InputError("draw at least one sample")
    vocabulary = Pieces.read(model)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PieceTrie(vocabulary)
        for chunk in iter_batch_chunks(batches, LATTICE_BYTES):
            samples = sample_chunk(
                chunk["text"],
                chunk["seed"].to_pylist(),
                vocabulary,
                trie,
                n_samples,
                alpha,
            )
            source_rows = chunk.take(samples["row"])
            round_trip = pc.equal(
                vocabulary.spell(samples["ids"]), source_rows["text"].cast(pa.binary())
            )
            yield samples.set_column(0, "doc_id", source_rows["doc_id"]).append_column(
                "round_trip", round_trip
            )

    doc_id = F.col("doc_id").cast("bigint")
    seeded_df = docs.select(
        doc_id,
        F.xxhash64(doc_id, F.lit(seed)).alias("seed"),
        null_to_empty("text").alias("text"),
    )
    return ensure_parallelism(seeded_df).mapInArrow(sample_partition, _SAMPLES_SCHEMA)


def decoded(ids: Column | str, model: Path | str) -> Column:
    """Decode an array of piece ids to text. Null input returns null.

    Special, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    vocabulary = Pieces.read(model)

    @F.arrow_udf("string")
    def decode_pieces(encodings: pa.Array) -> pa.Array:
        texts = vocabulary.spell(encodings).to_pylist()
        return pa.array(
            [None if text is None else text.decode(errors="replace") for text in texts],
            pa.string(),
        )

    return decode_pieces(ids)
